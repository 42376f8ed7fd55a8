"""Runnable jobs: one function per published result, each taking (spark, folder).

``folder`` holds the raw input tables as ``<name>.parquet`` (see ``fundspark.tables``).
Parameters have the documented defaults; dates given as ``yyyy-MM-dd`` text.
Jobs that store results write under a fresh folder inside the session's shared
checkpoint folder (``spark.checkpoint.dir``) and return what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark import tables as TB
from fundspark.functions import exprs as X
from fundspark.functions.joins import broadcast_if_small
from fundspark.operators import calendars as C
from fundspark.operators import checks as CH
from fundspark.operators import directory as D
from fundspark.operators import flows as FL
from fundspark.operators import holders as HO
from fundspark.operators import investors as I
from fundspark.operators import ledger as L
from fundspark.operators import managers as MG
from fundspark.operators import peers as P
from fundspark.operators import returns as R
from fundspark.operators import revisions as RV
from fundspark.operators import risk as RISK
from fundspark.operators import style as ST
from fundspark.operators import twins as TW
from fundspark.plans import monthly as MO
from fundspark.plans import reports as RP
from fundspark.session import cut_lineage, work_folder
from fundspark.sources import categories as CAT
from fundspark.sources import current as CUR
from fundspark.sources import history as H
from fundspark.sources import macro as M
from fundspark.sources import registry as REG
from fundspark.sources import statements as S

DEFAULT_MISSING_START = "2016-01-01"
DEFAULT_MISSING_END = "2025-06-30"
DEFAULT_OVERRIDE_REQUEST = 1


# ---- shared inputs -------------------------------------------------------------

def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return TB.read_table(spark, folder, TB.STATEMENT_ROWS)


def clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    return S.statement_clean(raw_lines(spark, folder))


def history(spark: SparkSession, folder: str) -> DataFrame:
    """Typed statement rows with exact repeats kept once."""
    return S.history_rows(clean_rows(spark, folder))


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return M.ticker_catalog(TB.read_table(spark, folder, TB.TICKER_DOCS))


def macro(spark: SparkSession, folder: str, fill: bool = True,
          last_date: str | None = None) -> DataFrame:
    obs = TB.read_table(spark, folder, TB.MACRO_OBSERVATIONS)
    return M.macro_table(obs, catalog(spark, folder), last_date=last_date, fill=fill)


def fx(spark: SparkSession, folder: str) -> DataFrame:
    return M.fx_rates(macro(spark, folder, fill=True))


def snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return CAT.category_snapshots(TB.read_table(spark, folder, TB.CATEGORY_DOCS))


def _latest_day(spark: SparkSession, folder: str) -> dt.date | None:
    """Latest statement day of the folder's raw lines, as they are now."""
    return clean_rows(spark, folder).agg(F.max("as_of")).first()[0]


def _today(spark: SparkSession, folder: str, today) -> dt.date:
    """Explicit ``today``, else the latest statement day (jobs never read the clock)."""
    if today:
        return dt.date.fromisoformat(str(today))
    return _latest_day(spark, folder) or dt.date(1970, 1, 1)


def current_snapshot(spark: SparkSession, folder: str, today=None) -> DataFrame:
    return CAT.latest_snapshot(snapshots(spark, folder), _today(spark, folder, today), TB.read_table(spark, folder, TB.CATEGORY_DOCS))


def universe(spark: SparkSession, folder: str) -> DataFrame:
    return P.peer_universe(current_snapshot(spark, folder))


def _input_dates(spark: SparkSession, folder: str, input_date) -> list[dt.date]:
    if input_date:
        return [dt.date.fromisoformat(str(input_date))]
    d = _latest_day(spark, folder)
    return [d] if d else []


# ---- statements, landing and history -------------------------------------------

def statement_clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_rows(spark, folder)


def statement_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return S.statement_rejects(raw_lines(spark, folder))


def landing_file_screen(spark: SparkSession, folder: str) -> DataFrame:
    return S.landing_file_screen(TB.read_table(spark, folder, TB.LANDED_FILES))


def _load(spark: SparkSession, folder: str) -> H.LoadResult:
    out = work_folder(spark, "history")
    return H.update_history(spark, raw_lines(spark, folder),
                            TB.read_table(spark, folder, TB.LANDED_FILES),
                            f"{out}/statements", f"{out}/rejects", f"{out}/backfill")


def update_history(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).history


def history_scan(spark: SparkSession, folder: str, from_date: str | None = None,
                 to_date: str | None = None) -> DataFrame:
    out = work_folder(spark, "history")
    store = f"{out}/statements"
    H.update_history(spark, raw_lines(spark, folder),
                     TB.read_table(spark, folder, TB.LANDED_FILES), store, f"{out}/rejects")
    return H.history_scan(spark, store, from_date, to_date).select(
        "fund_id", "series", "as_of", "manager_id", "nav", "units", "net_assets", "year")


def history_merge_single(spark: SparkSession, folder: str,
                         start: str = DEFAULT_MISSING_START, end: str | None = None) -> DataFrame:
    store = f"{work_folder(spark, 'single-history')}/statements"
    merged = H.history_merge_single(spark, raw_lines(spark, folder),
                                    TB.read_table(spark, folder, TB.LANDED_FILES), store,
                                    start, end)
    return merged.select("fund_id", "series", "as_of", "manager_id", "currency", "nav",
                         "units", "net_assets", "series_key")


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return H.duplicate_keys(history(spark, folder))


def loaded_dates(spark: SparkSession, folder: str) -> DataFrame:
    return C.loaded_dates(clean_rows(spark, folder))


def missing_dates(spark: SparkSession, folder: str, start: str = DEFAULT_MISSING_START,
                  end: str = DEFAULT_MISSING_END) -> DataFrame:
    return C.missing_dates(spark, clean_rows(spark, folder), start, end)


def backfill_ranges(spark: SparkSession, folder: str, start: str = DEFAULT_MISSING_START,
                    end: str = DEFAULT_MISSING_END, by_year: bool = True) -> DataFrame:
    return C.backfill_ranges(missing_dates(spark, folder, start, end), by_year=by_year)


def calendar(spark: SparkSession, folder: str, start: str | None = None,
             end: str | None = None) -> DataFrame:
    if start is None or end is None:
        lo, hi = C.date_bounds(clean_rows(spark, folder))
        start, end = start or lo, end or hi
    return C.calendar(spark, start, end)


def date_islands(spark: SparkSession, folder: str, max_days: int = 29) -> DataFrame:
    return C.date_islands(clean_rows(spark, folder), max_days=max_days)


def series_gap_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return C.series_gap_ranges(clean_rows(spark, folder))


def latest_date(spark: SparkSession, folder: str) -> DataFrame:
    return C.latest_date(clean_rows(spark, folder),
                         TB.read_table(spark, folder, TB.MACRO_OBSERVATIONS))


# ---- expression checks over whole tables ---------------------------------------

def date_functions(spark: SparkSession, folder: str, today: str | None = None) -> DataFrame:
    t = _today(spark, folder, today)
    d = X.parse_compact_date("as_of_text")
    r = raw_lines(spark, folder).select("as_of_text", d.alias("as_of"))
    return r.select(
        "as_of_text", "as_of", X.day_first_text("as_of").alias("cmf_text"),
        F.year("as_of").alias("year"), X.months_back("as_of", 1).alias("minus_1m"),
        X.years_back("as_of", 1).alias("minus_1y"),
        X.prev_year_end("as_of").alias("prev_year_end"),
        X.prev_month_end("as_of").alias("prev_month_end"),
        X.same_month("as_of", F.lit(t)).alias("same_month"))


def numeric_functions(spark: SparkSession, folder: str) -> DataFrame:
    ratio = X.float_div("net_assets", "units")
    adj = X.null_to_one("adj_factor")
    return raw_lines(spark, folder).select(
        X.round_half_even("nav", 0).alias("nav_r0"), X.round_half_even("nav", 4).alias("nav_r4"),
        ratio.alias("ratio"), X.fill_nan_null(ratio, 0.0).alias("ratio_filled"),
        adj.alias("adj"), X.product_cols(adj, X.null_to_one("dist_factor")).alias("factor"),
        X.sum_cols("fee_fixed", "fee_variable", "expenses_subject", "expenses_exempt")
        .alias("fee_sum"))


def string_functions(spark: SparkSession, folder: str) -> DataFrame:
    key = X.series_key("fund_id", "series")
    return raw_lines(spark, folder).select(
        X.flag_s_n("inst_flag").alias("inst"), key.alias("series_key"),
        X.series_label("fund_id", "series").alias("label"),
        F.upper("manager_name").alias("name_upper"),
        X.last_word_heading("manager_name").alias("heading"),
        X.after_first_hyphen(key).alias("series_tail"))


# ---- registry, categories, macro ------------------------------------------------

def fund_registry_scan(spark: SparkSession, folder: str) -> DataFrame:
    return REG.fund_registry_scan(TB.read_table(spark, folder, TB.FUND_REGISTRY_LINES))


def fund_directory(spark: SparkSession, folder: str) -> DataFrame:
    return D.fund_directory(fund_registry_scan(spark, folder), history(spark, folder))


def category_feed_flatten(spark: SparkSession, folder: str) -> DataFrame:
    return CAT.category_feed_flatten(TB.read_table(spark, folder, TB.CATEGORY_DOCS))


def category_snapshot_store(spark: SparkSession, folder: str) -> DataFrame:
    store = f"{work_folder(spark, 'categories')}/snapshots"
    CAT.write_category_snapshots(snapshots(spark, folder), store)
    return CAT.read_category_snapshots(spark, store)


def latest_snapshot(spark: SparkSession, folder: str, today: str | None = None) -> DataFrame:
    return current_snapshot(spark, folder, today)


def ticker_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return catalog(spark, folder)


def macro_table(spark: SparkSession, folder: str, last_date: str | None = None,
                fill: bool = True) -> DataFrame:
    return macro(spark, folder, fill=fill, last_date=last_date)


def macro_refresh(spark: SparkSession, folder: str, today: str | None = None) -> DataFrame:
    obs = TB.read_table(spark, folder, TB.MACRO_OBSERVATIONS)
    t = dt.date.fromisoformat(today) if today else (
        obs.where(F.col("value").isNotNull()).agg(F.max("as_of")).first()[0])
    store = f"{work_folder(spark, 'macro')}/macro"
    return M.macro_refresh(spark, obs, catalog(spark, folder), store, t)


def fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    return fx(spark, folder)


def macro_subset(spark: SparkSession, folder: str, subset: str = "usd_eur") -> DataFrame:
    return M.macro_subset(macro(spark, folder), subset)


# ---- panel and returns ----------------------------------------------------------

def analysis_universe(spark: SparkSession, folder: str, start: str = R.DEFAULT_START) -> DataFrame:
    return R.analysis_universe(history(spark, folder), start).select(
        "fund_id", "series", "as_of", "manager_id", "currency", "units_in", "units_out",
        "units", "nav", "net_assets", "adj_factor", "dist_factor")


def panel(spark: SparkSession, folder: str, start: str = R.DEFAULT_START) -> DataFrame:
    return R.whole_panel(R.analysis_universe(history(spark, folder), start), fx(spark, folder))


def peso_panel(spark: SparkSession, folder: str, start: str = R.DEFAULT_START) -> DataFrame:
    return panel(spark, folder, start).select(*R.PANEL_COLUMNS)


def return_index(spark: SparkSession, folder: str) -> DataFrame:
    return panel(spark, folder).select("fund_id", "series", "as_of", "growth_clp", "index")


def report_anchors(spark: SparkSession, folder: str, input_date: str | None = None) -> DataFrame:
    return C.report_anchors(spark, _input_dates(spark, folder, input_date))


def _period_returns(spark: SparkSession, folder: str, input_date) -> DataFrame:
    anchors = C.report_anchors(spark, _input_dates(spark, folder, input_date))
    return R.period_returns(panel(spark, folder), anchors)


def period_returns(spark: SparkSession, folder: str, input_date: str | None = None) -> DataFrame:
    return _period_returns(spark, folder, input_date).select(
        "fund_id", "series", "period", "anchor", "period_growth")


def foreign_currency_return(spark: SparkSession, folder: str,
                            input_date: str | None = None) -> DataFrame:
    return R.foreign_currency_return(_period_returns(spark, folder, input_date),
                                     macro(spark, folder))


def _panel_latest(spark: SparkSession, folder: str, start: str = R.DEFAULT_START):
    """Latest day of the peso panel, read from the filtered statement rows.

    The panel keeps every day of those rows (its rate join is a left join), so the
    scan and a map-side maximum give the answer without building the panel.
    """
    return R.latest_day(R.analysis_universe(clean_rows(spark, folder), start))


def latest_cross_section(spark: SparkSession, folder: str) -> DataFrame:
    return R.latest_cross_section(panel(spark, folder), _panel_latest(spark, folder))


def return_to_latest(spark: SparkSession, folder: str) -> DataFrame:
    return (R.return_to_latest(panel(spark, folder), _panel_latest(spark, folder))
            .select("fund_id", "series", "as_of", "ret"))


def matrix_anchors(spark: SparkSession, folder: str) -> DataFrame:
    return C.matrix_anchors(spark, _latest_day(spark, folder))


def _anchored(spark: SparkSession, folder: str) -> DataFrame:
    return R.anchor_returns(R.return_to_latest(panel(spark, folder), _panel_latest(spark, folder)),
                            C.matrix_anchors(spark, _latest_day(spark, folder)))


def cross_section_stats(spark: SparkSession, folder: str) -> DataFrame:
    return R.cross_section_stats(_anchored(spark, folder))


def return_table(spark: SparkSession, folder: str) -> DataFrame:
    # The anchored returns (eight rows per series at most) feed both the statistics
    # and the rows they are joined to; a checkpoint builds the panel once for both.
    return R.return_table(cut_lineage(_anchored(spark, folder)))


def return_matrix(spark: SparkSession, folder: str, value: str = "index") -> DataFrame:
    # Every series of the filtered rows keeps at least one row in the panel, so the
    # column labels come from a scan of two key columns instead of a panel build.
    labels = sorted(r[0] for r in R.analysis_universe(clean_rows(spark, folder))
                    .select(X.series_label("fund_id", "series").alias("label")).distinct()
                    .where(F.col("label").isNotNull()).collect())
    return R.return_matrix(panel(spark, folder), value, labels)


def total_return(spark: SparkSession, folder: str, from_date: str | None = None,
                 to_date: str | None = None) -> DataFrame:
    h = history(spark, folder)
    if to_date is None:
        to_date = str(_latest_day(spark, folder))
    if from_date is None:
        from_date = str(RP._minus_year(dt.date.fromisoformat(to_date)))
    return R.total_return(h, from_date, to_date)


# ---- peers ----------------------------------------------------------------------

def peer_universe(spark: SparkSession, folder: str) -> DataFrame:
    return universe(spark, folder)


def _report(spark: SparkSession, folder: str, input_date) -> RP.PeerReport:
    return RP.peer_report(history(spark, folder), fx(spark, folder), universe(spark, folder),
                          _input_dates(spark, folder, input_date))


def peer_report_detail(spark: SparkSession, folder: str, input_date: str | None = None) -> DataFrame:
    return _report(spark, folder, input_date).detail.select(*RP.DETAIL_COLUMNS)


def benchmark_relative(spark: SparkSession, folder: str, input_date: str | None = None) -> DataFrame:
    return _report(spark, folder, input_date).detail.select(
        "category", "period", "fund_id", "series", "period_growth", "bench_growth",
        "bench_index", "relative")


def peer_rank(spark: SparkSession, folder: str, input_date: str | None = None) -> DataFrame:
    return _report(spark, folder, input_date).detail.select(
        "category", "period", "fund_id", "series", "relative", "rank")


def peer_stats(spark: SparkSession, folder: str, input_date: str | None = None) -> DataFrame:
    return _report(spark, folder, input_date).summary.select(
        "category", "period", "peer_count", "peer_mean", "bench_growth", "bench_rank")


def peer_report(spark: SparkSession, folder: str, input_date: str | None = None) -> DataFrame:
    """Monthly peer comparison; summary and detail are stored side by side, the summary is returned."""
    rep = _report(spark, folder, input_date)
    out = work_folder(spark, "peer-report")
    RP.write_table(rep.summary.select(*RP.SUMMARY_COLUMNS), f"{out}/summary")
    RP.write_table(rep.detail, f"{out}/detail")
    return spark.read.parquet(f"{out}/summary")


def peer_report_grid(spark: SparkSession, folder: str, input_date: str | None = None) -> DataFrame:
    return P.peer_report_grid(_report(spark, folder, input_date).summary)


def _mapping(spark: SparkSession, folder: str, request_id: int) -> DataFrame:
    return P.request_mapping(TB.read_table(spark, folder, TB.CATEGORY_OVERRIDES), request_id)


def override_violations(spark: SparkSession, folder: str,
                        request_id: int = DEFAULT_OVERRIDE_REQUEST) -> DataFrame:
    return P.override_violations(_mapping(spark, folder, request_id),
                                 current_snapshot(spark, folder))


def category_name_lookup(spark: SparkSession, folder: str,
                         request_id: int = DEFAULT_OVERRIDE_REQUEST) -> DataFrame:
    return P.category_name_lookup(_mapping(spark, folder, request_id),
                                  current_snapshot(spark, folder))


def category_override_apply(spark: SparkSession, folder: str,
                            request_id: int = DEFAULT_OVERRIDE_REQUEST) -> DataFrame:
    mapping, latest = _mapping(spark, folder, request_id), current_snapshot(spark, folder)
    RP.validated_override(mapping, latest)
    return P.category_override_apply(mapping, latest)


def peer_report_override(spark: SparkSession, folder: str, input_date: str | None = None,
                         request_id: int = DEFAULT_OVERRIDE_REQUEST) -> DataFrame:
    rep = RP.peer_report_override(history(spark, folder), fx(spark, folder),
                                  _mapping(spark, folder, request_id),
                                  current_snapshot(spark, folder),
                                  _input_dates(spark, folder, input_date))
    return rep.summary.select(*RP.SUMMARY_COLUMNS)


def peer_rank_history(spark: SparkSession, folder: str, first_month: str | None = None,
                      last_month: str | None = None) -> DataFrame:
    if last_month is None:
        report = C.report_date_of(_latest_day(spark, folder))
        last_month = report.strftime("%Y-%m")
    if first_month is None:
        y, m = map(int, last_month.split("-"))
        y, m = (y - 1, m + 1) if m < 12 else (y, 1)
        first_month = f"{y:04d}-{m:02d}"
    return RP.peer_rank_history(history(spark, folder), fx(spark, folder),
                                universe(spark, folder), first_month, last_month)


# ---- ledgers, costs and flows ---------------------------------------------------

def series_ledger(spark: SparkSession, folder: str, funds=L.HOUSE_FUNDS) -> DataFrame:
    return L.series_ledger(history(spark, folder), funds)


def fund_ledger(spark: SparkSession, folder: str, funds=L.HOUSE_FUNDS) -> DataFrame:
    return L.fund_ledger(L.series_ledger_full(history(spark, folder), funds)).select(
        *L.FUND_LEDGER_COLUMNS)


def series_cost_ratios(spark: SparkSession, folder: str, funds=L.HOUSE_FUNDS,
                       cap_date: str = L.DEFAULT_CAP_DATE) -> DataFrame:
    full = L.series_ledger_full(history(spark, folder), funds)
    return L.cost_ratios(full, ["fund_id", "series", "as_of"], cap_date).select(
        "fund_id", "series", "as_of", *L.RATIO_COLUMNS)


def _fund_ratios(spark: SparkSession, folder: str, funds, cap_date) -> DataFrame:
    fund = L.fund_ledger(L.series_ledger_full(history(spark, folder), funds))
    return L.cost_ratios(fund, ["fund_id", "as_of"], cap_date)


def fund_cost_ratios(spark: SparkSession, folder: str, funds=L.HOUSE_FUNDS,
                     cap_date: str = L.DEFAULT_CAP_DATE) -> DataFrame:
    return _fund_ratios(spark, folder, funds, cap_date).select("fund_id", "as_of",
                                                                *L.RATIO_COLUMNS)


def expense_cap_breaches(spark: SparkSession, folder: str, funds=None,
                         cap_date: str = L.DEFAULT_CAP_DATE) -> DataFrame:
    return L.expense_cap_breaches(_fund_ratios(spark, folder, funds, cap_date), cap_date)


def fund_cost_report(spark: SparkSession, folder: str, funds=L.HOUSE_FUNDS,
                     cap_date: str = L.DEFAULT_CAP_DATE) -> DataFrame:
    out = work_folder(spark, "cost-report")
    return RP.fund_cost_report(history(spark, folder), out, funds, cap_date)


def profit_clp(spark: SparkSession, folder: str) -> DataFrame:
    return L.profit_clp(panel(spark, folder))


def dividend_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    return L.dividend_decomposition(history(spark, folder))


def implied_flow(spark: SparkSession, folder: str) -> DataFrame:
    return L.implied_flow(history(spark, folder))


def flow_by_manager(spark: SparkSession, folder: str, series=None, scale: float = 1.0) -> DataFrame:
    return FL.flow_by_manager(history(spark, folder), series, scale)


def flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    # The managers with a flow row are the managers of the statement rows: one column
    # scanned, instead of aggregating the flows twice.
    managers = sorted(r[0] for r in clean_rows(spark, folder).select("manager_id").distinct()
                      .where(F.col("manager_id").isNotNull()).collect())
    return FL.flow_matrix(flow_by_manager(spark, folder), managers)


def peso_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Costs and commissions in pesos per series and day."""
    return R.peso_costs(panel(spark, folder))


def download_plan(spark: SparkSession, folder: str, now: str = "2025-07-08 10:59:00",
                  start: str = "2007-12-31") -> DataFrame:
    """Ranges of missing statement days that can be downloaded at ``now`` (local date and time)."""
    return C.download_plan(clean_rows(spark, folder), dt.datetime.fromisoformat(now), start)


def product_flows(spark: SparkSession, folder: str, managers=None, scale: float = 1.0) -> DataFrame:
    return FL.product_flows(history(spark, folder), managers, scale)


def monthly_manager_flows(spark: SparkSession, folder: str) -> DataFrame:
    return FL.monthly_manager_flows(history(spark, folder))


def term_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return FL.term_lookup(history(spark, folder))


def retirement_extract(spark: SparkSession, folder: str) -> DataFrame:
    out = work_folder(spark, "retirement")
    navs, _ = RP.retirement_extract(history(spark, folder), macro(spark, folder), out)
    return spark.read.schema("fund_id bigint, series string, as_of date, nav double") \
        .option("header", True).csv(f"{out}/nav_extract")


def uf_extract(spark: SparkSession, folder: str) -> DataFrame:
    _, uf = RP.retirement_extract(history(spark, folder), macro(spark, folder))
    return uf


# ---- the valid statement of each day, and reports from it -------------------------

def _landed(spark: SparkSession, folder: str, known_at=None, only: DataFrame | None = None) -> DataFrame:
    """Landed rows as known at ``known_at``; ``only`` names the (fund_id, series) to read."""
    raw = raw_lines(spark, folder)
    if only is not None:
        raw = raw.join(broadcast_if_small(only), ["fund_id", "series"], "left_semi")
    return CUR.landed_rows(raw, TB.read_table(spark, folder, TB.LANDED_FILES), known_at)


def current_history(spark: SparkSession, folder: str, known_at: str | None = None) -> DataFrame:
    """One valid row per series and day; lines without a key are stored in a table apart."""
    rows = _landed(spark, folder, known_at)
    RP.write_table(CUR.keyless_rows(rows), f"{work_folder(spark, 'current-history')}/keyless")
    return CUR.current_rows(rows)


def _current_panel(spark: SparkSession, folder: str) -> DataFrame:
    rows = CUR.current_rows(_landed(spark, folder))
    return R.peso_panel(R.analysis_universe(rows), fx(spark, folder))


def _periods(spark: SparkSession, folder: str, input_date) -> list[tuple[str, dt.date, dt.date]]:
    return RISK.period_days(C.report_anchors(spark, _input_dates(spark, folder, input_date)))


def peer_risk_report(spark: SparkSession, folder: str, input_date: str | None = None) -> DataFrame:
    """Volatility and greatest fall of each retail series next to its category peers."""
    peers = universe(spark, folder)
    rows = CUR.current_rows(_landed(spark, folder, only=peers.select("fund_id", "series").distinct()))
    return MO.risk_report(rows, fx(spark, folder), peers, _periods(spark, folder, input_date))


def category_fit(spark: SparkSession, folder: str, input_date: str | None = None, funds=L.HOUSE_FUNDS) -> DataFrame:
    """How closely each house fund follows the mean return of every category."""
    growths = RISK.daily_growths(_current_panel(spark, folder))
    return RISK.category_fit(growths, current_snapshot(spark, folder), *MO.year_of(_periods(spark, folder, input_date)), funds)


def investor_returns(spark: SparkSession, folder: str, input_date: str | None = None) -> DataFrame:
    """What investors earned on their money, next to the return that the series reports."""
    panel_ = _current_panel(spark, folder)
    return I.investor_returns(panel_, RISK.daily_growths(panel_), _periods(spark, folder, input_date))


def holding_periods(spark: SparkSession, folder: str) -> DataFrame:
    """How often, and how badly, holders of each series lost money after inflation."""
    return HO.holding_periods(RISK.daily_growths(_current_panel(spark, folder)), macro(spark, folder))


def redemption_stress(spark: SparkSession, folder: str, lengths=HO.REDEMPTION_DAYS) -> DataFrame:
    """Greatest net redemptions of each fund within a day, a week and 30 days, as a share of its assets."""
    return HO.redemption_stress(_current_panel(spark, folder), lengths)


def statement_checks(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Statements that contradict themselves or the day before, counted per series and rule.

    The failing rows themselves go to the table ``failing_rows`` in ``store``.
    """
    checked = cut_lineage(CH.checked_rows(CUR.current_rows(_landed(spark, folder))))
    RP.write_table(CH.failing_rows(checked), f"{store or work_folder(spark, 'statement-checks')}/failing_rows")
    return CH.statement_checks(checked)


def manager_market_share(spark: SparkSession, folder: str) -> DataFrame:
    """Assets, net flow and market share of each manager per category and month."""
    return MG.manager_market_share(_current_panel(spark, folder), current_snapshot(spark, folder))


def peer_cost_report(spark: SparkSession, folder: str, input_date: str | None = None) -> DataFrame:
    """Yearly cost of each retail series next to its peers and the house fund."""
    members = P.cost_members(current_snapshot(spark, folder))
    rows = CUR.current_rows(_landed(spark, folder, only=MO.cost_series(members)))
    return MO.cost_report(rows, members, _periods(spark, folder, input_date))


def cheaper_twins(spark: SparkSession, folder: str, input_date: str | None = None, min_days: int = TW.MIN_DAYS) -> DataFrame:
    """For each retail series the cheaper one of its category that moves most like it."""
    members = P.retail_rows(current_snapshot(spark, folder)).select("category", "fund_id", "series").dropna().distinct()
    rows = CUR.current_rows(_landed(spark, folder, only=members.select("fund_id", "series").distinct()))
    year = MO.year_of(_periods(spark, folder, input_date))
    growths = RISK.daily_growths(R.peso_panel(R.analysis_universe(rows), fx(spark, folder)))
    costs = L.cost_ratios(L.series_ledger_full(rows, None), ["fund_id", "series", "as_of"])
    return TW.cheaper_twins(RISK.one_day_growths(growths, *year), P.annual_costs(costs, *year), members, min_days)


def style_mix(spark: SparkSession, folder: str, input_date: str | None = None) -> DataFrame:
    """Mix of share and bond categories that each peer series behaves like."""
    snapshot, year = current_snapshot(spark, folder), MO.year_of(_periods(spark, folder, input_date))
    rows = CUR.current_rows(_landed(spark, folder, only=P.retail_rows(snapshot).select("fund_id", "series").distinct()))
    growths = RISK.daily_growths(R.peso_panel(R.analysis_universe(rows), fx(spark, folder)))
    return ST.style_mix(cut_lineage(RISK.one_day_growths(growths, *year)), snapshot, P.peer_universe(snapshot), year[1])


def report_revisions(spark: SparkSession, folder: str, lag: int = 35) -> DataFrame:
    """Growths and ranks of all past monthly peer reports as known ``lag`` days after each, and as known now."""
    raw, landed = raw_lines(spark, folder), TB.read_table(spark, folder, TB.LANDED_FILES)
    first, last = (CUR.landed_rows(raw, landed).where("fund_id is not null and series is not null")
                   .agg(F.min("as_of"), F.max("as_of")).first())
    peers = universe(spark, folder)
    only = broadcast_if_small(peers.select("fund_id", "series").distinct())
    rows = S.statement_clean(raw.join(only, ["fund_id", "series"], "left_semi"), keep=["source_file"])
    months = RP.months_between(f"{first:%Y-%m}", f"{last:%Y-%m}") if first else []
    anchors = C.report_anchors(spark, [m for m in map(RP.next_month, months) if C.report_date_of(m) <= last])
    return RV.report_revisions(RV.state_growths(RV.versions(rows, landed, fx(spark, folder)), anchors, lag), peers)


def monthly_run(spark: SparkSession, folder: str, input_date: str | None = None, store: str | None = None) -> DataFrame:
    """Load what has landed into ``store``, publish the peer reports from it and return the sheet of the house funds."""
    latest = _latest_day(spark, folder)
    return MO.monthly_run(raw_lines(spark, folder), TB.read_table(spark, folder, TB.LANDED_FILES), macro(spark, folder),
                          current_snapshot(spark, folder, latest), _periods(spark, folder, input_date or latest),
                          store or work_folder(spark, "monthly"))


def category_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Series that entered, left or moved between categories from one snapshot to the next."""
    return CAT.category_changes(TB.read_table(spark, folder, TB.CATEGORY_DOCS))


def manager_names(spark: SparkSession, folder: str) -> DataFrame:
    """One name per manager, stored as a table to join to the history."""
    out = f"{work_folder(spark, 'managers')}/names"
    RP.write_table(MG.manager_names(raw_lines(spark, folder)), out)
    return spark.read.parquet(out)
