"""End-to-end reports composed from the operators.

Each function takes input DataFrames and parameters and returns DataFrames; the
ones that write take their output folders as arguments.

Peer report plan: the retail universe (a few thousand series) is broadcast and
semi-joined into the history before any window, so only peer and benchmark series
are shuffled; the FX rates are broadcast; after the deduplication the peso panel
costs one shuffle on (fund, series); after the anchor join only about eight rows
per series and report remain, and the peer windows run on those.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundspark.functions.joins import size_checked
from fundspark.operators import calendars as C
from fundspark.operators import ledger as L
from fundspark.operators import peers as P
from fundspark.operators import returns as R
from fundspark.session import cut_lineage

SUMMARY_COLUMNS = ["category", "period", "report_date", "peer_count", "peer_mean",
                   "bench_fund_id", "bench_growth", "bench_rank", "delta"]
DETAIL_COLUMNS = ["category", "period", "fund_id", "series", "period_growth",
                  "bench_growth", "relative", "rank", "peer_count", "peer_mean"]


@dataclass
class PeerReport:
    summary: DataFrame
    detail: DataFrame
    returns: DataFrame


def peer_panel(history: DataFrame, fx: DataFrame, keys: DataFrame,
               start: str = R.DEFAULT_START) -> DataFrame:
    """Peso panel of the series in ``keys`` (fund_id, series) only.

    The semi-join runs before the deduplication and the series shuffle, so only the
    peer and benchmark series move; ``keys`` carries its own broadcast hint when its
    size has been checked.
    """
    rows = R.analysis_universe(history, start).join(keys, ["fund_id", "series"], "left_semi")
    return R.peso_panel(rows, fx)


def peer_report(history: DataFrame, fx: DataFrame, universe: DataFrame,
                input_dates: list, start: str = R.DEFAULT_START,
                categories: list[str] | None = None) -> PeerReport:
    """Monthly peer comparison for one or many report input dates."""
    spark = history.sparkSession
    anchors = C.report_anchors(spark, input_dates)
    # One size check covers both uses: the role join and the semi-join keys, which are
    # at most as many rows as the roles. Beyond the bound both stay shuffle joins.
    roles, small = size_checked(P.peer_roles(universe))
    keys = P.role_keys(roles)
    if small:
        roles, keys = F.broadcast(roles), F.broadcast(keys)
    panel = peer_panel(history, fx, keys, start)
    returns = R.period_returns(panel, anchors)
    detail = P.peer_detail(returns, roles)
    summary = P.peer_summary(detail)
    if categories is not None:
        summary = summary.where(F.col("category").isin(list(categories)))
        detail = detail.where(F.col("category").isin(list(categories)))
    return PeerReport(summary, detail, returns)


def validated_override(mapping: DataFrame, latest: DataFrame) -> None:
    """Raise when an override request has violations (the list is bounded by the request)."""
    found = P.override_violations(mapping, latest).collect()
    if found:
        listed = ", ".join(f"{r['category_id']}: {r['violation']}" for r in found)
        raise ValueError(f"invalid category override request ({listed})")


def peer_report_override(history: DataFrame, fx: DataFrame, mapping: DataFrame,
                         latest: DataFrame, input_dates: list,
                         start: str = R.DEFAULT_START) -> PeerReport:
    """Peer report after moving house funds into requested categories."""
    validated_override(mapping, latest)
    universe = P.category_override_apply(mapping, latest)
    categories = P.reported_categories(mapping, latest)
    return peer_report(history, fx, universe, input_dates, start, categories)


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def fund_cost_report(history: DataFrame, out: str, funds=L.HOUSE_FUNDS,
                     cap_date: str = L.DEFAULT_CAP_DATE) -> DataFrame:
    """Series ledger, fund ledger and cost ratios at both grains, as four outputs.

    The series ledger is checkpointed once to the shared checkpoint folder, so the
    history is read a single time for all four outputs.
    """
    full = cut_lineage(L.series_ledger_full(history, funds))
    fund = L.fund_ledger(full)
    series_ratios = L.cost_ratios(full, ["fund_id", "series", "as_of"], cap_date)
    fund_ratios = L.cost_ratios(fund, ["fund_id", "as_of"], cap_date)
    write_table(full.select(*L.SERIES_LEDGER_COLUMNS), f"{out}/series_ledger")
    write_table(fund.select(*L.FUND_LEDGER_COLUMNS), f"{out}/fund_ledger")
    write_table(series_ratios.select("fund_id", "series", "as_of", *L.RATIO_COLUMNS),
                f"{out}/series_cost_ratios")
    write_table(fund_ratios.select("fund_id", "as_of", "net_assets", "costs", *L.RATIO_COLUMNS),
                f"{out}/fund_cost_ratios")
    spark = history.sparkSession
    return spark.read.parquet(f"{out}/fund_cost_ratios").select(
        "fund_id", "as_of", "net_assets", "costs", "expense_annual", "cost_annual", "cap",
        "compliant")


RETIREMENT_SERIES = ["APV", "APV-FREE"]


def retirement_bound(history: DataFrame, funds=L.HOUSE_FUNDS) -> dt.date | None:
    """Lower bound of the retirement extract: latest house-fund day minus one year."""
    m = history.where(F.col("fund_id").isin(list(funds))).agg(F.max("as_of")).first()[0]
    return None if m is None else _minus_year(m)


def _minus_year(d: dt.date) -> dt.date:
    """Same day a year earlier; 29 February clamps to 28 February."""
    try:
        return d.replace(year=d.year - 1)
    except ValueError:
        return d.replace(year=d.year - 1, day=28)


def retirement_extract(history: DataFrame, macro: DataFrame, out: str | None = None,
                       funds=L.HOUSE_FUNDS) -> tuple[DataFrame, DataFrame]:
    """Trailing year of NAVs of the house funds' retirement series, and the UF beside it.

    Both are small extracts (one row per series or per day) and are written as one
    comma-separated file each, with a header.
    """
    bound = retirement_bound(history, funds)
    h = history.where(F.col("fund_id").isin(list(funds))
                      & F.col("series").isin(RETIREMENT_SERIES))
    uf = macro.select("as_of", "uf")
    if bound is not None:
        h = h.where(F.col("as_of") > F.lit(bound))
        uf = uf.where(F.col("as_of") > F.lit(bound))
    else:
        h, uf = h.limit(0), uf.limit(0)
    navs = h.select("fund_id", "series", "as_of", "nav")
    if out:
        navs.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{out}/nav_extract")
        uf.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{out}/uf_extract")
    return navs, uf


def months_between(first: str, last: str) -> list[dt.date]:
    """First days of every month from ``first`` to ``last`` (``yyyy-MM``), inclusive."""
    y, m = map(int, first.split("-")[:2])
    ly, lm = map(int, last.split("-")[:2])
    out = []
    while (y, m) <= (ly, lm):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def next_month(d: dt.date) -> dt.date:
    return dt.date(d.year + 1, 1, 1) if d.month == 12 else dt.date(d.year, d.month + 1, 1)


def peer_rank_history(history: DataFrame, fx: DataFrame, universe: DataFrame,
                      first_month: str, last_month: str,
                      start: str = R.DEFAULT_START) -> DataFrame:
    """House fund rank and return against peers at every month end of a range.

    All report months are computed in one pass: the anchors of every month form one
    broadcast table, so the panel is built and shuffled once for the whole range.
    """
    inputs = [next_month(m) for m in months_between(first_month, last_month)]
    rep = peer_report(history, fx, universe, inputs, start)
    return rep.summary.select("report_date", "category", "period", "peer_count", "peer_mean",
                              "bench_growth", "bench_rank", "delta")
