"""Peso panel, return index, period returns and the return-to-latest table.

All per-series work runs on one window specification, partitioned by
(fund_id, series) and ordered by day. The FX rates are broadcast (they hold at
most two rows per calendar day), so after the deduplication a whole panel costs
one shuffle by series; every chained window reuses its partitioning and sort. A
series holds at most one row per day plus restatements, so no window partition
grows with the number of funds or the share of one manager. Rows without a fund id are
the exception: many funds share their key, so their windows hold one day each, opened by
a copy of the last row before it.

A key (fund, series, day) may carry several restated rows. They are ordered by
value columns so that results do not depend on input order, and lookups of "the
index on a day" use the day's last row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundspark.functions import exprs as X
from fundspark.session import cut_lineage

SERIES = ["fund_id", "series"]
NO_CURRENCY = "MONEDA NO DEF."
DEFAULT_START = "2019-01-01"

# Restated rows of one day are ordered by every value column, so the order (and so each
# lag and running product) never depends on how the input was split or sorted.
DAY_TIEBREAK = ["nav", "net_assets", "units", "units_in", "units_out", "total_assets",
                "invested_in_funds", "holders", "inst_holders", "fee_fixed", "fee_variable",
                "expenses_subject", "expenses_exempt", "commission_in", "commission_out",
                "adj_factor", "dist_factor", "currency", "manager_id", "has_institutional",
                "pension"]


def series_window() -> Window:
    return Window.partitionBy(*SERIES).orderBy("as_of", *DAY_TIEBREAK)


def day_window() -> Window:
    """One day of a series name, for rows from ``with_openings``."""
    return Window.partitionBy("series", "day").orderBy("as_of", *DAY_TIEBREAK)


def with_openings(rows: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Rows without a fund id by ``day``, each day opened by a copy of the last earlier row.

    An opening row has no ``as_of`` and so sorts first in ``day_window``: a lag over one day
    then finds what a lag over the whole series name would. Its ``carried`` columns hold
    their last earlier value that is not null. There is one opening row per series name and day.
    """
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct(*DAY_TIEBREAK, c)))[c].alias(c) for c in carried]
    days = (rows.groupBy("series", F.col("as_of").alias("day"))
            .agg(F.max(F.struct(*DAY_TIEBREAK)).alias("closing"), *latest))
    by_day = Window.partitionBy("series").orderBy("day")  # bounded by the calendar
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    openings = (days.select("series", "day", F.lag("closing").over(by_day).alias("closing"),
                            *(F.last(c, ignorenulls=True).over(earlier).alias(c) for c in carried))
                .where("closing is not null").select("series", "day", "closing.*", *carried))
    return rows.withColumn("day", F.col("as_of")).unionByName(openings, allowMissingColumns=True)


def per_series(rows: DataFrame, derive: Callable[[DataFrame, Window], DataFrame]) -> DataFrame:
    """``derive(rows, window)`` for the rows of every series, in time order.

    ``derive`` may look at the row before; it must keep ``as_of``. Rows without a fund id are
    checkpointed once and derived day by day, so no task holds all of them.
    """
    opened = with_openings(cut_lineage(rows.where("fund_id is null")))
    return (derive(rows.where("fund_id is not null"), series_window())
            .unionByName(derive(opened, day_window()).where("as_of is not null").drop("day")))


def running(w: Window) -> Window:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def last_of_day(w: Window | None = None) -> Column:
    """True on the last row of a (fund, series, day) in window order."""
    w = w or series_window()
    nxt = F.lead("as_of").over(w)
    return nxt.isNull() | (nxt != F.col("as_of"))


def analysis_universe(history: DataFrame, start: str = DEFAULT_START) -> DataFrame:
    """History rows from ``start`` on whose currency is known."""
    return history.where((F.col("as_of") >= F.lit(start).cast("date"))
                         & F.col("currency").isNotNull() & (F.col("currency") != NO_CURRENCY))


def running_index(growth: Column, w: Window, before: Column | None = None) -> Column:
    """Running product of growth factors, times the product ``before`` the window if given.

    A null growth gives 1 on its own row and is skipped afterwards; once a NaN
    enters the product the index is 1 from then on; a zero keeps later products 0.
    """
    product = F.product(growth).over(running(w))
    if before is not None:
        product = product * before
    return F.when(growth.isNull(), F.lit(1.0)).otherwise(F.nanvl(product, F.lit(1.0)))


def _with_rates(rows: DataFrame, fx: DataFrame) -> DataFrame:
    """Rows with the rate of their currency and day, if there is one."""
    # Bounded by the calendar: at most one rate per currency code and day.
    rates = F.broadcast(fx.where(F.col("fx").isNotNull())
                        .select("as_of", "currency", F.col("fx").alias("fx_matched")))
    return rows.join(rates, ["currency", "as_of"], "left")


def _peso_growth(p: DataFrame, w: Window) -> DataFrame:
    """Peso values of rows with a matched rate, and their growth since the row before in ``w``."""
    p = p.withColumn("fx_carried", F.last("fx_matched", ignorenulls=True).over(running(w)))
    p = p.withColumn("fx", F.coalesce("fx_carried", F.lit(1.0)))
    p = p.withColumn("fx_source", F.when(F.col("fx_matched").isNotNull(), F.lit("matched"))
                     .when(F.col("fx_carried").isNotNull(), F.lit("carried"))
                     .otherwise(F.lit("default")))
    p = p.withColumn("nav_clp", F.col("nav") * F.col("fx"))
    p = p.withColumn("factor", F.col("adj_factor") * F.col("dist_factor"))
    prev = F.lag("nav_clp").over(w)
    p = p.withColumn("prev_nav_clp", prev)
    assets = F.col("units") * (F.col("nav_clp") * F.col("factor"))
    p = p.withColumn("prev_assets_clp", F.lag(assets).over(w))
    g = F.col("prev_nav_clp")
    p = p.withColumn("growth_clp", F.when(g.isNull() | (g == 0), F.lit(1.0))
                     .otherwise(F.col("nav_clp") * F.col("factor") / g))
    return p.withColumn("last_of_day", last_of_day(w)).drop("fx_matched", "fx_carried")


def peso_panel(rows: DataFrame, fx: DataFrame) -> DataFrame:
    """Statement rows in pesos with FX source, daily peso growth and return index.

    ``fx`` is the long (as_of, currency, fx) table. A matched rate is used as is;
    otherwise the last matched rate of an earlier row of the series is carried;
    otherwise the rate is 1. Rows without a fund id meet in one task per series name
    here; ``whole_panel`` gives the same result for histories that hold many of them.
    """
    w = series_window()
    return _peso_growth(_with_rates(rows, fx), w).withColumn("index", running_index(F.col("growth_clp"), w))


def whole_panel(rows: DataFrame, fx: DataFrame) -> DataFrame:
    """``peso_panel`` of a whole history, with the rows without a fund id taken day by day.

    Those rows are checkpointed once. The index of a day goes on from the product of all
    growth before it, which comes from a table of one row per series name and day.
    """
    w = day_window()
    unknown = cut_lineage(_with_rates(rows.where("fund_id is null"), fx))
    daily = _peso_growth(with_openings(unknown, ["fx_matched"]), w).where("as_of is not null")
    totals = (daily.groupBy(F.col("series").alias("of_series"), F.col("day").alias("of_day"))
              .agg(F.product("growth_clp").alias("total")))
    earlier = Window.partitionBy("of_series").orderBy("of_day").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("of_series", "of_day",
                           F.coalesce(F.product("total").over(earlier), F.lit(1.0)).alias("before"))
    indexed = (daily.join(before, F.expr("series <=> of_series and day = of_day"))
               .withColumn("index", running_index(F.col("growth_clp"), w, F.col("before")))
               .drop("day", "of_series", "of_day", "before"))
    return peso_panel(rows.where("fund_id is not null"), fx).unionByName(indexed)


PANEL_COLUMNS = ["fund_id", "series", "as_of", "currency", "fx", "fx_source", "nav_clp",
                 "factor", "growth_clp", "index"]


def peso_costs(panel: DataFrame) -> DataFrame:
    """Costs and commissions of each panel row in pesos; null if any of their terms is null."""
    costs = sum((F.col(c) for c in ("fee_variable", "expenses_subject", "expenses_exempt")), F.col("fee_fixed"))
    return panel.select(*SERIES, "as_of", "currency", "fx", (costs * F.col("fx")).alias("costs_clp"),
                        ((F.col("commission_in") + F.col("commission_out")) * F.col("fx")).alias("commissions_clp"))


def day_index(panel: DataFrame) -> DataFrame:
    """The index of each series on each day (the day's last row)."""
    return panel.where("last_of_day").select(*SERIES, "as_of", "index")


def period_returns(panel: DataFrame, anchors: DataFrame) -> DataFrame:
    """Growth of each series' index from each anchor to its report date.

    ``anchors`` holds (period, anchor, report_date) for one or many reports. Only
    series with a row exactly on an anchor get a row for that period; the growth is
    null when the series has no row on the report date.
    """
    days = day_index(panel)
    # Every (report, period) asks for two days: its anchor and its report date. The
    # table is a literal list (16 rows per report month), so it is broadcast, and one
    # pass over the day index finds both ends. The grouping keys start with
    # (fund_id, series), the panel's partitioning, so the aggregate adds no shuffle.
    keys = ["period", "anchor", "report_date"]
    points = F.broadcast(
        anchors.select(*keys, F.col("anchor").alias("day"), F.lit(True).alias("is_anchor"))
        .unionByName(anchors.select(*keys, F.col("report_date").alias("day"),
                                    F.lit(False).alias("is_anchor"))))
    hits = days.join(points, days["as_of"] == points["day"])
    out = (hits.groupBy(*SERIES, *keys)
           .agg(F.bool_or("is_anchor").alias("has_anchor"),
                F.max(F.when(F.col("is_anchor"), F.col("index"))).alias("anchor_index"),
                F.max(F.when(~F.col("is_anchor"), F.col("index"))).alias("report_index"))
           .where("has_anchor"))
    return out.select(*SERIES, *keys, "anchor_index", "report_index",
                      X.float_div("report_index", "anchor_index").alias("period_growth"))


def latest_day(rows: DataFrame) -> dt.date | None:
    """Latest ``as_of`` of a table (one scalar; the maximum combines map-side)."""
    return rows.agg(F.max("as_of")).first()[0]


def return_to_latest(panel: DataFrame, latest: dt.date) -> DataFrame:
    """For every row of a series with a row on ``latest``: index(latest) / index - 1."""
    w = Window.partitionBy(*SERIES)
    is_latest = (F.col("as_of") == F.lit(latest)) & F.col("last_of_day")
    known = (panel.where("fund_id is not null")
             .withColumn("latest_index", F.max(F.when(is_latest, F.col("index"))).over(w)))
    # Rows without a fund id are too many for one window; their latest row per series name is joined.
    unknown = panel.where("fund_id is null")
    ends = unknown.where(is_latest).select(F.col("series").alias("of_series"), F.col("index").alias("latest_index"))
    joined = unknown.join(ends, F.expr("series <=> of_series")).drop("of_series")
    p = known.unionByName(joined).where(F.col("latest_index").isNotNull())
    return p.withColumn("ret", X.float_div("latest_index", "index") - 1)


def latest_cross_section(panel: DataFrame, latest: dt.date) -> DataFrame:
    """Index of every series on the latest day."""
    return (panel.where((F.col("as_of") == F.lit(latest)) & F.col("last_of_day"))
            .select(*SERIES, "as_of", "index"))


def anchor_returns(to_latest: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return-to-latest rows on the labelled matrix anchors (one per series and anchor)."""
    a = F.broadcast(anchors)  # eight labelled dates
    r = to_latest.where("last_of_day")
    return (r.join(a, r["as_of"] == a["anchor"])
            .select("period", "as_of", *SERIES,
                    X.series_label("fund_id", "series").alias("label"), "ret"))


def cross_section_stats(anchored: DataFrame) -> DataFrame:
    """Per anchor: mean, max, min and count of returns, ignoring both NaN and null."""
    r = F.when(~F.isnan("ret"), F.col("ret"))
    return (anchored.groupBy("period", "as_of")
            .agg(F.avg(r).alias("mean_ret"), F.max(r).alias("max_ret"),
                 F.min(r).alias("min_ret"), F.count(r).alias("non_null")))


def return_table(anchored: DataFrame) -> DataFrame:
    """Long return table: one row per anchor and series, with its anchor's statistics."""
    stats = cross_section_stats(anchored)  # one row per anchor: eight at most
    return (anchored.join(F.broadcast(stats), ["period", "as_of"])
            .select("period", "as_of", "label", "ret", "mean_ret", "max_ret", "min_ret",
                    "non_null"))


def return_matrix(panel: DataFrame, value: str = "index",
                  labels: list[str] | None = None) -> DataFrame:
    """One value column as a wide table: a row per day, a column per fund-series label.

    The computation stays long; only this final display step pivots, with the
    labels passed explicitly (collected from the data when not given).
    """
    long = (panel.where("last_of_day")
            .select("as_of", X.series_label("fund_id", "series").alias("label"), value))
    if labels is None:
        labels = sorted(r[0] for r in long.select("label").distinct()
                        .where(F.col("label").isNotNull()).collect())
    return long.groupBy("as_of").pivot("label", labels).agg(F.first(value))


def total_return(history: DataFrame, from_date: str, to_date: str) -> DataFrame:
    """Total return between two days from NAVs and factors, for series with both days.

    ``nav(to) * product(adj * dist over rows after from_date up to to_date) / nav(from) - 1``.
    The day filter reaches the scan, and the grouping combines map-side.
    """
    lo, hi = F.lit(from_date).cast("date"), F.lit(to_date).cast("date")
    r = history.where((F.col("as_of") >= lo) & (F.col("as_of") <= hi))
    factor = F.col("adj_factor") * F.col("dist_factor")
    g = r.groupBy(*SERIES).agg(
        F.max(F.when(F.col("as_of") == lo, F.col("nav"))).alias("nav_from"),
        F.max(F.when(F.col("as_of") == hi, F.col("nav"))).alias("nav_to"),
        F.count(F.when(F.col("as_of") == lo, 1)).alias("n_from"),
        F.count(F.when(F.col("as_of") == hi, 1)).alias("n_to"),
        F.coalesce(F.product(F.when(F.col("as_of") > lo, factor)), F.lit(1.0)).alias("growth"))
    g = g.where((F.col("n_from") > 0) & (F.col("n_to") > 0))
    return g.select(*SERIES, (X.float_div(F.col("nav_to") * F.col("growth"), "nav_from") - 1)
                    .alias("total_return"))


def foreign_currency_return(returns: DataFrame, macro: DataFrame) -> DataFrame:
    """Period return in dollars from the peso return and the dollar rate at both ends."""
    usd = F.broadcast(macro.select("as_of", "usd"))  # one row per calendar day
    r = returns.where(F.col("period_growth").isNotNull())
    r = (r.join(usd.select(F.col("as_of").alias("anchor"), F.col("usd").alias("usd_0")),
                "anchor", "left")
         .join(usd.select(F.col("as_of").alias("report_date"), F.col("usd").alias("usd_t")),
               "report_date", "left"))
    usd_ret = X.float_div(F.col("period_growth") * F.col("usd_0"), "usd_t") - 1
    return r.select(*SERIES, "period", (F.col("period_growth") - 1).alias("clp_return"),
                    usd_ret.alias("usd_return"))
