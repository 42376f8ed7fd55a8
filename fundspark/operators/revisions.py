"""What past monthly peer reports would say today, after late and restated statements.

A report of a past month read the statements that were known some days after its last day. To see
what changed since, each report is worked out twice: as known then and as known now. Growth between
two days needs only the values of these days and the factors between them, and a factor is mostly 1.
So a statement goes only into the reports that need it, instead of into each later report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundspark.functions.joins import broadcast_if_small, literal_broadcast
from fundspark.operators.calendars import REPORT_MONTHS
from fundspark.operators.returns import DEFAULT_START, NO_CURRENCY, SERIES, running
from fundspark.sources.current import KEY, usable_listings

#: Growths that differ by no more than this count as unchanged.
SAME_GROWTH = 1e-6
#: Months from the earliest anchor of a report to its last day.
LONGEST_MONTHS = max(months for _, months in REPORT_MONTHS)
REVISION_COLUMNS = ["report_date", "category", "period", *SERIES, "growth_then", "growth_now", "rank_then", "rank_now", "changed"]


def _valid(c: str) -> Column:
    return (F.col(c) > 0) & ~F.isnan(c)


def versions(rows: DataFrame, landed: DataFrame, fx: DataFrame) -> DataFrame:
    """``fund_id, series, as_of, versions``: the value, factor and exchange rate of a day in each file that has it.

    ``rows`` are typed rows with ``source_file``. Lines of one file that differ count as one with the
    greatest value in each column. ``listed`` are the times at which the file landed.
    """
    rates = F.broadcast(fx.where("fx is not null").select("as_of", "currency", "fx"))      # one per currency and day
    lines = (rows.where((F.col("as_of") >= F.lit(DEFAULT_START)) & F.col("fund_id").isNotNull() & F.col("series").isNotNull())
             .groupBy(*KEY, "source_file").agg(*(F.max(c).alias(c) for c in ("currency", "nav", "adj_factor", "dist_factor"))))
    known = F.coalesce(F.col("currency") != NO_CURRENCY, F.lit(False))
    return (lines.join(broadcast_if_small(usable_listings(landed)), "source_file").join(rates, ["currency", "as_of"], "left")
            .groupBy(*KEY).agg(F.collect_list(F.struct(
                "listed", "source_file", known.alias("known"), "nav", (F.col("adj_factor") * F.col("dist_factor")).alias("factor"), "fx"))
                .alias("versions")))


def _at(known_at: Column | None) -> Column:
    """The version in the file landed last, as far as known at a time; null if there was none."""
    def landed_at(v: Column) -> Column:
        return F.array_max(v["listed"] if known_at is None else F.filter(v["listed"], lambda at: at <= known_at))
    dated = F.transform("versions", lambda v: F.struct(landed_at(v).alias("landed_at"), v["source_file"].alias("source_file"),
                                                       *(v[c].alias(c) for c in ("known", "nav", "factor", "fx"))))
    return F.array_max(F.filter(dated, lambda v: v["landed_at"].isNotNull()))


def _needed_by(last_report: dt.date | None) -> Column:
    """Last days of the months whose reports need a statement for more than the value of its own day."""
    paid = F.exists("versions", lambda v: ~v["factor"].eqNullSafe(F.lit(1.0)))
    rated = F.exists("versions", lambda v: v["fx"].isNotNull())
    # A day without a rate takes the last one before it, however old, in series that change their currency.
    unrated_series = F.max(F.exists("versions", lambda v: v["fx"].isNull())).over(Window.partitionBy(*SERIES))
    month, last = F.trunc("as_of", "MM"), F.trunc(F.lit(last_report).cast("date"), "MM")
    until = F.when(rated & unrated_series, last).when(paid, F.least(last, F.add_months(month, LONGEST_MONTHS)))
    months = F.when(month <= until, F.sequence(month, until, F.expr("interval 1 month")))
    return F.coalesce(F.transform(months, F.last_day), F.col("ends"), F.array().cast("array<date>"))


def state_growths(found: DataFrame, anchors: DataFrame, lag: int) -> DataFrame:
    """``report_date, period, fund_id, series, growth_then, growth_now`` from ``versions``.

    ``anchors`` has the (period, anchor, report_date) of all reports. A growth needs a value above 0
    on both days.
    """
    anchors = anchors.where("period <> '0M'")
    days = anchors.select("report_date", F.col("anchor").alias("as_of")).union(anchors.select("report_date", "report_date"))
    ends = days.groupBy("as_of").agg(F.collect_set("report_date").alias("ends"))
    reports = anchors.groupBy("report_date").agg(F.map_from_entries(F.collect_list(F.struct("period", "anchor"))).alias("anchors"))
    periods = [*(p for p, _ in REPORT_MONTHS), "YTD"]
    last_report = anchors.agg(F.max("report_date")).first()[0]

    dealt = (found.join(literal_broadcast(ends), "as_of", "left").withColumn("needed_by", _needed_by(last_report))
             .select(*KEY, "versions", F.explode("needed_by").alias("report_date")).join(literal_broadcast(reports), "report_date"))
    known_at = F.date_add("report_date", lag).cast("timestamp_ntz")
    states = F.array(*(F.struct(F.lit(now).alias("now"), _at(None if now else known_at).alias("v")) for now in (False, True)))
    rows = (dealt.select(*KEY, "report_date", "anchors", F.inline(states)).where("v.known")
            .select(*KEY, "report_date", "anchors", "now", "v.nav", "v.factor", "v.fx"))
    before = running(Window.partitionBy(*SERIES, "report_date", "now").orderBy("as_of"))
    valued = (rows.withColumn("value", F.col("nav") * F.coalesce(F.last("fx", ignorenulls=True).over(before), F.lit(1.0)))
              .where(_valid("value") & _valid("factor")))

    def growth(period: str, now: bool) -> Column:
        anchor, state = F.col("anchors")[period], F.col("now") == now
        first = F.max(F.when(state & (F.col("as_of") == anchor), F.col("value")))
        last = F.max(F.when(state & (F.col("as_of") == F.col("report_date")), F.col("value")))
        return last / first * F.product(F.when(state & (F.col("as_of") > anchor), F.col("factor")))

    both = [F.struct(F.lit(p).alias("period"), growth(p, False).alias("growth_then"), growth(p, True).alias("growth_now")).alias(f"in_{p}")
            for p in periods]
    return (valued.groupBy(*SERIES, "report_date").agg(*both)
            .select("report_date", *SERIES, F.inline(F.array(*(f"in_{p}" for p in periods))))
            .where("growth_then is not null or growth_now is not null"))


def report_revisions(growths: DataFrame, universe: DataFrame) -> DataFrame:
    """Growth and rank of each peer series in past reports, as known then and now.

    Rank 1 has the greatest growth of its report, category and period. ``changed`` marks growths that
    came, went or moved by more than a millionth.
    """
    def rank(c: str) -> Column:
        order = Window.partitionBy("report_date", "category", "period").orderBy(F.desc_nulls_last(c))
        return F.when(F.col(c).isNotNull(), F.rank().over(order)).cast("int")

    moved = F.abs(F.col("growth_then") - F.col("growth_now")) > SAME_GROWTH
    return (growths.join(broadcast_if_small(universe.select("category", *SERIES).distinct()), SERIES)
            .withColumns({"rank_then": rank("growth_then"), "rank_now": rank("growth_now"), "changed": F.coalesce(moved, F.lit(True))})
            .select(*REVISION_COLUMNS))
