"""What can happen to holders: losses over any holding period, and redemptions that a fund must pay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundspark.functions import exprs as X
from fundspark.operators.calendars import REPORT_MONTHS
from fundspark.operators.returns import SERIES, running

REDEMPTION_DAYS = (1, 7, 30)


def holding_periods(growths: DataFrame, uf: DataFrame) -> DataFrame:
    """Real growth over every holding period of 1 month to 5 years that each series' history contains.

    ``growths`` has the daily growths of each series, ``uf`` the inflation-linked unit per day. A period
    ends on any day of the series and starts the given months earlier, if the series has a row on
    that very day; periods without both values of the unit don't count.

    Each day is placed among the days of its series once per horizon, at the start of its period. One
    sort then brings every start next to its row, without a join of the history with itself.
    """
    w = running(Window.partitionBy(*SERIES).orderBy("as_of"))
    # Bounded by the calendar: one value per day.
    known = (growths.withColumn("index", F.coalesce(F.product("growth").over(w), F.lit(1.0)))
             .join(F.broadcast(uf.where("uf > 0").select("as_of", "uf")), "as_of", "left"))
    places = [F.struct(day.alias("day"), F.lit(label).cast("string").alias("horizon"), "index", "uf") for label, day in
              [(None, F.col("as_of")), *((label, X.months_back(F.col("as_of"), months)) for label, months in REPORT_MONTHS)]]
    placed = known.select(*SERIES, F.inline(F.array(*places)))
    order = running(Window.partitionBy(*SERIES).orderBy("day", F.asc_nulls_first("horizon")))
    start = F.last(F.when(F.col("horizon").isNull(), F.struct("day", "index", "uf")), ignorenulls=True).over(order)
    real = F.col("index") / F.col("start.index") * F.col("start.uf") / F.col("uf")
    periods = (placed.withColumn("start", start).where("horizon is not null and start.day = day")
               .select(*SERIES, "horizon", "day", real.alias("real")).where("real is not null"))
    return (periods.groupBy(*SERIES, "horizon")
            .agg(F.count("*").alias("periods"), F.avg((F.col("real") < 1).cast("double")).alias("loss_share"),
                 F.min("real").alias("worst"), F.median("real").alias("median"), F.max("real").alias("best"),
                 F.min(F.struct("real", "day"))["day"].alias("worst_start")))


def redemption_stress(panel: DataFrame, lengths: Sequence[int] = REDEMPTION_DAYS) -> DataFrame:
    """Greatest net redemptions of each fund within windows of ``lengths`` calendar days, as a share of its assets.

    ``panel`` has one row per series and day with its exchange rate. Windows start on every day after
    the fund's first row and end by its last. The assets are the latest values above 0, from before the
    window, of all series that still report in it or later; windows without any are left out.
    """
    price = F.col("nav") * F.col("fx")
    paid = (F.col("units_out") - F.col("units_in")) * price
    rows = panel.select(*SERIES, "as_of", (F.col("units") * price).alias("value"),
                        F.coalesce(F.nanvl(paid, F.lit(0.0)), F.lit(0.0)).alias("redeemed"))
    valued = (F.col("value") > 0) & ~F.isnan("value")
    later = Window.partitionBy(*SERIES).orderBy(F.desc("as_of"))
    next_value = F.last(F.when(valued, F.col("as_of")), ignorenulls=True).over(later.rowsBetween(Window.unboundedPreceding, -1))
    until = F.coalesce(next_value, F.first("as_of").over(running(later)))
    # A value counts for the windows that start after its day, up to the next value or the series' last row.
    rows = rows.withColumn("until", until)
    held = F.when(valued & (F.col("until") > F.col("as_of")), F.sequence(F.date_add("as_of", 1), F.col("until")))
    no_value = F.lit(None).cast("double")
    daily = (rows.select("fund_id", F.inline(F.concat(
        F.array(F.struct(F.col("as_of").alias("day"), "redeemed", no_value.alias("assets"))),
        F.coalesce(F.transform(held, lambda day: F.struct(day.alias("day"), no_value.alias("redeemed"), F.col("value").alias("assets"))),
                   F.array()))))
        .groupBy("fund_id", "day").agg(F.sum("redeemed").alias("redeemed"), F.sum("assets").alias("assets"))
        .withColumn("day_no", F.unix_date("day")))
    fund = Window.partitionBy("fund_id")
    last = F.max(F.when(F.col("redeemed").isNotNull(), F.col("day_no"))).over(fund)
    windows = daily.withColumn("last", last).withColumns({
        f"within_{n}": F.coalesce(F.sum("redeemed").over(fund.orderBy("day_no").rangeBetween(0, n - 1)), F.lit(0.0)) for n in lengths})
    found = []
    for n in lengths:
        share = F.when(F.col("day_no") + n - 1 <= F.col("last"), F.col(f"within_{n}") / F.col("assets"))
        worst = F.max(F.when(share.isNotNull(), F.struct(share.alias("share"), (-F.col("day_no")).alias("start"))))
        found.append(F.struct(F.lit(n).alias("length"), F.count(share).alias("windows"), worst["share"].alias("share"),
                              F.date_from_unix_date(-worst["start"]).alias("worst_start")).alias(f"length_{n}"))
    return (windows.where("assets is not null").groupBy("fund_id").agg(*found)
            .select("fund_id", F.inline(F.array(*(f"length_{n}" for n in lengths)))).where("windows > 0"))
