"""Calendar tables: coverage, gaps, download ranges and report anchor dates.

Day-level tables here are bounded by the calendar (one row per day), never by the
number of statement rows: the statement side is always reduced to its distinct
days first, and that reduction is a partial aggregation done map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundspark.functions import exprs as X
from fundspark.sources.macro import calendar_days

# Report anchors: label and months back from the report date.
REPORT_MONTHS = [("1M", 1), ("3M", 3), ("6M", 6), ("1Y", 12), ("3Y", 36), ("5Y", 60)]


def _as_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def calendar(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive; a reversed range is an error."""
    start, end = _as_date(start), _as_date(end)
    if start > end:
        raise ValueError(f"calendar start {start} is after end {end}")
    return calendar_days(spark, start, end)


def loaded_dates(history: DataFrame) -> DataFrame:
    """Distinct statement days present (one row of any fund marks a day as loaded)."""
    return history.select("as_of").where(F.col("as_of").isNotNull()).distinct()


def date_bounds(history: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """Earliest and latest statement day (one small aggregate)."""
    row = history.agg(F.min("as_of"), F.max("as_of")).first()
    return row[0], row[1]


def missing_dates(spark: SparkSession, history: DataFrame, start: dt.date | str,
                  end: dt.date | str) -> DataFrame:
    """Calendar days with no statement row at all, with their year."""
    days = calendar(spark, start, end)
    return (days.join(loaded_dates(history), "as_of", "left_anti")
            .select("as_of", F.year("as_of").alias("year")))


def date_islands(days: DataFrame, max_days: int = 29, by: list[str] | None = None) -> DataFrame:
    """Runs of consecutive days cut greedily into ranges with ``end - start <= max_days``.

    ``by`` keys (such as the year) split the runs further. The input is reduced to
    distinct days first, so the ordering window works on at most one row per day
    and key.
    """
    by = by or []
    d = days.select(*by, "as_of").where(F.col("as_of").isNotNull()).distinct()
    order = Window.partitionBy(*by).orderBy("as_of")
    island = F.date_sub(F.col("as_of"), F.row_number().over(order).cast("int"))
    d = d.withColumn("island", island)
    start = F.min("as_of").over(Window.partitionBy(*by, "island"))
    d = d.withColumn("chunk", F.floor(F.datediff("as_of", start) / (max_days + 1)))
    return (d.groupBy(*by, "island", "chunk")
            .agg(F.min("as_of").alias("range_start"), F.max("as_of").alias("range_end"),
                 F.count("*").cast("int").alias("days"))
            .select(*by, "range_start", "range_end", "days"))


def backfill_ranges(missing: DataFrame, by_year: bool = True, max_days: int = 29) -> DataFrame:
    """Missing days as numbered download ranges of at most ``max_days + 1`` days.

    With ``by_year`` no range crosses a 31 December.
    """
    by = ["year"] if by_year else []
    src = missing.select("as_of", F.year("as_of").alias("year"))
    ranges = date_islands(src, max_days=max_days, by=by)
    # One row per range: the numbering window is bounded by the calendar.
    number = F.row_number().over(Window.orderBy("range_start")).cast("int")
    return ranges.select(number.alias("range_no"), "range_start", "range_end", "days")


def series_gap_ranges(history: DataFrame) -> DataFrame:
    """Per series, runs of calendar days inside its life that have no row.

    Computed from consecutive distinct days of each series, so no calendar is
    exploded: a gap is the span strictly between two neighbouring days.
    """
    keys = ["fund_id", "series"]
    d = history.select(*keys, "as_of").where(F.col("as_of").isNotNull()).distinct()
    prev = F.lag("as_of").over(Window.partitionBy(*keys).orderBy("as_of"))
    d = d.withColumn("prev", prev)
    gap = F.datediff("as_of", "prev") - 1
    return (d.where(gap > 0)
            .select(*keys, F.date_add("prev", 1).alias("gap_start"),
                    F.date_sub("as_of", 1).alias("gap_end"), gap.cast("int").alias("days")))


def report_date_of(input_date: dt.date | str) -> dt.date:
    """Last day of the month before the input date."""
    d = _as_date(input_date)
    return d.replace(day=1) - dt.timedelta(days=1)


def report_anchors(spark: SparkSession, input_dates: list[dt.date | str]) -> DataFrame:
    """Report date and labelled anchors for one or many report input dates.

    Anchors are the report date minus 1, 3, 6, 12, 36 and 60 months with the day
    clamped (not moved to month end), 31 December of the previous year ('YTD') and
    the report date itself ('0M'). Labels never merge when dates coincide.
    """
    reports = sorted({report_date_of(d) for d in input_dates})
    base = spark.createDataFrame([(r,) for r in reports], "report_date date")
    r = F.col("report_date")
    anchors = [F.struct(F.lit("0M").alias("period"), r.alias("anchor"))]
    anchors += [F.struct(F.lit(p).alias("period"), X.months_back(r, n).alias("anchor"))
                for p, n in REPORT_MONTHS]
    anchors.append(F.struct(F.lit("YTD").alias("period"), X.prev_year_end(r).alias("anchor")))
    return (base.select("report_date", F.inline(F.array(*anchors)))
            .select("period", "anchor", "report_date"))


def matrix_anchors(spark: SparkSession, latest: dt.date) -> DataFrame:
    """Labelled anchors of the return table, counted back from the latest day.

    'OM' is the day itself; 1M, 3M and 6M are month ends; 1Y, 3Y and 5Y are the
    same day in earlier years; 'YTD' is the previous 31 December.
    """
    d = F.lit(latest)
    rows = [("OM", d), ("1M", X.month_end_back(d, 1)), ("3M", X.month_end_back(d, 3)),
            ("6M", X.month_end_back(d, 6)), ("YTD", X.prev_year_end(d)),
            ("1Y", X.years_back(d, 1)), ("3Y", X.years_back(d, 3)), ("5Y", X.years_back(d, 5))]
    arr = F.array(*[F.struct(F.lit(p).alias("period"), e.alias("anchor")) for p, e in rows])
    return spark.range(1).select(F.inline(arr))


def latest_date(history: DataFrame, observations: DataFrame) -> DataFrame:
    """Latest statement day and latest macro day with a value, one row per source."""
    s = history.agg(F.max("as_of").alias("as_of")).select(F.lit("statements").alias("source"),
                                                          "as_of")
    m = (observations.where(F.col("value").isNotNull())
         .agg(F.max("as_of").alias("as_of")).select(F.lit("macro").alias("source"), "as_of"))
    return s.unionByName(m)


def download_plan(history: DataFrame, now: dt.datetime, start: dt.date | str) -> DataFrame:
    """Missing days from ``start`` to the latest published day, as numbered download ranges.

    The statements of a day are published on the next day at 11:00. A start after the latest
    published day is an error.
    """
    spark = history.sparkSession
    latest = spark.range(1).select(X.latest_published_day(F.lit(now.isoformat(" ")).cast("timestamp_ntz"))).first()[0]
    ranges = backfill_ranges(missing_dates(spark, history, start, latest), by_year=True)
    return ranges.select("range_no", "range_start", "range_end", "days", F.lit(latest).alias("latest_published"))
