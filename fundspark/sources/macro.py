"""Central-bank series: ticker catalog, daily macro table, FX rates and its store.

The observation table is small and does not grow with the statement history (one
value per series and day), so every table here is bounded by the calendar; the
wide macro table has one row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundspark.functions.joins import literal_broadcast
from fundspark.session import path_exists

# Catalog entry of one named series: ticker, description and statement currency code.
TICKER_ENTRY = T.StructType([
    T.StructField("TICKER", T.StringType()),
    T.StructField("NOMBRE", T.StringType()),
    T.StructField("CODIGO", T.StringType()),
])

# Catalog names of the six macro series and their column in the macro table.
SERIES_COLUMNS = [("UF", "uf"), ("DOLAR", "usd"), ("EURO", "eur"), ("ORO", "gold"),
                  ("TPM", "policy_rate"), ("UTM", "utm")]
MACRO_COLUMNS = [c for _, c in SERIES_COLUMNS]

# Statement currency codes converted to pesos, and the macro column that prices each.
FX_CODES = [("PROM", "usd"), ("EUR", "eur")]

SUBSETS = {"usd": ["usd"], "usd_eur": ["usd", "eur"], "uf": ["uf"]}


def ticker_catalog(ticker_docs: DataFrame) -> DataFrame:
    """One row per named series of the JSON catalog documents."""
    entries = F.from_json("body", T.MapType(T.StringType(), TICKER_ENTRY))
    return (ticker_docs.select(F.explode(entries).alias("name", "entry"))
            .select("name", F.col("entry.TICKER").alias("ticker"),
                    F.col("entry.NOMBRE").alias("description"),
                    F.col("entry.CODIGO").alias("statement_code")))


def latest_observations(observations: DataFrame) -> DataFrame:
    """The value of each (ticker, day) from its latest fetch; ties take the greatest value."""
    return (observations.groupBy("ticker", "as_of")
            .agg(F.max_by("value", F.struct("fetched_at", "value")).alias("value")))


def _named_observations(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    spark = observations.sparkSession
    names = spark.createDataFrame(SERIES_COLUMNS, "name string, column string")
    tickers = catalog.select("name", "ticker").join(literal_broadcast(names), "name")
    # The catalog holds one entry per named series, so it is bounded by SERIES_COLUMNS.
    return latest_observations(observations).join(F.broadcast(tickers), "ticker")


def macro_table(observations: DataFrame, catalog: DataFrame, last_date: str | None = None,
                fill: bool = True) -> DataFrame:
    """Daily table of the six series on one date axis, weekends included.

    Days run from the first observed day of any series to ``last_date`` (default the
    latest observed day). With ``fill`` a missing value takes the latest earlier value
    of its series without limit; days before a series starts stay null.
    """
    named = _named_observations(observations, catalog)
    # The day axis is generated inside the plan from the observed bounds: one row per
    # calendar day, so the explode is bounded by the calendar span.
    bounds = named.agg(F.min("as_of").alias("lo"), F.max("as_of").alias("hi"))
    hi = F.lit(last_date).cast("date") if last_date else F.col("hi")
    days = bounds.select(F.explode(F.sequence(F.col("lo"), F.greatest(F.col("lo"), hi)))
                         .alias("as_of"))
    values = named.where(F.col("value").isNotNull())
    if last_date:
        days = days.where(F.col("as_of") <= F.lit(last_date).cast("date"))
        values = values.where(F.col("as_of") <= F.lit(last_date).cast("date"))
    # The axis and the observations meet in one aggregation by day: each axis day adds
    # an all-null row, each observation fills its series' column. This pivots and
    # aligns in a single shuffle, without a join between the axis and the values.
    axis = days.select("as_of", *[F.lit(None).cast("double").alias(c) for c in MACRO_COLUMNS])
    spread = values.select("as_of", *[F.when(F.col("column") == c, F.col("value")).alias(c)
                                      for c in MACRO_COLUMNS])
    table = (axis.unionByName(spread).groupBy("as_of")
             .agg(*[F.max(c).alias(c) for c in MACRO_COLUMNS]))
    if fill:
        # One row per calendar day: the ordered frame is bounded by the calendar span.
        w = Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        table = table.select("as_of", *[F.last(c, ignorenulls=True).over(w).alias(c)
                                        for c in MACRO_COLUMNS])
    return table.select("as_of", *[F.col(c).cast("double") for c in MACRO_COLUMNS])


def calendar_days(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive, generated in parallel."""
    n = (end - start).days + 1
    return spark.range(0, max(n, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("as_of"))


def fx_rates(macro: DataFrame) -> DataFrame:
    """Pesos per unit, long form, for the statement codes of the dollar and the euro."""
    wide = macro.select("as_of", *[F.col(c).alias(code) for code, c in FX_CODES])
    return wide.unpivot("as_of", [code for code, _ in FX_CODES], "currency", "fx")


def macro_subset(macro: DataFrame, subset: str = "usd_eur") -> DataFrame:
    """Dollar only, dollar and euro, or UF only."""
    if subset not in SUBSETS:
        raise ValueError(f"subset must be one of {sorted(SUBSETS)}")
    return macro.select("as_of", *SUBSETS[subset])


def macro_refresh(spark: SparkSession, observations: DataFrame, catalog: DataFrame,
                  store: str, today: dt.date) -> DataFrame:
    """Rewrite the stored macro table whole when it is absent or ends before yesterday."""
    stale = True
    if path_exists(spark, store):
        latest = spark.read.parquet(store).agg(F.max("as_of")).first()[0]
        stale = latest is None or latest < today - dt.timedelta(days=1)
    if stale:
        table = macro_table(observations, catalog, fill=True)
        table.coalesce(1).write.mode("overwrite").parquet(store)
    return spark.read.parquet(store)
