"""Investor flows by manager, by product line and by month.

Manager keys are skewed (one manager can hold a large share of all rows); every
aggregation here is a plain ``groupBy`` whose partial aggregation combines rows
map-side, so a hot manager costs one small partial row per task, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundspark.functions.joins import literal_broadcast
from fundspark.operators.ledger import net_flow

# Housing product series and the term in years of each housing fund.
HOUSING_SERIES = "VIVIENDA"
HOUSING_TERMS = [(8316, 42), (8319, 3), (8807, 15), (9291, 3)]
# Column of the flow matrix for rows whose manager is not known.
NO_MANAGER = "unknown"


def flow_by_manager(history: DataFrame, series: list[str] | None = None,
                    scale: float = 1.0) -> DataFrame:
    """Sum of net flow by day and manager (nulls skipped; null manager is its own group)."""
    h = history if series is None else history.where(F.col("series").isin(list(series)))
    return (h.groupBy("as_of", "manager_id")
            .agg((F.sum(net_flow()) / F.lit(float(scale))).alias("flow")))


def flow_matrix(flows: DataFrame, managers: list[int] | None = None) -> DataFrame:
    """Daily flows wide: one column per manager, one for rows without a manager, missing cells 0.

    The manager list is passed explicitly (collected when not given), so the pivot
    never discovers values on its own. All cells of a day add up to its whole flow.
    """
    if managers is None:
        managers = sorted(r[0] for r in flows.select("manager_id").distinct()
                          .where(F.col("manager_id").isNotNull()).collect())
    manager = F.coalesce(F.col("manager_id").cast("string"), F.lit(NO_MANAGER))
    wide = (flows.withColumn("manager", manager).groupBy("as_of").pivot("manager", [*map(str, managers), NO_MANAGER])
            .agg(F.sum("flow")))
    return wide.fillna(0.0)


def product_flows(history: DataFrame, managers: list[int] | None = None,
                  scale: float = 1.0, series: str = HOUSING_SERIES) -> DataFrame:
    """Daily net flows of one product line (the housing series by default) per manager."""
    h = history.where(F.col("series") == series)
    if managers is not None:
        h = h.where(F.col("manager_id").isin(list(managers)))
    return (h.groupBy("as_of", "manager_id")
            .agg((F.sum(net_flow()) / F.lit(float(scale))).alias("flow")))


def monthly_manager_flows(history: DataFrame, currency: str = "PESOS") -> DataFrame:
    """Monthly net flow, month-end net assets and series count per manager.

    The month's net assets are the sum over the manager's series on its latest day
    within the month. One chain of aggregations reads the history once: series-day,
    then series-month (each series' last day of the month and its assets that day),
    then the series sharing a last day, then the manager-month. A series holds
    assets on the manager's latest day exactly when that day is its own last day.
    Every step combines map-side, so a manager holding many rows is no hot task.
    """
    h = (history.where(F.col("currency") == currency)
         .withColumn("month", F.trunc("as_of", "month")))
    series_day = (h.groupBy("manager_id", "month", "fund_id", "series", "as_of")
                  .agg(F.sum(net_flow()).alias("flow"), F.sum("net_assets").alias("net_assets")))
    series_month = (series_day.groupBy("manager_id", "month", "fund_id", "series")
                    .agg(F.sum("flow").alias("flow"), F.max("as_of").alias("last_day"),
                         F.max_by("net_assets", "as_of").alias("last_assets")))
    by_last_day = (series_month.groupBy("manager_id", "month", "last_day")
                   .agg(F.sum("flow").alias("flow"), F.sum("last_assets").alias("net_assets"),
                        F.count(F.lit(1)).alias("series")))
    return (by_last_day.groupBy("manager_id", "month")
            .agg(F.sum("flow").alias("flow"),
                 F.max_by("net_assets", "last_day").alias("net_assets"),
                 F.sum("series").alias("series"))
            .select("manager_id", "month", "flow", "net_assets", "series"))


def term_lookup(history: DataFrame, terms=HOUSING_TERMS) -> DataFrame:
    """History rows of the housing funds with each fund's term in years."""
    spark = history.sparkSession
    t = literal_broadcast(spark.createDataFrame(terms, "fund_id bigint, term int"))
    # The literal filter reaches the scan, so only these funds' rows are deduplicated.
    rows = history.where(F.col("fund_id").isin([fund for fund, _ in terms]))
    return rows.join(t, "fund_id").select("fund_id", "series", "as_of", "term")
