"""Managers: their names, and their share of each fund category by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundspark.functions.joins import broadcast_if_small
from fundspark.operators.returns import SERIES


def manager_names(raw: DataFrame) -> DataFrame:
    """One name per manager: the spelling on most lines, of equals the first in code-point order.

    Spaces at both ends don't count, and a name without anything else is none. ``spellings`` is the
    number of distinct spellings. Lines are counted by manager and name first, map-side.
    """
    name = F.nullif(F.trim("manager_name"), F.lit(""))
    counted = raw.where("manager_id is not null").groupBy("manager_id", name.alias("name")).agg(F.count("*").alias("lines"))
    most = F.min(F.when(F.col("name").isNotNull(), F.struct(-F.col("lines"), "name")))
    return counted.groupBy("manager_id").agg(most["name"].alias("manager_name"), F.count("name").alias("spellings"))


def series_categories(snapshot: DataFrame) -> DataFrame:
    """The category of each listed series; of several, the one with the smallest id."""
    return (snapshot.where("fund_id is not null and series is not null").groupBy(*SERIES)
            .agg(F.min(F.struct("category_id", "category"))["category"].alias("category")))


def manager_market_share(panel: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Assets, net flow and share of each manager per category and month, in pesos.

    ``panel`` has one row in pesos per series and day. A series counts with its latest known assets of
    the month, for the manager of that day. Series without a category or manager form groups of their
    own. ``previous_share`` is the share in the calendar month before. Days are added up by series and
    month first, so only those rows move on.
    """
    adjusted = F.col("nav_clp") * F.col("factor")
    days = panel.select(*SERIES, "as_of", "manager_id", F.trunc("as_of", "month").alias("month"),
                        (F.col("units") * adjusted).alias("assets_clp"),
                        ((F.col("units_in") - F.col("units_out")) * adjusted).alias("flow_clp"))
    known = F.when(F.col("assets_clp").isNotNull(), F.col("as_of"))
    by_series = (days.groupBy(*SERIES, "month", "manager_id")
                 .agg(F.max(known).alias("last_day"), F.max_by("assets_clp", known).alias("assets"), F.sum("flow_clp").alias("flow")))
    latest = F.max("last_day").over(Window.partitionBy(*SERIES, "month"))
    by_series = by_series.withColumn("assets", F.when(F.col("last_day") == latest, F.col("assets")))
    shares = (by_series.join(broadcast_if_small(series_categories(snapshot)), SERIES, "left")
              .groupBy("month", "category", "manager_id")
              .agg(F.coalesce(F.sum("assets"), F.lit(0.0)).alias("assets"), F.coalesce(F.sum("flow"), F.lit(0.0)).alias("flow")))
    group = Window.partitionBy("month", "category")
    shares = shares.withColumn("asset_share", F.try_divide("assets", F.sum("assets").over(group)))
    before = Window.partitionBy("category", "manager_id").orderBy("month")
    is_next = F.lag("month").over(before) == F.add_months("month", -1)
    return shares.select("month", "category", "manager_id", "assets", "flow", "asset_share",
                         F.when(is_next, F.lag("asset_share").over(before)).alias("previous_share"),
                         F.rank().over(group.orderBy(F.desc("assets"))).cast("int").alias("asset_rank"))
