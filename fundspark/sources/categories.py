"""Category feed of a newspaper's fund ranking: flattening, dated snapshots, freshness.

A feed document lists the series of one category; a snapshot is the set of
documents fetched on one calendar day. The current snapshot decides each series'
category for every report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundspark.functions import exprs as X

RETAIL = "RETAIL / PEQUEÑO INVERSOR"

FLAT_COLUMNS = ["doc_id", "category", "category_id", "fund_id", "series", "fund_series",
                "fund_name", "currency", "investor_type", "manager", "month", "snapshot_ts"]

SNAPSHOT_COLUMNS = ["snapshot_id", "snapshot_ts", "category", "category_id", "fund_id",
                    "series", "investor_type", "manager", "month"]


def category_feed_flatten(docs: DataFrame) -> DataFrame:
    """One row per listed series of every document; null or empty lists give none.

    The kept text fields are upper-cased, the fund id is cast to a number and the
    series is everything after the first hyphen of the fund-series text.
    """
    e = docs.select("doc_id", F.col("categoria").alias("category"),
                    F.col("num_categoria").alias("category_id"), "fetched_at",
                    F.explode("rows").alias("r"))
    fund_series = F.upper("r.FondoFull")
    return e.select(
        "doc_id", "category", "category_id",
        F.upper("r.Run").try_cast("bigint").alias("fund_id"),
        X.after_first_hyphen(fund_series).alias("series"),
        fund_series.alias("fund_series"),
        F.upper("r.Fondo").alias("fund_name"),
        F.upper("r.Moneda").alias("currency"),
        F.upper("r.Tipoinv").alias("investor_type"),
        F.upper("r.adm").alias("manager"),
        F.date_format("fetched_at", "yyyy-MM").alias("month"),
        F.col("fetched_at").cast("timestamp_ntz").alias("snapshot_ts"))


def category_snapshots(docs: DataFrame) -> DataFrame:
    """Flattened rows stamped with their snapshot: the fetch day and its latest fetch time."""
    flat = category_feed_flatten(docs).withColumn(
        "snapshot_id", F.date_format("snapshot_ts", "yyyyMMdd"))
    # One row per fetch day: bounded by the calendar, not by the number of series.
    stamp = (docs.select(F.date_format("fetched_at", "yyyyMMdd").alias("snapshot_id"),
                         F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"))
             .groupBy("snapshot_id").agg(F.max("fetched_at").alias("snapshot_ts")))
    return (flat.drop("snapshot_ts").join(F.broadcast(stamp), "snapshot_id")
            .select(*SNAPSHOT_COLUMNS))


# Fetch times keep their microseconds in the stored JSON (the default text has milliseconds).
SNAPSHOT_TS_WRITE = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
SNAPSHOT_TS_READ = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def write_category_snapshots(snapshots: DataFrame, store: str) -> None:
    """Store one folder per snapshot day; rewriting a snapshot replaces just that day."""
    (snapshots.repartition("snapshot_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("timestampNTZFormat", SNAPSHOT_TS_WRITE)
     .partitionBy("snapshot_id").json(store))


SNAPSHOT_SCHEMA = ("snapshot_ts timestamp_ntz, category string, category_id int, "
                   "fund_id bigint, series string, investor_type string, manager string, "
                   "month string, snapshot_id string")


def read_category_snapshots(spark: SparkSession, store: str) -> DataFrame:
    """Read the stored snapshots back with an explicit schema."""
    return (spark.read.schema(SNAPSHOT_SCHEMA)
            .option("timestampNTZFormat", SNAPSHOT_TS_READ)
            .json(store).select(*SNAPSHOT_COLUMNS))


def latest_snapshot(snapshots: DataFrame, today: dt.date | str, docs: DataFrame | None = None) -> DataFrame:
    """Rows of the newest snapshot, flagged fresh when it dates from today's month.

    ``docs`` are the fetched documents. With them, a newest snapshot that lists no series counts
    too: it gives no rows, and peer reports then have no peers. Rows alone cannot show such a snapshot.
    """
    fetched = snapshots if docs is None else docs.select(F.col("fetched_at").cast("timestamp_ntz").alias("snapshot_ts"))
    newest = fetched.agg(F.max("snapshot_ts").alias("snapshot_ts"))
    rows = snapshots.join(F.broadcast(newest), "snapshot_ts", "left_semi")
    today_lit = F.lit(str(today)).cast("date")
    fresh = X.same_month(F.to_date("snapshot_ts"), today_lit)
    return rows.select("snapshot_id", "category", "category_id", "fund_id", "series",
                       "investor_type", fresh.alias("is_fresh"))


def category_changes(docs: DataFrame) -> DataFrame:
    """Series that entered, left or moved between categories from each snapshot to the next.

    A category is compared only if both snapshots fetched it; a document with an empty list counts as
    fetched, one without a list doesn't. Series without a fund id or name are left out.
    """
    day = F.date_format("fetched_at", "yyyyMMdd")
    days = docs.groupBy(day.alias("snapshot_id")).agg(F.max("fetched_at").alias("at"))     # one row per fetch day
    order = Window.orderBy("at")
    steps = (days.select("snapshot_id", F.lag("snapshot_id").over(order).alias("previous_id")).where("previous_id is not null"))
    fetched = docs.where("rows is not null").select(day.alias("of"), F.col("categoria").alias("category")).distinct()
    listed = (category_feed_flatten(docs).where("fund_id is not null and series is not null")
              .select(F.date_format("snapshot_ts", "yyyyMMdd").alias("of"), "category", "fund_id", "series").distinct())
    compared = (F.broadcast(steps).join(fetched, F.col("of") == F.col("snapshot_id")).drop("of")
                .join(fetched.withColumnRenamed("category", "old"), F.expr("of = previous_id and old = category"), "left_semi"))

    def side(which: str) -> DataFrame:
        return (compared.withColumn("of", F.col(which)).join(listed, ["of", "category"])
                .select("snapshot_id", "previous_id", "fund_id", "series", "category", F.lit(which == "snapshot_id").alias("is_new")))

    def names(is_new: bool) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("is_new") == is_new, F.col("category"))))

    sets = (side("previous_id").unionByName(side("snapshot_id")).groupBy("snapshot_id", "previous_id", "fund_id", "series")
            .agg(names(False).alias("old_categories"), names(True).alias("new_categories")))
    change = (F.when(F.size("old_categories") == 0, "entered").when(F.size("new_categories") == 0, "left").otherwise("moved"))
    return (sets.where("old_categories <> new_categories")
            .select("snapshot_id", "previous_id", "fund_id", "series", change.alias("change"), "old_categories", "new_categories"))
