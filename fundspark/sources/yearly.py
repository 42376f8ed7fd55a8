"""A statement history by year in which a load takes effect at once.

A load writes the years that it changes to a folder of its own and then a list that names the
folder of every year. Readers follow the newest complete list, so a load that stops at any
point leaves the history as it was. Folders that no list needs stay until the operator removes them.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundspark.session import complete_versions, cut_lineage, next_version


def year_folders(spark: SparkSession, store: str) -> dict[int, str]:
    """The version folder that holds each year; bounded by the calendar."""
    lists = complete_versions(spark, f"{store}/lists")
    return {r["year"]: r["version"] for r in spark.read.parquet(f"{store}/lists/{lists[-1]}").collect()} if lists else {}


def read_years(spark: SparkSession, store: str, schema: StructType, years: Collection[int] | None = None) -> DataFrame:
    """The stored rows of all or some years; no rows if nothing has been loaded."""
    paths = [f"{store}/years/{version}/year={year}" for year, version in year_folders(spark, store).items()
             if years is None or year in years]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _years(rows: DataFrame) -> list[int]:
    return [r[0] for r in rows.select(F.year("as_of")).distinct().collect()]


def _switch(spark: SparkSession, store: str, folders: dict[int, str]) -> None:
    (spark.createDataFrame(sorted(folders.items()), "year int, version string").coalesce(1)
     .write.parquet(f"{store}/lists/{next_version(spark, f'{store}/lists')}"))


def load_years(rows: DataFrame, store: str) -> DataFrame:
    """Add the rows that the store lacks, each once, and return the whole history.

    ``rows`` has a day without nulls in ``as_of``. Only years with new rows are written; without any
    the store stays as it is. New rows are found in one aggregation, which combines repeats before
    its shuffle.
    """
    spark, schema = rows.sparkSession, rows.schema
    touched = _years(rows) if year_folders(spark, store) else []
    held = read_years(spark, store, schema, touched).withColumn("held", F.lit(True))
    fresh = cut_lineage(rows.withColumn("held", F.lit(False)).unionByName(held)
                        .groupBy(*rows.columns).agg(F.max("held").alias("held")).where("not held").drop("held"))
    changed = _years(fresh)
    if changed:
        version = next_version(spark, f"{store}/years")
        (fresh.unionByName(read_years(spark, store, schema, changed)).withColumn("year", F.year("as_of"))
         .repartitionByRange("year", "fund_id", "series").sortWithinPartitions("year", "fund_id", "series", "as_of")
         .write.partitionBy("year").parquet(f"{store}/years/{version}"))
        _switch(spark, store, year_folders(spark, store) | dict.fromkeys(changed, version))
    return read_years(spark, store, schema)
