"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.session import Passing

#: Rows go to Python workers in batches of about this many bytes, so that long texts don't add up.
BATCH_BYTES = 8_000_000
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Buckets of ids that are told apart before texts are moved.
BUCKETS = 1 << 18


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Bound the batches for Python workers while the block runs; a lower bound of the session stays."""
    before = spark.conf.get(BATCH_SETTING)
    if before.isdigit() and int(before) <= BATCH_BYTES:
        yield
        return
    spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def passing(df: DataFrame, name: str) -> Passing:
    """``df`` stored for some steps of a job, to be removed after them."""
    with small_batches(df.sparkSession):
        return Passing(df, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Cuts the lineage: a lost executor only costs its running tasks, and later steps
    read just the columns they use.
    """
    return passing(df, name).rows


def split_by_match(rows: DataFrame, found: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose keys may be in ``found`` and those whose are not, so the texts of the latter need no shuffle."""
    bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")
    buckets = F.broadcast(found.select(bucket.alias("bucket")).distinct())
    return tuple(rows.withColumn("bucket", bucket).join(buckets, "bucket", how).drop("bucket")
                 for how in ("left_semi", "left_anti"))


def keyed(docs: DataFrame) -> DataFrame:
    """``row, doc``: every row of ``docs`` as one struct, under a number that no other row has.

    The number is the doc_id where that is unique. Rows that share a doc_id, or have none, get
    numbers from the lowest long on, and are stored so that these stay the same however often the
    result is read. A row without a doc_id takes its number as doc_id.
    """
    rows = docs.select("doc_id", F.struct("*").alias("doc"))
    shared = stored(docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select("doc_id"), "shared-ids")
    if shared.isEmpty():
        return rows.select(F.col("doc_id").alias("row"), "doc")
    some, others = split_by_match(rows, shared, "doc_id")
    numbered = stored(some.withColumn("row", F.lit(-2 ** 63) + F.monotonically_increasing_id()), "shared-id-rows")
    named = F.col("doc").withField("doc_id", F.coalesce("doc_id", "row"))
    return others.select(F.col("doc_id").alias("row"), "doc").unionByName(numbered.select("row", named.alias("doc")))


def beside_others(docs: DataFrame, names: tuple[str, ...], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work`` applied to the columns ``names`` of ``docs``, which may add columns but keeps its rows.

    All other columns go along in one struct, so their names may be any; one that ``work`` adds is replaced.
    """
    others = [c for c in docs.columns if c not in names]
    carried = [F.struct(*(F.col(f"`{c}`") for c in others)).alias("carried")] if others else []
    done = work(docs.select(*names, *carried))
    added = [c for c in done.columns if c not in (*names, "carried")]
    return done.select(*(F.col(c) if c in names else F.col("carried").getField(c).alias(c) for c in docs.columns if c not in added), *added)
