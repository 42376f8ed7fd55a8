"""Mixing sources to target weights by capped water-filling.

Every source may fill its share of the mix up to a maximum number of epochs over its own
words. What a capped source cannot take is shared again among the others by weight, until no
target is above its cap. A source is then taken in whole repetitions, and the rest of its
target comes from its documents in a seeded random order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fundspark.llm.store import keyed
from fundspark.llm.words import word_count
from fundspark.tables import read_table

MAX_EPOCHS = 3
#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (1, 2, 3)
#: The random order of a source is dealt into this many slots, so no task orders a whole source.
SLOTS = 1 << 16


def source_targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``sources`` (source, source_size) with ``target``, which add up to all sizes.

    The water level is the target per unit of weight of the sources below their caps. Sources
    fill up in the order of cap over weight, so the level follows from running sums over that
    order. The table has one row per source name and is small.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights))
    filling = W.orderBy("fills_at", F.col("source").asc_nulls_last())
    before, onward = filling.rowsBetween(W.unboundedPreceding, -1), filling.rowsBetween(0, W.unboundedFollowing)
    everything = W.partitionBy(F.lit(1))
    return (sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * max_epochs)
            .withColumn("fills_at", F.col("cap") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
                        / F.sum("weight").over(onward))
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything))
            .withColumn("target", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")))
            .select("source", "source_size", "target"))


def mix_plan(docs: DataFrame, seed: int = 0, max_epochs: int = MAX_EPOCHS,
             weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies, part, taken`` for every document.

    ``size`` counts words (null text: 0). The mix holds ``copies`` whole repetitions of the
    document and its first ``part`` words once more; ``taken`` is their number of words. The
    taken words of a source add up to its rounded target, and at most one document per source
    (counting equal hashes by doc_id) has a part that is not whole. The same seed gives the
    same mix. A null source is a source of its own; sources without words get nothing. Rows
    that share a doc_id are mixed as separate documents.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), order.alias("order"),
                        F.shiftrightunsigned(order, 48).alias("slot"),
                        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"))
    slots = sized.groupBy("key", "source", "slot").agg(F.sum("size").alias("slot_size"))
    sources = slots.groupBy("key", "source").agg(F.sum("slot_size").alias("source_size"))
    targets = (source_targets(sources, max_epochs, weights)
               .withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
               .withColumn("epochs", F.coalesce(F.floor(F.try_divide(F.round("target"), F.col("source_size"))), F.lit(0)))
               .withColumn("rest", F.round("target").cast("long") - F.col("epochs") * F.col("source_size")))
    earlier_slots = W.partitionBy("key").orderBy("slot").rowsBetween(W.unboundedPreceding, -1)
    starts = (slots.select("key", "slot", F.coalesce(F.sum("slot_size").over(earlier_slots), F.lit(0)).alias("start"))
              .join(targets, "key"))
    within = W.partitionBy("key", "slot").orderBy("order", "doc_id").rowsBetween(W.unboundedPreceding, -1)
    before = F.col("start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    return (sized.join(starts, ["key", "slot"])
            .withColumn("part", F.least("size", F.greatest(F.lit(0), F.col("rest") - before)))
            .withColumn("whole", (F.col("part") == F.col("size")) & (F.col("size") > 0))
            .withColumn("taken", F.col("epochs") * F.col("size") + F.col("part"))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("epochs") + F.col("whole").cast("int")).cast("long").alias("copies"),
                    F.when(F.col("whole"), F.lit(0)).otherwise(F.col("part")).cast("long").alias("part"),
                    F.col("taken").cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: the columns of ``docs`` with one row per repetition, cut ones included.

    A document that the mix leaves out has no row. Documents without words are left out.
    Documents without a doc_id get one. Rows that share one are mixed each for itself, also if
    they are equal. Other columns may have any name.
    """
    rows = keyed(docs)
    plan = mix_plan(rows.select(F.col("row").alias("doc_id"), "doc.text", "doc.source"), seed).where("taken > 0")
    rows = rows.join(plan.select(F.col("doc_id").alias("row"), "copies", "part"), "row")
    # Splitting before the white space that ends a word keeps the text's own spacing.
    opening = F.array_join(F.slice(F.split("doc.text", r"(?<=[^ \t-\r])(?=[ \t-\r])"), 1, F.col("part").cast("int")), "")
    whole = rows.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
    cut = rows.where("part > 0").select(F.col("doc").withField("text", opening).alias("doc")).select("doc.*")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return whole.unionByName(cut)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document, with the size and target of its source."""
    plan = mix_plan(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source", "copies", "part")
