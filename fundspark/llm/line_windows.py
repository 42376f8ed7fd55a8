"""Removal of passages that repeat across documents, by overlapping three-line windows.

Short lines repeat as a passage only together; passages of 50 words or more also repeat inside
lines or over other line breaks, and are then found word by word (``fundspark.llm.passages``).

Every run of three consecutive lines with words is hashed. The first place of a window over
the whole collection (smallest doc_id, then line) stays; at each later place its lines are
marked, and the marks of overlapping windows merge into one removed passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.llm.passages import without_repeated_words
from fundspark.llm.store import beside_others, split_by_match, stored
from fundspark.tables import read_table


def _digest() -> Column:
    """Tells texts apart that share a doc_id."""
    return F.unhex(F.md5("text"))


def line_windows(docs: DataFrame) -> DataFrame:
    """``doc_id, digest, first, last, window``: line numbers and 128-bit hash of each three-line window."""
    numbered = F.transform(F.split("text", "\n"), lambda line, at: F.struct(at.alias("at"), line.alias("line")))
    worded = F.filter(numbered, lambda x: x["line"].rlike(r"[^ \t-\r]"))
    lines = docs.select("doc_id", _digest().alias("digest"), worded.alias("lines")).where(F.size("lines") >= 3)
    n = F.size("lines")
    threes = F.arrays_zip(F.slice("lines", 1, n - 2).alias("x"), F.slice("lines", 2, n - 2).alias("y"),
                          F.slice("lines", 3, n - 2).alias("z"))
    return (lines.select("doc_id", "digest", F.explode(threes).alias("w"))
            .select("doc_id", "digest", F.col("w.x.at").alias("first"), F.col("w.z.at").alias("last"),
                    F.unhex(F.md5(F.concat_ws("\n", "w.x.line", "w.y.line", "w.z.line"))).alias("window")))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, digest, repeated``: numbers of the lines (from 0) covered by later places of a window."""
    windows = line_windows(docs)
    firsts = (windows.groupBy("window")
              .agg(F.min(F.struct("doc_id", "digest", "first", "last")).alias("kept"), F.count("*").alias("places"))
              .where("places > 1").select("window", "kept"))
    same_doc = F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("digest") == F.col("kept.digest"))
    # Lines of the kept place stay even where a later place of the same window overlaps it.
    begin = F.when(same_doc, F.greatest("first", F.col("kept.last") + 1)).otherwise(F.col("first"))
    later = (windows.join(firsts, "window").where(~(same_doc & (F.col("first") == F.col("kept.first"))))
             .select("doc_id", "digest", begin.alias("begin"), "last").where("begin <= last"))
    return later.groupBy("doc_id", "digest").agg(
        F.array_distinct(F.flatten(F.collect_list(F.sequence("begin", "last")))).alias("repeated"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) with later copies of repeated lines cut from ``text``.

    Adds ``removed_lines``, the sorted numbers of the removed lines (empty if none). Lines
    repeat if three consecutive lines with words, compared exactly, occur at more than one
    place; blank lines between them go with them. Documents with fewer than three such lines,
    and null texts, stay as they are. Rows that share a doc_id are documents of their own
    if their texts differ, and so are rows without one; rows equal in both count as one document.
    A column of the same name as an added one is replaced.
    """
    keep = F.array_except(F.sequence(F.lit(0), F.size(F.split("text", "\n")) - 1), "repeated")
    # One-element arrays bind the split lines once for all positions.
    rebuilt = F.transform(F.array(F.split("text", "\n")),
                          lambda lines: F.concat_ws("\n", F.transform(keep, lambda at: F.get(lines, at))))[0]
    found = stored(repeated_lines(docs), "repeated-lines")
    some, others = split_by_match(docs.drop("removed_lines", "repeated").withColumn("digest", _digest()), found, "doc_id", "digest")
    found = found.withColumnsRenamed({"doc_id": "found_id", "digest": "found_digest"})
    same_doc = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("digest") == F.col("found_digest"))
    return (some.join(found, same_doc, "left")
            .withColumn("text", F.when(F.col("repeated").isNull(), F.col("text")).otherwise(rebuilt))
            .withColumn("removed_lines", F.coalesce(F.array_sort("repeated"), F.array().cast("array<int>")))
            .drop("repeated", "found_id", "found_digest")
            .unionByName(others.withColumn("removed_lines", F.array().cast("array<int>"))).drop("digest"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) with later copies of repeated passages cut from ``text``.

    First whole lines go (``removed_lines``, see ``without_repeated_lines``), then passages of
    50 words or more in what is left (``removed_words``, see ``without_repeated_words``).
    Other columns may have any name; those named like the two added ones are replaced.
    """
    return beside_others(docs, ("doc_id", "text"), lambda own: without_repeated_words(without_repeated_lines(own)))


def cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text after the removal of repeated passages."""
    docs = read_table(spark, folder, "documents")
    return without_repeated_passages(docs.select("doc_id", "text"))
