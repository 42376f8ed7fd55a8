"""From raw documents to packed training sequences, stage by stage.

Each stage works on all documents that the one before it kept; its result is stored as Parquet
in the shared folder and read again, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.llm.language import document_records, fit_text_model, identify
from fundspark.llm.line_windows import without_repeated_passages
from fundspark.llm.mixing import mixed_documents
from fundspark.llm.near_duplicates import near_duplicate_classes
from fundspark.llm.packing import default_tokenizer, packed_sequences
from fundspark.llm.store import keyed, stored
from fundspark.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is certain enough; the others go. Those without a doc_id get one."""
    rows = keyed(docs)
    records = document_records(rows.select(F.col("row").alias("doc_id"), "doc.text", "doc.source"))
    known = identify(records, fit_text_model(docs)).where("kept").select(F.col("doc_id").alias("row"))
    return rows.join(known, "row", "left_semi").select("doc.*")


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that stand elsewhere already; those with nothing left go."""
    whole = (F.size("removed_lines") == 0) & (F.col("removed_words") == 0)
    cleaned = without_repeated_passages(docs).where(whole | F.col("text").rlike(r"[^ \t-\r]"))
    n_chars = F.when(whole, F.col("n_chars")).otherwise(F.length("text"))
    return cleaned.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near duplicates."""
    rows = keyed(docs)
    classes = near_duplicate_classes(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    return rows.join(classes.where("not is_copy").select(F.col("doc_id").alias("row")), "row", "left_semi").select("doc.*")


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of sources at their target weights; repetitions are rows of their own."""
    return mixed_documents(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the mixed documents, packed into sequences."""
    return packed_sequences(docs, default_tokenizer())


STAGES = [
    ("language", known_language),
    ("repeated lines", unrepeated_lines),
    ("near duplicates", distinct_documents),
    ("source mix", weighted_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
