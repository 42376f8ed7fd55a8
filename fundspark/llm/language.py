"""Language identification that weighs a text against what is known about its origin.

The text gives likelihoods from byte trigrams. Declared markup languages, where a record has
one, count as evidence with a reliability that is estimated from all records. The prior comes
from the record's host: counts per host are smoothed towards those of its address suffix, and
these towards the whole collection, so a host with few records says little.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.llm.store import stored
from fundspark.llm.words import labelled_sample, text_slices, utf8, word_codes
from fundspark.tables import read_table

#: Bound of the labelled sample that the text model is fitted on.
SAMPLE_ROWS = 4000
TRIGRAM_SLOTS = 1 << 16
#: Trigrams of a text depend on each other, so their evidence counts at this share, up to a bound.
TEXT_SHARE, TEXT_BOUND = 0.2, 30.0
#: Weight, in records, of the level above in the counts of a host or suffix.
SMOOTHING = 20.0
#: A hot host is split into this many parts when counts are joined back.
SALTS = 32
MIN_PROBABILITY, MIN_LETTERS = 0.6, 3


def _trigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slot of each byte trigram of " word ", and the word it belongs to."""
    data, at = utf8(words)
    sizes = np.diff(at) + 2
    ends = np.cumsum(sizes)
    padded = np.full(int(ends[-1]) if len(ends) else 0, 32, np.uint32)
    inner = np.ones(len(padded), bool)
    inner[ends - 1] = inner[ends - sizes] = False
    padded[inner] = data
    owner = np.repeat(np.arange(len(sizes)), sizes)
    whole = np.flatnonzero(owner[2:] == owner[:-2]) if len(padded) > 2 else np.empty(0, int)
    code = (padded[whole] << 16) | (padded[whole + 1] << 8) | padded[whole + 2]
    return (code * np.uint32(2654435761)) >> np.uint32(16), owner[whole]


@dataclass(frozen=True)
class TextModel:
    """Log probability of each trigram slot per language."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Mean-free log likelihoods (texts by languages) and the number of trigrams per text."""
        distinct, codes, n_words = word_codes(texts)
        slots, owner = _trigrams(distinct)
        text_of = np.repeat(np.arange(len(n_words)), n_words)
        per_word = np.bincount(owner, minlength=len(distinct))
        sums = [np.bincount(text_of, np.bincount(owner, row[slots], len(distinct))[codes], len(n_words))
                for row in self.weights]
        return np.stack(sums, axis=1), np.bincount(text_of, per_word[codes], len(n_words))


def fit_text_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> TextModel:
    """Trigram model from ``labelled`` (doc_id, text, lang), on a bounded sample of its rows."""
    rows = labelled_sample(labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang"),
                           "doc_id", sample_rows).select(F.lower("text").alias("text"), "lang").toArrow()
    languages = sorted(set(rows["lang"].to_pylist()))
    counts = np.full((max(1, len(languages)), TRIGRAM_SLOTS), 0.5)
    for k, language in enumerate(languages):
        texts = rows.filter(pa.compute.equal(rows["lang"], language))["text"]
        for chunk in texts.chunks:
            distinct, codes, _ = word_codes(chunk)
            slots, owner = _trigrams(distinct)
            counts[k] += np.bincount(slots, np.bincount(codes, minlength=len(distinct))[owner], TRIGRAM_SLOTS)
    logs = np.log(counts / counts.sum(axis=1, keepdims=True))
    return TextModel(tuple(languages), logs - logs.mean(axis=0))


def _score(model: TextModel):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            logs, n = model.scores(batch.column("text"))
            logs = np.clip((logs - logs.max(axis=1, keepdims=True)) * TEXT_SHARE, -TEXT_BOUND, 0)
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * len(model.languages)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "host", "suffix", "declared")),
                 pa.ListArray.from_arrays(ends, logs.reshape(-1)), pa.array(n.astype(np.int64))],
                names=["doc_id", "host", "suffix", "declared", "text_logs", "n_trigrams"])
    return run


def _normal(logs: Column) -> Column:
    """Probabilities from log scores."""
    scaled = F.transform(F.array(logs), lambda x: F.transform(x, lambda v: F.exp(v - F.array_max(x))))[0]
    return F.transform(F.array(scaled), lambda x: F.transform(
        x, lambda v: v / F.aggregate(x, F.lit(0.0), lambda a, b: a + b)))[0]


def _counts(rows: DataFrame, keys: list[str], name: str, size: int) -> DataFrame:
    """Expected records per language for each value of ``keys``."""
    return rows.groupBy(*keys).agg(F.array(*(F.sum(F.get("text_share", F.lit(k))) for k in range(size))).alias(name))


def _smoothed(own: Column, above: Column) -> Column:
    total = F.aggregate(own, F.lit(0.0), lambda a, b: a + b) + SMOOTHING
    return F.zip_with(own, above, lambda n, p: (n + SMOOTHING * p) / total)


def identify(records: DataFrame, model: TextModel) -> DataFrame:
    """``doc_id, language, probability, kept`` for every record.

    ``records`` has doc_id, text, host, suffix and declared (all but doc_id may be null: a null
    host or suffix is a group of its own, a null or unknown declaration is no evidence). A record
    is kept if its text has letters enough for a trigram or more and one language reaches
    ``MIN_PROBABILITY``; else its language is null. The order of equally likely languages is
    alphabetical. An empty table, or a model without languages, keeps nothing.
    """
    size = len(model.languages)
    columns = "doc_id long, host string, suffix string, declared string, text_logs array<double>, n_trigrams long"
    if not size:
        return records.select("doc_id", F.lit(None).cast("string").alias("language"),
                              F.lit(0.0).alias("probability"), F.lit(False).alias("kept"))
    languages = F.array(*map(F.lit, model.languages))
    declared = F.when(F.col("declared").isin(list(model.languages)), F.col("declared"))
    rows = stored(records.select("doc_id", F.lower("text").alias("text"), F.coalesce("host", F.lit("")).alias("host"),
                                 F.coalesce("suffix", F.lit("")).alias("suffix"), declared.alias("declared"))
                  .mapInArrow(_score(model), columns), "language-scores")
    rows = rows.withColumn("text_share", _normal(F.col("text_logs")))
    hosts = stored(_counts(rows, ["suffix", "host"], "host_counts", size), "language-hosts")

    def total(name: str) -> list[Column]:
        return [F.sum(F.get(name, F.lit(k))) for k in range(size)]

    suffixes = hosts.groupBy("suffix").agg(F.array(*total("host_counts")).alias("suffix_counts"))
    everywhere = hosts.agg(F.array(*total("host_counts")).alias("n")).first()["n"]
    whole = np.array([n or 0.0 for n in everywhere]) + 1.0
    above = F.array(*(F.lit(float(p)) for p in whole / whole.sum()))
    priors = (hosts.join(suffixes, "suffix")
              .select("suffix", "host", _smoothed(F.col("host_counts"), _smoothed(F.col("suffix_counts"), above)).alias("prior"))
              .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    # How often each language is declared for texts of each language: a table of size by size.
    seen = {r["declared"]: r["n"] for r in _counts(rows.where("declared is not null"), ["declared"], "n", size).collect()}
    table = np.array([seen.get(lang, [0.0] * size) for lang in model.languages]) + 0.5
    logs = np.log(table / table.sum(axis=0, keepdims=True))
    evidence = F.array(*(F.lit(0.0) for _ in model.languages))
    for lang, row in zip(model.languages, logs):
        evidence = F.when(F.col("declared") == lang, F.array(*(F.lit(float(v)) for v in row))).otherwise(evidence)
    fused = F.zip_with(F.zip_with("text_logs", "evidence", lambda a, b: a + b), "prior", lambda a, p: a + F.log(p))
    best = F.array_max("posterior")
    sure = (F.col("n_trigrams") >= MIN_LETTERS) & (F.col("probability") >= MIN_PROBABILITY)
    return (rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
            .join(priors, ["suffix", "host", "salt"]).withColumn("evidence", evidence)
            .withColumn("posterior", _normal(fused)).withColumn("probability", best)
            .select("doc_id", F.when(sure, F.get(languages, F.array_position("posterior", best).cast("int") - 1)).alias("language"),
                    "probability", sure.alias("kept")))


def document_records(docs: DataFrame) -> DataFrame:
    """Documents as records: their source stands for the host, and nothing is declared."""
    none = F.lit(None).cast("string")
    return docs.select("doc_id", "text", F.col("source").alias("host"), none.alias("suffix"), none.alias("declared"))


def page_records(pages: DataFrame) -> DataFrame:
    """Web pages as records: visible text, host and suffix of the address, and the declared language.

    Their ids lie below zero (-1 for page 0), apart from those of documents.
    """
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1))
    return pages.select((-1 - F.col("page_id")).alias("doc_id"), visible.alias("text"), host.alias("host"),
                        F.substring_index(host, ".", -1).alias("suffix"), declared.alias("declared"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document and every web page, with the text model fitted on labelled documents."""
    docs = read_table(spark, folder, "documents")
    records = document_records(docs).unionByName(page_records(read_table(spark, folder, "pages")))
    return identify(records, fit_text_model(docs))
