"""Removal of passages of 50 words or more that repeat anywhere, however their lines are broken.

A passage repeats if a window of 50 words does. Hashing every window of a collection would
make a row per word, so windows are first compared by their anchor: the run of 19 words with
the smallest hash among the 32 runs in the window. Equal windows have equal anchors, and
neighbouring windows mostly share theirs. Only windows whose anchor stands at more than one
place are then hashed and compared as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundspark.llm.near_duplicates import bag
from fundspark.llm.store import split_by_match, stored
from fundspark.llm.words import mix, string_hashes, text_slices, word_codes

PASSAGE_WORDS, ANCHOR_WORDS = 50, 19
#: Anchors to choose from in a window; a power of two.
CHOICES = PASSAGE_WORDS - ANCHOR_WORDS + 1
WORD = re.compile(r"[^ \t-\r]+")


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each place on, put together from runs of doubling length."""
    n = max(0, len(words) - size + 1)
    found, done, length = np.zeros(n, np.uint64), 0, 1
    while n and length <= size:
        if size & length:
            found = mix(found * np.uint64(31) + words[done:done + n])
            done += length
        words = mix(words[:-length] * np.uint64(31) + words[length:])
        length *= 2
    return found


def _sliding(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each ``CHOICES`` neighbouring values."""
    step = 1
    while step < CHOICES:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, text of each word, hash of each anchor run, and anchor of each window (0 across texts)."""
    distinct, codes, n_words = word_codes(texts)
    text_of = np.repeat(np.arange(len(n_words)), n_words)
    if len(codes) < PASSAGE_WORDS:
        return np.empty(0, np.uint64), text_of, np.empty(0, np.uint64), np.empty(0, np.uint64)
    words = string_hashes(distinct)[codes]
    runs = run_hashes(words, ANCHOR_WORDS)
    inside = text_of[:1 - PASSAGE_WORDS] == text_of[PASSAGE_WORDS - 1:]
    return words, text_of, runs, np.where(inside, _sliding(runs, np.minimum), np.uint64(0))


def _anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        _, text_of, runs, anchors = _windows(batch.column("text"))
        if len(anchors):
            # A run is an anchor if it is the smallest of some window: no window around it has a greater one.
            edge = np.zeros(CHOICES - 1, np.uint64)
            at = np.flatnonzero(_sliding(np.concatenate([edge, anchors, edge]), np.maximum) == runs)
            values, texts, counts, _ = bag(runs[at], text_of[at])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(texts)), pa.array(values.view(np.int64)), pa.array(counts)],
                names=["row", "anchor", "places"])


def _whole_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words, text_of, _, anchors = _windows(batch.column("text"))
        begins = np.searchsorted(text_of, np.arange(batch.num_rows + 1))
        found = [np.empty(0, np.int64)]
        for k, wanted in enumerate(batch.column("anchors")):
            here = anchors[begins[k]:begins[k + 1]]
            found.append(begins[k] + np.flatnonzero(np.isin(here, wanted.values.to_numpy().view(np.uint64))))
        at = np.concatenate(found)
        if len(at):
            one, two = (run_hashes(w, PASSAGE_WORDS)[at].view(np.int64) for w in (words, mix(words + np.uint64(1))))
            texts = pa.array(text_of[at])
            yield pa.RecordBatch.from_arrays(
                [pa.array(one), pa.array(two), batch.column("doc_id").take(texts), batch.column("row").take(texts),
                 pa.array((at - begins[text_of[at]]).astype(np.int32))], names=["one", "two", "doc_id", "row", "at"])


def repeated_words(numbered: DataFrame) -> DataFrame:
    """``row, cuts``: ranges (begin, end) of words in later places of a window of 50 words.

    ``numbered`` has doc_id, text and a unique ``row``. The first place by doc_id, row and word stays.
    """
    anchors = stored(numbered.select("row", "text").mapInArrow(_anchors, "row long, anchor long, places long"), "anchors")
    # What repeats is stored before it is joined, so that the join can split the places of a very common passage.
    shared = stored(anchors.groupBy("anchor").agg(F.sum("places").alias("n")).where("n > 1").select("anchor"), "repeated-anchors")
    wanted = stored(anchors.join(shared, "anchor").groupBy("row").agg(F.collect_list("anchor").alias("anchors")), "shared-anchors")
    id_type = numbered.schema["doc_id"].dataType.simpleString()
    candidates, _ = split_by_match(numbered.select("doc_id", "row", "text"), wanted, "row")
    windows = stored(candidates.join(wanted, "row")
                     .mapInArrow(_whole_windows, f"one long, two long, doc_id {id_type}, row long, at int"), "windows")
    firsts = stored(windows.groupBy("one", "two")
                    .agg(F.min(F.struct("doc_id", "row", "at")).alias("kept"), F.count("*").alias("n")).where("n > 1")
                    .select("one", "two", F.col("kept.row").alias("kept_row"), F.col("kept.at").alias("kept_at")), "first-windows")
    # Words of the kept place stay even where a later place of the same window overlaps it.
    begin = F.when(F.col("row") == F.col("kept_row"), F.greatest("at", F.col("kept_at") + PASSAGE_WORDS)).otherwise(F.col("at"))
    return (windows.join(firsts, ["one", "two"]).where("row <> kept_row or at <> kept_at")
            .select("row", begin.alias("begin"), (F.col("at") + PASSAGE_WORDS).alias("end")).where("begin < end")
            .groupBy("row").agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends")))


def cut_words(text: str, begins: np.ndarray, ends: np.ndarray) -> tuple[str, int]:
    """``text`` without the words in the ranges, and their number.

    Of the white space on both sides of a cut, the side with more line breaks stays.
    """
    words = [m.span() for m in WORD.finditer(text)]
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, begins, 1)
    np.add.at(steps, ends, -1)
    gone = np.cumsum(steps)[:-1] > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]])))
    kept, at = [], 0
    for first, last in edges.reshape(-1, 2):
        before = words[first - 1][1] if first else 0
        after = words[last][0] if last < len(words) else len(text)
        gaps = text[before:words[first][0]], text[words[last - 1][1]:after]
        kept += [text[at:before], max(gaps, key=lambda gap: gap.count("\n")) if first and last < len(words) else ""]
        at = after
    return "".join([*kept, text[at:]]), int(gone.sum())


@F.pandas_udf(StructType().add("text", "string").add("removed_words", "integer"))
def _cut(text: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([(t, 0) if b is None else cut_words(t, b, e) for t, b, e in zip(text, begins, ends)],
                        columns=["text", "removed_words"])


def without_repeated_words(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) with later copies of passages of 50 words or more cut from ``text``.

    Adds ``removed_words``, their number. Words are compared exactly and white space does not
    count. Every row is a document of its own, also if it shares its doc_id or has none. Null
    texts and texts without a repeated passage stay as they are.
    """
    numbered = stored(docs.drop("removed_words").withColumn("row", F.monotonically_increasing_id()), "numbered")
    cuts = stored(repeated_words(numbered), "cuts")
    some, others = split_by_match(numbered, cuts, "row")
    some = some.join(cuts, "row", "left").withColumn("cut", _cut("text", "begins", "ends"))
    return (some.withColumns({"text": F.col("cut.text"), "removed_words": F.col("cut.removed_words")})
            .drop("row", "begins", "ends", "cut")
            .unionByName(others.drop("row").withColumn("removed_words", F.lit(0))))
