"""Words of a batch of texts as numpy arrays.

Tasks see texts as Arrow batches. These helpers cut a batch into slices of bounded size
and turn each slice into codes of distinct words, so per-word work is done once for each
distinct word. A word is a run of characters other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Workers keep most of the memory that one slice took, from task to task, so slices are small.
SLICE_BYTES = 1_000_000


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of at most ``max_bytes`` of text (one longer text stands alone)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes, dtype=np.int64), 0
        while at < len(sizes):
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


def utf8(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all strings in a row, and where each begins (plus the end)."""
    strings = pc.fill_null(strings.cast(pa.large_string()), "")
    _, offsets, data = strings.buffers()
    at = np.frombuffer(offsets, np.int64)[strings.offset:strings.offset + len(strings) + 1]
    if not len(strings) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(strings) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def word_codes(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, the code of each word in text order, and the number of words per text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    split = pc.ascii_split_whitespace(texts)
    flat = split.flatten()
    full = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    text_of = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    coded = flat.filter(pa.array(full)).dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    return coded.dictionary, codes, np.bincount(text_of[full], minlength=len(texts))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection with good avalanche)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def string_hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, equal in every process."""
    data, at = utf8(strings)
    lengths = np.diff(at)
    place = np.arange(len(data), dtype=np.uint64) - np.repeat(at[:-1], lengths).astype(np.uint64)
    part = mix(data + (place << np.uint64(8)) + np.uint64(0x9E3779B97F4A7C15))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part, dtype=np.uint64)])
    return mix(total[at[1:]] - total[at[:-1]] + lengths.astype(np.uint64))


def per_text_sum(values: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Sum of word values within each text."""
    return np.bincount(np.repeat(np.arange(len(n_words)), n_words), weights=values, minlength=len(n_words))


def word_count(text: Column) -> Column:
    """Number of words of a text column (null: none), without leaving the JVM."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def labelled_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` of the rows, those with the smallest hash of ``key``.

    Only keys are sorted; the texts of the chosen rows are then read by a join with
    that bounded list. A sample for fitting a classifier, never for computing results.
    """
    chosen = (rows.select(key).distinct()
              .orderBy(F.xxhash64(key), key).limit(max_rows))
    return rows.join(F.broadcast(chosen), key)
