"""Mining of phrases whose words stand together more often than by chance, by the stripes pattern.

A stripe belongs to a prefix of words and counts the words that follow it. Tasks count into
stripes of their own, which are then merged word by word. The merged stripes give everything that
is asked of a phrase: its count, its extensions and the greatest count among them. The stripe of
the empty prefix counts single words, and its total is the number of words.

Stripes are built prefix length by prefix length. A phrase can only be frequent if both of its
parts that lack one end are, so each pass counts only such phrases.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundspark.llm.slots import may_hold, slot_filter
from fundspark.llm.store import stored
from fundspark.llm.words import mix, string_hashes, text_slices, utf8
from fundspark.tables import read_table

MAX_WORDS, LEAST_COUNT, TOP_PHRASES = 5, 100, 2000
#: A phrase goes if a longer one around it has at least this percentage of its count.
SUBSUMED_PERCENT = 100
#: Exact for counts of up to 17 digits.
SCORE = "cast(1000 as decimal(4)) * cast(a as decimal(17)) * cast(n as decimal(17)) div (cast(l as decimal(19)) * cast(r as decimal(19)))"
SLICE_BYTES = 10_000_000
#: Parts of a stripe, by following word, so that the stripe of a very common prefix never meets in one task.
SEGMENTS = {1: 4096, 2: 2}
STRIPES = "lang string, prefix string, segment int, words array<string>, counts array<long>"
#: On their way to be merged, words are joined by spaces and counts are packed as 32-bit numbers.
PACKED_STRIPES = "lang string, prefix string, segment int, words string, counts binary"

#: Kind of each byte: 0 in a word, 1 between words, 2 between pieces of text.
KIND = np.zeros(256, np.uint8)
KIND[[9, 32]] = 1
KIND[[10, 11, 12, 13, *b".,;:!?"]] = 2


class Words:
    """The words of a slice of texts in lower case (A to Z only), and the piece and text that each lies in."""

    def __init__(self, texts: pa.Array) -> None:
        data, at = utf8(texts)
        data = data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))
        inside = KIND[data] == 0
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        filled = np.flatnonzero(np.diff(at))
        begins[at[filled]], ends[at[filled + 1] - 1] = inside[at[filled]], inside[at[filled + 1] - 1]
        begins, sizes = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        sizes -= begins
        words = pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(np.append(0, np.cumsum(sizes))),
                                                 pa.py_buffer(data[inside]))
        coded = words.dictionary_encode()
        self.distinct, self.codes = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        self.text = np.searchsorted(at, begins, "right") - 1
        self.piece = np.searchsorted(np.flatnonzero(KIND[data] == 2), begins) + self.text


def phrase_hashes(words: list[np.ndarray], lang: np.ndarray) -> np.ndarray:
    """Hash of phrases of one length in a language, from the hashes of their first, second, ... words."""
    return reduce(lambda found, word: mix(found * np.uint64(31) + word), words, lang)


def _langs(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    coded = batch.column("lang").cast(pa.large_string()).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy().astype(np.int64)


def _open_phrases(words: Words, langs: pa.Array, lang: np.ndarray, size: int, bits: np.ndarray | None) -> np.ndarray:
    """Where phrases of ``size`` words begin whose parts without the last or first word may be frequent."""
    n = max(0, len(words.codes) - size + 1)
    inside = words.piece[:n] == words.piece[size - 1:]
    if bits is None or not n:
        return np.flatnonzero(inside)
    hashes, of_lang = string_hashes(words.distinct)[words.codes], string_hashes(langs)[lang[words.text]]
    parts = phrase_hashes([hashes[k:n + 1 + k] for k in range(size - 1)], of_lang[:n + 1])
    known = may_hold(bits, parts)
    return np.flatnonzero(inside & known[:-1] & known[1:])


def _stripes(size: int, known: Broadcast | None):
    """Count the last words of phrases of ``size`` words by the words before them."""
    segments = SEGMENTS.get(size, 1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            words, (langs, lang) = Words(batch.column("text")), _langs(batch)
            at = _open_phrases(words, langs, lang, size, known.value if known else None)
            if not len(at):
                continue
            n_words, prefix, first = len(words.distinct), lang[words.text[at]], at
            for k in range(size):
                # Number the distinct prefixes; the last step counts the words behind them.
                keys, first, codes, counts = np.unique(prefix * n_words + words.codes[at + k], return_index=True,
                                                       return_inverse=True, return_counts=True)
                before, prefix = prefix, codes
            first, before = at[first], before[first]
            last = words.codes[first + size - 1]
            segment = (string_hashes(words.distinct) % np.uint64(segments)).astype(np.int64)[last]
            order = np.lexsort([segment, before])
            first, before, last, segment, counts = (v[order] for v in (first, before, last, segment, counts))
            new = np.flatnonzero(np.append(True, (np.diff(before) != 0) | (np.diff(segment) != 0)))
            offsets, head = np.append(new, len(first)).astype(np.int32), first[new]
            followers = pa.ListArray.from_arrays(pa.array(offsets), words.distinct.take(pa.array(last)).cast(pa.string()))
            prefixes = [words.distinct.take(pa.array(words.codes[head + k])) for k in range(size - 1)]
            space = pa.scalar(" ", pa.large_string())
            yield pa.RecordBatch.from_arrays([
                langs.take(pa.array(lang[words.text[head]])).cast(pa.string()),
                (pc.binary_join_element_wise(*prefixes, space) if prefixes else pa.repeat("", len(head))).cast(pa.string()),
                pa.array(segment[new].astype(np.int32)),
                pc.binary_join(followers, " "),
                pa.Array.from_buffers(pa.binary(), len(new), [None, pa.py_buffer(4 * offsets), pa.py_buffer(counts.astype("<i4"))])], names=["lang", "prefix", "segment", "words", "counts"])
    return run


def _unpacked(batch: pa.RecordBatch) -> pa.RecordBatch:
    *keys, words, counts = batch.columns
    offsets = np.frombuffer(counts.buffers()[1], np.int32)[counts.offset:counts.offset + len(counts) + 1]
    numbers = np.frombuffer(counts.buffers()[2], "<i4", (offsets[-1] - offsets[0]) // 4, offsets[0]).astype(np.int64)
    return pa.RecordBatch.from_arrays([*keys, pc.split_pattern(words, " "), pa.ListArray.from_arrays(
        pa.array((offsets - offsets[0]) // 4), pa.array(numbers))], names=batch.schema.names)


def _merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of stripes with equal keys, which follow each other."""
    keys, held = ["lang", "prefix", "segment"], None
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = _unpacked(batch)
        table = pa.Table.from_batches([batch] if held is None else [held, batch.cast(held.schema)]).combine_chunks()
        new = np.zeros(len(table), bool)
        for key in keys:
            column = table.column(key).combine_chunks()
            new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        new[0] = True
        lists = table.column("words").combine_chunks()
        stripe = np.repeat(np.cumsum(new) - 1, pc.list_value_length(lists).to_numpy())
        sums = (pa.table({"stripe": stripe, "word": lists.flatten(), "n": table.column("counts").combine_chunks().flatten()})
                .group_by(["stripe", "word"], use_threads=False).aggregate([("n", "sum")]))
        order = np.argsort(sums.column("stripe").to_numpy(), kind="stable")
        sums = sums.take(pa.array(order)).combine_chunks()
        offsets = np.searchsorted(sums.column("stripe").to_numpy(), np.arange(new.sum() + 1)).astype(np.int32)
        heads = table.select(keys).take(pa.array(np.flatnonzero(new))).combine_chunks()
        merged = pa.RecordBatch.from_arrays(
            [heads.column(key).combine_chunks() for key in keys]
            + [pa.ListArray.from_arrays(pa.array(offsets), sums.column(c).combine_chunks()) for c in ("word", "n_sum")],
            names=[*keys, "words", "counts"])
        # The last stripe may go on in the next batch.
        yield merged.slice(0, len(merged) - 1)
        held = merged.slice(len(merged) - 1)
    if held is not None:
        yield held


def _phrase_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the phrases that the stripes of one prefix length hold."""
    for batch in batches:
        lists = batch.column("words")
        of_stripe = np.repeat(np.arange(batch.num_rows), pc.list_value_length(lists).to_numpy())
        if not len(of_stripe):
            continue
        prefix = pc.split_pattern(batch.column("prefix"), " ")
        size = pc.list_value_length(prefix)[0].as_py() if batch.column("prefix")[0].as_py() else 0
        before = string_hashes(prefix.flatten()).reshape(batch.num_rows, -1)[of_stripe]
        columns = [*(before[:, k] for k in range(size)), string_hashes(lists.flatten())]
        found = phrase_hashes(columns, string_hashes(batch.column("lang"))[of_stripe])
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["phrase"])


def _frequent_runs(known: Broadcast):
    """Runs of words in which every two neighbours may be frequent, as texts; shorter runs than three words go."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            words, (langs, lang) = Words(batch.column("text")), _langs(batch)
            at = _open_phrases(words, langs, lang, 3, known.value)
            if not len(at):
                continue
            # A phrase joins the run before it if they overlap by two words.
            new = np.append(True, np.diff(at) > 1)
            begins = at[new]
            ends = np.append(at[np.flatnonzero(new)[1:] - 1], at[-1]) + 3
            sizes = ends - begins
            place = np.repeat(begins - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())
            runs = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)),
                                            words.distinct.take(pa.array(words.codes[place])).cast(pa.string()))
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(lang[words.text[begins]])).cast(pa.string()),
                                              pc.binary_join(runs, " ")], names=["lang", "text"])
    return run


def frequent_stripes(texts: DataFrame, least: int = LEAST_COUNT, max_words: int = MAX_WORDS) -> tuple[DataFrame, DataFrame]:
    """Stripes (lang, prefix, words, counts) of all phrases that occur ``least`` times, and the word total of each lang.

    ``texts`` has lang and text. A stripe may come in several rows, each for other following words.
    """
    levels, known, totals = [], None, None
    for size in range(1, max_words + 1):
        if size == 3:
            texts = stored(texts.mapInArrow(_frequent_runs(known), "lang string, text string"), "frequent-runs")
        merged = (texts.mapInArrow(_stripes(size, known), PACKED_STRIPES).repartition("lang", "prefix", "segment")
                  .sortWithinPartitions("lang", "prefix", "segment").mapInArrow(_merged, STRIPES))
        if size == 1:
            merged = stored(merged, "words")
            totals = merged.groupBy("lang").agg(F.sum(F.expr("aggregate(counts, 0L, (a, b) -> a + b)")).alias("n"))
        entries = F.expr(f"filter(arrays_zip(words, counts), e -> e.counts >= {int(least)})")
        level = stored(merged.select("lang", "prefix", entries.alias("e")).where("size(e) > 0")
                       .select("lang", "prefix", F.col("e.words").alias("words"), F.col("e.counts").alias("counts")), "stripes")
        levels.append(level)
        if known:
            known.destroy()
        if size < max_words:
            known = slot_filter(level.select("lang", "prefix", "words").mapInArrow(_phrase_slots, "phrase long"), "phrase")
    return reduce(DataFrame.unionByName, levels), totals


def collocations(docs: DataFrame, least: int = LEAST_COUNT, max_words: int = MAX_WORDS, top: int | None = TOP_PHRASES,
                 subsumed_percent: int = SUBSUMED_PERCENT) -> DataFrame:
    """The best phrases of two words or more of each lang: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are split at ``.,;:!?`` and line ends into pieces, and those at spaces and tabs into words;
    A to Z count as lower case. ``a`` is the number of places of the phrase, ``least`` or more, and
    ``n`` that of all words. The phrase is cut in two where ``score``, the whole number of thousandths
    by which it is more frequent than its two parts (``l`` and ``r`` places) would be by chance, is
    lowest, and there as early as possible. Phrases inside a longer one with ``subsumed_percent`` of
    their places are left out. Phrases rank by score, then places, then in byte order; ``top`` bounds
    each lang's list. A null lang counts as ``und``, and a null text as empty. Repeated rows count each
    time. Other columns are left out; an empty table gives no phrases.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    stripes, totals = frequent_stripes(texts, least, max_words)
    phrase = F.when(F.col("prefix") == "", F.col("e.words")).otherwise(F.concat_ws(" ", "prefix", "e.words"))
    counted = (stripes.withColumn("e", F.explode(F.arrays_zip("words", "counts")))
               .select("lang", phrase.alias("phrase"), F.col("e.counts").alias("a")))
    candidates = counted.where("instr(phrase, ' ') > 0")

    # The most frequent extension of a phrase: behind it from its own stripe, before it from a stripe one word longer.
    behind = stripes.where("prefix <> ''").select("lang", F.col("prefix").alias("phrase"), F.array_max("counts").alias("longer"))
    before = candidates.select("lang", F.expr("substr(phrase, instr(phrase, ' ') + 1)").alias("phrase"), F.col("a").alias("longer"))
    extended = behind.unionByName(before).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = (candidates.join(extended, ["lang", "phrase"], "left")
            .where(f"longer is null or cast(100 as decimal(3)) * longer < {int(subsumed_percent)} * cast(a as decimal(20))"))

    # Look up the counts of both parts of every cut.
    cuts = (kept.withColumn("k", F.explode(F.expr("sequence(1, size(split(phrase, ' ')) - 1)")))
            .withColumn("first", F.expr("substring_index(phrase, ' ', k)")))
    sides = cuts.select("lang", "phrase", "a", "k", F.inline(F.array(
        F.struct(F.lit(True).alias("is_first"), F.col("first").alias("part")),
        F.struct(F.lit(False).alias("is_first"), F.expr("substr(phrase, length(first) + 2)").alias("part")))))
    parts = counted.select("lang", F.col("phrase").alias("part"), F.col("a").alias("places"))
    cut = (sides.join(parts, ["lang", "part"]).groupBy("lang", "phrase", "a", "k")
           .agg(F.max(F.when(F.col("is_first"), F.col("places"))).alias("l"),
                F.max(F.when(~F.col("is_first"), F.col("places"))).alias("r")))
    lowest = (cut.join(F.broadcast(totals), "lang").withColumn("score", F.expr(SCORE))      # one row per lang
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    ranks = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
              .withColumn("rank", F.row_number().over(ranks)))
    return (ranked.where(F.col("rank") <= top) if top else ranked).select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language of the documents."""
    return collocations(read_table(spark, folder, "documents"))
