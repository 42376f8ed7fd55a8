"""Near-duplicate documents by BagMinHash signatures over multisets of word shingles.

A document is the multiset of its five-word shingles. Every shingle owns Poisson processes
over its discretised weight: one for the first unit and one for each doubling after it, so a
shingle that occurs a thousand times needs ten processes. A signature keeps, per slot, the
earliest point of all processes below the document's weights; two signatures agree in a slot
with a probability equal to the weighted Jaccard similarity. Points are drawn in rising order
and a process stops once its next point is too late to matter.

Bands of equal slots propose pairs, and the overlap of the shingle multisets decides them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.llm.graph import components
from fundspark.llm.slots import may_hold, slot_filter
from fundspark.llm.words import mix, string_hashes, text_slices, word_codes
from fundspark.llm.store import stored
from fundspark.tables import read_table

SHINGLE_WORDS = 5
BANDS, BAND_SLOTS = 25, 5
SIMILARITY = 0.8
BLOCK_TEXTS = 128       # texts of a large bucket are compared block by block
STRIDE = np.uint64(0x9E3779B97F4A7C15)
SIGNATURE_SCHEMA = "doc_id long, digest string, bands array<long>, shingles array<int>"


def shingle_hashes(words: np.ndarray, n_words: np.ndarray, size: int = SHINGLE_WORDS
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each window of ``size`` words and its text; a shorter text is one window."""
    first = np.repeat(np.cumsum(n_words) - n_words, n_words)
    place, length = np.arange(len(words)) - first, np.repeat(n_words, n_words)
    starts = np.flatnonzero((place + size <= length) | (place == 0))
    hashes = np.zeros(len(starts), np.uint64)
    for k in range(size):
        inside = place[starts] + k < length[starts]
        nxt = np.where(inside, words[np.minimum(starts + k, len(words) - 1)], np.uint64(0)) if len(words) else hashes
        hashes = mix(hashes * np.uint64(31) + nxt)
    return hashes, np.repeat(np.arange(len(n_words)), n_words)[starts]


def bag(hashes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes per text with their counts, and the order number of every occurrence."""
    order = np.lexsort((hashes, texts))
    hashes, texts = hashes[order], texts[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(starts, len(hashes)))
    nth = np.arange(len(hashes)) - np.repeat(starts, counts)
    return hashes[starts], texts[starts], counts, nth


def bag_signatures(hashes: np.ndarray, texts: np.ndarray, counts: np.ndarray, n_texts: int,
                   slots: int = BANDS * BAND_SLOTS) -> np.ndarray:
    """Earliest point per text and slot; infinite for a text without shingles."""
    found = np.full(n_texts * slots, np.inf)
    weight = np.bincount(texts, weights=counts, minlength=n_texts)
    horizon = (np.log(slots) + 4) / np.maximum(weight, 1)
    todo = np.arange(len(hashes))
    while len(todo):
        level = 0
        while True:
            below = 0 if level == 0 else 2 ** (level - 1)      # weight already covered by lower levels
            width = max(1, below)
            live = todo[counts[todo] > below]
            if not len(live):
                break
            seed = mix(hashes[live] ^ mix(np.full(1, level + 1, np.uint64)))
            text, count, time = texts[live], counts[live], np.zeros(len(live))
            step = np.zeros(1, np.uint64)
            while len(seed):
                step += STRIDE
                draw = mix(seed + step)
                time = time - np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / (slots * width)
                near = time < horizon[text]
                seed, text, count, time, draw = seed[near], text[near], count[near], time[near], draw[near]
                place = mix(draw)
                unit = below + ((place >> np.uint64(20)) % np.uint64(width)).astype(np.int64)
                slot = (place % np.uint64(slots)).astype(np.int64)
                low = unit < count
                np.minimum.at(found, text[low] * slots + slot[low], time[low])
            level += 1
        # A text with an empty slot is drawn again up to a later time.
        short = np.isinf(found.reshape(n_texts, slots)).any(axis=1)
        horizon = np.where(short, horizon * 3, horizon)
        todo = todo[short[texts[todo]]]
    return found.reshape(n_texts, slots)


def _sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        distinct, codes, n_words = word_codes(batch.column("text"))
        words = string_hashes(distinct)[codes] if len(codes) else np.empty(0, np.uint64)
        hashes, of_text = shingle_hashes(words, n_words)
        unique, texts, counts, nth = bag(hashes, of_text)
        points = bag_signatures(unique, texts, counts, batch.num_rows)
        bits = points.view(np.uint64).reshape(batch.num_rows, BANDS, BAND_SLOTS)
        keys = np.zeros((batch.num_rows, BANDS), np.uint64)
        for k in range(BAND_SLOTS):
            keys = mix(keys * np.uint64(31) + bits[:, :, k])
        sizes = np.bincount(of_text, minlength=batch.num_rows)
        ends = np.append(0, np.cumsum(np.where(sizes > 0, BANDS, 0))).astype(np.int32)
        # The n-th occurrence of a shingle is its own element: set overlap is then multiset overlap.
        elements = mix(np.repeat(unique, counts) + nth.astype(np.uint64)).astype(np.uint32).view(np.int32)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("digest"),
            pa.ListArray.from_arrays(ends, keys[sizes > 0].reshape(-1).view(np.int64)),
            pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), elements),
        ], names=["doc_id", "digest", "bands", "shingles"])


def signatures(docs: DataFrame) -> DataFrame:
    """Per document: digest of its text, band keys and shingle multiset, stored in the shared folder."""
    text = F.lower("text")
    return stored(docs.select("doc_id", text.alias("text"), F.md5(text).alias("digest"))
                  .mapInArrow(_sign, SIGNATURE_SCHEMA), "signatures")


def _bucket_texts(signed: DataFrame, members: DataFrame) -> DataFrame:
    """Stored shingles of the texts that share a bucket, so that joins move no others.

    A filter of fixed size picks them; the few others that it lets through meet no pair.
    """
    bits = slot_filter(members.select(F.xxhash64("id").alias("hash")).distinct(), "hash")

    def pick(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column("hash").to_numpy().view(np.uint64)
            yield batch.select(["doc_id", "shingles"]).filter(pa.array(may_hold(bits.value, hashes)))

    texts = stored(signed.select("doc_id", "shingles", F.xxhash64("doc_id").alias("hash"))
                   .mapInArrow(pick, "doc_id long, shingles array<int>"), "bucket-texts")
    bits.destroy()
    return texts


def _overlapping(pairs: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose shingle multisets overlap by ``similarity`` or more."""
    left = shingles.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = shingles.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - F.col("common")
    return (pairs.join(right, "b").join(left, "a").withColumn("common", common)
            .where(F.col("common") >= similarity * union - 1e-9).select("a", "b"))


def _hub_pairs(members: DataFrame) -> DataFrame:
    """Each bucket member with the bucket's hub: the member that meets most others over all buckets.

    A text that many edited copies derive from is closer to each copy than they are to each
    other, so it collects most meetings and links its copies in one star.
    """
    meetings = members.groupBy("id").agg(F.sum("n").alias("meetings"))
    ranked = members.join(meetings, "id")
    hubs = ranked.groupBy("band", "key").agg(F.max_by("id", F.struct("meetings", -F.col("id"))).alias("hub"))
    return (ranked.join(hubs, ["band", "key"]).where("id <> hub")
            .select(F.greatest("id", "hub").alias("a"), F.least("id", "hub").alias("b")).distinct())


def _block_links(similarity: float):
    """Compares the two blocks of texts in a group and returns the components that a pair links."""
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        one = group[group.block == group.block.min()]
        two = group[group.block == group.block.max()]
        sizes = [side.shingles.str.len().to_numpy() for side in (one, two)]
        _, codes = np.unique(np.concatenate([*one.shingles, *two.shingles]), return_inverse=True)
        cut, step = sizes[0].sum(), 4096
        rows = [np.repeat(np.arange(len(n)), n) for n in sizes]
        common = np.zeros((len(one), len(two)), np.float32)
        parts = (codes[:cut], codes[cut:])
        orders = [np.argsort(part, kind="stable") for part in parts]
        for low in range(0, int(codes.max()) + 1, step):
            sides = []
            for part, order, row, n in zip(parts, orders, rows, sizes):
                here = order[slice(*np.searchsorted(part, [low, low + step], sorter=order))]
                side = np.zeros((len(n), step), np.float32)
                side[row[here], part[here] - low] = 1
                sides.append(side)
            common += sides[0] @ sides[1].T
        near = common >= similarity * (sizes[0][:, None] + sizes[1][None, :] - common) - 1e-6
        a, b = np.nonzero(near & (one.root.to_numpy()[:, None] != two.root.to_numpy()[None, :]))
        return pd.DataFrame({"a": one.root.to_numpy()[a], "b": two.root.to_numpy()[b]}).drop_duplicates()
    return compare


def _remaining_links(members: DataFrame, roots: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """Links between components that still share a bucket after the hub stars.

    Small buckets list their pairs (at most half a block per member). Large ones are dealt
    into blocks of texts; each pair of blocks is compared by matrix products in one task,
    which returns linked components and never lists its pairs.
    """
    rooted = (members.join(roots.withColumnRenamed("node", "id"), "id", "left")
              .withColumn("root", F.coalesce("root", "id")))
    # Near copies meet in many bands; buckets with the same members are compared once.
    same = [F.count("*").alias("size"), *(F.bit_xor(F.xxhash64("id", F.lit(seed))).alias(f"members_{seed}") for seed in (1, 2))]
    open_buckets = (rooted.groupBy("band", "key").agg(F.min("root").alias("low"), F.max("root").alias("high"), *same)
                    .where("low < high").groupBy("size", "members_1", "members_2")
                    .agg(F.min(F.struct("band", "key")).alias("bucket")).select("bucket.*"))
    left = stored(rooted.join(open_buckets, ["band", "key"]), "open-buckets")
    small = left.where(F.col("n") <= BLOCK_TEXTS // 2)
    pairs = (small.select("band", "key", F.col("id").alias("a"), F.col("root").alias("root_a"))
             .join(small.select("band", "key", F.col("id").alias("b"), F.col("root").alias("root_b")), ["band", "key"])
             .where("a > b and root_a <> root_b").select("a", "b").distinct())
    links = _overlapping(pairs, shingles, similarity)
    blocks = F.ceil(F.col("n") / BLOCK_TEXTS).cast("int")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (left.where(F.col("n") > BLOCK_TEXTS // 2)
             .withColumn("blocks", blocks).withColumn("block", block)
             .join(shingles.select(F.col("doc_id").alias("id"), "shingles"), "id")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("band", "key", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
                     "block", "root", "shingles"))
    linked = (dealt.groupBy("band", "key", "one", "two")
              .applyInPandas(_block_links(similarity), "a long, b long"))
    return links.unionByName(linked)


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id, is_copy`` for every document of ``docs`` (doc_id, text).

    ``class_id`` is the smallest doc_id among the documents reachable over links of shingle
    similarity ``similarity`` or more; texts are compared in lower case. Equal texts are one
    node of that graph, so their copies are never paired. A text of fewer than five words has
    one shingle. Documents without any word (null, empty, blank) each form their own class.
    ``is_copy`` marks all but the first document of a class. Other columns are ignored. Texts that
    share a doc_id fall into one class; ``store.keyed`` tells such rows apart, and gives ids to rows
    without one, which must not be null here.
    """
    signed = signatures(docs)
    worded = signed.where(F.size("bands") > 0)
    texts = stored(worded.groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")), "texts")
    keys = texts.select("id", F.posexplode("bands").alias("band", "key"))
    shared = keys.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(keys.join(shared, ["band", "key"]), "bucket-members")
    shingles = _bucket_texts(worded, members)
    links = stored(_overlapping(_hub_pairs(members), shingles, similarity), "links")
    more = _remaining_links(members, components(links), shingles, similarity)
    roots = components(links.unionByName(more))
    classes = (texts.select("digest", "id").join(roots.withColumnRenamed("node", "id"), "id", "left")
               .select("digest", F.coalesce("root", "id").alias("class_id")))
    return (signed.select("doc_id", F.when(F.size("bands") > 0, F.col("digest")).alias("digest"))
            .join(classes, "digest", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
            .withColumn("is_copy", F.col("doc_id") != F.col("class_id")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))
