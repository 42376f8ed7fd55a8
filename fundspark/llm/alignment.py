"""Alignment of the tokens that two tokenizers make of the same texts.

Token ends that both tokenizers share cut a text into groups; the tokens of a group cover the
same bytes. Shared ends are found by divide and conquer: a bisection finds one near the middle of
an interval, both halves are searched alike, and an interval without one is a group. All
intervals of a level are searched at once.

Neither tokenizer joins a word with the white space behind it. A slice of texts is therefore cut
into such units, and each distinct unit is encoded and aligned once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.functions.joins import broadcast_if_small
from fundspark.llm.store import stored
from fundspark.llm.words import text_slices, utf8
from fundspark.tables import read_table

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: How the byte tokenizer parts a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Linked id pairs that are broadcast with their counts; with more of them the join shuffles.
BROADCAST_PAIRS = 3_000_000
SPACE_MARK = "▁"
ALIGNED = ("doc_id {0}, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "links array<int>, times array<int>")


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary, with the byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteTokens:
    """A byte-level tokenizer whose ids follow the order of its merges; names of special tokens are plain text."""

    def __init__(self, path: str) -> None:
        import tiktoken
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        special = {token["content"] for token in data["added_tokens"]}
        letters = byte_alphabet()
        self.ids = {bytes(letters[c] for c in token): i for token, i in data["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ids, special_tokens={})
        self.spelled = _by_id({i: token for token, i in self.ids.items()})

    def encode(self, units: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(unit) for unit in units]


class PieceTokens:
    """A sentence-piece tokenizer that marks spaces, puts one before each text and spells unknown letters in bytes."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor
        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(len(self.model))]
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces):
            raise ValueError(f"{path} has pieces that go on behind a word")
        self.space = self.model.piece_to_id(SPACE_MARK)
        self.spelled = _by_id({i: bytes([int(piece[1:-1], 16)]) if self.model.is_byte(i) else
                               piece.replace(SPACE_MARK, " ").encode() for i, piece in enumerate(pieces)})

    def encode(self, units: list[str]) -> list[list[int]]:
        """The model adds a space, so it is taken from units that have one, and its token from the others."""
        found = self.model.encode([unit.removeprefix(" ") for unit in units], num_threads=1)
        return [[self.space] if unit == " " else ids if unit[0] == " " else ids[1:] for unit, ids in zip(units, found)]


def _by_id(spelled: dict[int, bytes]) -> pa.Array:
    return pa.array([spelled.get(i, b"") for i in range(max(spelled) + 1)], pa.large_binary())


@lru_cache(maxsize=1)
def tokenizers(byte_path: str, piece_path: str) -> tuple[ByteTokens, PieceTokens]:
    return ByteTokens(byte_path), PieceTokens(piece_path)


def _shared_from(ends: np.ndarray, others: np.ndarray, at: np.ndarray, stop: np.ndarray, step: int) -> np.ndarray:
    """From each place ``at`` on, in the direction ``step``, the first end that is also in ``others``; -1 if none before ``stop``."""
    found, open_ = np.full(len(at), -1), np.flatnonzero(at * step < stop * step)
    at = at.copy()
    side, back = ("left", 0) if step > 0 else ("right", 1)
    while len(open_):
        here = ends[at[open_]]
        place = np.searchsorted(others, here, side) - back
        beyond = place < 0
        other = others[np.maximum(place, 0)]
        same = ~beyond & (other == here)
        found[open_[same]] = at[open_[same]]
        at[open_] = np.where(beyond, -1, np.searchsorted(ends, other, side) - back)
        open_ = open_[~same & ~beyond & (at[open_] * step < stop[open_] * step)]
    return found


def shared_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places in ``a`` of the ends that ``a`` and ``b`` share, in order. Both rise and have the last end in common."""
    if not len(a):
        return np.empty(0, np.int64)
    found = [np.array([len(a) - 1])]
    low, high = np.array([0]), np.array([len(a) - 1])
    while len(low):
        middle = (low + high) // 2
        cut = _shared_from(a, b, middle, high, 1)
        none = np.flatnonzero(cut < 0)
        cut[none] = _shared_from(a, b, middle[none] - 1, low[none] - 1, -1)
        some = cut >= 0
        low, high, cut = low[some], high[some], cut[some]
        found.append(cut)
        low, high = np.concatenate([low, cut + 1]), np.concatenate([cut, high])
        low, high = low[low < high], high[low < high]
    return np.sort(np.concatenate(found))


def _units(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct units of the texts with a space before each, the unit codes in text order, and their number per text.

    A unit begins at a space or line feed behind a letter, digit or sign that is surely no white space.
    """
    nothing, space = (pa.scalar(value, pa.large_string()) for value in ("", " "))
    data, at = utf8(pc.binary_join_element_wise(nothing, texts, space))
    before = np.concatenate([[0, 0], data])
    one, two = before[1:-1], before[:-2]
    begins = ((data == 0x20) | (data == 0x0A)) & ((one > 0x20) & (one < 0x7F) | (one >= 0x80) & (two == 0xC3))
    begins[at[:-1]] = True
    starts = np.flatnonzero(begins)
    units = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
    coded = units.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), np.diff(np.searchsorted(starts, at))


def _spelled(spelled: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the tokens in a row, where each token ends, and where each unit ends."""
    data, at = utf8_of_bytes(spelled.take(pa.array(ids)))
    return data, at[1:], at[np.cumsum(sizes)]


def utf8_of_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all binary values in a row, and where each begins (plus the end)."""
    _, offsets, data = strings.buffers()
    at = np.frombuffer(offsets, np.int64)[strings.offset:strings.offset + len(strings) + 1]
    return np.frombuffer(data or b"", np.uint8)[at[0]:at[-1]], at - at[0]


class AlignedUnits:
    """Groups and links of each unit of a list; ``same`` tells whose tokens spell the unit in both tokenizers."""

    def __init__(self, units: pa.Array, a: ByteTokens, b: PieceTokens) -> None:
        names = units.cast(pa.large_string()).to_pylist()
        want, want_at = utf8_of_bytes(units)
        self.same = np.ones(len(names), bool)
        sides = []
        for tokens in (a, b):
            found = tokens.encode(names)
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            ids = np.fromiter(chain.from_iterable(found), np.int64, int(sizes.sum()))
            data, _, ends = _spelled(tokens.spelled, ids, sizes)
            if not np.array_equal(ends, want_at[1:]) or not np.array_equal(data, want):
                begins = np.append(0, ends[:-1])
                self.same &= np.fromiter((data[p:q].tobytes() == want[r:s].tobytes() for p, q, r, s in zip(
                    begins, ends, want_at[:-1], want_at[1:])), bool, len(names))
            sides.append((ids, sizes))
        self._align(a, b, *(side for ids, sizes in sides for side in (ids[np.repeat(self.same, sizes)], sizes * self.same)))

    def _align(self, a: ByteTokens, b: PieceTokens, a_ids: np.ndarray, a_sizes: np.ndarray, b_ids: np.ndarray,
               b_sizes: np.ndarray) -> None:
        (_, a_ends, unit_ends), (_, b_ends, _) = _spelled(a.spelled, a_ids, a_sizes), _spelled(b.spelled, b_ids, b_sizes)
        a_cuts = shared_ends(a_ends, b_ends)
        cuts = a_ends[a_cuts]
        b_cuts = np.searchsorted(b_ends, cuts)
        # Each stretch between neighbouring ends of either kind is covered by one token of each: a link.
        ends = np.union1d(a_ends, b_ends)
        self.links = (a_ids[np.searchsorted(a_ends, ends)] * len(b.spelled) + b_ids[np.searchsorted(b_ends, ends)]).astype(np.int32)
        self.n_a, self.n_b = a_sizes, b_sizes
        self.n_groups, self.n_links = (np.diff(np.searchsorted(found, unit_ends, "right"), prepend=0) for found in (cuts, ends))
        # The tokens of both sides, group by group, as text: each number with the sign that follows it.
        a_last, b_last = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
        a_last[a_cuts] = b_last[b_cuts] = 1
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        order = np.empty(len(a_ids) + len(b_ids), np.int64)
        order[np.arange(len(a_ids)) + np.append(0, b_cuts + 1)[a_group]] = 2 * a_ids + a_last
        order[np.arange(len(b_ids)) + (a_cuts + 1)[b_group]] = 2 * (len(a.spelled) + b_ids) + b_last
        text, at = utf8_of_bytes(_numbers(len(a.spelled), len(b.spelled)).take(pa.array(order)))
        stops = at[np.append(0, np.cumsum(a_sizes + b_sizes))]
        self.text = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(a_sizes), [
            None, pa.py_buffer(stops.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(text))])


@lru_cache(maxsize=1)
def _numbers(n_a: int, n_b: int) -> pa.Array:
    """Each id as a decimal with a comma, and with the sign that ends its side of a group."""
    return pa.array([f"{i}{sign}".encode() for n, last in ((n_a, "|"), (n_b, ";")) for i in range(n) for sign in (",", last)],
                    pa.large_binary())


def _gathered(values: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The values of each coded unit in a row; unit k has ``sizes[k]`` values."""
    lists = pa.LargeListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int64()), pa.array(values))
    return lists.take(pa.array(codes)).flatten().to_numpy()


def _aligned(byte_path: str, piece_path: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = tokenizers(byte_path, piece_path)
        for batch in text_slices(batches):
            texts = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
            units, codes, n_units = _units(texts)
            found = AlignedUnits(units, a, b)
            text_of = np.repeat(np.arange(len(texts)), n_units)
            whole = pc.greater(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).copy()
            whole[text_of[~found.same[codes]]] = False
            codes, text_of = codes[whole[text_of]], text_of[whole[text_of]]
            n_units = np.where(whole, n_units, 0)

            def total(of_unit: np.ndarray) -> np.ndarray:
                return np.bincount(text_of, weights=of_unit[codes], minlength=len(texts)).astype(np.int64)

            n_links = total(found.n_links)
            groups, at = utf8_of_bytes(found.text.take(pa.array(codes)))
            stops = at[np.append(0, np.cumsum(n_units))]
            # Every text ends with a sign that parts groups; it is cut off.
            spelled = [groups[p:max(p, q - 1)].tobytes() for p, q in zip(stops[:-1], stops[1:])]
            keys = np.repeat(np.arange(len(texts)), n_links) << 31 | _gathered(found.links, found.n_links, codes)
            keys, times = np.unique(keys, return_counts=True)
            per_text = pa.array(np.searchsorted(keys, np.arange(len(texts) + 1) << 31).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), *(pa.array(n) for n in (total(found.n_a), total(found.n_b), total(found.n_groups), n_links)),
                pa.array(spelled, pa.binary()).cast(pa.string()),
                *(pa.ListArray.from_arrays(per_text, pa.array(v.astype(np.int32))) for v in (keys & (2 ** 31 - 1), times))],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "times"])
    return run


def aligned_tokens(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """How the tokens of two tokenizers lie on each text of ``docs`` (doc_id, text), one row per row.

    ``groups`` lists the groups of tokens that cover the same bytes, as ``a1,a2|b1;a3|b2,b3`` with the
    ids of the first tokenizer before the bar. A link is a pair of overlapping tokens: ``links`` has the
    distinct ones of the text as first id * vocabulary size of the second + second id, and ``times`` how
    often each occurs. Texts that are null, empty or not spelled back exactly by both tokenizers have no
    tokens. The paths name tokenizer files that every executor can read. Rows that share a doc_id are
    aligned one by one; other columns are left out; an empty table gives no rows.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_aligned(byte_tokenizer, piece_tokenizer), ALIGNED.format(id_type))


def linked_ids(aligned: DataFrame, n_second: int) -> DataFrame:
    """``link, n, best``: how often ids are linked in all texts, and whether no id is linked more often with the second one."""
    counts = (aligned.select(F.explode(F.arrays_zip("links", "times")).alias("l"))
              .groupBy(F.col("l.links").alias("link")).agg(F.sum("l.times").alias("n")))
    counts = stored(counts.withColumn("second", F.col("link") % n_second), "linked-ids")
    highest = counts.groupBy("second").agg(F.max("n").alias("highest"))     # one row per id of a vocabulary
    return (counts.join(F.broadcast(highest), "second")
            .select("link", "n", (F.col("n") == F.col("highest")).alias("best")))


def with_link_counts(aligned: DataFrame, n_second: int) -> DataFrame:
    """Stored ``aligned`` rows with ``count_sum``, the corpus-wide counts of all their links, and ``n_best``.

    ``n_best`` is the number of links that are the most frequent ones of their second id, ties included.
    """
    aligned = aligned.withColumn("row", F.monotonically_increasing_id())
    aligned = stored(aligned, "aligned")
    links = aligned.select("row", F.explode(F.arrays_zip("links", "times")).alias("l")).select("row", "l.*")
    counts = broadcast_if_small(linked_ids(aligned, n_second), BROADCAST_PAIRS)
    sums = (links.join(counts, F.col("links") == F.col("link")).groupBy("row")
            .agg(F.sum(F.col("n") * F.col("times")).alias("count_sum"),
                 F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best")))
    return aligned.drop("links", "times").join(sums, "row", "left").drop("row").fillna(0, ["count_sum", "n_best"])


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts, groups and links of every document under two public tokenizers, with a digest of its groups."""
    byte_path, piece_path = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER))
    aligned = aligned_tokens(read_table(spark, folder, "documents"), byte_path, piece_path)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"),
                               len(tokenizers(byte_path, piece_path)[1].spelled))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
