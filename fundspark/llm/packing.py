"""Packing of tokenised documents into sequences of fixed length, online and in bounded space.

A task keeps a fixed number of open windows. A document first fills whole windows of its own;
its tail goes to the open window that it fills best. When it fits none, the fullest window is
topped up with the start of the tail and emitted. What is left open in the end is merged, first
within each task and then over all tasks, so only the last sequence of a collection is padded.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.llm.store import stored
from fundspark.llm.words import text_slices, word_codes
from fundspark.tables import read_table

SEQUENCE_TOKENS = 2048
OPEN_WINDOWS = 16
END_ID = 1
CACHED_PARTS = 300_000
#: Larger slices than elsewhere: the more text at once, the fewer distinct words to look up.
SLICE_BYTES = 3_000_000
TOKENIZER_FILE = "word_bpe_49k.json"
#: Tasks whose last windows meet in one task of the next merge.
MERGED_TASKS = 512
PIECES = ("doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long, "
          "finished boolean")
_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                    ("finished", pa.bool_())])


class WordEncoder:
    """Token ids of texts from a tokenizer that never joins words over white space.

    Each distinct word is looked up once per slice of texts. Punctuation behind a letter is a
    token of its own for such a tokenizer, so words part there and the parts are remembered, up to
    a fixed number. Runs of letters are encoded in one call, and their ids part after each token
    that ends a word.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _one_by_one(self, parts: list[str]) -> None:
        for at in range(0, len(parts), 10_000):
            some = parts[at:at + 10_000]
            for part, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.known[part] = np.array(found.ids, np.int32).tobytes()

    def _letter_runs(self, parts: list[str]) -> None:
        for at in range(0, len(parts), 10_000):
            some = parts[at:at + 10_000]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, np.int32)
            cuts = (np.flatnonzero(self.ends[ids]) + 1) * 4
            if len(cuts) != len(some):      # some letter became two words when normalised
                self._one_by_one(some)
                continue
            data, begin = ids.tobytes(), 0
            for part, end in zip(some, cuts.tolist()):
                self.known[part] = data[begin:end]
                begin = end

    def _lists(self, parts: list[str]) -> pa.ListArray:
        """The ids of each part of a word."""
        if len(self.known) > CACHED_PARTS:
            self.known.clear()
        new = [part for part in parts if part not in self.known]
        self._letter_runs([part for part in new if part.isalpha()])
        self._one_by_one([part for part in new if not part.isalpha()])
        ids = [self.known[part] for part in parts]
        ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids))) // 4
        return pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), np.frombuffer(b"".join(ids), np.int32))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, an end id after each, and the number of ids per text."""
        words, codes, n_words = word_codes(texts)
        # Names of special tokens count as they are written; other words are encoded in lower case.
        special = pc.match_substring(words, "<|")
        words = pc.if_else(special, words, pc.ascii_lower(words))
        split = pc.extract_regex(words, r"(?s)^(?P<body>.*\pL)(?P<tail>[[:punct:]]+)$")
        apart = pc.and_not(split.is_valid(), special)
        body = pc.if_else(apart, pc.struct_field(split, "body").cast(words.type), words).dictionary_encode()
        tail = pc.struct_field(split, "tail").cast(words.type).filter(apart).dictionary_encode()
        parts = self._lists(body.dictionary.to_pylist() + tail.dictionary.to_pylist())
        # A word with a tail is the two parts in a row, and the end of a text is a word behind all others.
        apart = apart.to_numpy(zero_copy_only=False)
        n_parts = 1 + apart.astype(np.int32)
        last = np.cumsum(n_parts)
        of_word = np.empty(last[-1] if len(last) else 0, np.int32)
        of_word[last - n_parts] = body.indices.to_numpy()
        of_word[last[apart] - 1] = tail.indices.to_numpy() + len(body.dictionary)
        spelled = parts.take(pa.array(of_word))
        ends = spelled.offsets.to_numpy()[np.append(0, last)]
        ids = np.append(spelled.flatten().to_numpy(), np.int32(END_ID))
        by_word = pa.ListArray.from_arrays(np.append(ends, len(ids)).astype(np.int32), ids)
        codes = np.insert(codes, np.cumsum(n_words), len(words))
        found = by_word.take(pa.array(codes))
        stops = found.offsets.to_numpy()[np.cumsum(n_words + 1)]
        return found.flatten().to_numpy(), np.diff(np.append(0, stops))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker. Its words are forgotten after each task."""
    return WordEncoder(path)


class Packer:
    """The open windows of one task. A piece is (doc_id, start, ids, doc_tokens)."""

    def __init__(self, level: int, capacity: int = SEQUENCE_TOKENS, windows: int = OPEN_WINDOWS) -> None:
        self.capacity, self.windows, self.open, self.rows = capacity, windows, [], []
        self.next_id = (level << 56) | (TaskContext.get().partitionId() << 32 if TaskContext.get() else 0)

    def emit(self, pieces: list, finished: bool = True) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, ids, total, self.next_id, offset, finished))
            offset += len(ids)
        self.next_id += 1

    def add(self, doc_id: int, start: int, ids: np.ndarray, total: int) -> None:
        while len(ids) >= self.capacity:
            self.emit([(doc_id, start, ids[:self.capacity], total)])
            ids, start = ids[self.capacity:], start + self.capacity
        while len(ids):
            fitting = [w for w in self.open if w[0] >= len(ids)]
            if fitting:
                window = min(fitting, key=lambda w: w[0])
            elif len(self.open) < self.windows:
                window = [self.capacity, []]
                self.open.append(window)
            else:
                window = min(self.open, key=lambda w: w[0])
            size = min(len(ids), window[0])
            window[1].append((doc_id, start, ids[:size], total))
            window[0] -= size
            ids, start = ids[size:], start + size
            if not window[0]:
                self.open.remove(window)
                self.emit(window[1])

    def close(self, last: bool) -> None:
        """Merge the open windows; at most one is not full, which the next merge takes on."""
        pieces = [piece for _, window in sorted(self.open, key=lambda w: w[0]) for piece in window]
        self.open, self.windows = [], 1
        for piece in pieces:
            self.add(*piece)
        for _, window in self.open:
            self.emit(window, finished=last)

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * len(_ARROW)
        columns[2] = [ids.astype("<u4").tobytes() for ids in columns[2]]
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)


def _pack_documents(tokenizer: str, last: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(level=0)
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            ids, sizes = word_encoder(tokenizer).encode(batch.column("text"))
            ends = np.cumsum(sizes)
            for doc_id, end, size in zip(batch.column("doc_id").to_pylist(), ends, sizes):
                packer.add(doc_id, 0, ids[end - size:end].copy(), int(size))
            yield packer.batch()
        # A worker is used again by later tasks of any kind, which need its memory.
        word_encoder(tokenizer).known.clear()
        packer.close(last)
        yield packer.batch()
    return run


def _merge_pieces(level: int, last: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(level, windows=1)
        for batch in batches:
            for doc_id, start, ids, total in zip(*(batch.column(c).to_pylist()
                                                   for c in ("doc_id", "start", "ids", "doc_tokens"))):
                packer.add(doc_id, start, np.frombuffer(ids, "<u4"), total)
            yield packer.batch()
        packer.close(last)
        yield packer.batch()
    return run


def packed_sequences(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pieces of the documents (doc_id, text) in packed sequences of at most 2048 tokens.

    ``doc_id, start, ids, doc_tokens, sequence_id, offset``: the ids of one piece, where it
    begins in its document and in its sequence, and the number of ids of the document. ``ids`` holds
    little-endian unsigned 32-bit numbers, as ``numpy.frombuffer(ids, "<u4")`` reads them. A
    document ends with id 1; a null or empty text is that id alone. Each id lies in exactly one
    piece, and the pieces of a sequence follow each other without a gap. ``tokenizer`` is the
    path of a tokenizer file that every executor can read. Rows that share a doc_id are packed
    one by one. An empty table gives no pieces.
    """
    source = docs.select("doc_id", "text")
    tasks, level = source.rdd.getNumPartitions(), 0
    rows = stored(source.mapInArrow(_pack_documents(tokenizer, tasks == 1), PIECES), "packed")
    done = rows.where("finished")
    while tasks > 1:
        tasks, level = -(-tasks // MERGED_TASKS), level + 1
        rows = stored(rows.where("not finished").repartition(tasks)
                      .mapInArrow(_merge_pieces(level, tasks == 1), PIECES), "merged")
        done = done.unionByName(rows.where("finished"))
    return done.drop("finished")


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with ``length`` (number of ids) and ``ids_crc32`` in place of their ids."""
    return pieces.select("doc_id", "start", F.expr("octet_length(ids) div 4").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def default_tokenizer() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place and checksum of every piece of every document in the packed sequences."""
    return piece_checksums(packed_sequences(read_table(spark, folder, "documents"), default_tokenizer()))
