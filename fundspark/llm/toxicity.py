"""Toxic spans and document scores from a linear-chain conditional random field.

Labels mark whole documents, so tokens are labelled first: character runs that occur in toxic
documents far more often than chance allows, and hardly elsewhere, mark the toxic tokens of those
documents. A two-state chain is then trained on these tokens; each word's state score adds the
weights of its character runs, so unseen forms of a stem are recognised. Forward-backward
marginals give the probability that each token is toxic, and a document scores by its
most toxic token and the expected number of toxic ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.llm.store import stored
from fundspark.llm.words import labelled_sample, text_slices, utf8, word_codes
from fundspark.tables import read_table

#: Bounds of the labelled samples that the model is fitted on, per class.
TOXIC_ROWS, CLEAN_ROWS = 2000, 4000
RUN_BYTES, SLOTS = (4, 6, 8), 1 << 20
CONTEXT, STEPS, RATE, DECAY = 8, 50, 0.3, 1e-3
THRESHOLD = 0.3
WORD = re.compile(r"[^ \t-\r]+")


def character_runs(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the byte runs of each lower-case word with a leading blank, and their words."""
    data, at = utf8(pc.utf8_lower(words))
    sizes = np.diff(at) + 1
    ends = np.cumsum(sizes)
    padded = np.full(int(ends[-1]) if len(ends) else 0, 32, np.uint64)
    inner = np.ones(len(padded), bool)
    inner[ends - sizes] = False
    padded[inner] = data
    owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    slots, owners, hashed = [], [], padded
    for size in range(2, max(RUN_BYTES) + 1):
        hashed = hashed[:-1] * np.uint64(0x100000001B3) + padded[size - 1:] if len(hashed) else hashed
        if size in RUN_BYTES and len(hashed):
            whole = owner[size - 1:] == owner[:len(hashed)]
            mixed = hashed[whole] * np.uint64(0x9E3779B97F4A7C15)
            slots.append((mixed >> np.uint64(44)).astype(np.int32))
            owners.append(owner[:len(hashed)][whole])
    if not slots:
        return np.empty(0, np.int32), np.empty(0, np.int32)
    return np.concatenate(slots), np.concatenate(owners)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of character runs, the bias of the toxic state, log transition weights, and the
    weights of a document's evidence (see ``evidence``)."""

    weights: np.ndarray
    bias: float
    moves: np.ndarray
    document: np.ndarray | None = None

    def word_scores(self, words: pa.Array) -> np.ndarray:
        slots, owner = character_runs(words)
        return np.bincount(owner, self.weights[slots], len(words)) + self.bias


def _messages(scores: np.ndarray, first: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Forward log odds of the toxic state for chains laid end to end.

    Every token is updated from its predecessor at once until no message changes. Influence
    fades from token to token, so a few rounds suffice whatever the length of the texts.
    """
    m, odds = np.exp(moves), scores.copy()
    while len(odds):
        before = np.exp(np.clip(np.roll(odds, 1), -50, 50))
        step = scores + np.where(first, 0.0, np.log((m[0, 1] + m[1, 1] * before) / (m[0, 0] + m[1, 0] * before)))
        change, odds = np.abs(step - odds).max(), step
        if change < 1e-6:
            break
    return odds


def marginals(scores: np.ndarray, n_words: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Probability of the toxic state for each token of texts laid end to end."""
    first, last = np.zeros(len(scores), bool), np.zeros(len(scores), bool)
    ends = np.cumsum(n_words)[n_words > 0]
    first[ends - n_words[n_words > 0]] = True
    last[ends - 1] = True
    forward = _messages(scores, first, moves)
    backward = _messages(scores[::-1], last[::-1], moves.T)[::-1]
    return 1 / (1 + np.exp(-np.clip(forward + backward - scores, -50, 50)))


def evidence(toxic: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Per text: one, the log odds of its most toxic token, and the log of its expected toxic tokens."""
    top, total, full = np.full(len(n_words), 1e-6), np.zeros(len(n_words)), n_words > 0
    if full.any():
        starts = (np.cumsum(n_words) - n_words)[full]
        top[full] = np.clip(np.maximum.reduceat(toxic, starts), 1e-6, 1 - 1e-6)
        total[full] = np.add.reduceat(np.where(toxic > 0.05, toxic, 0.0), starts)
    return np.stack([np.ones(len(top)), np.log(top / (1 - top)), np.log(total + 0.05)], axis=1)


def _fit_documents(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic weights of the evidence by Newton steps with a small ridge."""
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (toxic - p) - 0.1 * weights
        curve = (features * (p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(len(weights))
        weights = weights + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return weights


def _toxic_runs(distinct: pa.Array, codes: np.ndarray, n_words: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Slots that mark toxic documents: greedily the run that covers most documents not yet covered."""
    slots, owner = character_runs(distinct)
    order = np.argsort(owner, kind="stable")
    slots, starts = slots[order], np.searchsorted(owner[order], np.arange(len(distinct) + 1))
    del owner, order
    in_clean, in_toxic, runs_of = np.zeros(SLOTS, np.int64), np.zeros(SLOTS, np.int64), []
    for codes_of, is_toxic in zip(np.split(codes, np.cumsum(n_words)[:-1]), toxic):
        words = np.unique(codes_of)
        here = np.unique(np.concatenate([slots[starts[w]:starts[w + 1]] for w in words] or [slots[:0]]))
        (in_toxic if is_toxic else in_clean)[here] += 1
        if is_toxic:
            runs_of.append(here)
    # A marking run is this many times as frequent in toxic documents, and not by chance.
    lift = (in_toxic + 0.1) / toxic.sum() / ((in_clean + 0.1) / (~toxic).sum())
    strong = (lift > 5) & (in_toxic * np.log(np.maximum(lift, 1)) > np.log(SLOTS))
    uncovered = [here[strong[here]] for here in runs_of]
    chosen: list[int] = []
    while uncovered:
        counts = np.bincount(np.concatenate(uncovered), minlength=SLOTS)
        best = int((counts * np.log(np.maximum(lift, 1))).argmax())
        if counts[best] < 2:
            break
        chosen.append(best)
        uncovered = [p for p in uncovered if best not in p]
    return np.array(chosen, np.int64)


def _segments(labels: np.ndarray, n_words: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Token positions of training windows around toxic tokens, and as many elsewhere; -1 pads."""
    toxic = np.flatnonzero(labels)
    centres = np.concatenate([toxic, rng.integers(0, len(labels), 3 * len(toxic) + 2000)])
    text_of = np.repeat(np.arange(len(n_words)), n_words)
    places = centres[:, None] + np.arange(-CONTEXT, CONTEXT + 1)
    inside = (places >= 0) & (places < len(labels))
    places = np.where(inside, places, 0)
    return np.where(inside & (text_of[places] == text_of[centres][:, None]), places, -1)


def train_chain(distinct: pa.Array, codes: np.ndarray, labels: np.ndarray, n_words: np.ndarray,
                seed: int = 0) -> ToxicityModel:
    """Maximum-likelihood chain weights from labelled tokens, by adaptive gradient steps."""
    places = _segments(labels, n_words, np.random.default_rng(seed))
    real = places >= 0
    used, codes = np.unique(codes[places], return_inverse=True)
    distinct, places = distinct.take(pa.array(used)), np.where(real, places, 0)
    slots, owner = character_runs(distinct)
    word, truth = codes.reshape(places.shape), np.where(real, labels[places], 0).astype(float)
    weights, bias, moves = np.zeros(SLOTS), -2.0, np.zeros((2, 2))
    squares = [np.full(SLOTS, 1e-6), 1e-6, np.full((2, 2), 1e-6)]
    # Windows are cut to their real tokens: padding stands only before and after them.
    sizes = real.sum(axis=1)
    flat_word, flat_truth = word[real], truth[real]
    ends = np.cumsum(sizes)
    joined = np.ones(len(flat_word), bool)
    joined[ends - sizes] = False
    follow = np.flatnonzero(joined)
    for _ in range(STEPS):
        scores = (np.bincount(owner, weights[slots], len(distinct)) + bias)[flat_word]
        first, last = ~joined, np.append(~joined[1:], True)
        forward = _messages(scores, first, moves)
        backward = _messages(scores[::-1], last[::-1], moves.T)[::-1]
        odds = np.clip(forward + backward - scores, -50, 50)
        error = flat_truth - 1 / (1 + np.exp(-odds))
        # Pair marginals of neighbouring tokens give the gradient of the transition weights.
        left, right = np.clip(forward[follow - 1], -50, 50), np.clip(backward[follow], -50, 50)
        joint = np.stack([np.zeros(len(follow)) + moves[0, 0], right + moves[0, 1], left + moves[1, 0],
                          left + right + moves[1, 1]])
        joint = np.exp(joint - joint.max(axis=0))
        expected = (joint / joint.sum(axis=0)).mean(axis=1).reshape(2, 2)
        seen = np.bincount((2 * flat_truth[follow - 1] + flat_truth[follow]).astype(int), minlength=4).reshape(2, 2) / max(1, len(follow))
        per_word = np.bincount(flat_word, error, len(distinct)) / len(flat_word)
        steps = [np.bincount(slots, per_word[owner], SLOTS) - DECAY * weights / len(flat_word), per_word.sum(), seen - expected]
        squares = [s + g * g for s, g in zip(squares, steps)]
        weights, bias, moves = (p + RATE * g / np.sqrt(s) for p, g, s in zip((weights, bias, moves), steps, squares))
    return ToxicityModel(weights.astype(np.float32), float(bias), moves)


def fit_toxicity(labelled: DataFrame, toxic_rows: int = TOXIC_ROWS, clean_rows: int = CLEAN_ROWS) -> ToxicityModel | None:
    """Model from ``labelled`` (doc_id, text, toxic), on at most the given rows of each class.

    None if a class is missing or no character run marks the toxic documents.
    """
    known = labelled.where("text is not null and toxic is not null").select("doc_id", "text", "toxic")
    sides = [labelled_sample(known.where(F.col("toxic") == t), "doc_id", n).select("text").toArrow()["text"]
             for t, n in ((1, toxic_rows), (0, clean_rows))]
    if not all(map(len, sides)):
        return None
    texts = pa.chunked_array([c.cast(pa.large_string()) for side in sides for c in side.chunks]).combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks)
    toxic = np.arange(len(texts)) < len(sides[0])
    distinct, codes, n_words = word_codes(texts)
    runs = _toxic_runs(distinct, codes, n_words, toxic)
    slots, owner = character_runs(distinct)
    marked = np.bincount(owner, np.isin(slots, runs), len(distinct)) > 0
    labels = marked[codes] & np.repeat(toxic, n_words)
    if not labels.any():
        return None
    model = train_chain(distinct, codes, labels, n_words)
    found = marginals(model.word_scores(distinct)[codes], n_words, model.moves)
    return replace(model, document=_fit_documents(evidence(found, n_words), toxic))


def _spans(text: str, hits: np.ndarray) -> list[dict[str, int]]:
    """Begin and end, in code points, of runs of neighbouring toxic words."""
    places, spans = [m.span() for m in WORD.finditer(text)], []
    for k in hits:
        if spans and spans[-1][0] == k - 1:
            spans[-1] = (k, spans[-1][1], places[k][1])
        else:
            spans.append((k, *places[k]))
    return [{"begin": begin, "end": end} for _, begin, end in spans]


def _score(model: ToxicityModel | None):
    spans_type = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            scores, spans = np.zeros(batch.num_rows), [[]] * batch.num_rows
            if model:
                distinct, codes, n_words = word_codes(batch.column("text"))
                toxic = marginals(model.word_scores(distinct)[codes], n_words, model.moves)
                text_of = np.repeat(np.arange(batch.num_rows), n_words)
                scores = 1 / (1 + np.exp(-np.clip(evidence(toxic, n_words) @ model.document, -30, 30)))
                begins = np.cumsum(n_words) - n_words
                hits = np.flatnonzero(toxic >= 0.5)
                for doc in np.unique(text_of[hits]):
                    spans[doc] = _spans(batch.column("text")[int(doc)].as_py(), hits[text_of[hits] == doc] - begins[doc])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), pa.array(spans, spans_type)],
                                             names=["doc_id", "score", "spans"])
    return run


def toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id, score, spans`` for every document of ``docs`` (doc_id, text).

    ``score`` is the probability that the document is toxic; ``spans`` holds begin and end, in code
    points, of toxic passages. Texts without words score lowest; without a model all score 0.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _score(model), "doc_id long, score double, spans array<struct<begin:int,end:int>>")


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by checksum of the id, that no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def labelled_texts(docs: DataFrame, labels: DataFrame, toxic_rows: int = TOXIC_ROWS, clean_rows: int = CLEAN_ROWS) -> DataFrame:
    """``doc_id, text, toxic`` of at most the given rows of each class, those with the smallest hash of doc_id.

    Only ids are compared and sorted; the texts of the chosen rows are then read by a join with that
    bounded list. Labels without a text are passed over.
    """
    filled = docs.where("text is not null").select("doc_id").distinct()
    known = labels.select("doc_id", "toxic").join(filled, "doc_id", "left_semi")
    one, two = (known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
                for toxic, rows in ((1, toxic_rows), (0, clean_rows)))
    return docs.select("doc_id", "text").join(F.broadcast(stored(one.unionByName(two), "labelled")), "doc_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of those that are not held out."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    model = fit_toxicity(labelled_texts(docs, labels))
    return (toxicity(docs, model).withColumn("held_out", held_out(F.col("doc_id")))
            .select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans"))
