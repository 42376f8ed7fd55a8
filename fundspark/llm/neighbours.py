"""Nearest neighbours by inner product along shifted Hilbert curves.

Vectors are projected to a few dimensions and ordered along several Hilbert curves, each with its
own projection and shift; Spark range-partitions every ordering. A query meets the rows around its
place on each curve, and the best of all curves give it a first list and a bound. Blocks of the
first curve that could still hold a nearer row, by their centre and radius, are then searched too,
so the lists are exact: on clustered vectors most blocks are ruled out, on unstructured ones few.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fundspark.llm.store import stored
from fundspark.tables import read_table

NEIGHBOURS = 20
CURVES, PROJECTED, BITS = 4, 8, 7
BLOCK_ROWS, QUERY_BLOCK_ROWS = 1024, 2048
FOUND = "query_id long, vec_id long, score double"


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of integer points (rows) below 2**bits in every dimension."""
    x = points.astype(np.int64).T.copy()
    n, top = len(x), 1 << (bits - 1)
    level = top
    while level > 1:                                   # undo the turns of the sub-cubes, coarse to fine
        low = level - 1
        for i in range(n):
            turned = (x[i] & level) > 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(turned, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
        level >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip, level = np.zeros_like(x[0]), top
    while level > 1:
        flip = np.where(x[n - 1] & level, flip ^ (level - 1), flip)
        level >>= 1
    x ^= flip
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            keys = (keys << 1) | ((x[i] >> bit) & 1)
    return keys


def curve_places(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Hilbert keys of vectors on one curve, from its seeded projection of their directions and shift."""
    rng = np.random.default_rng(curve)
    axes = np.linalg.qr(rng.normal(size=(vectors.shape[1], vectors.shape[1])))[0][:, :PROJECTED]
    shift = rng.uniform(0, 0.25, PROJECTED if PROJECTED <= vectors.shape[1] else vectors.shape[1])
    flat = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) @ axes * np.sqrt(vectors.shape[1])
    cells = np.clip((flat / 6 + 0.5) * 0.75 + shift, 0, 1 - 1e-9) * (1 << BITS)
    return hilbert_keys(cells.astype(np.int64))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            vectors = _matrix(batch.column("embedding"))
            for curve in range(CURVES):
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(np.full(len(vectors), curve, np.int32)), pa.array(curve_places(vectors, curve))],
                    names=["vec_id", "is_query", "embedding", "curve", "place"])


def nearest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int,
            least: np.ndarray | None = None) -> pa.RecordBatch:
    """The ``k`` rows of largest inner product for each query, ties to smaller ids, not below ``least``."""
    # One summation order for every pair, so that equal vectors score exactly alike.
    scores = np.einsum("ij,kj->ik", queries, rows)
    scores[query_ids[:, None] == row_ids[None, :]] = -np.inf
    bound = np.partition(scores, -k, axis=1)[:, -k] if len(rows) > k else np.full(len(queries), -np.inf)
    if least is not None:
        bound = np.maximum(bound, least)
    q, r = np.nonzero((scores >= bound[:, None]) & (scores > -np.inf))
    order = np.lexsort((row_ids[r], -scores[q, r], q))
    q, r = q[order], r[order]
    nth = np.arange(len(q)) - np.searchsorted(q, q)
    q, r = q[nth < k], r[nth < k]
    return pa.RecordBatch.from_arrays([pa.array(query_ids[q]), pa.array(row_ids[r]), pa.array(scores[q, r])],
                                      names=["query_id", "vec_id", "score"])


def _around(k: int):
    """Searches the blocks before, at and after each query's place in a sorted partition."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def search(at: int) -> Iterator[pa.RecordBatch]:
            ids, query, vectors = held[at]
            if query.any():
                near = held[max(0, at - 1):at + 2]
                yield nearest(vectors[query], ids[query], np.concatenate([b[2] for b in near]),
                              np.concatenate([b[0] for b in near]), k)

        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                held.append((part.column("vec_id").to_numpy(), part.column("is_query").to_numpy(zero_copy_only=False),
                             _matrix(part.column("embedding"))))
                if len(held) > 1:
                    yield from search(len(held) - 2)
                held = held[-2:]
        if held:
            yield from search(len(held) - 1)
    return run


def _blocks(size: int):
    """Blocks of consecutive rows with their centre and the largest distance from it."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                vectors = _matrix(part.column("embedding"))
                centre = vectors.mean(axis=0)
                yield pa.RecordBatch.from_pylist([{
                    "ids": part.column("vec_id").to_pylist(), "vectors": vectors.tobytes(), "centre": centre.tolist(),
                    "radius": float(np.linalg.norm(vectors - centre, axis=1).max()),
                    "least": part.column("least").to_pylist()}], schema=pa.schema([
                        ("ids", pa.list_(pa.int64())), ("vectors", pa.binary()), ("centre", pa.list_(pa.float64())),
                        ("radius", pa.float64()), ("least", pa.list_(pa.float64()))]))
    return run


def _search_blocks(k: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(batch.num_rows):
                q_ids, q, least, r_ids, r = (batch.column(c)[pair] for c in ("q_ids", "q_vectors", "least", "r_ids", "r_vectors"))
                q_ids, r_ids = q_ids.values.to_numpy(), r_ids.values.to_numpy()
                yield nearest(np.frombuffer(q.as_py()).reshape(len(q_ids), -1), q_ids,
                              np.frombuffer(r.as_py()).reshape(len(r_ids), -1), r_ids, k, least.values.to_numpy())
    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    order = W.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest other rows of every query.

    ``vectors`` has vec_id (unique) and embedding. Nearness is the inner product in double
    precision; equal scores go to the smaller vec_id. Fewer rows than ``k`` give all of them.
    Vectors that are null, all zero, hold null or non-finite components, or differ in length
    from most others take no part.
    """
    finite = F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v))
    sound = (vectors.where(finite & F.exists("embedding", lambda v: v != 0))
             .select("vec_id", F.coalesce(is_query, F.lit(False)).alias("is_query"),
                     F.col("embedding").cast("array<double>").alias("embedding")))
    usual = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    keyed = stored(sound.where(F.size("embedding") == usual["n"])
                   .mapInArrow(_keyed, "vec_id long, is_query boolean, embedding array<double>, curve int, place long")
                   .repartitionByRange("curve", "place").sortWithinPartitions("curve", "place", "vec_id"), "curves")
    near = stored(_best(keyed.repartitionByRange("curve", "place").sortWithinPartitions("curve", "place", "vec_id")
                        .mapInArrow(_around(k), FOUND), k), "near")
    bounds = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    block = "ids array<long>, vectors binary, centre array<double>, radius double, least array<double>"
    first = keyed.where("curve = 0").withColumn("least", F.lit(0.0))
    rows = first.repartitionByRange("place").sortWithinPartitions("place").mapInArrow(_blocks(BLOCK_ROWS), block)
    asked = (first.drop("least").where("is_query").join(bounds, "vec_id", "left")
             .withColumn("least", F.coalesce("least", F.lit(float("-inf")))))
    asked = asked.coalesce(1 + near.select("query_id").distinct().count() // QUERY_BLOCK_ROWS) \
        .sortWithinPartitions("place").mapInArrow(_blocks(QUERY_BLOCK_ROWS), block)

    def dot(a: str, b: str) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, v: s + v)

    q = stored(asked.select(F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"), F.col("centre").alias("q_centre"),
                            F.col("radius").alias("q_radius"), "least"), "query-blocks")
    r = stored(rows.select(F.col("ids").alias("r_ids"), F.col("vectors").alias("r_vectors"), F.col("centre").alias("r_centre"),
                           F.col("radius").alias("r_radius")), "row-blocks")
    reach = (dot("q_centre", "r_centre") + F.sqrt(dot("q_centre", "q_centre")) * F.col("r_radius")
             + F.sqrt(dot("r_centre", "r_centre")) * F.col("q_radius") + F.col("q_radius") * F.col("r_radius"))
    # The stated queries meet all rows block by block; blocks out of reach are left out.
    pairs = q.join(r, reach >= F.array_min("least") - 1e-9)
    rest = pairs.select("q_ids", "q_vectors", "least", "r_ids", "r_vectors").mapInArrow(_search_blocks(k), FOUND)
    return _best(near.select("query_id", "vec_id", "score").unionByName(rest), k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
