"""Nearest neighbours by inner product, found by counting collisions.

Vectors are projected on random lines, and each line keeps its vectors in
sorted order.  A query looks at a window around its own projection on every
line and counts how often it meets each vector there.  The windows widen step
by step, which stands for hashing again with wider buckets.  Vectors that are
met on enough lines are verified by their exact inner product.  The search
ends once enough verified vectors are closer than the windows' reach.

Vectors of like length are indexed together, with one more component that
makes them equally long; the largest inner product is then the smallest
distance.  The index consists of blocks of bounded size, and every block of
queries meets every block of vectors once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.common import stored
from millrace.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINES = 32
#: Share of the lines on which a vector must be met to be verified.
THRESHOLD = 0.5
#: Half the first window, the factor by which windows widen, and half a window as a multiple of its radius.
FIRST, WIDEN, WIDTH = 0.15, 2.7, 1.36
#: A search may end with vectors this many times as far away as the radius.
RATIO = 1.7
BLOCK, QUERIES = 16_384, 2_048


class CollisionIndex:
    """Sorted projections of up to 65,536 vectors, given as the rows of a matrix."""

    def __init__(self, vectors: np.ndarray, lines: int = LINES, seed: int = 0):
        self.vectors, self._short = vectors, vectors.astype(np.float32)
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self._longest = np.sqrt(squares.max())
        rest = np.sqrt(np.maximum(1 - squares / self._longest**2, 0))
        self._lines = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, lines))
        places = (vectors / self._longest) @ self._lines[:-1] + rest[:, None] * self._lines[-1]
        self._order = np.argsort(places, axis=0).T.astype(np.uint16)
        self._places = np.sort(places, axis=0).T.copy()

    def search(self, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query the rows found, best first, and their inner products."""
        lengths = np.sqrt(np.einsum("ij,ij->i", queries, queries))
        at = (queries / lengths[:, None]) @ self._lines[:-1]
        steps, half = [], FIRST
        while not steps or half <= 2 * 2 * WIDTH:
            steps.append((half, *(np.stack([np.searchsorted(p, a, side) for p, a in zip(self._places, edge.T, strict=True)], 1)
                                  for edge, side in ((at - half, "left"), (at + half, "right")))))
            half *= WIDEN
        for row, query in enumerate(queries):
            yield self._search(query, lengths[row] * self._longest, [(h, low[row], high[row]) for h, low, high in steps], k)

    def _search(self, query, scale, steps, k):
        count, size = np.zeros(len(self.vectors), np.int64), len(self.vectors)
        low, high, short = None, None, query.astype(np.float32)
        for half, start, end in steps:
            if low is None:
                met = [o[i:j] for o, i, j in zip(self._order, start, end, strict=True)]
            else:  # only what the wider windows add
                met = [o[i:j] for o, i, j in zip(self._order, start, low, strict=True)]
                met += [o[i:j] for o, i, j in zip(self._order, high, end, strict=True)]
            count += np.bincount(np.concatenate(met), minlength=size)
            low, high = start, end
            rows = np.flatnonzero(count >= THRESHOLD * len(self._order))
            if len(rows) < min(k, size):
                continue
            products = self._short[rows] @ short
            reach = RATIO * half / WIDTH
            near = products >= scale * (1 - reach * reach / 2)
            if near.sum() >= k:
                break
        else:
            rows = np.arange(size)
            products = self._short @ short
        # Single precision tells who may be among the best; these are compared in double precision.
        if len(rows) > k:
            rows = rows[products >= np.partition(products, -k)[-k] - 1e-5 * scale]
        products = np.einsum("ij,j->i", self.vectors[rows], query)
        best = np.lexsort((rows, -products))[:k]
        return rows[best], products[best]


def usable(vector: str | Column) -> Column:
    """Whether a vector can take part: not null, finite in all components and not all zero."""
    column = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))


def _packed(key: str):
    """Rows (key, vector) to rows (keys, matrix) of bounded size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limit = BLOCK if key == "ids" else QUERIES
        keys, parts, held = [], [], 0

        def block():
            return pa.RecordBatch.from_arrays(
                [pa.array([[k for part in keys for k in part.to_pylist()]], pa.list_(keys[0].type)),
                 pa.array([np.concatenate(parts).tobytes()], pa.binary())], ["keys", "matrix"])

        for batch in batches:
            for start in range(0, len(batch), limit):
                part = batch.slice(start, limit)
                if held and held + len(part) > limit:
                    yield block()
                    keys, parts, held = [], [], 0
                keys.append(part.column(0))
                parts.append(part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64))
                held += len(part)
        if held:
            yield block()

    return run


def _searcher(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, index = None, None
        for batch in batches:
            for block, ids, matrix, keys, queries in zip(*batch.columns, strict=True):
                if block.as_py() != last:
                    last, index = block.as_py(), CollisionIndex(np.frombuffer(matrix.as_py()).reshape(len(ids), -1))
                found = list(index.search(np.frombuffer(queries.as_py()).reshape(len(keys), -1), k))
                rows = np.concatenate([f[0] for f in found])
                yield pa.RecordBatch.from_arrays(
                    [keys.values.take(pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))),
                     ids.values.take(pa.array(rows)), pa.array(np.concatenate([f[1] for f in found]))],
                    ["query", "ids", "score"])

    return run


def nearest_by_product(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for every query the ``k`` vectors found with the largest inner product.

    Both tables have the columns ``id`` and ``vector``.  A query never finds
    its own id; ties go to smaller ids.  Vectors that aren't :func:`usable`, or
    are of another length than most, take no part.  Of equal vectors only the
    ``k + 1`` smallest ids can be in a result, so only these are carried along.
    """
    spark = vectors.sparkSession
    vectors, queries = (df.where(usable("vector")).select("id", F.col("vector").cast("array<double>").alias("vector"))
                        for df in (vectors, queries))
    width = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors, queries = (df.where(F.size("vector") == width.n) for df in (vectors, queries))

    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = vectors.withColumn("nth", first).where(F.col("nth") <= k + 1).groupBy("vector").agg(
        F.sort_array(F.collect_list("id")).alias("ids"))
    distinct = stored(distinct.select("ids", "vector"), "distinct-vectors")
    asked = stored(queries.select("id", F.md5(F.array_join("vector", ",")).alias("query"), "vector"), "query-vectors")
    blocks = -(-distinct.count() // BLOCK)
    by_length = distinct.repartitionByRange(max(1, blocks), F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + x * x), F.xxhash64("vector"))
    index = stored(by_length.mapInArrow(_packed("ids"), "keys array<array<long>>, matrix binary").select(
        F.monotonically_increasing_id().alias("block"), F.col("keys").alias("ids"), "matrix"), "vector-blocks")
    once = asked.groupBy("query").agg(F.first("vector").alias("vector"))
    chunks = stored(once.repartition(max(1, -(-asked.count() // QUERIES)), "query").mapInArrow(
        _packed("query"), "keys array<string>, matrix binary").select(
        F.monotonically_increasing_id().alias("chunk"), "keys", F.col("matrix").alias("queries")), "query-blocks")

    # Every block of vectors with every block of queries, each pair under a key of its own.
    n_index, n_chunks = index.count(), chunks.count()

    def place(name: str) -> Column:
        return F.row_number().over(Window.orderBy(name)) - 1  # over one row for each block

    index = index.join(index.select("block", place("block").alias("i")), "block").withColumn(
        "j", F.explode(F.sequence(F.lit(0), F.lit(max(n_chunks, 1) - 1))))
    chunks = chunks.join(chunks.select("chunk", place("chunk").alias("j")), "chunk").withColumn(
        "i", F.explode(F.sequence(F.lit(0), F.lit(max(n_index, 1) - 1))))
    pairs = index.join(chunks.hint("shuffle_hash"), ["i", "j"]).select("block", "ids", "matrix", "keys", "queries")
    found = pairs.mapInArrow(_searcher(k + 1), "query string, ids array<long>, score double")

    # The best of all blocks, then back to ids.
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.get("ids", F.lit(0)))
    found = found.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k + 1)
    rows = asked.select("id", "query").join(found, "query").select(
        F.col("id").alias("query_id"), F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base: str, every: int = 20) -> DataFrame:
    """The 20 nearest embeddings of each one whose id is divisible by ``every``."""
    vectors = read_table(spark, base, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_by_product(vectors, vectors.where(F.col("id") % every == 0))
