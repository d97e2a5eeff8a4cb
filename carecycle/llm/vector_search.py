"""Exact search for the vectors with the highest inner products.

Every block of vectors has an impact-ordered index: for each component, the
vectors sorted by its value and cut into segments. A query adds up segments from
the highest impact (positive or negative) down. What is left to add is bounded by
the impact reached, so a vector whose bound falls below the best known scores is
out for certain. Once few vectors are left, their scores are computed exactly.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecycle.llm.common import read_table
from carecycle.session import written

#: Vectors and queries that meet in one task; they bound its memory and don't change the result.
VECTORS_IN_BLOCK, QUERIES_IN_BLOCK = 8192, 16384
#: Segments of each component, and how many of them are added up between two looks at the bounds.
SEGMENTS, STEP = 32, 256
#: So few vectors are cheaper to score exactly than to bound any further.
FEW = 1024
#: Components are kept within this bound, so that the score of 100 components and more fits 64 bits.
LARGEST = 1 << 28


class ImpactIndex:
    """The vectors of a block (rows of integers) in segments of similar value for each component."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        count, size = vectors.shape
        parts = min(SEGMENTS, count)
        order = np.argsort(vectors, axis=0, kind="stable").T
        width = ceil(count / parts)
        parts = ceil(count / width)
        full = np.pad(order, ((0, 0), (0, parts * width - count)), mode="edge")
        values = np.take_along_axis(vectors.T, full, axis=1).reshape(size, parts, width)
        self.low, self.high = values[:, :, 0].astype(float), values[:, :, -1].astype(float)
        # A last segment that is not full is filled up with a row beyond the vectors.
        self.rows = np.pad(order, ((0, 0), (0, parts * width - count)), constant_values=count).reshape(-1, width)

    def best(self, query: np.ndarray, keys: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` highest inner products with the query and their keys; the smaller of equal ones' keys first."""
        count, size = self.vectors.shape
        weight = query.astype(float)[:, None]
        ends = weight * self.low, weight * self.high
        most, impact = np.maximum(*ends).ravel(), np.maximum(*np.abs(ends)).ravel()
        falling = np.argsort(-impact, kind="stable")
        left = np.full(count + 1, size)  # components of each vector not added yet
        added, known, possible = np.zeros(count + 1), -np.inf, np.arange(count)
        for at in range(0, len(falling), STEP):
            if len(possible) <= max(FEW, k):
                break
            some = falling[at:at + STEP]
            rows = self.rows[some].ravel()
            added += np.bincount(rows, np.repeat(most[some], self.rows.shape[1]), count + 1)
            left -= np.bincount(rows, minlength=count + 1)
            next_impact = impact[falling[at + STEP]] if at + STEP < len(falling) else 0.0
            bound = added[possible] + left[possible] * next_impact
            leading = possible[np.argpartition(-bound, 2 * k)[:2 * k]] if len(possible) > 2 * k else possible
            scores = self.vectors[leading] @ query
            known = max(known, np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf)
            # Sums of rounded numbers: a billionth of the largest sum is more than they can be wrong.
            possible = possible[bound + 1 + 1e-9 * size * impact.max() >= known]
        scores = self.vectors[possible] @ query
        top = np.lexsort((keys[possible], -scores))[:k]
        return scores[top], keys[possible[top]]


def _in_blocks(rows: DataFrame, block: str, blocks: int, other: str, others: int) -> DataFrame:
    """Rows dealt to blocks by their key, each copied to every block of the other side."""
    return (rows.withColumn(block, F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))


def _matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    return vectors.flatten().to_numpy().astype(np.int64).reshape(len(vectors), -1)


def best_of_blocks(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query``, ``key`` and ``score`` of the best ``k`` vectors of every block for every query.

    Both sides have a ``key`` and a ``vector`` of integers; only vectors of a query's size count.
    """
    blocks, query_blocks = (max(1, ceil(side.count() / size)) for side, size in
                            ((vectors, VECTORS_IN_BLOCK), (queries, QUERIES_IN_BLOCK)))
    dealt = [_in_blocks(vectors, "block", blocks, "queries", query_blocks),
             _in_blocks(queries, "queries", query_blocks, "block", blocks)]

    def search(some: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(some) and len(asked):
            index, keys = ImpactIndex(_matrix(some)), some["key"].to_numpy()
            for key, query in zip(asked["key"].to_pylist(), _matrix(asked)):
                scores, best = index.best(query, keys, k)
                found.append((np.full(len(best), key), best, scores))
        columns = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query", "key", "score"), columns)))

    left, right = (side.groupBy("block", "queries", F.size("vector").alias("size")) for side in dealt)
    return left.cogroup(right).applyInArrow(search, "query long, key long, score long")


def top_matches(table: DataFrame, asks: Column, k: int = 5, scale: float = 256, key: str = "vec_id",
                vector: str = "embedding") -> DataFrame:
    """The ``k`` other rows with the highest inner products for each row where ``asks`` is true.

    Components are multiplied by ``scale`` and rounded down to integers (within
    plus or minus 2 ** 28). Columns: ``query``, ``rank`` (from 1), ``key`` and
    ``score``; of equal scores the smaller key comes first. Rows with a null key, a null or
    empty vector or a component that is null or not finite take no part, repeated
    rows count once, and vectors of different sizes never match.

    Equal vectors have equal scores, so only the smallest keys of each are searched, and equal
    queries are asked once, however many copies there are.
    """
    whole = F.transform(vector, lambda x: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int"))
    sound = F.col(key).isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = written(table.where(sound).select(F.col(key).cast("long").alias("key"), whole.alias("vector"),
                                             F.coalesce(asks, F.lit(False)).alias("asks")).distinct(), "vectors")
    by_key = Window.partitionBy("vector").orderBy("key")
    vectors = written(rows.select("key", "vector").distinct().withColumn("copy", F.row_number().over(by_key))
                      .where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    queries = written(rows.where("asks").groupBy("vector").agg(F.min("key").alias("key")), "queries")
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    # One more than asked for, as a query may find itself.
    found = (best_of_blocks(vectors, queries, k + 1).withColumn("place", F.row_number().over(by_score))
             .where(F.col("place") <= k + 1).drop("place"))
    askers = (rows.where("asks").select(F.col("key").alias("asker"), "vector")
              .join(queries.select("vector", F.col("key").alias("query")), "vector").select("asker", "query"))
    by_asker = Window.partitionBy("asker").orderBy(F.desc("score"), "key")
    return (askers.join(found, "query").where(F.col("key") != F.col("asker"))
            .withColumn("rank", F.row_number().over(by_asker)).where(F.col("rank") <= k)
            .select(F.col("asker").alias("query"), "rank", "key", "score"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors by inner product of every vector whose ID is divisible by 50."""
    found = top_matches(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("key").alias("vec_id"), "score")
