"""Near-duplicate vectors, found by counting collisions on sorted projections.

Close vectors are close on any line. Each of several tables projects the unit
vectors on random lines: all but one, cut into wide steps, name a cell, and within
a cell the vectors are sorted on the last line. Two vectors collide if one lies in
the window centred on the other. Pairs that collide in enough tables are verified
with their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import erf, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecycle.llm.common import read_table
from carecycle.operators.graph import link_components
from carecycle.session import written

TABLES = 14
#: Lines that name a cell, the width of their steps, and half the width of a window, for unit vectors.
LINES, STEP, REACH = 6, 1.6, 0.5
#: Share of pairs at exactly the least cosine that must be verified.
LEAST_RECALL = 0.999


def needed_collisions(cosine: float, tables: int = TABLES) -> int:
    """The highest count of collisions that pairs of this cosine reach with the least recall."""
    spread = sqrt(max(2 - 2 * cosine, 1e-12))  # of the difference on one line
    same_step = max(1 - spread * sqrt(2 / pi) / STEP, 0.0)
    chance = same_step ** LINES * erf(REACH / spread / sqrt(2))
    reached, share, ways = 0, 0.0, 1.0
    while reached < tables:
        share += ways * chance ** reached * (1 - chance) ** (tables - reached)
        if 1 - share < LEAST_RECALL:
            break
        ways *= (tables - reached) / (reached + 1)
        reached += 1
    return max(1, reached)


def places(vector: Column, seed: int = 0) -> Column:
    """``array<struct<cell, at>>``: the cell and the place on the last line in each table.

    NULL for a vector that has no direction: null, empty, zero, or with a
    component that is null or not finite.
    """

    def of(row: list | None) -> list[dict] | None:
        if not row or None in row:
            return None
        x = np.array(row, float)
        largest = np.abs(x).max()
        if not np.isfinite(largest) or largest == 0:
            return None
        x = x / largest
        lines, shifts = _lines(len(row), seed)
        on_lines = (x / np.linalg.norm(x)) @ lines
        steps = np.floor(on_lines[:, :-1] / STEP + shifts).astype(int)
        return [{"cell": ",".join(map(str, s)), "at": at} for s, at in zip(steps, on_lines[:, -1])]

    @F.arrow_udf("array<struct<cell string, at double>>")
    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("cell", pa.string()), ("at", pa.float64())]))
        for vectors in batches:
            yield pa.array([of(v) for v in vectors.to_pylist()], kind)

    return place(vector)


_known_lines: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}


def _lines(size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Directions (table, component, line) and step offsets for vectors of a size; the same in every task."""
    if (size, seed) not in _known_lines:
        dice = np.random.default_rng([seed, size])
        _known_lines[size, seed] = (dice.standard_normal((TABLES, size, LINES + 1)), dice.random((TABLES, LINES)))
    return _known_lines[size, seed]


def _cosine_of_pairs(a: Column, b: Column) -> Column:
    @F.arrow_udf("double")
    def cosine(left: pa.Array, right: pa.Array) -> pa.Array:
        # Pairs in a batch may have different sizes, but the two of a pair have the same.
        sizes = np.diff(left.offsets.to_numpy())
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        x, y = (v.flatten().to_numpy(zero_copy_only=False).astype(float) for v in (left, right))
        if not len(sizes):
            return pa.array([], pa.float64())
        x, y = (v / np.repeat(np.maximum.reduceat(np.abs(v), starts), sizes) for v in (x, y))
        dot, xx, yy = (np.add.reduceat(p, starts) for p in (x * y, x * x, y * y))
        return pa.array(dot / np.sqrt(xx * yy))

    return cosine(a, b)


def near_pairs(vectors: DataFrame, cosine: float) -> DataFrame:
    """Pairs ``a < b`` of rows (``id``, ``label``, ``vector``) of one label with at least this cosine."""
    spread = (vectors.select("id", "label", F.size("vector").alias("size"), F.posexplode(places("vector")))
              .select("id", "label", "size", F.col("pos").alias("table"), "col.cell", "col.at"))
    other = spread.toDF("other", "label", "size", "table", "cell", "centre")
    collisions = (spread.join(other, ["label", "size", "table", "cell"])
                  .where((F.col("id") < F.col("other")) & F.col("at").between(F.col("centre") - REACH,
                                                                              F.col("centre") + REACH)))
    candidates = (collisions.groupBy(F.col("id").alias("a"), F.col("other").alias("b")).count()
                  .where(F.col("count") >= needed_collisions(cosine)).select("a", "b"))
    pairs = (candidates.join(vectors.select(F.col("id").alias("a"), F.col("vector").alias("va")), "a")
             .join(vectors.select(F.col("id").alias("b"), F.col("vector").alias("vb")), "b"))
    return pairs.where(_cosine_of_pairs(F.col("va"), F.col("vb")) >= cosine).select("a", "b")


def linked_vectors(table: DataFrame, cosine: float = 0.98, key: str = "vec_id", vector: str = "embedding",
                   label: str = "label") -> DataFrame:
    """Links and group of every row: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Rows link if their labels are equal and not null and their cosine is at least
    ``cosine``; a vector without direction links with nothing. Equal vectors of a
    label are compared as one and count as linked with each other.
    ``component_id`` is the smallest key reachable over links, and ``kept`` marks
    the row that has it. A row with a null key is its own component, NULL.
    """
    rows = table.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    sound = (F.col("label").isNotNull() & F.col("key").isNotNull() & (F.size("vector") > 0)
             & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("vector", lambda x: x != 0))
    rows = rows.withColumn("sound", F.coalesce(sound, F.lit(False)))
    distinct = written(rows.where("sound").groupBy("label", "vector")
                       .agg(F.min("key").alias("id"), F.count("*").alias("copies")), "vectors")
    pairs = written(near_pairs(distinct, cosine), "vectors")
    both = pairs.union(pairs.select("b", "a")).toDF("id", "other")
    links = (both.join(distinct.select(F.col("id").alias("other"), "copies"), "other")
             .groupBy("id").agg(F.sum("copies").alias("links")))
    groups = link_components(pairs).withColumnRenamed("node", "id")
    known = written(distinct.join(links, "id", "left").join(groups, "id", "left")
                    .select("label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                            F.coalesce("component", "id").alias("component_id")), "vectors")
    found = (rows.where("sound").join(known, ["label", "vector"])
             .select("key", "n_links", "component_id"))
    alone = rows.where(~F.col("sound")).select("key", F.lit(0).cast("long"), "key")
    return found.union(alone).select(F.col("key").alias(key), "n_links", "component_id",
                                     F.coalesce(F.col("key") == F.col("component_id"), F.lit(True)).alias("kept"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, within labels, at a cosine of 0.98 or more."""
    return linked_vectors(read_table(spark, folder, "embeddings"))
