"""The best inner products against all of them, on made-up vectors."""

from __future__ import annotations

from math import floor, isfinite

import numpy as np
from pyspark.sql import functions as F

from carecycle.llm import vector_search


def expected(rows, k=5):
    sound = {i: [floor(256 * x) for x in v] for i, v, *_ in rows
             if i is not None and v and all(x is not None and isfinite(x) for x in v)}
    for query in sorted(i for i in sound if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(sound[query], v)), i) for i, v in sound.items()
                        if i != query and len(v) == len(sound[query]))
        yield from ((query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1))


def test_equals_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTORS_IN_BLOCK", 400)
    monkeypatch.setattr(vector_search, "QUERIES_IN_BLOCK", 10)
    dice = np.random.default_rng(2)
    base = dice.standard_normal((1200, 24)) / 5
    base[600:700] = base[500:600] + 0.02 * dice.standard_normal((100, 24))
    base[100:180] = base[100]  # many copies of one vector, some of them queries
    rows = [(i, v.tolist(), 0, 1.0) for i, v in enumerate(base)]
    rows += [rows[5], rows[50], (2000, None, 0, 0.0), (2001, [None] * 24, 0, 0.0), (2050, [float("nan")] * 24, 0, 0.0),
             (2051, [float("inf")] * 24, 0, 0.0), (2100, [], 0, 0.0), (None, [1.0] * 24, 0, 0.0), (2150, [0.0] * 24, 0, 0.0),
             (2200, [1.0, -2.0], 0, 0.0), (2201, [3.0, 1.0], 0, 0.0), (-50, [5000.0, -0.001], 0, 0.0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, score double")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = [tuple(r) for r in vector_search.vector_neighbours(spark, str(tmp_path)).collect()]
    assert sorted(got) == sorted(expected(rows))
    assert vector_search.top_matches(table.limit(0), F.lit(True)).count() == 0


def test_a_block_larger_than_what_is_scored_exactly():
    dice = np.random.default_rng(3)
    vectors = np.floor(256 * dice.standard_normal((4000, 16))).astype(np.int64)
    index = vector_search.ImpactIndex(vectors)
    for row in range(0, 4000, 400):
        scores, keys = index.best(vectors[row], np.arange(4000), 3)
        every = vectors @ vectors[row]
        assert scores.tolist() == sorted(every.tolist(), reverse=True)[:3]
        assert (every[keys] == scores).all()
