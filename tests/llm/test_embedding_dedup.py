"""Near-duplicate vectors against all cosines, on made-up vectors."""

from __future__ import annotations

import numpy as np

from carecycle.llm import embedding_dedup


def test_links_and_groups(spark):
    dice = np.random.default_rng(1)
    base = dice.standard_normal((120, 32))
    near = base[:60] + 0.12 * dice.standard_normal((60, 32))
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(np.vstack([base, near, base[:10]]))]
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, [1.0, None], 1),
           (904, [], 1), (905, rows[0][1], None), (906, [1.0, 2.0], 1), (907, [2.0, 4.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in embedding_dedup.linked_vectors(table).collect()}
    unit = np.array([v for _, v, _ in rows]) / np.linalg.norm([v for _, v, _ in rows], axis=1, keepdims=True)
    labels = np.array([label for *_, label in rows])
    linked = (unit @ unit.T >= 0.98 - 1e-12) & (labels[:, None] == labels)
    found = sum(got[i].n_links for i in range(len(rows)))
    assert found >= 0.99 * (linked.sum() - len(rows))
    assert all(got[i].n_links <= linked[i].sum() - 1 for i in range(len(rows)))
    assert all((got[i].kept == (got[i].component_id == i)) and got[i].component_id <= i for i in got)
    assert [got[i].n_links for i in range(900, 908)] == [0, 0, 0, 0, 0, 0, 1, 1]
    assert embedding_dedup.linked_vectors(table.limit(0)).count() == 0
