"""Connected components over long chains and values shared by many nodes."""

from __future__ import annotations

from carecycle.operators.graph import connected_components, link_components


def test_a_chain_of_300_links_is_one_component(spark):
    chain = spark.range(1, 301).selectExpr("id AS a", "id + 1 AS b")
    rows = link_components(chain.union(spark.sql("SELECT 900L, 901L UNION ALL SELECT 5L, NULL"))).collect()
    assert {r.node: r.component for r in rows} == {**{n: 1 for n in range(2, 302)}, 901: 900}


def test_nodes_that_share_a_value(spark):
    nodes = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "node string")
    links = spark.createDataFrame([("b", 1), ("c", 1), ("c", 2), ("a", 2), ("d", None)], "node string, attr int")
    rows = connected_components(nodes, links).collect()
    assert {r.node: r.label for r in rows} == {"a": "a", "b": "a", "c": "a", "d": "d"}
