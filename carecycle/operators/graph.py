"""Connected components, as Spark joins and aggregates.

Links become stars in rounds: every node first hands its larger neighbours to its
smallest one, then links its smaller neighbours to the smallest of them. Chains
shorten by a constant factor in each round, so a long one needs few rounds. Minima
are taken before each shuffle, and joins on a node with many links can be split.
Each round is written to the session's shared folder, so lost executors cost no more
than the round at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecycle.session import written


def link_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of all nodes that have a link.

    ``links`` has two columns, the nodes of a link, in any order and number;
    links of a node to itself and links with NULL are left out.
    """
    first, second = links.columns
    stars = written(
        links.select(F.greatest(first, second).alias("node"), F.least(first, second).alias("component"))
        .where(F.col(first) != F.col(second)).distinct(), "links")
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
        if state == seen or state[0] == 0:
            return stars
        seen = state
        stars = written(_to_smallest(_larger_to_smallest(stars)), "links")


def _larger_to_smallest(stars: DataFrame) -> DataFrame:
    both = stars.union(stars.select("component", "node")).toDF("at", "neighbour")
    smallest = both.groupBy("at").agg(F.min("neighbour").alias("component"))
    return (both.where("neighbour > at").join(smallest, "at")
            .select(F.col("neighbour").alias("node"), F.least("component", "at").alias("component")).distinct())


def _to_smallest(stars: DataFrame) -> DataFrame:
    smallest = stars.groupBy("node").agg(F.min("component").alias("smallest"))
    others = (stars.join(smallest, "node").where("component > smallest")
              .select(F.col("component").alias("node"), F.col("smallest").alias("component")))
    return others.union(smallest.toDF("node", "component")).distinct()


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has a ``node`` column; ``links`` has ``node`` and ``attr``. Nodes
    that share an attribute value are linked; each is linked to the smallest of
    them only, so a value shared by many nodes costs one row per node. Returns
    ``node`` and ``label``.
    """
    members = links.select("node", "attr").dropna().distinct()
    smallest = members.groupBy("attr").agg(F.min("node").alias("other"))
    components = link_components(members.join(smallest, "attr").select("node", "other"))
    return (nodes.select("node").distinct().join(components, "node", "left")
            .select("node", F.coalesce("component", "node").alias("label")))
