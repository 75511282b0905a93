"""Connected components of a table of links, with DataFrame joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node that has a link.

    ``links`` holds two columns of one orderable type, in either direction, repeated or not;
    links with a null end or from a node to itself join nothing. Union-find by contraction:
    in each round every node joins the neighbour that comes first in an order hashed anew,
    and links move to the joined nodes, until none is left. A constant share of the nodes
    goes in each round, so there are about log(nodes) rounds whatever the shape of the
    graph. Every round is written to the shared work folder, which cuts the lineage.
    """
    left, right = links.columns
    edges = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b")
    edges = materialize(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    joined: list[DataFrame] = []
    while not edges.isEmpty():
        seed = F.lit(len(joined))
        ends = edges.unionAll(edges.select("b", "a")).toDF("node", "other")
        first = F.min_by("other", F.struct(F.xxhash64("other", seed), "other"))
        step = ends.groupBy("node").agg(first.alias("other"))
        earlier = F.struct(F.xxhash64("other", seed), "other") < F.struct(F.xxhash64("node", seed), F.col("node"))
        step = materialize(step.select("node", F.when(earlier, F.col("other")).otherwise(F.col("node")).alias("root")), "roots")
        joined.append(step)
        moved = (
            edges.join(step.toDF("a", "a_root"), "a").join(step.toDF("b", "b_root"), "b").where("a_root <> b_root")
        )
        moved = moved.select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b"))
        edges = materialize(moved.distinct(), "links")
    if not joined:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = joined[0]
    for step in joined[1:]:
        roots = roots.join(step.toDF("root", "next"), "root", "left").select(
            "node", F.coalesce("next", "root").alias("root")
        )
    roots = materialize(roots, "roots")
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(smallest, "root").select("node", "component")
