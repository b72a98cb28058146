"""Connected components of a graph held as an edge table.

Large-star and small-star steps in turn link every node to smaller ones until each
component is a star around its smallest node. Each step is an aggregation and a join,
so no task holds a component; the edge table is written to the shared checkpoint folder
after each round, which keeps lineage short. The number of rounds grows with the
logarithm of a component's size, not with its diameter, and the loop ends only when a
round changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashflow.session import materialize


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them and the node itself.

    ``edges`` point from the larger node u to the smaller v. A large star moves a node's
    larger neighbours, a small star its smaller ones and itself.
    """
    if large:
        around = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        moved = around.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        moved = (edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.withColumnRenamed("m", "v")))
    return moved.distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node",
                         src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) where component is the smallest node of its component."""
    links = materialize(edges.where(F.col(src) != F.col(dst))
                        .select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v")).distinct())
    state = None
    while True:
        links = materialize(_star(_star(links, large=True), large=False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    labels = links.withColumnRenamed("u", "_u")
    return (nodes.select(node).distinct().join(labels, F.col(node) == F.col("_u"), "left")
            .select(node, F.coalesce("v", node).alias("component")))
