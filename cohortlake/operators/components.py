"""Connected components of an undirected graph by alternating star contractions.

Each round makes two passes over the edges.  In the first, every node hands its
larger neighbours over to the smallest node it knows; in the second, it does the
same with its smaller neighbours and itself.  Both keep the components as they
are and never add edges, and after a number of rounds that grows with the square
of the logarithm of the number of nodes, each component is a star around its
smallest node.  There is no limit on the rounds: the loop ends when the edges no
longer change.

Each round's edges are checkpointed to the cluster's checkpoint folder, so the
plan does not grow and a lost executor recomputes one round only.  A hub with a
large share of the edges meets one small row in each join, so Spark can split it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(src, dst) edges -> (node, component) for every node, component = its smallest node.

    Node ids are of any one type that can be ordered.  Edges with a null end are
    ignored; a node that only has an edge to itself is a component.
    """
    checkpoint_dir(edges.sparkSession)
    given = edges.where("src is not null and dst is not null").select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")
    ).distinct().checkpoint()
    stars, before = given.where("u != v"), None
    while True:
        stars = _small_star(_large_star(stars)).checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    ).unionByName(
        given.where("u = v").join(stars.select("u"), "u", "left_anti").join(
            stars.select("v").distinct(), "v", "left_anti"
        ).select(F.col("u").alias("node"), F.col("v").alias("component"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them (edges point from large to small)."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()
