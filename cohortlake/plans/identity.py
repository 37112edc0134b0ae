"""Duplicate-account clusters: user ids linked by shared emails or CRM ids, transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.text import not_blank, trim_ws
from cohortlake.operators.components import connected_components
from cohortlake.operators.joins import JoinPolicy, keyed_join


def attribute_edges(users: DataFrame, policy: JoinPolicy) -> DataFrame:
    """Star edges: every id sharing an attribute value links to that value's smallest id.

    A value shared by n ids yields n edges, never n^2 pairs.
    """
    email = users.where(F.col("email").isNotNull() & (F.col("email") != "")).select(
        F.concat(F.lit("e:"), F.col("email")).alias("attr"), "user_id"
    )
    crm = users.where(not_blank("external_id")).select(
        F.concat(F.lit("x:"), trim_ws("external_id")).alias("attr"), "user_id"
    )
    memberships = email.unionByName(crm).distinct()
    hubs = memberships.groupBy("attr").agg(F.min("user_id").alias("hub"))
    linked = keyed_join(memberships, hubs, "attr", "inner", policy, spread=["user_id"])
    return linked.where(F.col("user_id") != F.col("hub")).select(
        F.col("user_id").alias("src"), F.col("hub").alias("dst")
    )


def duplicate_account_clusters(users: DataFrame, policy: JoinPolicy) -> DataFrame:
    """One row per user id in a cluster of two or more ids: cluster id (smallest id) and size."""
    components = connected_components(attribute_edges(users, policy))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").where(F.col("cluster_size") >= 2).select(
        F.col("node").alias("user_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )
