"""Connected components of a link relation, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.session import ensure_checkpoint_dir


def _with_least(links: DataFrame, least: DataFrame) -> DataFrame:
    """Links (u, v) with the least neighbour m of u.

    ``least`` is checkpointed, so the join's two sides are plain shuffles and Spark can
    split a node with very many links over several tasks.
    """
    return links.join(least.checkpoint(), "u")


def linked_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node that has a link; component is its smallest node.

    A large star hangs each node's larger neighbours below its least neighbour, a small
    star does the same with its smaller ones. Alternating the two flattens a chain in a
    number of rounds that grows with the logarithm of its length. Links with a null end or
    from a node to itself say nothing and are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = F.col(a), F.col(b)
    flat = (links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
            .distinct().checkpoint())
    while True:
        both = flat.unionByName(flat.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (_with_least(both, least).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct().checkpoint())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = _with_least(large, least)
        flat = (small.select("u", F.col("m").alias("v"))
                .unionByName(small.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v")))
                .distinct().checkpoint())
        roles = (flat.select(F.col("u").alias("n"), F.lit(1).alias("below"), F.lit(0).alias("above"))
                 .unionByName(flat.select(F.col("v").alias("n"), F.lit(0).alias("below"), F.lit(1).alias("above")))
                 .groupBy("n").agg(F.sum("below").alias("below"), F.max("above").alias("above")))
        if roles.where("below > 1 OR below = 1 AND above = 1").isEmpty():
            return (flat.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .unionByName(flat.select("v").distinct().select(F.col("v").alias("node"),
                                                                    F.col("v").alias("component"))))


def connected_components(members: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """Label every node with the smallest node of its component.

    ``members`` lists (node, group) pairs: nodes that share a group are linked. A group is
    never expanded into pairs; each member is linked with the group's smallest one.
    Returns (node, component), nodes without a partner included.
    """
    ensure_checkpoint_dir(members.sparkSession)
    m = members.select(F.col(node).alias("v"), F.col(group).alias("u")).distinct().checkpoint()
    links = _with_least(m, m.groupBy("u").agg(F.min("v").alias("m")))
    found = linked_components(links, "v", "m")
    return (m.select(F.col("v").alias("node")).distinct().join(found, "node", "left")
            .select(F.col("node").alias(node), F.coalesce("component", "node").alias("component")))
