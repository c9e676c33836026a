"""Connected components of a graph given as links, for any length of chain.

Each round joins every node's larger neighbours, then its smaller ones, to the least node it
knows (alternating stars). That halves long chains, so few rounds are needed; they end when a
round changes nothing. Every round is one grouped minimum, reduced before its shuffle, and an
inner join, whose hot keys Spark splits. Rounds are checkpointed to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefitscope.session import checkpoint_root

SALTS = 32


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first())


def _to_least(pairs: DataFrame) -> DataFrame:
    """(u, v, least): every pair with the least of u and its v."""
    least = pairs.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    return pairs.join(least, "u")


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, label) for every node that is linked to another; label is its component's least node.

    Links have no direction; repeated links, links of a node to itself and links with a NULL
    end add nothing.
    """
    checkpoint_root(links.sparkSession)
    now = links.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high"), F.col(a).isNotNull() & F.col(b).isNotNull())
    now = now.toDF("low", "high", "whole").where("whole and low < high").select("low", "high").distinct().checkpoint()
    before, after = None, _signature(now)
    while before != after:
        both = now.select(F.col("low").alias("u"), F.col("high").alias("v")).unionByName(now.select(F.col("high").alias("u"), F.col("low").alias("v")))
        large = _to_least(both).where("v > u").select(F.col("least").alias("low"), F.col("v").alias("high")).distinct()
        small = _to_least(large.select(F.col("high").alias("u"), F.col("low").alias("v")))
        now = small.select("least", F.explode(F.array("u", "v")).alias("high")).where("least < high").select(F.col("least").alias("low"), "high").distinct().checkpoint()
        before, after = after, _signature(now)
    return now.select(F.col("high").alias("node"), F.col("low").alias("label")).unionByName(now.select(F.col("low").alias("node"), F.col("low").alias("label")).distinct())


def connected_components(memberships: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """Labels each node with the least node of its component; nodes sharing a group are linked.

    Instead of all pairs of a group, each member is linked to the least member of its part of
    the group, and these to the group's least. Parts are salted, so a group of any size spreads
    over many tasks. Nodes that share no group are alone in their component.
    """
    members = memberships.select(F.col(node).alias("node"), F.col(group).alias("grp"), F.pmod(F.xxhash64(F.col(node)), F.lit(SALTS)).alias("salt"))
    parts = members.groupBy("grp", "salt").agg(F.min("node").alias("part"))
    groups = parts.groupBy("grp").agg(F.min("part").alias("first"))
    links = members.join(parts, ["grp", "salt"]).select("node", F.col("part").alias("other"))
    links = links.unionByName(parts.join(groups, "grp").select(F.col("part").alias("node"), F.col("first").alias("other")))
    labels = components(links, "node", "other")
    nodes = members.select("node").where("node is not null").distinct()
    return nodes.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
