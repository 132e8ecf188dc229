"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def _point_to_smallest(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them.

    ``pairs`` holds (node, other).  With ``larger_only`` only neighbours larger
    than the node are moved; otherwise all of them and the node itself."""
    smallest = pairs.groupBy("node").agg(F.min("other").alias("least"))
    smallest = smallest.select("node", F.least("node", "least").alias("least"))
    moved = pairs.join(smallest, "node")
    if larger_only:
        moved = moved.where(F.col("other") > F.col("node"))
        return moved.select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
    own = smallest.select(F.col("node").alias("high"), F.col("least").alias("low"))
    return (moved.select(F.col("other").alias("high"), F.col("least").alias("low"))
            .unionByName(own).where("high != low").distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether every edge (high, low) points to the centre of a star."""
    ends = edges.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("low").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return (ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
            .where("up + down > 1 and up > 0").isEmpty())


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``edges`` has two long columns, ``a`` and ``b``; loops, repeats and nulls are
    ignored.  Returns (node, component) for every node with a link.  The method
    alternates two steps, linking every node's larger neighbours and then its
    smaller ones to the smallest, until the edges form stars; both are joins and
    partial aggregations, so no neighbourhood is gathered in one place."""
    stars = stored(edges.where("a != b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "edges")
    while not _are_stars(stars):
        both = stars.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            stars.select(F.col("low").alias("node"), F.col("high").alias("other")))
        large = _point_to_smallest(both, larger_only=True)
        small = _point_to_smallest(
            large.select(F.col("high").alias("node"), F.col("low").alias("other")), larger_only=False)
        stars = stored(small, "edges")
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def between(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs (a, b) that ``groups`` does not connect, with their groups as
    group_a and group_b.  A node outside all groups is a group of its own."""
    return (pairs.join(groups.select(F.col("node").alias("a"), F.col("component").alias("group_a")), "a", "left")
            .join(groups.select(F.col("node").alias("b"), F.col("component").alias("group_b")), "b", "left")
            .select("a", "b", F.coalesce("group_a", "a").alias("group_a"), F.coalesce("group_b", "b").alias("group_b"))
            .where("group_a != group_b"))


def joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The components once ``links`` (a, b) are added to those of ``groups``.

    Only links between groups are searched, each group being one node."""
    wider = connected_components(between(links, groups).select(F.col("group_a").alias("a"), F.col("group_b").alias("b")))
    moved = groups.join(wider.select(F.col("node").alias("component"), F.col("component").alias("wider")),
                        "component", "left")
    return moved.select("node", F.coalesce("wider", "component").alias("component")).unionByName(
        wider.join(groups, "node", "left_anti").select("node", "component"))
