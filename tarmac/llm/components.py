"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _is_forest_of_stars(links: DataFrame) -> bool:
    """Whether every node hangs on one centre, and no centre hangs on anything."""
    ends = links.select(
        F.inline(
            F.array(
                F.struct(F.col("a").alias("node"), F.lit(True).alias("hangs")),
                F.struct(F.col("b").alias("node"), F.lit(False).alias("hangs")),
            )
        )
    )
    roles = ends.groupBy("node").agg(F.count_if("hangs").alias("hangs"), F.count(F.lit(1)).alias("ends"))
    return roles.where("hangs > 1 or hangs = 1 and ends > 1").isEmpty()


def _lowest(links: DataFrame, node: str) -> DataFrame:
    """The smallest node that each node hangs on."""
    return links.groupBy(F.col("a").alias(node)).agg(F.min("b").alias("low"))


def _toward_minimum(links: DataFrame) -> DataFrame:
    """Hang nodes on what their centres hang on, then a node and all its centres on the smallest one."""
    higher = links.join(_lowest(links, "b"), "b", "left").select("a", F.coalesce("low", "b").alias("b"))
    hung = higher.join(_lowest(higher, "a"), "a").select(
        F.inline(
            F.array(
                F.struct(F.col("a"), F.col("low").alias("b")),
                F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
            )
        )
    )
    return hung.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each linked node can reach.

    ``links`` has two columns of comparable ids, in either order; repeated links
    and loops change nothing, links with a null end are ignored, and a node
    without a link is absent.  Every step moves links toward smaller ids and
    keeps who reaches whom, until each component is a star around its smallest
    node.  A step shuffles links only; its result is checkpointed, so a lost
    executor costs one step at most.
    """
    a, b = (F.col(c) for c in links.columns)
    now = (
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where(a.isNotNull() & b.isNotNull())
        .where("a > b")
        .distinct()
        .checkpoint()
    )
    while not _is_forest_of_stars(now):
        now = _toward_minimum(now).checkpoint()
    centres = now.select("b").distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres.select("b", "b"))
