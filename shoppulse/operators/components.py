"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of one type with an order, ``a`` and ``b``; direction, repeats and links of
    a node to itself do not matter. Returns ``node`` and ``component``, one row per linked node but
    for the smallest one of each component, which stands for it; an empty graph gives no rows.

    Large-star and small-star steps take turns: every node hands its neighbours to the smallest
    node it knows, first the larger neighbours, then the smaller ones, until each component is a
    star around its smallest node. The number of links never grows, a chain of n nodes takes about
    log(n) turns, and the smallest neighbour is an aggregate that is joined back, so a node with
    very many neighbours is split over tasks like any skewed join key.
    """
    star = materialize(_ordered(links.select(F.greatest("a", "b").alias("node"),
                                             F.least("a", "b").alias("component"))))
    before = _state(star)
    while before[0]:
        both = star.union(star.select(F.col("component"), F.col("node")))
        low = materialize(both.groupBy("node").agg(
            F.least(F.min("component"), F.col("node")).alias("low")))
        large = materialize(_ordered(
            both.where("component > node").join(low, "node")
            .select(F.col("component").alias("node"), F.col("low").alias("component"))))
        low = materialize(large.groupBy("node").agg(F.min("component").alias("low")))
        small = large.join(low, "node")
        star = materialize(_ordered(
            small.select(F.col("component").alias("node"), F.col("low").alias("component"))
            .union(low.select("node", F.col("low").alias("component")))))
        after = _state(star)
        if after == before:
            break
        before = after
    return star


def _ordered(edges: DataFrame) -> DataFrame:
    return edges.where("node > component").distinct()


def _state(star: DataFrame) -> tuple:
    """Number of links and a checksum of them: equal twice in a row when nothing moves."""
    return tuple(star.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first())
