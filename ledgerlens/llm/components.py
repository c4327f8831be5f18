"""Connected components of a large edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(a, b) links between integer ids -> (node, component), component being the smallest id reachable.

    Each round first hangs every larger neighbour of a node on the smallest id
    around it, then every node and its smaller neighbours on the smallest of
    those.  The links shrink to one star per component in a logarithmic number
    of rounds.  All steps are joins and pre-aggregated minima, so a node with
    very many links is split like any skewed join key.  Every round is written
    to the shared checkpoint folder: a lost executor repeats one round at most.
    Self-links and repeated links are harmless; a node without links is absent.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = materialize(links.distinct(), "links")
    before, now = None, _digest(links)
    while before != now:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = materialize(small.where("a <> b").distinct(), "links")
        before, now = now, _digest(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
