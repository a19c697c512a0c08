"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.config import ensure_checkpoint_dir


def _summary(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1] or 0


def _hang_under_least(links: DataFrame, least: DataFrame) -> DataFrame:
    """Tie each linked node ``b`` to the least node known beside ``a``."""
    return (links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .where("a > b"))


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a long, b long); the component is its least node.

    Each round ties the larger neighbours of a node to its least neighbour,
    then its smaller neighbours to the least of them, until every node hangs
    on the least of its component.  The number of rounds grows with the
    logarithm of the longest path.  The edges never leave the executors, and
    each round is checkpointed to the shared folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = _summary(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        edges = _hang_under_least(both.where("b > a"), least).union(
            least.where("least < a").select("a", F.col("least").alias("b"))).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        edges = _hang_under_least(edges, least).union(
            least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        after = _summary(edges)
        if after == before:
            break
        before = after
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
