"""Connected components of links between rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.sources.tables import checkpointed


def connected_components(links: DataFrame, store: Callable[[DataFrame], DataFrame] = checkpointed) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is its smallest node.

    Alternates two rewiring steps until nothing changes: every node links its larger neighbours
    to its smallest one, then its smaller neighbours likewise. Links never grow in number, the
    steps needed grow with the logarithm of the longest path, and each step is a partial
    aggregate and a join, so no task or driver holds a component. Links with a null end and
    links of a node to itself are ignored. ``store`` writes the links after each step.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    edges = store(links.dropna(subset=["a", "b"]).where("a != b").select(high.alias("a"), low.alias("b")).distinct())
    state = _digest(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = store(smaller.union(smallest).distinct())
        before, state = state, _digest(edges)
        if state == before:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _digest(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first()
    return tuple(row)
