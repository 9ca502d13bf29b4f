"""Connected components of a large graph, as repeated joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, most_rounds: int = 60) -> DataFrame:
    """(node, component) for every node of the links (a, b); component is the least node reachable.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its least neighbour, then its smaller neighbours and itself to
    the least of them. Both keep what is connected connected, and after a
    logarithmic number of rounds each component is a star around its least node.
    The links never leave the executors; each round starts from a checkpoint.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).where("node > to").distinct()
    edges = edges.checkpoint()
    state = _summary(edges)
    for _ in range(most_rounds):
        both = edges.union(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(least, "node").where("to > least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        edges = small.union(least.select("node", F.col("least").alias("to"))).distinct().checkpoint()
        before, state = state, _summary(edges)
        if state == before:
            break
    else:
        raise RuntimeError(f"components did not settle in {most_rounds} rounds")
    roots = edges.select(F.col("to").alias("node")).distinct()
    return edges.select("node", F.col("to").alias("component")).union(roots.select("node", F.col("node").alias("component")))


def _summary(edges: DataFrame) -> tuple:
    """Numbers that change whenever the links do."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to")), F.bit_xor(F.xxhash64("to", "node"))).first())
