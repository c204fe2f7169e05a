"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomrate.llm.tables import saved


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2 ** 31)).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and root (the smallest node of its component) for links (a, b) of bigints.

    Alternates two steps until nothing changes: every node's larger neighbours
    are attached to its smallest neighbour, then its smaller neighbours are. Each
    step keeps the components and at most the number of links, and the graph
    becomes one star per component in a logarithmic number of steps. Links of a
    node to itself add nothing; an empty table gives an empty result.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .filter("a != b").distinct())
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        least = saved(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")))
        large = saved(both.join(least, "a").filter("b > a")
                      .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = saved(large.groupBy("a").agg(F.min("b").alias("m")))
        small = large.join(least, "a").filter("b != m").select(F.col("b").alias("a"),
                                                               F.col("m").alias("b"))
        edges = saved(small.union(least.select("a", F.col("m").alias("b"))).distinct())
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return saved(roots.union(edges.select("b", "b")).distinct())
