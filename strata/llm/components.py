"""Connected components of a link table, computed by Spark joins alone.

Links alternate between two rewrites until nothing changes: each node's larger
neighbours are re-linked to its smallest neighbour, then each node's smaller
neighbours are. Both keep the graph's components and end in one star per
component around its smallest node. Every intermediate table goes to the
shared checkpoint folder, so a lost executor costs a re-read, and the two sides
of each join are plain stored tables, which lets adaptive execution split a
node with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpointed


def _relinked_above(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours, linked to the smallest of the node and its neighbours."""
    both = links.select(F.col("lo").alias("node"), F.col("hi").alias("other")).union(
        links.select(F.col("hi"), F.col("lo"))
    )
    smallest = checkpointed(both.groupBy("node").agg(F.least("node", F.min("other")).alias("least")))
    return links.join(smallest, links.lo == smallest.node).select("hi", F.col("least").alias("lo")).distinct()


def _relinked_below(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours, linked to the smallest of them."""
    smallest = checkpointed(links.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("least")))
    moved = (
        links.join(smallest, links.hi == smallest.node)
        .select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        .filter("hi <> lo")
    )
    return moved.union(smallest.select("node", "least")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that a link between two different nodes
    touches; ``component`` is the smallest node reachable. Links may repeat, run
    either way or join a node to itself; null ends are ignored. An empty link
    table gives an empty result."""
    links = checkpointed(
        links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("hi") != F.col("lo")))
        .distinct()
    )
    state = _state(links)
    while state[0]:
        links = checkpointed(_relinked_below(checkpointed(_relinked_above(links))))
        before, state = state, _state(links)
        if state == before:
            break
    stars = links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
