"""Connected components of a link table, by repeated grouping and joining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.session import materialize


def _lowest(links: DataFrame) -> DataFrame:
    """Attach to each (node, other) row the smallest of the node and all its others.

    The minimum is an aggregate joined back, not a window, so a node with very many links
    is combined before the shuffle and its rows can be split over tasks.
    """
    least = links.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("low"))
    return links.join(least, "node")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return (node, component) for every node that has a link to another node.

    `links` holds pairs of longs in columns `a` and `b`; direction, repetition, nulls and
    links of a node to itself do not matter.  `component` is the smallest node that can be
    reached.  Each step re-hangs the larger neighbours of every node, then the smaller ones,
    under the smallest neighbour, so paths shorten geometrically; every step is written to the shared
    checkpoint folder, which keeps the plan short and survives lost executors.
    """
    edges = (links.select(F.col(a).cast("long").alias("node"), F.col(b).cast("long").alias("other"))
             .where("node <> other").distinct())
    edges = materialize(edges, "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        hung = (_lowest(both).where("other > node")
                .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())
        low = _lowest(hung)
        edges = materialize(low.select(F.col("other").alias("node"), F.col("low").alias("other"))
                            .unionByName(low.select("node", F.col("low").alias("other")))
                            .where("node <> other").distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == before:
            break
        before = now
    roots = edges.select("node", F.col("other").alias("component"))
    return roots.unionByName(edges.select(F.col("other").alias("node"), F.col("other").alias("component"))
                             .distinct())
