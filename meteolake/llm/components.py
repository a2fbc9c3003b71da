"""Connected components of a large graph held in a DataFrame.

Every round each node hops to the smallest node next to it, and the edges are
rewritten between the nodes hopped to, so the graph shrinks until no edge is
left.  Odd rounds order nodes by a hash, which also shortens long chains.
Nothing is gathered on the driver; each round is written to shared storage,
where a shrunken graph takes few files and the next round few tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of ``edges`` (src long, dst long).

    ``component`` is the smallest node reachable.  Nodes without an edge to
    another node do not occur in the result; an empty input gives no rows.
    """
    live = stored(_undirected(edges.select("src", "dst")), "graph")
    hops: list[DataFrame] = []
    while not live.isEmpty():
        hop = stored(_hop_to_least_neighbour(live, len(hops)), "graph-hops")
        hops.append(hop)
        onward = _undirected(
            live.join(hop.select(F.col("node").alias("src"), F.col("target").alias("a")), "src")
            .join(hop.select(F.col("node").alias("dst"), F.col("target").alias("b")), "dst")
            .select(F.col("a").alias("src"), F.col("b").alias("dst"))
        )
        live = stored(onward, "graph")
    if not hops:
        return edges.select(F.col("src").alias("node"), F.col("src").alias("component")).limit(0)
    found = hops[0]
    for hop in hops[1:]:
        onward = hop.select(F.col("node").alias("target"), F.col("target").alias("onward"))
        found = found.join(onward, "target", "left").select(
            "node", F.coalesce("onward", "target").alias("target")
        )
    if len(hops) == 1:
        return found.withColumnRenamed("target", "component")
    least = found.groupBy("target").agg(F.min("node").alias("component"))
    return found.join(least, "target").select("node", "component")


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.where("src <> dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()


def _hop_to_least_neighbour(edges: DataFrame, turn: int) -> DataFrame:
    def ranked(node: str) -> Column:
        order = F.xxhash64(F.col(node), F.lit(turn)) if turn % 2 else F.col(node)
        return F.struct(order.alias("order"), F.col(node).alias("id"))

    both = edges.union(edges.select("dst", "src"))
    nearest = both.groupBy("src").agg(F.min(ranked("dst")).alias("near"))
    return nearest.select(F.col("src").alias("node"), F.least(ranked("src"), F.col("near"))["id"].alias("target"))
