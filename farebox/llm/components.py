"""Connected components of a graph held as a table of edges.

Each turn hangs every node's larger neighbours, and then its smaller ones, on
its smallest neighbour, until all edges point at the smallest node of their
component. A turn is aggregations and joins on node ids, with map-side minima,
so a hub with very many edges is no larger a task than any other. The edges
are written after every turn, and only two numbers per turn reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.blocks import staged


def _hang(pairs: DataFrame, larger: bool) -> DataFrame:
    """Edges from ``node``'s neighbours to the smallest among them and itself."""
    if larger:
        pairs = pairs.union(pairs.select("other", "node"))
        low = pairs.groupBy("node").agg(F.min(F.least("node", "other")).alias("low"))
        return pairs.join(low, "node").where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()
    low = pairs.groupBy("node").agg(F.min("other").alias("low"))
    moved = pairs.join(low, "node").where("other > low").select(F.col("other").alias("node"), F.col("low").alias("other"))
    return moved.union(low.select("node", F.col("low").alias("other"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each node of ``edges`` (its first two columns) reaches.

    Self-loops and edges with a null end are ignored, repeated edges count
    once; nodes without any other edge are not in the result.
    """
    a, b = edges.columns[:2]
    pairs = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    seen = None
    while True:
        pairs = staged(pairs.distinct() if seen is None else _hang(_hang(pairs, True), False), "components")
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if not state[0] or state == seen:
            break
        seen = state
    return pairs.select("node", F.col("other").alias("component")).union(pairs.select("other", "other").distinct())
