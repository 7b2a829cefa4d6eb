"""PageRank of zones over the trip flow graph, as iterated DataFrame joins.

Trips are first aggregated into weighted edges (pickup zone to dropoff zone),
whose number is bounded by the zone dimension squared, not by trips. The
transition table holds each edge's share of its source's outgoing weight.
Zones without outgoing trips spread their rank evenly: its sum is one number
per step, added to every zone. Each power-iteration step is one join of ranks
to transitions and one sum per target, so the plan grows linearly with the
steps. A zero-share marker row per zone carries the earlier ranks of the block
through the aggregation, so each step's largest change is measured without
re-reading the previous ranks. Blocks of steps are checkpointed to the shared
checkpoint folder to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAMPING = 0.85
TOLERANCE = 1e-12
BLOCK = 16
MAX_STEPS = 2000
# Largest node count whose ranks are broadcast to the join with transitions.
BROADCAST_MAX_NODES = 1_000_000


def flow_edges(fact: DataFrame) -> DataFrame:
    """Weighted edges: rows per (pickup id, dropoff id), self-loops included."""
    return fact.groupBy(F.col("pickup_locationid").alias("src"), F.col("dropoff_locationid").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )


def transition_table(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """(src, dst, p, marker, dangling): edge shares, and per zone one marker that says whether no trip leaves it."""
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    shares = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p"))
    markers = nodes.join(out_w.withColumnRenamed("src", "node"), "node", "left").select(
        F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p"), F.lit(True).alias("marker"),
        F.col("out_weight").isNull().alias("dangling"),
    )
    return shares.withColumns({"marker": F.lit(False), "dangling": F.lit(False)}).unionByName(markers)


def _step(ranks: DataFrame, transitions: DataFrame, n: int, history: list[str], out_col: str) -> DataFrame:
    """r'(v) = (1-d)/N + d * (sum_u r(u) p(u,v) + dangling rank / N), keeping the block's earlier ranks of v."""
    current = history[-1]
    side = F.broadcast(ranks) if n <= BROADCAST_MAX_NODES else ranks
    joined = transitions.join(side.withColumnRenamed("node", "src"), "src")
    aggs = [F.max(F.when(F.col("marker"), F.col(c))).alias(c) for c in history]
    summed = joined.groupBy(F.col("dst").alias("node")).agg(*aggs, F.sum(F.col(current) * F.col("p")).alias("_in"), F.max("dangling").alias("_dangling"))
    lost = F.sum(F.when(F.col("_dangling"), F.col(current)).otherwise(0.0)).over(Window.partitionBy())  # one row per zone
    return summed.withColumn(out_col, F.lit((1 - DAMPING) / n) + DAMPING * (F.col("_in") + lost / n)).drop("_in", "_dangling")


def zone_flow_pagerank(fact: DataFrame) -> DataFrame:
    """Ranks of zones in the trip flow graph, iterated from 1/N until no rank moves by more than 1e-12."""
    known = fact.where(F.col("pickup_locationid").isNotNull() & F.col("dropoff_locationid").isNotNull())
    edges = flow_edges(known).checkpoint()
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").cast("int").alias("locationid"), F.lit(0.0).alias("rank"), F.lit(0).alias("position"))
    transitions = transition_table(edges, nodes).checkpoint()
    ranks = nodes.withColumn("r0", F.lit(1.0 / n))
    final, steps = None, 0
    while final is None and steps < MAX_STEPS:
        history = ["r0"]
        for i in range(1, BLOCK + 1):
            ranks = _step(ranks, transitions, n, history, f"r{i}")
            history.append(f"r{i}")
        ranks = ranks.checkpoint()
        diffs = ranks.agg(*[F.max(F.abs(F.col(f"r{i}") - F.col(f"r{i - 1}"))).alias(f"d{i}") for i in range(1, BLOCK + 1)])
        changes = diffs.first()  # the largest rank change of each step in the block: BLOCK numbers
        for i in range(1, BLOCK + 1):
            if changes[f"d{i}"] <= TOLERANCE:
                final = f"r{i}"
                break
        steps += BLOCK
        if final is None:
            ranks = ranks.select("node", F.col(f"r{BLOCK}").alias("r0"))
    if final is None:
        raise RuntimeError(f"ranks still moved by more than {TOLERANCE} after {steps} steps")
    result = ranks.select(F.col("node").cast("int").alias("locationid"), F.col(final).alias("rank"))
    order = Window.orderBy(F.col("rank").desc(), F.col("locationid").asc())  # one row per zone id
    return result.withColumn("position", F.row_number().over(order).cast("int"))
