"""Exact search for the vectors with the largest inner products, by ball trees.

Vectors are packed into shards, each with a tree of balls. No vector in a ball
can have a larger product with a query than the centre's plus the radius times
the query's length. A search takes the balls with the highest such bounds
first and stops when the next bound is below the k-th score so far.

Queries first search the shard they come from. The k-th score they find there
goes with them to all other shards, which can skip most balls from the start.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.blocks import staged

SHARD, LEAF = 8192, 128
QUERY_BLOCK = 512
_SHARDS = "shard long, width int, ids binary, vectors binary, centres binary, radii binary, children binary, spans binary, asks binary"
_LEAST = np.iinfo(np.int64).min


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(vectors * float(scale)).astype(np.int64)


def ball_tree(vectors: np.ndarray) -> tuple[np.ndarray, ...]:
    """(row order, centres, radii, two children or -1, first and last row of each ball)."""
    order = np.arange(len(vectors))
    centres, radii, children, spans, todo = [], [], [], [(0, len(vectors))], [0]
    while todo:
        node = todo.pop(0)
        low, high = spans[node]
        own = vectors[order[low:high]].astype(float)
        centres.append(own.mean(0))
        away = own - centres[-1]
        distance = np.sqrt((away**2).sum(1))
        radii.append(distance.max())
        if high - low <= LEAF or not radii[-1]:
            children.append((-1, -1))
            continue
        one = away[distance.argmax()]
        side = away @ (one - away[((away - one) ** 2).sum(1).argmax()])
        order[low:high] = order[low:high][np.argsort(side, kind="stable")]
        middle = (low + high) // 2
        children.append((len(spans), len(spans) + 1))
        todo += children[-1]
        spans += [(low, middle), (middle, high)]
    return order, np.array(centres), np.array(radii), np.array(children), np.array(spans)


class Shard:
    def __init__(self, row: dict):
        n = row["width"]
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.vectors = np.frombuffer(row["vectors"], np.int64).reshape(-1, n)
        self.centres, self.radii = np.frombuffer(row["centres"]).reshape(-1, n), np.frombuffer(row["radii"])
        self.children, self.spans = (np.frombuffer(row[c], np.int64).reshape(-1, 2) for c in ("children", "spans"))

    def search(self, query_id: int, query: np.ndarray, k: int, floor: int) -> list[tuple[int, int]]:
        """The best (score, -id) of this shard, without the query's own row and scores below ``floor``."""
        bounds = self.centres @ query + self.radii * np.sqrt(float((query.astype(float) ** 2).sum()))
        bounds += 1e-9 * np.abs(bounds) + 1
        best: list[tuple[int, int]] = []
        heap = [(-bounds[0], 0)]
        while heap:
            bound, node = heapq.heappop(heap)
            if -bound < (max(floor, best[0][0]) if len(best) == k else floor):
                break
            if self.children[node, 0] >= 0:
                for child in self.children[node]:
                    heapq.heappush(heap, (-bounds[child], int(child)))
                continue
            low, high = self.spans[node]
            scores = self.vectors[low:high] @ query
            least = max(floor, best[0][0]) if len(best) == k else floor
            for at in np.flatnonzero(scores >= least):
                found = (int(scores[at]), -int(self.ids[low + at]))
                if -found[1] == query_id:
                    continue
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
        return best


def _build(scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            ids, asks = batch.column("vec_id").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            for width in np.unique(lengths):
                rows = np.flatnonzero(lengths == width)
                for low in range(0, len(rows), SHARD):
                    own = rows[low : low + SHARD]
                    vectors = whole_numbers(batch.column("vector").take(pa.array(own)).flatten().to_numpy().reshape(len(own), -1), scale)
                    order, *tree = ball_tree(vectors)
                    data = [ids[own][order], vectors[order], *tree, asks[own][order]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(ids[own[0]])]), pa.array([int(width)], pa.int32()), *[pa.array([np.ascontiguousarray(x).tobytes()], pa.binary()) for x in data]], names=[c.split()[0] for c in _SHARDS.split(", ")]
                    )

    return run


def _hits(query_id: int, found: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    return [(query_id, -i, score) for score, i in found]


def _batch(hits: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = np.array(hits, np.int64).reshape(-1, 3).T
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])


def _at_home(k: int):
    """Searches every shard for its own queries; blocks of them go on with their k-th scores."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard, asks = Shard(row), np.flatnonzero(np.frombuffer(row["asks"], bool))
                for low in range(0, len(asks), QUERY_BLOCK):
                    own = asks[low : low + QUERY_BLOCK]
                    found = [shard.search(int(shard.ids[q]), shard.vectors[q], k, _LEAST) for q in own]
                    floors = np.array([min(f)[0] if len(f) == k else _LEAST for f in found], np.int64)
                    hits = _batch([h for q, f in zip(own, found) for h in _hits(int(shard.ids[q]), f)])
                    values = [row["shard"], row["width"], shard.ids[own].tobytes(), shard.vectors[own].tobytes(), floors.tobytes(), hits.to_struct_array().to_pylist()]
                    kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.struct([(c, pa.int64()) for c in ("query_id", "vec_id", "score")]))]
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, kinds)], names=["home", "query_width", "query_ids", "queries", "floors", "hits"])

    return run


def _elsewhere(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                row = batch.slice(n, 1).to_pylist()[0]
                shard, ids, floors = Shard(row), np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["floors"], np.int64)
                queries = np.frombuffer(row["queries"], np.int64).reshape(len(ids), -1)
                yield _batch([h for q, v, f in zip(ids.tolist(), queries, floors.tolist()) for h in _hits(q, shard.search(q, v, k, f))])

    return run


def top_products(vectors: DataFrame, asks: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` other rows with the largest inner products for each row where ``asks`` holds.

    ``vectors`` has vec_id and embedding, whose components count as
    floor(scale * x), so scores are exact integers. Returns query_id, rank
    (from 1), vec_id and score; ties go to the smaller vec_id. Rows without an
    id or a vector and vectors with null or non-finite components take no part,
    and vectors of different lengths never meet.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0) & whole)
    usable = usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks"))
    shards = staged(usable.mapInArrow(_build(scale), _SHARDS), "ball-trees")
    home = staged(shards.mapInArrow(_at_home(k), "home long, query_width int, query_ids binary, queries binary, floors binary, hits array<struct<query_id:long,vec_id:long,score:long>>"), "queries")
    # The stated queries meet all rows, in blocks of up to 512 queries and 8,192 rows.
    pairs = home.drop("hits").join(shards.drop("asks"), F.col("home") != F.col("shard"))
    away = pairs.where("query_width = width").mapInArrow(_elsewhere(k), "query_id long, vec_id long, score long")
    found = home.select(F.inline("hits")).union(away)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
