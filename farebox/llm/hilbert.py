"""Shards along a Hilbert curve through several metadata columns.

Each column is cut into levels of about equal numbers of rows. The levels are
a cell in a grid, and cells are ordered along the Hilbert curve, whose
neighbours are neighbours in every dimension. Cutting that order into runs of
equal size gives shards with narrow ranges in all the columns at once, so that
readers can skip files by any of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from farebox.llm.blocks import staged
from farebox.llm.places import with_places

BITS = 4


def hilbert_index(axes: list[np.ndarray], bits: int) -> np.ndarray:
    """The position of grid cells on the Hilbert curve with ``2 ** bits`` levels per axis."""
    x = [np.array(a, np.int64) for a in axes]
    top = 1 << (bits - 1)
    q = top
    while q > 1:
        for i in range(len(x)):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] = np.where(high, x[0] ^ (q - 1), x[0]) ^ swap
            x[i] = x[i] ^ swap if i else x[0]
        q >>= 1
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flip, q = np.zeros_like(x[0]), top
    while q > 1:
        flip = np.where((x[-1] & q) != 0, flip ^ (q - 1), flip)
        q >>= 1
    index = np.zeros_like(x[0])
    for b in reversed(range(bits)):
        for a in x:
            index = (index << 1) | (((a ^ flip) >> b) & 1)
    return index


@F.pandas_udf(IntegerType())
def _cell(levels: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
    for frame in levels:
        yield pd.Series(hilbert_index([frame[c].to_numpy() for c in frame], BITS))


def _string_cuts(values: DataFrame, column: str, shares: list[float], rows: int) -> list[str | None]:
    """The values of a string column up to which the given shares of all rows lie."""
    counts = values.groupBy(column).agg(F.count(F.lit(1)).alias("n")).repartitionByRange(column)
    parts = staged(counts.withColumn("part", F.spark_partition_id()), "string-counts")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row per range
    starts = parts.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    upto = F.col("start") + F.sum("n").over(Window.partitionBy("part").orderBy(column))
    running = parts.join(starts, "part").select(column, upto.alias("upto"))
    return list(running.agg(*[F.min(F.when(F.col("upto") >= share * rows, F.col(column))) for share in shares]).first())


def curve_shards(docs: DataFrame, dimensions: list[str], shards: int = 8) -> DataFrame:
    """``docs`` with ``shard`` and ``slot`` (its place there, from 0); shard sizes differ by one row at most.

    ``dimensions`` are numeric, date or string columns; a null counts as 0 or
    an empty string. Rows of one cell follow a hashed order of doc_id, so equal
    metadata fills consecutive shards evenly. Columns of ``docs`` that are
    named ``shard`` or ``slot`` give way to the new ones.
    """
    types = dict(docs.dtypes)
    values = docs.select("*", *[F.coalesce(F.col(c), F.lit("")) if types[c] == "string" else F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in dimensions])
    values = values.toDF(*docs.columns, *[f"_v{k}" for k in range(len(dimensions))])
    shares = [k / 2**BITS for k in range(1, 2**BITS)]
    numeric = [k for k, c in enumerate(dimensions) if types[c] != "string"]
    n, *found = values.agg(F.count(F.lit(1)), *[F.percentile_approx(f"_v{k}", shares, 10_000) for k in numeric]).first()
    cuts = dict(zip(numeric, found)) | {k: _string_cuts(values, f"_v{k}", shares, n) for k in range(len(dimensions)) if k not in numeric}
    levels = [sum(((F.col(f"_v{k}") > c).cast("int") for c in cuts[k] or [] if c is not None), F.lit(0)).alias(f"_l{k}") for k in range(len(dimensions))]
    placed = with_places(staged(values.select(*docs.columns, _cell(F.struct(*levels)).alias("_cell_index")), "curve"), "_cell_index", "doc_id")
    placed = placed.withColumn("shard", F.expr(f"int(place * {shards} div {max(n, 1)})"))
    return placed.select(*[c for c in docs.columns if c not in ("shard", "slot")], "shard", F.expr(f"place - (shard * {n}L + {shards - 1}) div {shards}").alias("slot"))
