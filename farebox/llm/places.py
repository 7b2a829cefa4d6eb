"""Gapless positions of all rows in an order by a bounded key, without a global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_CHUNK = 100_000


def with_places(df: DataFrame, cell: str, row_id: str) -> DataFrame:
    """``df`` with ``place``, numbering its rows from 0 by ``cell`` and, within a cell, by hash and ``row_id``.

    ``cell`` takes a bounded number of values (thousands). A cell with many
    rows is dealt into chunks by the hash of ``row_id``. Rows are numbered
    inside each chunk, and only the chunks' counts are summed up in one order.
    """
    chunks = df.groupBy(cell).agg((F.lit(1) + F.floor(F.count(F.lit(1)) / ROWS_PER_CHUNK)).alias("_chunks"))
    dealt = df.join(F.broadcast(chunks), df[cell].eqNullSafe(chunks[cell])).drop(chunks[cell]).withColumn("_chunk", F.pmod(F.xxhash64(row_id), "_chunks"))
    counts = dealt.groupBy(F.col(cell).alias("_cell"), F.col("_chunk").alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_cell", "_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_cell", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(cell, "_chunk").orderBy(row_id)) - 1
    placed = dealt.withColumn("_row", inside).join(starts, F.col(cell).eqNullSafe(F.col("_cell")) & (F.col("_chunk") == F.col("_part")))
    return placed.withColumn("place", F.col("_start") + F.col("_row")).select(*df.columns, "place")
