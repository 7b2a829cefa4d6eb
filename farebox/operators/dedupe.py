"""First row per key, under a total order.

``row_number() = 1`` over a window lets Spark place a partial
``WindowGroupLimit`` before the shuffle: each map task forwards at most one
row per key, so a hot key (for example every NULL pickup of a vendor) reaches
the exchange as one row per task instead of all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK_COLUMN = "_row_rank"


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row of each key group in ``order``; the order must be total for repeatability."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(RANK_COLUMN, F.row_number().over(w)).where(F.col(RANK_COLUMN) == 1).drop(RANK_COLUMN)
