"""Rows of landed files that a stream took in, kept beside the dataset.

A month can arrive in several files, and a file may be archived before the next
one comes. The months of a dataset are always written from all their files, so
the rows of files that have left the landing area are read from here. A file is
known by its path: one that is there again, or was replaced under its name,
speaks for itself.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.services import Service
from farebox.sources import sinks
from farebox.sources.raw import landed_paths

PATH = "_landed_path"
SCHEME = r"^\w+:/*"  # written as file:/ or file:///, depending on who tells the path


def _store(dataset: str) -> str:
    return f"{dataset.rstrip('/')}_arrivals"


def keep_arrivals(rows: DataFrame, dataset: str, batch_id: int) -> None:
    """Store a stream's batch of cleaned rows, which carry their file's path; a repeated batch replaces itself."""
    with sinks.partitions_side_by_side(rows.sparkSession):
        rows.write.mode("overwrite").option("compression", sinks.COMPRESSION).partitionBy("year", "month").parquet(f"{_store(dataset)}/batch={batch_id}")


def arrived_months(spark: SparkSession, dataset: str, batch_id: int) -> list[str]:
    """The months (YYYY-MM) that a stored batch has rows of."""
    return sorted(sinks.stored_months(spark, f"{_store(dataset)}/batch={batch_id}"))


def archived_rows(spark: SparkSession, root: str, svc: Service, dataset: str, months: list[str]) -> DataFrame | None:
    """Cleaned rows of the given months from files that are no longer landed under ``root``; None if a stream never ran."""
    if not sinks.files_exist(spark, f"{_store(dataset)}/batch=*/year=*"):
        return None
    rows = spark.read.parquet(_store(dataset)).where((F.col("year") * 100 + F.col("month")).isin([y * 100 + m for y, m in sinks.month_parts(months)]))
    landed = [re.sub(SCHEME, "/", path) for path in landed_paths(spark, root, svc)]
    return rows.where(~F.regexp_replace(PATH, SCHEME, "/").isin(landed)).drop(PATH, "batch")
