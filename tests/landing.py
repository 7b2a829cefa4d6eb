"""Build small landing roots of raw tables for tests."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from pyspark.sql import SparkSession

from farebox.sources.raw import LAYOUT_SCHEMAS

ZONE_TEXT_DDL = "LocationID string, Borough string, Zone string, service_zone string"


def new_root() -> str:
    return tempfile.mkdtemp(prefix="farebox-landing-")


def write_table(spark: SparkSession, root: str, table: str, rows: list[tuple], ddl: str | None = None) -> None:
    ddl = ddl or (ZONE_TEXT_DDL if table == "zone_lookup" else LAYOUT_SCHEMAS[table])
    spark.createDataFrame(rows, ddl).coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"{table}.parquet"))


def ts(text: str) -> datetime:
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else ("%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M")
    return datetime.strptime(text, fmt)
