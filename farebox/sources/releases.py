"""Tables that are rebuilt and replaced together, without their readers noticing.

A release writes its tables into folders of its own. It counts from the moment
it is finished, when one small file is added to the record of releases. Readers
always take what the latest finished release says, so they see all its tables
or none. A build that stops halfway leaves files behind that nobody reads.

A release may replace single months of a table; the other months, and tables it
doesn't write, stay where earlier releases put them::

    <root>/<table>/build=<id>/[year=<y>/month=<m>/[...]]
    <root>/finished/                      the record: where each part of each table lies
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.sources.sinks import COMPRESSION, MAX_RECORDS_PER_FILE, files_exist, month_files, partitions_side_by_side, rebalanced, write_no_rows

RECORD = "finished long, table_name string, build string, year int, month int, schema string"


def _parts(spark: SparkSession, root: str) -> list[tuple]:
    """(table, build, year, month, schema) of every part of the latest finished release: one per table and month."""
    if not files_exist(spark, f"{root}/finished/part-*"):
        return []
    record = spark.read.schema(RECORD).parquet(f"{root}/finished")
    latest = record.agg(F.max("finished")).first()[0]
    return [tuple(r)[1:] for r in record.where(F.col("finished") == latest).collect()]


def _read_parts(spark: SparkSession, root: str, table: str, parts: Iterable[tuple]) -> DataFrame:
    parts = list(parts)
    folders = [f"{root}/{table}/build={build}" + ("" if year is None else f"/year={year}/month={month}") for _, build, year, month, _ in parts]
    schema = StructType.fromJson(json.loads(parts[0][4]))
    return spark.read.schema(schema).option("basePath", f"{root}/{table}").parquet(*folders).select(*schema.names)


class Release:
    """One build of the tables under ``root``; as a context manager it finishes when its block ends without an error."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.build = f"b{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        self.parts: dict[str, list[tuple]] = {}
        for part in _parts(spark, root):
            self.parts.setdefault(part[0], []).append(part)

    def __enter__(self) -> Release:
        return self

    def __exit__(self, error, *_) -> None:
        if error is None:
            self.finish()

    def write(
        self, df: DataFrame, table: str, partition_by: list[str] | None = None, months: list[tuple[int, int]] | None = None, grouped: bool = False
    ) -> DataFrame:
        """Write a table anew, or with ``months`` only those of it; returns the rows just written.

        Partitioned tables have ``year`` and ``month`` as their first partition columns.
        ``grouped`` says that each task's rows belong to few partitions already, so that
        they need no shuffle before the write.
        """
        path = f"{self.root}/{table}/build={self.build}"
        rows = rebalanced(df, partition_by) if partition_by and not grouped else df
        writer = rows.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).option("compression", COMPRESSION)
        with partitions_side_by_side(self.spark):
            (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
        schema = df.schema.json()
        if partition_by:
            found = sorted(month_files(self.spark, path))
            if not found:  # a table without rows must be readable too
                found = [(1970, 1)]
                write_no_rows(df.drop(*partition_by), "/".join([path, "year=1970/month=1", *(f"{c}=__HIVE_DEFAULT_PARTITION__" for c in partition_by[2:])]))
            new = [(table, self.build, year, month, schema) for year, month in found]
        else:
            new = [(table, self.build, None, None, schema)]
        kept = [] if months is None else [p for p in self.parts.get(table, []) if (p[2], p[3]) not in months]
        self.parts[table] = new + kept
        return _read_parts(self.spark, self.root, table, new)

    def finish(self) -> None:
        """Make this release the one that readers see."""
        now = time.time_ns()
        rows = [(now, *part) for parts in self.parts.values() for part in parts]
        self.spark.createDataFrame(rows, RECORD).coalesce(1).write.mode("append").parquet(f"{self.root}/finished")


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table as of the latest finished release; raises when there is none."""
    parts = [p for p in _parts(spark, root) if p[0] == table]
    if not parts:
        raise FileNotFoundError(f"no finished release of {table} under {root}")
    return _read_parts(spark, root, table, parts)


def register_tables(spark: SparkSession, root: str, names: dict[str, str]) -> None:
    """Let SQL read tables under catalog names (table to full name), as views that follow the latest finished release.

    The views look the release up whenever they are read, so one new record
    switches all of them at once; only a new column changes a view itself.
    """
    parts = {part[0]: part for part in _parts(spark, root)}
    for table, name in names.items():
        _, _, year, _, schema = parts[table]
        columns = ", ".join(f"cast(t.`{f.name}` as {f.dataType.simpleString()}) as `{f.name}`" for f in StructType.fromJson(json.loads(schema)))
        record = f"parquet.`{root}/finished`"
        now = f"SELECT * FROM {record} WHERE table_name = '{table}' AND finished = (SELECT max(finished) FROM {record})"
        dated = "" if year is None else " AND t.year = r.year AND t.month = r.month"
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{root}/{table}` t LEFT SEMI JOIN ({now}) r ON t.build = r.build{dated}")
