"""Declared data checks: uniqueness, not-null and zone relationships.

Each check returns its failing rows, or a failure count for the report. The
report's null and relationship counts are taken while a table is written, so
that only uniqueness needs a pass of its own, over one column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

WARN = "warn"
ERROR = "error"


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-null values of ``col`` occurring more than once, with their count."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def count_repeated(df: DataFrame, col: str) -> int:
    """How many non-null values of ``col`` occur more than once.

    Equal values have equal hashes, and hashes are short to shuffle. Only when
    a hash repeats are the values themselves compared.
    """
    hashes = df.where(F.col(col).isNotNull()).select(F.xxhash64(col).alias("_hash"))
    return 0 if check_unique(hashes, "_hash").isEmpty() else check_unique(df, col).count()


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_relationship(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-null ``col`` matches no non-null parent ``key``."""
    keys = parent.where(F.col(key).isNotNull()).select(F.col(key).alias("_parent_key")).distinct()
    return child.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_parent_key"), "left_anti")


# The warn-level checks of a staged trip table: column, check and the metric that counts its failures.
STAGED_CHECKS = (
    ("id", "unique", "id_repeated"),
    ("id", "not_null", "id_null"),
    ("year", "not_null", "year_null"),
    ("month", "not_null", "month_null"),
    ("pickup_locationid", "relationships", "pickup_unknown"),
    ("dropoff_locationid", "relationships", "dropoff_unknown"),
)


def write_watched(staged: DataFrame, zones: DataFrame, write: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, dict[str, int]]:
    """Write a staged trip table and count the failures of its checks on the way.

    ``write`` writes the rows it is given and returns them as stored. Returns
    that and the failures per metric of ``STAGED_CHECKS``. Observed metrics
    count each written partition once, also when a task is repeated.
    """
    ids = zones.where(F.col("id").isNotNull()).select(F.col("id").alias("_zone_id")).distinct()
    known = staged
    for col in ("pickup_locationid", "dropoff_locationid"):
        known = known.join(ids.withColumnRenamed("_zone_id", f"_known_{col}"), F.col(col) == F.col(f"_known_{col}"), "left")
    seen = Observation()
    watched = known.observe(
        seen,
        *[F.count_if(F.col(col).isNull()).alias(f"{col}_null") for col in ("id", "year", "month")],
        *[
            F.count_if(F.col(f"{end}_locationid").isNotNull() & F.col(f"_known_{end}_locationid").isNull()).alias(f"{end}_unknown")
            for end in ("pickup", "dropoff")
        ],
    )
    stored = write(watched.select(*staged.columns))
    return stored, seen.get | {"id_repeated": count_repeated(stored, "id")}


def quality_report(spark: SparkSession, staged: dict[str, dict[str, int]], monthly: DataFrame) -> DataFrame:
    """The thirteen declared checks, one row per check.

    ``staged`` holds each staged table's failures as ``write_watched`` counts
    them; the monthly revenue total is counted here.
    """
    rows = [(table, col, check, WARN, failures[metric]) for table, failures in staged.items() for col, check, metric in STAGED_CHECKS]
    total = "revenue_monthly_total_amount"
    rows.append(("fact_trips_monthly", total, "not_null", ERROR, check_not_null(monthly, total).count()))
    return spark.createDataFrame(
        [(*row, row[3] if row[4] else "pass") for row in rows],
        "table_name string, column_name string, check_name string, severity string, failures bigint, status string",
    )


class QualityGateError(RuntimeError):
    """An error-severity check failed after the tables were published."""


def enforce(report_rows: list) -> None:
    """Raise when any collected report row is an error-severity failure."""
    failed = [r for r in report_rows if r["severity"] == ERROR and r["failures"] > 0]
    if failed:
        names = ", ".join(f"{r['table_name']}.{r['column_name']} {r['check_name']} ({r['failures']})" for r in failed)
        raise QualityGateError(f"error-severity checks failed: {names}")
