"""Data checks, their report, and diagnostic reports over a landing root."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.time import minutes_between
from farebox.operators import diagnostics, marts, profiling, quality
from farebox.plans.models import TripModels
from farebox.services import GREEN, YELLOW
from farebox.sources.raw import file_month, file_year, scan_layouts

STAGED_NAMES = (("staging_yellow_trips", "staged_yellow"), ("staging_green_trips", "staged_green"))


def check_unique_ids(spark: SparkSession, root: str) -> DataFrame:
    """Values repeated in columns declared unique: staged trip ids and zone ids."""
    m = TripModels(spark, root)
    parts = [
        quality.check_unique(getattr(m, attr), "id").select(F.lit(name).alias("table_name"), F.col("id").alias("value"), "occurrences")
        for name, attr in STAGED_NAMES
    ]
    zone_ids = quality.check_unique(m.zones, "id").select(
        F.lit("zones").alias("table_name"), F.col("id").cast("string").alias("value"), "occurrences"
    )
    out = parts[0].unionByName(parts[1]).unionByName(zone_ids)
    return out.select("table_name", F.lit("id").alias("column_name"), "value", F.col("occurrences").cast("bigint"))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking the not-null checks on staged ids, years and months and the monthly total."""
    m = TripModels(spark, root).with_written_staging(marts.MONTHLY_INPUTS)
    parts = []
    for name, attr in STAGED_NAMES:
        staged = getattr(m, attr)
        for col in ("id", "year", "month"):
            parts.append(
                quality.check_not_null(staged, col).select(
                    F.lit(name).alias("table_name"), F.lit(col).alias("column_name"), F.col("id").alias("row_key")
                )
            )
    key = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("revenue_zone", "year", "month", "service_type")])
    parts.append(
        quality.check_not_null(m.monthly, "revenue_monthly_total_amount").select(
            F.lit("fact_trips_monthly").alias("table_name"),
            F.lit("revenue_monthly_total_amount").alias("column_name"),
            key.alias("row_key"),
        )
    )
    return reduce(DataFrame.unionByName, parts)


def check_zone_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Staged trips whose non-null pickup or dropoff id has no staged zone row."""
    m = TripModels(spark, root)
    parts = []
    for name, attr in STAGED_NAMES:
        staged = getattr(m, attr)
        for col in ("pickup_locationid", "dropoff_locationid"):
            parts.append(
                quality.check_relationship(staged, col, m.staged_zones, "id").select(
                    F.lit(name).alias("table_name"), F.lit(col).alias("column_name"), "id", F.col(col).alias("value")
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The thirteen declared checks with failures and status.

    The staged survivors feed both the checks and the monthly table, so each
    service is deduplicated once, into a working table of the columns that
    these need. Nulls and unknown zones are counted as its rows are written.
    """
    m = TripModels(spark, root).with_written_staging(marts.MONTHLY_INPUTS)
    return quality.quality_report(spark, m.staged_checks, m.monthly)


def duplicate_trip_keys(spark: SparkSession, root: str) -> DataFrame:
    """Vendor and pickup keys that several cleaned rows share, before deduplication."""
    m = TripModels(spark, root)
    return diagnostics.duplicate_trip_keys(m.cleaned_yellow, YELLOW).unionByName(
        diagnostics.duplicate_trip_keys(m.cleaned_green, GREEN)
    )


def cross_service_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Staged ids present in both services, since the id omits the service."""
    m = TripModels(spark, root)
    y = m.staged_yellow.select("id", "vendorid", "pickup_datetime", diagnostics.file_month_text(F.col("year"), F.col("month")).alias("yellow_month"))
    g = m.staged_green.select(F.col("id"), diagnostics.file_month_text(F.col("year"), F.col("month")).alias("green_month"))
    return y.join(g, "id").select("id", "vendorid", "pickup_datetime", "yellow_month", "green_month")


def zone_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Zone ids that the cleaned lookup carries in more than one row."""
    zones = TripModels(spark, root).zones.where(F.col("id").isNotNull())
    return (
        zones.groupBy("id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("zone").alias("names"), F.count_distinct("borough").alias("boroughs"))
        .where(F.col("rows") > 1)
    )


def shared_zone_names(spark: SparkSession, root: str) -> DataFrame:
    """Zone names carried by several dimension ids, merged under one name by the monthly table."""
    dims = TripModels(spark, root).dim_zones.where(F.col("zone").isNotNull() & F.col("id").isNotNull())
    return (
        dims.groupBy("zone")
        .agg(F.count_distinct("id").alias("ids"), F.min("id").alias("min_id"), F.max("id").alias("max_id"))
        .where(F.col("ids") > 1)
    )


def fact_duplicate_trip_ids(spark: SparkSession, root: str) -> DataFrame:
    """Fact trips repeated within one service because a zone id has several dimension rows."""
    fact = TripModels(spark, root).fact
    return (
        fact.groupBy("service_type", "id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("pickup_locationid").alias("pickup_locationid"),
            F.min("dropoff_locationid").alias("dropoff_locationid"),
        )
        .where(F.col("rows") > 1)
    )


def late_trip_records(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows filed in a month other than their pickup month."""
    m = TripModels(spark, root)
    return diagnostics.late_trip_records(m.cleaned_yellow, YELLOW).unionByName(
        diagnostics.late_trip_records(m.cleaned_green, GREEN)
    )


def _classified(m: TripModels) -> DataFrame:
    return diagnostics.classify_rows(m.cleaned_yellow, YELLOW, m.dim_zones).unionByName(
        diagnostics.classify_rows(m.cleaned_green, GREEN, m.dim_zones)
    )


def rejected_trips(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned row that does not reach the fact, with the first rule it fails."""
    return diagnostics.rejected_rows(_classified(TripModels(spark, root)))


def rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows per service, file month and outcome (kept or first failed rule)."""
    m = TripModels(spark, root)
    counts = diagnostics.outcome_counts(m.cleaned_yellow, YELLOW, m.dim_zones).unionByName(
        diagnostics.outcome_counts(m.cleaned_green, GREEN, m.dim_zones)
    )
    return diagnostics.summarize_outcomes(counts)


def total_amount_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """How often the staged total differs from the sum of its parts, per service and month."""
    m = TripModels(spark, root)
    return diagnostics.total_amount_mismatch(m.staged_yellow, "Yellow").unionByName(
        diagnostics.total_amount_mismatch(m.staged_green, "Green")
    )


def raw_file_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per raw file: rows, missing vendors and pickups, stray pickups, bad durations, repeats."""
    parts = [profiling.raw_file_profile(raw, svc) for svc in (YELLOW, GREEN) for _, raw in scan_layouts(spark, root, svc)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Physical types per service and column across raw files, flagging drift."""
    parts = [profiling.schema_drift(spark, [raw for _, raw in scan_layouts(spark, root, svc)], svc) for svc in (YELLOW, GREEN)]
    return parts[0].unionByName(parts[1])


def raw_file_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows per service and file month, counted straight from the landed files."""
    parts = [
        raw.groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("raw_rows"))
        .select(
            F.lit(svc.label).alias("service_type"),
            file_year(F.col("source_file")).alias("year"),
            file_month(F.col("source_file")).alias("month"),
            "raw_rows",
        )
        for svc in (YELLOW, GREEN)
        for _, raw in scan_layouts(spark, root, svc)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per service and file month from raw files to the monthly table."""
    m = TripModels(spark, root).with_written_staging(marts.MONTHLY_INPUTS)
    keys = ["service_type", "year", "month"]
    parts = []
    for svc, cleaned, staged in ((YELLOW, m.cleaned_yellow, m.staged_yellow), (GREEN, m.cleaned_green, m.staged_green)):
        cleaned_rows = cleaned.groupBy("year", "month").agg(F.count(F.lit(1)).alias("cleaned_rows"))
        staged_rows = staged.groupBy("year", "month").agg(F.count(F.lit(1)).alias("staged_rows"))
        parts.append(
            cleaned_rows.join(staged_rows, ["year", "month"], "left").withColumn("service_type", F.lit(svc.label))
        )
    base = parts[0].unionByName(parts[1])
    raw_rows = raw_file_counts(spark, root)
    fact_rows = m.located.groupBy(*keys).agg(F.count(F.lit(1)).alias("fact_rows"))
    monthly = m.monthly.groupBy(*keys).agg(F.sum("total_monthly_trips").alias("monthly_trips"))
    out = raw_rows.join(base, keys, "left").join(fact_rows, keys, "left").join(monthly, keys, "left")
    return out.select(
        *keys,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("raw_rows", "cleaned_rows", "staged_rows", "fact_rows", "monthly_trips")],
    )


def implausible_trips(
    spark: SparkSession, root: str, max_mph: float = 100.0, max_miles: float = 500.0, max_minutes: float = 720.0
) -> DataFrame:
    """Fact trips beyond speed, distance or duration limits, for review."""
    fact = TripModels(spark, root).fact
    minutes = minutes_between(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    flagged = fact.select(
        "service_type", "id", "pickup_zone", "dropoff_zone", "trip_distance", minutes.alias("minutes")
    ).withColumn("mph", F.col("trip_distance") / (F.col("minutes") / 60.0))
    dist_known = F.col("trip_distance").isNotNull()
    out = flagged.select(
        "*",
        F.coalesce(dist_known & (F.col("mph") > max_mph), F.lit(False)).alias("too_fast"),
        F.coalesce(dist_known & (F.col("trip_distance") > max_miles), F.lit(False)).alias("too_far"),
        F.coalesce(F.col("minutes") > max_minutes, F.lit(False)).alias("too_long"),
    )
    return out.where(F.col("too_fast") | F.col("too_far") | F.col("too_long"))
