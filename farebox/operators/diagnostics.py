"""Diagnostics of the raw and cleaned trips: repeats, late filing, rejects.

Most of these are aggregations with map-side partial combine. Where rows must
be told apart from the staged survivor of their key, trips with a pickup time
are ranked where their key's rows meet. A vendor's trips without one share a
single key: they are matched to its survivor as whole rows (hash-partitioned by
every column), so that this hot key spreads across tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators import staging
from farebox.operators.dedupe import first_per_key
from farebox.services import Service


def file_month_text(year: Column, month: Column) -> Column:
    return F.format_string("%04d-%02d", year, month)


def duplicate_trip_keys(cleaned: DataFrame, svc: Service) -> DataFrame:
    """Vendor and pickup keys shared by more than one cleaned row of a service."""
    rows = cleaned.where(F.col("VendorID").isNotNull())
    per_row = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(F.col("VendorID").alias("vendorid"), F.col(svc.pickup).alias("pickup_datetime")).agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("year", "month").alias("files"),
    )
    return per_key.where(F.col("rows") > 1).select(
        F.lit(svc.label).alias("service_type"), "vendorid", "pickup_datetime", "rows", "distinct_rows", "files"
    )


def late_trip_records(cleaned: DataFrame, svc: Service) -> DataFrame:
    """Rows filed in a month other than their pickup's calendar month."""
    pickup = F.col(svc.pickup)
    py, pm = F.year(pickup), F.month(pickup)
    late = cleaned.where(pickup.isNotNull() & ((py != F.col("year")) | (pm != F.col("month"))))
    return late.groupBy(
        F.lit(svc.label).alias("service_type"),
        "year",
        "month",
        py.alias("pickup_year"),
        pm.alias("pickup_month"),
    ).agg(F.count(F.lit(1)).alias("rows")).select(
        "service_type",
        "year",
        "month",
        "pickup_year",
        "pickup_month",
        ((F.col("year") * 12 + F.col("month")) - (F.col("pickup_year") * 12 + F.col("pickup_month"))).alias("months_behind"),
        "rows",
    )


REJECT_COLUMNS = (
    "service_type", "year", "month", "vendorid", "pickup_datetime", "dropoff_datetime",
    "pickup_locationid", "dropoff_locationid", "fare_amount", "total_amount",
)


def _ranked_timed(timed: DataFrame) -> DataFrame:
    """Rows with a pickup time, one by one (``_n`` is 1), and whether they survive staging."""
    first = Window.partitionBy(*staging.DEDUPE_KEYS).orderBy(*staging.survivor_order())
    ranked = staging.by_pickup_time(timed).withColumn("_survivor", F.row_number().over(first) == 1)
    return ranked.select(*timed.columns, F.lit(1).cast("bigint").alias("_n"), "_survivor")


def _matched_untimed(untimed: DataFrame) -> DataFrame:
    """Distinct rows without a pickup time, their copies as ``_n``, and whether one of them survives staging."""
    cols = untimed.columns
    distinct_rows = untimed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    survivors = first_per_key(untimed, staging.DEDUPE_KEYS, staging.survivor_order())
    marked = survivors.select(*[F.col(c).alias(f"_s_{c}") for c in cols], F.lit(True).alias("_survivor"))
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in cols])
    return distinct_rows.join(marked, cond, "left").select(*cols, "_n", F.coalesce("_survivor", F.lit(False)).alias("_survivor"))


def classify_rows(cleaned: DataFrame, svc: Service, dims: DataFrame) -> DataFrame:
    """Every cleaned row's outcome, as rows with a ``copies`` count.

    ``reason`` is 'kept' for the staged survivor that reaches the fact, else the
    first rule the row fails: no_vendor, duplicate, pickup_zone, dropoff_zone,
    bad_duration, outside_month. Of verbatim copies of a survivor, one carries
    its outcome and the others are duplicates.
    """
    no_vendor = staging.conform_columns(cleaned.where(F.col("VendorID").isNull()), svc)
    no_vendor = no_vendor.select(*no_vendor.columns, F.lit("no_vendor").alias("reason"), F.lit(1).cast("bigint").alias("copies"))

    conformed = staging.conform_columns(cleaned.where(F.col("VendorID").isNotNull()), svc)
    cols = conformed.columns
    untimed = F.col("pickup_datetime").isNull()
    matched = _ranked_timed(conformed.where(~untimed)).unionByName(_matched_untimed(conformed.where(untimed)))

    ids = dims.where(F.col("id").isNotNull()).select("id").distinct()
    pu = ids.select(F.col("id").alias("_pu"))
    do = ids.select(F.col("id").alias("_do"))
    checked = matched.join(pu, F.col("pickup_locationid") == F.col("_pu"), "left").join(
        do, F.col("dropoff_locationid") == F.col("_do"), "left"
    )
    outcome = _survivor_outcome()
    entries = F.when(
        F.col("_survivor"),
        F.array(
            F.struct(outcome.alias("reason"), F.lit(1).cast("bigint").alias("copies")),
            F.struct(F.lit("duplicate").alias("reason"), (F.col("_n") - 1).alias("copies")),
        ),
    ).otherwise(F.array(F.struct(F.lit("duplicate").alias("reason"), F.col("_n").alias("copies"))))
    classified = checked.select(*cols, F.inline(entries)).where(F.col("copies") > 0)
    return classified.unionByName(no_vendor).withColumn("service_type", F.lit(svc.label))


def _survivor_outcome() -> Column:
    """First rule a staged survivor fails after the zone lookups, or 'kept'."""
    start, end = F.col("start_of_month"), F.col("end_of_month")
    p, d = F.col("pickup_datetime"), F.col("dropoff_datetime")
    return (
        F.when(F.col("_pu").isNull(), "pickup_zone")
        .when(F.col("_do").isNull(), "dropoff_zone")
        .when(p.isNull() | d.isNull() | (d <= p), "bad_duration")
        .when((p < start) | (p > end) | (d < start) | (d > end), "outside_month")
        .otherwise("kept")
    )


def outcome_counts(cleaned: DataFrame, svc: Service, dims: DataFrame) -> DataFrame:
    """Cleaned rows per file month and outcome, without listing rows.

    Survivors are classified one by one; every other row with a vendor is a
    duplicate, so duplicates per month are the month's rows with a vendor
    minus the survivors filed in it. One deduplication shuffle per service.
    """
    per_month = cleaned.groupBy("year", "month").agg(
        F.count_if(F.col("VendorID").isNull()).alias("no_vendor"),
        F.count_if(F.col("VendorID").isNotNull()).alias("_with_vendor"),
    )
    survivors = first_per_key(
        staging.conform_columns(staging.require_vendor(cleaned), svc), staging.DEDUPE_KEYS, staging.survivor_order()
    )
    ids = dims.where(F.col("id").isNotNull()).select("id").distinct()
    checked = survivors.join(ids.select(F.col("id").alias("_pu")), F.col("pickup_locationid") == F.col("_pu"), "left").join(
        ids.select(F.col("id").alias("_do")), F.col("dropoff_locationid") == F.col("_do"), "left"
    )
    reasons = checked.groupBy("year", "month", _survivor_outcome().alias("reason")).agg(F.count(F.lit(1)).alias("rows"))
    kept_or_failed = reasons.groupBy("year", "month").agg(F.sum("rows").alias("_survivors"))
    counted = per_month.join(kept_or_failed, ["year", "month"], "left").select(
        "year",
        "month",
        F.inline(
            F.array(
                F.struct(F.lit("no_vendor").alias("reason"), F.col("no_vendor").alias("rows")),
                F.struct(
                    F.lit("duplicate").alias("reason"),
                    (F.col("_with_vendor") - F.coalesce(F.col("_survivors"), F.lit(0))).alias("rows"),
                ),
            )
        ),
    )
    out = reasons.unionByName(counted).where(F.col("rows") > 0)
    return out.withColumn("service_type", F.lit(svc.label))


def summarize_outcomes(counts: DataFrame) -> DataFrame:
    """Add each outcome's share of the service-month's cleaned rows."""
    counts = counts.withColumn("rows", F.col("rows").cast("bigint"))
    monthly = counts.groupBy("service_type", "year", "month").agg(F.sum("rows").alias("_all"))
    return counts.join(monthly, ["service_type", "year", "month"]).select(
        "service_type", "year", "month", "reason", "rows", (F.col("rows") / F.col("_all")).alias("share")
    )


# Copies of one distinct row expanded by a single task at most.
COPIES_PER_TASK = 1_000_000


def expand_copies(df: DataFrame, copies: str = "copies", per_task: int = COPIES_PER_TASK) -> DataFrame:
    """One output row per copy of each input row.

    Rows with few copies expand in place. A row with many copies (a verbatim
    record repeated a huge number of times) is first split into chunks of
    ``per_task`` copies, the chunks are spread across tasks, and each task
    expands its chunks, so no task emits more than about ``per_task`` copies
    of one row.
    """
    n = F.col(copies).cast("long")
    few = df.where(n <= per_task).select("*", F.explode(F.sequence(F.lit(1).cast("long"), n)).alias("_copy"))
    chunk_ids = F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / per_task).cast("long"))
    chunks = df.where(n > per_task).select("*", F.explode(chunk_ids).alias("_chunk"))
    spread = chunks.repartition(F.xxhash64(*[F.col(c) for c in df.columns], F.col("_chunk")))
    first = F.col("_chunk") * per_task + 1
    last = F.least(F.col("_chunk") * per_task + per_task, n)
    many = spread.select(*df.columns, F.explode(F.sequence(first, last)).alias("_copy"))
    return few.unionByName(many).drop("_copy")


def rejected_rows(classified: DataFrame) -> DataFrame:
    """One row per rejected cleaned row: distinct rows expanded by their copy count."""
    return expand_copies(classified.where(F.col("reason") != "kept").select(*REJECT_COLUMNS, "reason", "copies")).drop("copies")


def total_amount_mismatch(staged: DataFrame, label: str) -> DataFrame:
    """Per file month, how often the total differs from the sum of its parts by more than half a cent."""
    parts = [
        "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
        "improvement_surcharge", "congestion_surcharge", "airport_fee",
    ]
    total_parts = reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0.0)) for c in parts])
    bad = F.col("total_amount").isNull() | (F.abs(F.col("total_amount") - total_parts) > 0.005)
    return staged.groupBy(F.lit(label).alias("service_type"), "year", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("mismatched")
    ).withColumn("share", F.col("mismatched") / F.col("rows"))
