"""Approximate counts, quantiles and a repeatable sample.

These trade exactness for bounded memory: HyperLogLog++ sketches for
distinct keys and Greenwald-Khanna summaries for quantiles, both merged
map-side. The sample keeps each row by a seeded hash of its content, so it is
the same on every run, partitioning and retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.services import Service

# Relative standard deviation of the distinct-key sketch; keeps every estimate well inside 5%.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most trips / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_trip_keys(cleaned: DataFrame, svc: Service) -> DataFrame:
    """Exact rows and estimated distinct (vendor, pickup) keys per file month; a NULL pickup is one value."""
    rows = cleaned.where(F.col("VendorID").isNotNull())
    key = F.struct(F.col("VendorID"), F.col(svc.pickup))
    return rows.groupBy(F.lit(svc.label).alias("service_type"), "year", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(key, DISTINCT_RSD).alias("approx_keys")
    )


def approx_fare_quantiles(fact: DataFrame) -> DataFrame:
    """Estimated median, 90th and 99th percentile of the total charge per pickup borough and service."""
    known = fact.where(F.col("total_amount").isNotNull())
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = known.groupBy("pickup_borough", "service_type").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    return out.select(
        "pickup_borough", "service_type", "trips", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def hash_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a seeded 64-bit hash of all its columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    u = F.pmod(h, F.lit(1 << 53)) / float(1 << 53)  # uniform on [0, 1)
    return df.where(u < fraction)
