"""Refunds against the charges they reverse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.services import Service

TRIP = ("vendorid", "pickup_datetime", "dropoff_datetime", "pickup_locationid", "dropoff_locationid")


def match_refunds(cleaned: DataFrame, staged: DataFrame, svc: Service) -> DataFrame:
    """Per trip and amount that was refunded: charges, refunds, what stays unmatched, and the net amount.

    A refund repeats a trip's vendor, times and zones with the opposite total,
    and reverses one charge at most. Rows that differ in nothing but the file
    month are one record. ``staged_amount`` is the total that deduplication
    keeps for the vendor and pickup time, which may be either record's.
    """
    known = cleaned.where(F.col("VendorID").isNotNull() & F.col("total_amount").isNotNull())
    records = known.drop("year", "month").distinct()
    total = F.col("total_amount").cast("double")
    sides = records.groupBy(
        F.col("VendorID").alias("vendorid"),
        F.col(svc.pickup).alias("pickup_datetime"),
        F.col(svc.dropoff).alias("dropoff_datetime"),
        F.col("PULocationID").alias("pickup_locationid"),
        F.col("DOLocationID").alias("dropoff_locationid"),
        F.abs(total).alias("amount"),
    ).agg(F.count_if(total > 0).alias("charges"), F.count_if(total < 0).alias("refunds"))
    refunded = sides.where("refunds > 0")
    kept = staged.select(F.col("vendorid").alias("_vendor"), F.col("pickup_datetime").alias("_pickup"), F.col("total_amount").alias("staged_amount"))
    same = (F.col("vendorid") == F.col("_vendor")) & F.col("pickup_datetime").eqNullSafe(F.col("_pickup"))
    return refunded.join(kept, same, "left").select(
        F.lit(svc.label).alias("service_type"),
        *TRIP,
        "amount",
        "charges",
        "refunds",
        F.greatest(F.col("refunds") - F.col("charges"), F.lit(0)).cast("bigint").alias("unmatched"),
        (F.col("amount") * (F.col("charges") - F.col("refunds"))).alias("net_amount"),
        "staged_amount",
    )
