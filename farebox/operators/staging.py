"""Staging: one row per vendor and pickup time, a surrogate id, shared names.

Rows without a vendor are dropped first. Of the rows sharing a vendor and
pickup time across all months of a service, the survivor is the first in this
order: pickup inside its own file month first (NULL counts as outside), then
dropoff, then the remaining staged columns in staged order, all ascending with
NULLs last. Preferring in-month rows means a stray copy filed in another month
never displaces the trip of its own month, so each month's fact rows depend
only on that month's file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.keys import trip_id
from farebox.functions.time import in_month, month_end, month_start
from farebox.operators.dedupe import first_per_key
from farebox.services import Service

STAGED_COLUMNS = (
    "id", "vendorid", "year", "month", "pickup_locationid", "dropoff_locationid",
    "pickup_datetime", "dropoff_datetime", "rate_code", "passenger_count", "trip_distance",
    "store_and_fwd_flag", "trip_type", "payment_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "airport_fee", "start_of_month", "end_of_month",
)

DEDUPE_KEYS = ["vendorid", "pickup_datetime"]
AMOUNTS = (
    "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "ehail_fee", "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
)

# Columns whose values hardly change from one trip to the next.
STEADY_COLUMNS = (
    "start_of_month", "end_of_month", "year", "month", "rate_code", "payment_type", "store_and_fwd_flag", "trip_type",
    "ehail_fee", "airport_fee", "improvement_surcharge", "mta_tax", "congestion_surcharge", "extra", "tolls_amount",
)


def conform_columns(cleaned: DataFrame, svc: Service) -> DataFrame:
    """Shared names and types, constant columns and month bounds; no id yet."""
    consts = {name: F.lit(value).cast(dtype) for name, value, dtype in svc.constants}
    sources = {
        "vendorid": F.col("VendorID"),
        "year": F.col("year"),
        "month": F.col("month"),
        "pickup_locationid": F.col("PULocationID"),
        "dropoff_locationid": F.col("DOLocationID"),
        "pickup_datetime": F.col(svc.pickup),
        "dropoff_datetime": F.col(svc.dropoff),
    }
    cols = []
    for name in STAGED_COLUMNS[1:-2]:
        if name in consts:
            c = consts[name]
        elif name in sources:
            c = sources[name]
        else:
            c = F.col(name)
        if name in AMOUNTS:
            c = c.cast("double")
        cols.append(c.alias(name))
    start = month_start(F.col("year"), F.col("month"))
    return cleaned.select(*cols, start.alias("start_of_month"), month_end(F.col("year"), F.col("month")).alias("end_of_month"))


def in_own_month(pickup: Column | None = None) -> Column:
    """Pickup between its row's start_of_month and end_of_month, inclusive; NULL counts as false."""
    pickup = F.col("pickup_datetime") if pickup is None else pickup
    return F.coalesce(in_month(pickup, F.col("year"), F.col("month")), F.lit(False))


def survivor_order() -> list[Column]:
    """Total order that picks the surviving row of a vendor and pickup time.

    The month bounds are left out of the sort keys: they are functions of year
    and month, which come before them, so they never break a tie.
    """
    order = [F.when(in_own_month(), 0).otherwise(1).asc(), F.col("dropoff_datetime").asc_nulls_last()]
    skip = {"id", "vendorid", "pickup_datetime", "dropoff_datetime", "start_of_month", "end_of_month"}
    order += [F.col(c).asc_nulls_last() for c in STAGED_COLUMNS if c not in skip]
    return order


def with_trip_id(staged: DataFrame) -> DataFrame:
    """The staged columns that ``staged`` has, with the id before them."""
    return staged.select(trip_id(F.col("vendorid"), F.col("pickup_datetime")).alias("id"), *[c for c in STAGED_COLUMNS[1:] if c in staged.columns])


def require_vendor(cleaned: DataFrame) -> DataFrame:
    """Rows with a vendor; applied before deduplication."""
    return cleaned.where(F.col("VendorID").isNotNull())


def by_pickup_time(trips: DataFrame) -> DataFrame:
    """Give each task the trips of one stretch of pickup time.

    Rows of one vendor and pickup time then meet without a further shuffle,
    and a task's in-month trips belong to one or two months, so that they can
    be written by month as they are. Steady columns come first: side by side
    they compress to almost nothing in the shuffle.
    """
    steady = [c for c in STEADY_COLUMNS if c in trips.columns]
    return trips.select(*steady, *[c for c in trips.columns if c not in steady]).repartitionByRange("pickup_datetime")


def stage_trips(cleaned: DataFrame, svc: Service) -> DataFrame:
    """Staged trips of one service: vendor filter, deduplication, id, shared names.

    Trips without a pickup time share one key per vendor, so they are
    deduplicated apart, where each task passes on one row per vendor.
    """
    conformed = conform_columns(require_vendor(cleaned), svc)
    untimed = F.col("pickup_datetime").isNull()
    timed = first_per_key(by_pickup_time(conformed.where(~untimed)), DEDUPE_KEYS, survivor_order())
    return with_trip_id(timed.unionByName(first_per_key(conformed.where(untimed), DEDUPE_KEYS, survivor_order())))


def stage_trips_in_month(cleaned: DataFrame, svc: Service) -> DataFrame:
    """Staged survivors whose pickup lies inside their own file month.

    Equal to ``stage_trips(...)`` filtered to in-month pickups: in-month rows
    always win over the rest of their key, so dropping the others before the
    shuffle changes no survivor. It removes NULL pickups (a hot key per
    vendor) and stray rows before deduplication, and lets month filters prune.
    """
    conformed = conform_columns(require_vendor(cleaned), svc).where(in_own_month())
    return with_trip_id(first_per_key(by_pickup_time(conformed), DEDUPE_KEYS, survivor_order()[1:]))


def stage_zones(cleaned_zones: DataFrame) -> DataFrame:
    """Staged zones: exactly the cleaned rows, four columns."""
    return cleaned_zones.select("id", "borough", "zone", "service_zone")
