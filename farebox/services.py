"""Description of each trip service: raw layout, cleaned types and dictionaries.

Yellow and green share one cleaning and staging code path; everything that
differs between them is data in a ``Service`` record.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from farebox.functions.codes import payment_type_label, rate_code_label, trip_type_label

# Cleaned column kinds: how a raw column is coerced.
INT = "int"
FLOAT = "float"
TIME = "timestamp_ntz"
TEXT = "string"


@dataclass(frozen=True)
class Service:
    """One trip service and how its raw records are cleaned and staged."""

    name: str  # lower-case service name used in file names: yellow, green
    label: str  # service_type value in the fact: Yellow, Green
    prefix: str  # prefix of the pickup and dropoff columns: tpep, lpep
    tables: tuple[str, ...]  # landed raw tables, one per file layout
    raw_columns: tuple[tuple[str, str], ...]  # required raw columns in file order, with cleaned kind
    decoded: tuple[tuple[str, str], ...]  # (column, dictionary name) decoded in place
    zero_filled: tuple[str, ...]  # amounts whose NULL or NaN becomes 0
    constants: tuple[tuple[str, object, str], ...] = field(default=())  # staged constant columns

    @property
    def pickup(self) -> str:
        return f"{self.prefix}_pickup_datetime"

    @property
    def dropoff(self) -> str:
        return f"{self.prefix}_dropoff_datetime"

    @property
    def cleaned_columns(self) -> list[str]:
        """Cleaned column names in order: raw order without RatecodeID, then year, month, rate_code."""
        cols = [c for c, _ in self.raw_columns if c != "RatecodeID"]
        return cols + ["year", "month", "rate_code"]

    def file_name(self, month: str) -> str:
        """Name of the landed raw file of a month given as YYYY-MM."""
        return f"{self.name}_tripdata_{month}.parquet"


# Decoders by dictionary name, each a native map lookup defaulting to 'Unknown'.
DECODERS = {"rate_code": rate_code_label, "payment_type": payment_type_label, "trip_type": trip_type_label}

YELLOW = Service(
    name="yellow",
    label="Yellow",
    prefix="tpep",
    tables=("yellow_tripdata", "yellow_tripdata_recent"),
    raw_columns=(
        ("VendorID", INT),
        ("tpep_pickup_datetime", TIME),
        ("tpep_dropoff_datetime", TIME),
        ("passenger_count", INT),
        ("trip_distance", FLOAT),
        ("RatecodeID", INT),
        ("store_and_fwd_flag", TEXT),
        ("PULocationID", INT),
        ("DOLocationID", INT),
        ("payment_type", INT),
        ("fare_amount", FLOAT),
        ("extra", FLOAT),
        ("mta_tax", FLOAT),
        ("tip_amount", FLOAT),
        ("tolls_amount", FLOAT),
        ("improvement_surcharge", FLOAT),
        ("total_amount", FLOAT),
        ("congestion_surcharge", FLOAT),
        ("airport_fee", FLOAT),
    ),
    decoded=(("payment_type", "payment_type"),),
    zero_filled=("improvement_surcharge", "congestion_surcharge"),
    constants=(("trip_type", "Street-hail", "string"), ("ehail_fee", 0.0, "double")),
)

GREEN = Service(
    name="green",
    label="Green",
    prefix="lpep",
    tables=("green_tripdata",),
    raw_columns=(
        ("VendorID", INT),
        ("lpep_pickup_datetime", TIME),
        ("lpep_dropoff_datetime", TIME),
        ("store_and_fwd_flag", TEXT),
        ("RatecodeID", INT),
        ("PULocationID", INT),
        ("DOLocationID", INT),
        ("passenger_count", INT),
        ("trip_distance", FLOAT),
        ("fare_amount", FLOAT),
        ("extra", FLOAT),
        ("mta_tax", FLOAT),
        ("tip_amount", FLOAT),
        ("tolls_amount", FLOAT),
        ("ehail_fee", FLOAT),
        ("improvement_surcharge", FLOAT),
        ("total_amount", FLOAT),
        ("payment_type", INT),
        ("trip_type", INT),
        ("congestion_surcharge", FLOAT),
    ),
    decoded=(("payment_type", "payment_type"), ("trip_type", "trip_type")),
    zero_filled=("ehail_fee", "improvement_surcharge", "congestion_surcharge"),
    constants=(("airport_fee", 0.0, "double"),),
)

SERVICES = {"yellow": YELLOW, "green": GREEN}


def service(name: str) -> Service:
    """Look up a service by its lower-case name."""
    try:
        return SERVICES[name.lower()]
    except KeyError:
        raise ValueError(f"unknown service {name!r}; expected one of {sorted(SERVICES)}") from None
