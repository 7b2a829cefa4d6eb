"""Code dictionaries of the trip records and a native lookup for them.

The decode is a literal map looked up with ``try_element_at``: it is constant
folded by Catalyst and stays inside whole-stage codegen, so no Python worker
is involved. Any code that is not in the map, and NULL, decode to the default.
"""

from __future__ import annotations

from itertools import chain
from typing import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rate code labels, keyed by the integer RatecodeID of the meter record.
RATE_CODES: dict[int, str] = {
    1: "Standard Rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated Fare",
    6: "Group Ride",
}

# Payment type labels, keyed by the integer payment_type code.
PAYMENT_TYPES: dict[int, str] = {
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided Trip",
}

# Trip type labels of green cabs, keyed by the integer trip_type code.
TRIP_TYPES: dict[int, str] = {
    1: "Street-hail",
    2: "Dispatch",
}

# Rate code labels that bill a trip at an airport rate.
AIRPORT_RATE_CODES: tuple[str, ...] = ("JFK", "Newark")

UNKNOWN = "Unknown"


def decode_codes(code: Column, mapping: Mapping[int, str], default: str = UNKNOWN) -> Column:
    """Return the label of an integer code, or ``default`` for unmapped codes and NULL."""
    lookup = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))
    return F.coalesce(F.try_element_at(lookup, code), F.lit(default))


def rate_code_label(code: Column) -> Column:
    """RatecodeID (as int) to its label."""
    return decode_codes(code, RATE_CODES)


def payment_type_label(code: Column) -> Column:
    """payment_type code (as int) to its label; code 5 and unmapped codes both read 'Unknown'."""
    return decode_codes(code, PAYMENT_TYPES)


def trip_type_label(code: Column) -> Column:
    """Green trip_type code (as int) to its label."""
    return decode_codes(code, TRIP_TYPES)
