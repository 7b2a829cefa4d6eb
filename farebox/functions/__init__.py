"""Column-level functions: code dictionaries, surrogate keys, month bounds."""

from farebox.functions.codes import (
    PAYMENT_TYPES,
    RATE_CODES,
    TRIP_TYPES,
    AIRPORT_RATE_CODES,
    decode_codes,
)
from farebox.functions.keys import surrogate_key, trip_id
from farebox.functions.time import (
    minutes_between,
    month_end,
    month_start,
    pickup_date,
    within,
)

__all__ = [
    "PAYMENT_TYPES",
    "RATE_CODES",
    "TRIP_TYPES",
    "AIRPORT_RATE_CODES",
    "decode_codes",
    "surrogate_key",
    "trip_id",
    "minutes_between",
    "month_end",
    "month_start",
    "pickup_date",
    "within",
]
