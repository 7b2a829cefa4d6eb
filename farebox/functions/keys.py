"""Surrogate trip identifier.

A trip is identified by its meter vendor and pickup second. The id is the MD5
hex of ``<vendor>-<pickup as text>+00``, where the pickup text is
``YYYY-MM-DD HH:MM:SS`` with a fractional part (trailing zeros removed) only
when it is nonzero, and a NULL part is written ``_null_``. The id does not
include the service, so a yellow and a green trip can share one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_PART = "_null_"


def surrogate_key(*parts: Column) -> Column:
    """MD5 hex of the parts as text joined by ``-``, NULL parts written ``_null_``."""
    texts = [F.coalesce(p.cast("string"), F.lit(NULL_PART)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


def trip_id(vendor: Column, pickup: Column) -> Column:
    """Trip id from vendor and pickup time; the time carries a ``+00`` offset suffix."""
    pickup_text = F.concat(pickup.cast("string"), F.lit("+00"))
    return surrogate_key(vendor, pickup_text)
