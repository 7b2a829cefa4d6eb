"""Order-insensitive comparison of a Spark result with an expected pandas frame."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime

import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(pdf: pd.DataFrame, digits: int) -> Counter:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return Counter(tuple(_norm(v, digits) for v in row) for row in pdf.itertuples(index=False, name=None))


def assert_same_rows(actual_df, expected: pd.DataFrame, digits: int = 6, columns: bool = True) -> None:
    """Spark DataFrame rows equal expected rows as multisets, floats rounded to ``digits``."""
    actual = actual_df.toPandas()
    if columns:
        assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    else:
        expected = expected[list(actual.columns)]
    a, e = rows_of(actual, digits), rows_of(expected, digits)
    missing, extra = e - a, a - e
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]}, extra {list(extra)[:3]}"
    )
