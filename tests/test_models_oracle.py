"""The lazy models equal an independent DuckDB formulation on the sample tables."""

from __future__ import annotations

import pytest

from farebox.plans import marts
from farebox.plans.models_sql import (
    DIM_ZONES_SQL,
    STAGED_GREEN_SQL,
    STAGED_YELLOW_SQL,
    STAGED_ZONES_SQL,
)
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    (marts.staging_yellow_trips, STAGED_YELLOW_SQL),
    (marts.staging_green_trips, STAGED_GREEN_SQL),
    (marts.staging_zones, STAGED_ZONES_SQL),
    (marts.dim_zones, DIM_ZONES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_model_matches_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    expected = duck(root).sql(sql).df()
    assert_same_rows(query(spark, root), expected)
