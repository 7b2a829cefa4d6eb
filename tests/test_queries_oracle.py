"""Analysis, check and diagnostic queries equal their DuckDB restatements on the sample tables."""

from __future__ import annotations

import pytest

from farebox.plans import analyses, analyses_sql as A, models_sql as M, pipeline_sql as P, quality, quality_sql as Q
from tests.compare import assert_same_rows
from tests.conftest import duck_with_facts

CASES = {
    "demand_trend": (analyses.demand_trend, A.DEMAND_TREND_SQL),
    "yoy_change": (analyses.yoy_change, A.YOY_CHANGE_SQL),
    "recovery_index": (analyses.recovery_index, A.RECOVERY_INDEX_SQL),
    "route_share": (analyses.route_share, A.ROUTE_SHARE_SQL),
    "route_fare_composition": (analyses.route_fare_composition, A.ROUTE_FARE_COMPOSITION_SQL),
    "route_tips": (analyses.route_tips, A.ROUTE_TIPS_SQL),
    "top_pickup_zones_monthly": (analyses.top_pickup_zones_monthly, A.TOP_PICKUP_ZONES_MONTHLY_SQL),
    "top_routes_yearly": (analyses.top_routes_yearly, A.TOP_ROUTES_YEARLY_SQL),
    "zone_activity_summary": (analyses.zone_activity_summary, A.ZONE_ACTIVITY_SUMMARY_SQL),
    "month_over_month_change": (analyses.month_over_month_change, A.MONTH_OVER_MONTH_CHANGE_SQL),
    "airport_trip_share": (analyses.airport_trip_share, A.AIRPORT_TRIP_SHARE_SQL),
    "tip_rate_by_borough": (analyses.tip_rate_by_borough, A.TIP_RATE_BY_BOROUGH_SQL),
    "busiest_hour_per_zone": (analyses.busiest_hour_per_zone, A.BUSIEST_HOUR_PER_ZONE_SQL),
    "zone_revenue_share_in_borough": (analyses.zone_revenue_share_in_borough, A.ZONE_REVENUE_SHARE_IN_BOROUGH_SQL),
    "trip_distance_histogram": (analyses.trip_distance_histogram, A.TRIP_DISTANCE_HISTOGRAM_SQL),
    "passenger_count_distribution": (analyses.passenger_count_distribution, A.PASSENGER_COUNT_DISTRIBUTION_SQL),
    "refund_trip_summary": (analyses.refund_trip_summary, A.REFUND_TRIP_SUMMARY_SQL),
    "daily_trip_summary": (analyses.daily_trip_summary, A.DAILY_TRIP_SUMMARY_SQL),
    "hourly_demand_profile": (analyses.hourly_demand_profile, A.HOURLY_DEMAND_PROFILE_SQL),
    "borough_revenue_rollup": (analyses.borough_revenue_rollup, A.BOROUGH_REVENUE_ROLLUP_SQL),
    "payment_mix_monthly": (analyses.payment_mix_monthly, A.PAYMENT_MIX_MONTHLY_SQL),
    "service_market_share": (analyses.service_market_share, A.SERVICE_MARKET_SHARE_SQL),
    "vendor_monthly_summary": (analyses.vendor_monthly_summary, A.VENDOR_MONTHLY_SUMMARY_SQL),
    "trip_duration_percentiles": (analyses.trip_duration_percentiles, A.TRIP_DURATION_PERCENTILES_SQL),
    "fare_per_mile_by_zone": (analyses.fare_per_mile_by_zone, A.FARE_PER_MILE_BY_ZONE_SQL),
    "revenue_ytd_running": (analyses.revenue_ytd_running, A.REVENUE_YTD_RUNNING_SQL),
    "trips_moving_average": (analyses.trips_moving_average, A.TRIPS_MOVING_AVERAGE_SQL),
    "congestion_surcharge_coverage": (analyses.congestion_surcharge_coverage, A.CONGESTION_SURCHARGE_COVERAGE_SQL),
    "quality_report": (quality.quality_report, M.QUALITY_REPORT_SQL),
    "check_unique_ids": (quality.check_unique_ids, Q.CHECK_UNIQUE_IDS_SQL),
    "check_not_null": (quality.check_not_null, Q.CHECK_NOT_NULL_SQL),
    "check_zone_relationships": (quality.check_zone_relationships, Q.CHECK_ZONE_RELATIONSHIPS_SQL),
    "zone_id_conflicts": (quality.zone_id_conflicts, Q.ZONE_ID_CONFLICTS_SQL),
    "shared_zone_names": (quality.shared_zone_names, Q.SHARED_ZONE_NAMES_SQL),
    "fact_duplicate_trip_ids": (quality.fact_duplicate_trip_ids, Q.FACT_DUPLICATE_TRIP_IDS_SQL),
    "cross_service_id_collisions": (quality.cross_service_id_collisions, Q.CROSS_SERVICE_ID_COLLISIONS_SQL),
    "late_trip_records": (quality.late_trip_records, Q.LATE_TRIP_RECORDS_SQL),
    "duplicate_trip_keys": (quality.duplicate_trip_keys, Q.DUPLICATE_TRIP_KEYS_SQL),
    "total_amount_mismatch": (quality.total_amount_mismatch, Q.TOTAL_AMOUNT_MISMATCH_SQL),
    "implausible_trips": (quality.implausible_trips, Q.IMPLAUSIBLE_TRIPS_SQL),
    "raw_file_profile": (quality.raw_file_profile, P.RAW_FILE_PROFILE_SQL),
    "row_count_reconciliation": (quality.row_count_reconciliation, P.ROW_COUNT_RECONCILIATION_SQL),
    "rejection_summary": (quality.rejection_summary, P.REJECTION_SUMMARY_SQL),
    "rejected_trips": (quality.rejected_trips, P.REJECTED_TRIPS_SQL),
    "schema_drift_report": (quality.schema_drift_report, P.SCHEMA_DRIFT_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_query_matches_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    query, sql = CASES[name]
    assert_same_rows(query(spark, root), duck_with_facts(spark, root).sql(sql).df())
