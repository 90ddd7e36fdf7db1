"""Each query whose result SQL can state must equal that SQL, on sample data, odd rows and empty tables."""

from functools import partial

import pytest

from railgauge.operators import ordering, ridership, routes
from railgauge.queries import (
    analysis,
    analysis_sql,
    ingestion,
    ingestion_sql,
    quality,
    quality_sql,
    star,
    star_sql,
    travel,
    travel_sql,
    trips,
    trips_sql,
    warehouse,
    warehouse_sql,
)
from railgauge.runtime import run_concurrently
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    warehouse.warehouse_setup: warehouse_sql.WAREHOUSE_SETUP,
    warehouse.stage_monthly_ridership: warehouse_sql.STAGE_MONTHLY_RIDERSHIP,
    warehouse.stage_fiscal_ridership: warehouse_sql.STAGE_FISCAL_RIDERSHIP,
    warehouse.stage_stations: warehouse_sql.STAGE_STATIONS,
    warehouse.ridership_combined: warehouse_sql.RIDERSHIP_COMBINED,
    warehouse.line_comparison: warehouse_sql.LINE_COMPARISON,
    warehouse.line_comparison_by_calendar: warehouse_sql.LINE_COMPARISON_BY_CALENDAR,
    warehouse.monthly_line_stats: warehouse_sql.MONTHLY_LINE_STATS,
    warehouse.peak_analysis: warehouse_sql.PEAK_ANALYSIS,
    warehouse.publish_layers: warehouse_sql.PUBLISH_LAYERS,
    warehouse.open_warehouse: ingestion_sql.RELATION_SIZES_AROUND_BACKFILL,
    warehouse.travel_refresh: travel_sql.TRAVEL_REFRESH,
    warehouse.merge_calendar_holidays: warehouse_sql.MERGE_CALENDAR_HOLIDAYS,
    warehouse.merge_late_ridership: warehouse_sql.MERGE_LATE_RIDERSHIP,
    ingestion.report_tables: ingestion_sql.REPORT_TABLES,
    ingestion.mine_text_metrics: ingestion_sql.MINE_TEXT_METRICS,
    ingestion.ingest_reports: ingestion_sql.REPORT_FIGURES,
    ingestion.load_backfill: ingestion_sql.LOAD_BACKFILL,
    ingestion.merge_new_ridership: ingestion_sql.MERGE_NEW_RIDERSHIP,
    ingestion.upsert_ridership_corrections: ingestion_sql.UPSERT_RIDERSHIP_CORRECTIONS,
    travel.station_pairs: travel_sql.STATION_PAIRS,
    travel.route_requests: travel_sql.ROUTE_REQUESTS,
    travel.parse_route_responses: travel_sql.PARSE_ROUTE_RESPONSES,
    travel.capture_travel_times: travel_sql.CAPTURED_MEASUREMENTS,
    travel.capture_load_history: travel_sql.CAPTURE_LOAD_HISTORY,
    travel.quarantine_responses: travel_sql.UNUSABLE_RESPONSES,
    travel.capture_coverage: travel_sql.CAPTURE_COVERAGE,
    travel.route_stats: travel_sql.ROUTE_STATS,
    travel.worst_rush_routes: travel_sql.WORST_RUSH_ROUTES,
    travel.station_congestion: travel_sql.STATION_CONGESTION,
    travel.stream_travel_capture: travel_sql.CAPTURED_MEASUREMENTS,
    travel.stream_peak_analysis: travel_sql.TRAVEL_REFRESH,
    travel.stream_failed_requests: travel_sql.FAILED_REQUESTS,
    travel.stream_capture_health: travel_sql.CAPTURE_HEALTH,
    travel.stream_route_stats: travel_sql.ROUTE_STATS,
    travel.stream_latest_travel_time: travel_sql.LATEST_TRAVEL_TIME,
    quality.quality_report: quality_sql.QUALITY_REPORT,
    quality.check_not_null: quality_sql.CHECK_NOT_NULL,
    quality.check_unique: quality_sql.CHECK_UNIQUE,
    quality.check_accepted_values: quality_sql.CHECK_ACCEPTED_VALUES,
    quality.check_range: quality_sql.CHECK_RANGE,
    quality.check_references: quality_sql.CHECK_REFERENCES,
    quality.reconcile_report_totals: quality_sql.RECONCILE_REPORT_TOTALS,
    star.load_dim_station: star_sql.DIM_STATION,
    star.load_fact_ridership: star_sql.FACT_RIDERSHIP,
    star.load_fact_travel_time: star_sql.FACT_TRAVEL_TIME,
    star.star_schema: star_sql.KEY_COVERAGE,
    star.star_travel_report: star_sql.STAR_TRAVEL_REPORT,
    star.star_ridership_report: star_sql.STAR_RIDERSHIP_REPORT,
    analysis.operator_totals: analysis_sql.OPERATOR_TOTALS,
    analysis.compare_operators: analysis_sql.COMPARE_OPERATORS,
    analysis.recovery_index: analysis_sql.RECOVERY_INDEX,
    analysis.ridership_slump: analysis_sql.RIDERSHIP_SLUMP,
    analysis.calendar_growth: analysis_sql.CALENDAR_GROWTH,
    analysis.revenue_correlation: analysis_sql.REVENUE_CORRELATION,
    analysis.revenue_trend: analysis_sql.REVENUE_TREND,
    analysis.policy_impact_test: analysis_sql.WELCH_STATISTICS,
    analysis.policy_box_summary: analysis_sql.POLICY_BOX_SUMMARY,
    analysis.standardize_stations: analysis_sql.STANDARDIZE_STATIONS,
    trips.trip_features: trips_sql.TRIP_FEATURES,
    trips.rejected_trips: trips_sql.REJECTED_TRIPS,
    trips.trip_summary: trips_sql.TRIP_SUMMARY,
    trips.travel_time_profile: trips_sql.TRAVEL_TIME_PROFILE,
    trips.condition_effects: trips_sql.CONDITION_EFFECTS,
    trips.travel_time_by_distance: trips_sql.TRAVEL_TIME_BY_DISTANCE,
    trips.rule_based_travel_time: trips_sql.RULE_BASED_TRAVEL_TIME,
    trips.rule_baseline_metrics: trips_sql.RULE_BASELINE_METRICS,
    trips.encode_features: trips_sql.ENCODE_FEATURES,
}

# Columns that SQL cannot state; the tests of the jobs and of the policy analysis cover them.
COLUMNS_NOT_IN_SQL = {
    ingestion.ingest_reports: ["id"],
    travel.capture_travel_times: ["id"],
    travel.stream_travel_capture: ["id"],
    analysis.policy_impact_test: ["p_one_tailed", "p_two_tailed", "is_significant"],
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_equals_its_sql(query, spark, data_dir, odd_dir, landing):
    def check(case, folder):
        # The cases run side by side, each in a session of its own so that they share no views.
        result = query(spark.newSession(), folder).drop(
            *COLUMNS_NOT_IN_SQL.get(query, [])
        )
        try:
            assert_matches_sql(result, REFERENCE_SQL[query], folder)
        except AssertionError as error:
            error.add_note(f"on {case}")
            raise

    cases = {"sample data": data_dir, "odd rows": odd_dir, "empty tables": landing.path}
    run_concurrently(
        spark, *(partial(check, case, folder) for case, folder in cases.items())
    )


@pytest.mark.parametrize(
    "query",
    [warehouse.line_comparison, warehouse.peak_analysis],
    ids=["lines", "routes"],
)
def test_marts_are_the_same_when_too_large_for_plain_windows(
    query, spark, odd_dir, monkeypatch
):
    for module in (ridership, routes):
        monkeypatch.setattr(
            module, "rank_within", partial(ordering.rank_within, most_window_rows=2)
        )
    assert_matches_sql(query(spark, odd_dir), REFERENCE_SQL[query], odd_dir)
