"""Tests that marts keep derivable columns out of shuffles without changing the results for edge-case rows."""

from datetime import date

import pytest
from pyspark.sql import DataFrame

from railgauge.operators import ordering, ridership, routes
from railgauge.plans import publish
from railgauge.sources.inputs import InputFolder
from tests.support import (
    assert_same_rows,
    make_dataframe,
    make_records,
    get_shuffled_columns,
)


@pytest.fixture
def whole_plan(spark, small_data_dir, monkeypatch):
    """Return a mart builder that skips checkpointing, so the query plan keeps its full lineage from the scan."""
    monkeypatch.setattr(
        ordering, "checkpoint_and_measure", lambda df, _: (df, df.count())
    )

    def build_mart(name: str) -> DataFrame:
        return publish.build_relation(InputFolder(spark, small_data_dir), name)

    return build_mart


def test_line_comparison_shuffles_sums_or_mean_but_not_both(whole_plan):
    shuffles = get_shuffled_columns(whole_plan("line_comparison"))
    common_columns = {
        *ridership.LINE_MONTH_KEY,
        "total_passengers",
        "total_revenue_thb",
    }
    assert common_columns | {"daily_sum", "daily_count"} in shuffles
    assert (
        common_columns | {"daily_mean", "prev_year_daily_passengers", "yoy_growth_pct"}
        in shuffles
    )


def test_ridership_aggregation_avoids_decimal_buffers(whole_plan):
    # Spark shuffles an isEmpty flag alongside every partial decimal sum.
    partial_sums = [
        columns
        for columns in get_shuffled_columns(whole_plan("line_comparison"))
        if "count" in columns
    ]
    assert partial_sums and not any("isEmpty" in columns for columns in partial_sums)


def test_line_comparison_sort_excludes_key_derived_columns(
    spark, small_data_dir, warehouse
):
    result_df = publish.publish_model(
        InputFolder(spark, small_data_dir), warehouse, "line_comparison"
    )
    stored_df = warehouse.mart("line_comparison").read()
    assert get_shuffled_columns(result_df) == [
        set(stored_df.columns) - {"operator", "year", "month"}
    ]
    assert result_df.dtypes == stored_df.dtypes
    assert (
        result_df.collect()
        == stored_df.orderBy(
            stored_df.report_month.desc(), "ridership_rank", "line_name"
        ).collect()
    )


def test_line_comparison_handles_null_keys_and_duplicate_ids(landing, warehouse):
    # Synthetic reports: a full year for one line, a duplicate id, and rows missing a mean, a line or a month.
    full_year_rows = [
        (month, "MRT a", f"2023-{month:02}-01", 10.5) for month in range(1, 13)
    ]
    duplicate_id_rows = [
        (20, "MRT a", "2024-01-01", daily_avg) for daily_avg in (20, 20, 23)
    ]
    incomplete_rows = [
        (21, "b", "2024-01-09", 0),
        (22, None, "2024-01-01", 7),
        (23, "c", None, 5),
    ]
    columns = "id line_name report_month daily_avg_passengers"
    landing.add(
        "monthly_ridership",
        make_records(columns, *full_year_rows, *duplicate_id_rows, *incomplete_rows),
    )
    rows = publish.publish_model(landing.inputs, warehouse, "line_comparison").collect()
    january = date(2024, 1, 1)
    assert [*rows[:3], rows[-1]] == [
        (january, "b", "Other", None, None, None, None, None, None, 1, 2024, 1),
        (january, "MRT a", "BEM", 21, None, None, 11, 100.0, 75.0, 2, 2024, 1),
        (january, None, "Other", 7, None, None, None, None, 25.0, 3, 2024, 1),
        (None, "c", "Other", 5, None, None, None, None, None, 1, None, None),
    ]


def test_peak_analysis_shuffles_exclude_derived_metrics(whole_plan, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffled_columns = set().union(*get_shuffled_columns(whole_plan("peak_analysis")))
    derived_columns = {
        "avg_duration_seconds",
        "duration_stddev",
        "avg_distance_meters",
        "avg_distance_km",
        "avg_speed_kmh",
    }
    assert "duration_sum" in shuffled_columns and not shuffled_columns & derived_columns


def test_peak_analysis_handles_null_keys_and_duplicate_ids(spark):
    # Synthetic measurements, each repeated three times with the same id. A null slot sorts first, so it is the baseline.
    columns = "id from_station_code time_slot duration_seconds distance_meters"
    measurements = [
        (1, "A", "midday", 600, 5_000),
        (2, "A", None, 900, None),
        (3, None, "midday", None, 1_005),
    ]
    travel_df = make_dataframe(
        spark, "travel_times", make_records(columns, *measurements * 3)
    )
    peak_df = routes.peak_analysis(travel_df, make_dataframe(spark, "stations", []))
    metric_columns = (
        "avg_duration_seconds",
        "duration_stddev",
        "avg_distance_km",
        "avg_speed_kmh",
        "slowest_rank",
    )
    assert_same_rows(
        peak_df.select(
            "from_station_code",
            "time_slot",
            *metric_columns,
            "rush_hour_penalty_minutes",
        ),
        [
            ("A", "midday", 600.0, 0.0, 5.0, 30.0, 2, -5.0),
            ("A", None, 900.0, 0.0, None, None, 1, 0.0),
            (None, "midday", None, None, 1.01, None, 1, None),
        ],
    )
