"""Test that streaming results match batch results regardless of file arrival order or crash timing."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from railgauge.operators.responses import parse_responses
from railgauge.plans.retries import read_quarantined_responses
from railgauge.queries import ingestion, travel_sql
from railgauge.sources.schemas import get_schema
from railgauge.streaming import pages, travel
from tests.support import assert_same_rows, run_sql, to_sorted_tuples


def split_rows_randomly(folder, table, num_splits=3):
    rows = pq.read_table(f"{folder}/{table}.parquet")
    shuffled_indices = random.Random(3).sample(range(rows.num_rows), rows.num_rows)
    return [
        rows.take(shuffled_indices[split_idx::num_splits])
        for split_idx in range(num_splits)
    ]


def run_with_crash_and_restart(
    job, table, output, source_dir, landing, warehouse, crash, after_publishing
):
    """Run the job on one file, add two more, inject a crash when ``output`` is next published, and restart."""
    first, *rest = split_rows_randomly(source_dir, table)
    landing.add(table, first)
    job(landing.inputs, warehouse)
    for part in rest:
        landing.add(table, part)
    crash(output, after_publishing=after_publishing)
    with pytest.raises(StreamingQueryException):
        job(landing.inputs, warehouse, files_per_batch=1)
    job(landing.inputs, warehouse, files_per_batch=1)
    return job(landing.inputs, warehouse)


def test_capture_health_counts_responses_from_unpartitioned_loads(
    odd_dir, landing, warehouse
):
    first, *rest = split_rows_randomly(odd_dir, "route_responses")
    existing_df = parse_responses(
        warehouse.spark.createDataFrame(first, get_schema("route_responses"))
    )
    outcomes_df = existing_df.select("response_id", "captured_at", "outcome")
    warehouse.side_table("response_outcomes", "captured_at").append(
        outcomes_df, "responses-undivided"
    )
    for part in rest:
        landing.add("route_responses", part)
    result_df = travel.stream_capture_health(landing.inputs, warehouse)
    expected = run_sql(travel_sql.CAPTURE_HEALTH, odd_dir).to_pydict()
    counts = set(to_sorted_tuples(result_df, "window_start", "response_count"))
    assert counts and counts <= set(
        zip(expected["window_start"], expected["response_count"])
    )


parametrize_crash_timing = pytest.mark.parametrize("after_publishing", [False, True])


@parametrize_crash_timing
@pytest.mark.parametrize(
    ("job", "table", "output", "sql"),
    [
        (
            travel.stream_travel_capture,
            "route_responses",
            "raw/travel_times",
            travel_sql.CAPTURED_MEASUREMENTS,
        ),
        (
            travel.stream_capture_health,
            "route_responses",
            "marts/capture_health",
            travel_sql.CAPTURE_HEALTH,
        ),
        (
            travel.stream_route_stats,
            "travel_times",
            "marts/route_stats",
            travel_sql.ROUTE_STATS,
        ),
        (
            travel.stream_latest_travel_time,
            "travel_times",
            "marts/latest_travel",
            travel_sql.LATEST_TRAVEL_TIME,
        ),
    ],
    ids=["capture", "health", "statistics", "latest"],
)
def test_travel_streams_recover_from_crash(
    job, table, output, sql, odd_dir, landing, warehouse, crash, after_publishing
):
    result_df = run_with_crash_and_restart(
        job, table, output, odd_dir, landing, warehouse, crash, after_publishing
    )
    expected = run_sql(sql, odd_dir)
    assert_same_rows(result_df.select(*expected.column_names), expected)
    if job is travel.stream_travel_capture:
        assert (
            result_df.filter("id > 0").select("id").distinct().count()
            == expected.num_rows
        )


@parametrize_crash_timing
def test_each_response_is_captured_or_quarantined_exactly_once(
    odd_dir, landing, warehouse, crash, after_publishing
):
    job = travel.stream_failed_requests
    output = "quarantine/route_responses"
    result_df = run_with_crash_and_restart(
        job,
        "route_responses",
        output,
        odd_dir,
        landing,
        warehouse,
        crash,
        after_publishing,
    )
    assert_same_rows(result_df, run_sql(travel_sql.FAILED_REQUESTS, landing.path))
    assert_same_rows(
        read_quarantined_responses(warehouse),
        run_sql(travel_sql.UNUSABLE_RESPONSES, odd_dir),
    )
    assert (
        warehouse.read("travel_times").count()
        == run_sql(travel_sql.CAPTURED_MEASUREMENTS, odd_dir).num_rows
    )


def test_file_with_old_modification_time_is_processed(landing, warehouse):
    for days_old in (0, 600):
        landing.add("travel_times", [{}], days_old)
        stats_df = travel.stream_route_stats(landing.inputs, warehouse)
    assert stats_df.first().sample_count == 2


@parametrize_crash_timing
def test_page_stream_recovers_from_crash(
    spark, odd_dir, landing, warehouse, crash, after_publishing
):
    job = pages.stream_page_figures
    output = "marts/page_figures"
    result_df = run_with_crash_and_restart(
        job,
        "ridership_pages",
        output,
        odd_dir,
        landing,
        warehouse,
        crash,
        after_publishing,
    )
    single_batch_df = ingestion.stream_page_figures(spark, odd_dir)
    assert_same_rows(result_df.select(*single_batch_df.columns), single_batch_df)
    assert_same_rows(
        warehouse.quarantine("ridership_pages").read(),
        ingestion.quarantine_pages(spark, odd_dir),
    )
