"""Test that incremental peak analysis matches a full rebuild, reads only new loads and recovers from crashes."""

import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from railgauge.operators import routes
from railgauge.plans import catalog, refresh
from railgauge.plans.rollups import route_rollup, update_peak_analysis
from railgauge.queries import travel_sql, warehouse_sql
from railgauge.sources.tables import AppendTable
from railgauge.streaming import travel
from tests.support import (
    InjectedFailure,
    LandingZone,
    assert_matches_sql,
    assert_same_rows,
    make_dataframe,
    to_sorted_tuples,
)
from tests.test_dated_loads import (
    DAYS,
    list_data_files,
    ingest_responses,
    make_responses,
    corrupt_files,
)


def make_measurements(seed: int, count: int) -> list[dict]:
    """Generate random measurements, including nulls, extreme values and a date outside the calendar.

    Only a few routes are used so that separate loads share grouping keys.
    """
    choose = random.Random(seed).choice
    return [
        {
            "from_station_code": choose("AAB"),
            "to_station_code": choose("CD"),
            "time_slot": choose(["midday", "morning_rush", "late_night"]),
            "captured_date": choose(["2024-03-08", "2024-03-09", "1970-01-01"]),
            "duration_seconds": choose([None, None, 0, -5, 600, 603, 2**31 - 1]),
            "distance_meters": choose([None, 4_000, 4_005]),
        }
        for _ in range(count)
    ]


def load(warehouse, load_id: str, rows: list[dict]) -> None:
    warehouse.load(
        "travel_times",
        make_dataframe(warehouse.spark, "travel_times", rows).drop("id"),
        load_id,
    )


def sample_count(sums_df) -> int:
    return sum(count for (count,) in to_sorted_tuples(sums_df, "sample_count"))


def test_incremental_updates_match_sql_without_rereading_processed_loads(
    landing, warehouse
):
    landing.add("stations", [{"station_code": "A", "name_en": "Alpha"}])
    warehouse.seed(landing.inputs, "stations")
    for seed, count in enumerate([0, 40, 1, 0, 120]):
        landing.add("travel_times", make_measurements(seed, count))
        load(warehouse, f"poll-{seed}", make_measurements(seed, count))
        assert_matches_sql(
            update_peak_analysis(warehouse), warehouse_sql.PEAK_ANALYSIS, landing.path
        )
        corrupt_files(list_data_files(warehouse.raw("travel_times")))


def test_mart_is_empty_without_travel_times(landing, warehouse):
    warehouse.seed(landing.inputs, "stations")
    peak_df = update_peak_analysis(warehouse)
    assert tuple(peak_df.columns) == routes.PEAK_COLUMNS and peak_df.isEmpty()


def test_repeated_updates_and_empty_loads_write_no_new_version(warehouse):
    rollup = route_rollup(warehouse)
    for batch in ([(1, DAYS[0])], [(1, DAYS[0])], []):
        ingest_responses(warehouse, *batch)
        assert sample_count(rollup.update()) == 1
    assert len(list(Path(rollup.stored.folder.path).glob("version=*"))) == 1


@pytest.mark.parametrize("after_publishing", [False, True])
def test_update_counts_each_load_exactly_once_after_crash(
    warehouse, crash, after_publishing
):
    rollup = route_rollup(warehouse)
    load(warehouse, "first", make_measurements(1, 30))
    rollup.update()
    load(warehouse, "second", make_measurements(2, 20))
    crash("route_sums", after_publishing=after_publishing)
    with pytest.raises(InjectedFailure):
        rollup.update()
    assert_same_rows(rollup.update(), routes.route_sums(warehouse.read("travel_times")))


def test_concurrent_load_is_deferred_to_next_update(warehouse, monkeypatch):
    rollup = route_rollup(warehouse)
    original_read_exactly = AppendTable.read_exactly

    def read_with_concurrent_load(table, loads):
        monkeypatch.setattr(AppendTable, "read_exactly", original_read_exactly)
        load(warehouse, "second", make_measurements(2, 20))
        return original_read_exactly(table, loads)

    load(warehouse, "first", make_measurements(1, 30))
    monkeypatch.setattr(AppendTable, "read_exactly", read_with_concurrent_load)
    assert [sample_count(rollup.update()) for _ in range(2)] == [30, 50]


def test_rollup_is_rebuilt_when_processed_load_is_removed(warehouse, monkeypatch):
    rollup = route_rollup(warehouse)
    original_loads = AppendTable.loads
    load(warehouse, "faulty", make_measurements(1, 30))
    load(warehouse, "sound", make_measurements(2, 20))
    rollup.update()
    load(warehouse, "later", make_measurements(3, 5))
    monkeypatch.setattr(AppendTable, "loads", lambda table: original_loads(table)[1:])
    assert sample_count(rollup.update()) == 25


def test_incremental_refresh_skips_files_from_other_days(
    spark, landing, warehouse, tmp_path
):
    later_landing = LandingZone(spark, tmp_path / "later")
    landing.add("travel_times", make_measurements(1, 60))
    landing.add("route_responses", make_responses((1, DAYS[5]), (2, DAYS[5])))
    refresh.travel_refresh(
        landing.inputs, warehouse, date.fromisoformat(DAYS[5]), retry_delay=0
    )

    corrupt_files(list_data_files(warehouse.raw("travel_times")))
    for landing_zone in (landing, later_landing):
        landing_zone.add("route_responses", make_responses((3, DAYS[6]), (4, DAYS[6])))
    refresh.travel_refresh(
        later_landing.inputs, warehouse, date.fromisoformat(DAYS[6]), retry_delay=0
    )
    assert_matches_sql(
        warehouse.mart("peak_analysis").read(), travel_sql.TRAVEL_REFRESH, landing.path
    )


@pytest.mark.parametrize("stop_after", ["load=responses", "route_sums"])
def test_stream_recovers_from_crash_between_steps(
    landing, warehouse, crash, stop_after
):
    landing.add("travel_times", make_measurements(1, 60))
    id_day_pairs = list(enumerate(DAYS))
    for batch in (id_day_pairs[:4], id_day_pairs[2:]):
        landing.add("route_responses", make_responses(*batch))
    crash(stop_after, after_publishing=True)
    with pytest.raises(StreamingQueryException):
        travel.stream_peak_analysis(landing.inputs, warehouse, files_per_batch=1)
    peak_df = travel.stream_peak_analysis(landing.inputs, warehouse, files_per_batch=1)
    assert_matches_sql(peak_df, travel_sql.TRAVEL_REFRESH, landing.path)


def test_stream_without_new_files_processes_loads_from_other_jobs(
    spark, landing, warehouse
):
    assert travel.stream_peak_analysis(landing.inputs, warehouse).isEmpty()
    ingest_responses(warehouse, *((response_id, DAYS[1]) for response_id in range(3)))
    assert to_sorted_tuples(
        travel.stream_peak_analysis(landing.inputs, warehouse), "sample_count"
    ) == [(3,)]
    reader_session = spark.newSession()
    assert "route_sums" not in [
        relation.name
        for relation in catalog.open_warehouse(reader_session, warehouse.root.path)
    ]
    assert reader_session.table("peak_analysis").count() == 1
