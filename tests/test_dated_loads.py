"""Tests for date-partitioned loads: partition pruning, ID uniqueness and response deduplication."""

import json
import re
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from railgauge.operators.responses import extract_measurements, parse_responses
from railgauge.plans import capture, catalog
from railgauge.plans.history import load_history
from railgauge.queries import travel_sql
from railgauge.sources import tables
from railgauge.sources.folders import Folder
from railgauge.sources.schemas import get_schema
from railgauge.streaming import travel
from tests.odd_rows import make_response_body
from tests.support import (
    assert_same_rows,
    make_dataframe,
    make_records,
    run_sql,
    to_sorted_tuples,
)

DAYS = [
    "2024-01-31 23:59",
    "2024-01-30",
    "2024-02-01",
    "2024-07-31",
    "2025-01-31",
    "2026-05-04",
    "2026-05-05",
]


def make_responses(*pairs: tuple[int, str]) -> list[dict]:
    return make_records(
        "response_id captured_at body",
        *((*pair, make_response_body()) for pair in pairs),
    )


def ingest_responses(warehouse, *pairs: tuple[int, str]):
    return capture.capture_travel_times(
        make_dataframe(warehouse.spark, "route_responses", make_responses(*pairs)),
        warehouse,
    )


def list_data_files(table: tables.AppendTable) -> list[Path]:
    return sorted(Path(table.folder.path).glob("load=*/**/*.parquet"))


def list_partition_periods(table: tables.AppendTable) -> list[str]:
    return sorted(
        file.parent.name.removeprefix("period=") for file in list_data_files(table)
    )


def corrupt_files(files: list[Path]) -> dict[Path, bytes]:
    """Corrupt the files so that any job reading them fails, and return their original contents."""
    contents = {file: file.read_bytes() for file in files}
    for file in files:
        file.write_bytes(b"spoiled")
    return contents


def list_files_excluding_days(table: tables.AppendTable, *days: str) -> list[Path]:
    return [
        file
        for file in list_data_files(table)
        if file.parent.name not in {f"period={day[:10]}" for day in days}
    ]


def test_late_batch_reads_only_matching_partitions_and_latest_summary(
    landing, warehouse
):
    landing.add("travel_times", [{"id": 2**40, "captured_date": DAYS[0][:10]}])
    warehouse.seed(landing.inputs, "travel_times")
    table = warehouse.raw("travel_times")
    for batch in (
        [],
        *([pair] for pair in enumerate(DAYS)),
        list(enumerate(DAYS)),
        [(20, DAYS[0]), (21, DAYS[1])],
        [],
    ):
        ingest_responses(warehouse, *batch)
    assert list_partition_periods(table) == sorted(
        ["any", *(day[:10] for day in DAYS + DAYS[:2])]
    )
    max_id = table.read().agg({"id": "max"}).first()[0]

    corrupt_files(list_files_excluding_days(table, DAYS[0], DAYS[6]))
    corrupt_files(
        [Path(load.folder.path, "_summary.json") for load in table.loads()[:-1]]
    )
    report = ingest_responses(
        warehouse,
        (0, DAYS[0]),
        (20, DAYS[0]),
        (6, DAYS[6]),
        (7, DAYS[0]),
        (8, "2026-05-06"),
    )
    assert to_sorted_tuples(report.rows(warehouse), "response_id") == [(7,), (8,)]
    assert min(to_sorted_tuples(report.rows(warehouse), "id")) > (max_id,)


@pytest.mark.parametrize(
    "job", [travel.stream_travel_capture, travel.stream_capture_health]
)
def test_stream_reads_only_matching_partitions_for_late_batch(landing, warehouse, job):
    is_capture = job is travel.stream_travel_capture
    table = (
        warehouse.raw("travel_times")
        if is_capture
        else warehouse.side_table("response_outcomes", "captured_at")
    )
    pairs = list(enumerate(DAYS))
    for batch in (pairs[:3], [], pairs[:2], pairs[2:], pairs):
        landing.add("route_responses", make_responses(*batch))
    job(landing.inputs, warehouse, files_per_batch=1)

    original_contents = corrupt_files(list_files_excluding_days(table, DAYS[1]))
    landing.add("route_responses", make_responses(pairs[1], (9, DAYS[1])))
    job(landing.inputs, warehouse)
    for file, content in original_contents.items():
        file.write_bytes(content)
    result_df = job(landing.inputs, warehouse)
    expected = run_sql(
        travel_sql.CAPTURED_MEASUREMENTS if is_capture else travel_sql.CAPTURE_HEALTH,
        landing.path,
    )
    assert len(original_contents) >= len(DAYS) - 1
    assert_same_rows(result_df.select(*expected.column_names), expected)


def test_dates_are_pushed_down_as_partition_filters(warehouse, capsys):
    ingest_responses(warehouse, *enumerate(DAYS))
    result_df = warehouse.raw("travel_times").read_loads(
        "", get_schema("travel_times"), [date(2024, 7, 31)]
    )
    result_df.explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(
        r"PartitionFilters: \[period#\d+ IN \(2024-07,2024-07-31,any\)\]", plan
    )
    assert "EqualTo(captured_date,2024-07-31)" in plan and result_df.count() == 1


def test_filesystem_calls_do_not_grow_with_load_count(warehouse, monkeypatch):
    calls, original_locate = [], Folder._locate
    monkeypatch.setattr(
        Folder,
        "_locate",
        lambda folder: calls.append(folder.path) or original_locate(folder),
    )
    call_counts = []
    for pair in enumerate(DAYS[:5]):
        calls.clear()
        ingest_responses(warehouse, pair)
        call_counts.append(len(calls))
    assert len(set(call_counts[1:])) == 1


def test_sparse_backfill_is_partitioned_by_month_and_still_deduplicated(warehouse):
    backfill = [(i, str(date(2024, 1, 1) + timedelta(i))) for i in range(366)]
    assert ingest_responses(warehouse, *backfill).written == 366
    table = warehouse.raw("travel_times")
    assert list_partition_periods(table) == [
        f"2024-{month:02}" for month in range(1, 13)
    ]
    corrupt_files(
        [file for file in list_data_files(table) if "2024-02" not in file.parent.name]
    )
    assert to_sorted_tuples(
        ingest_responses(warehouse, backfill[59], (999, "2024-02-29")).rows(warehouse),
        "response_id",
    ) == [(999,)]


def test_skewed_partition_is_written_by_multiple_tasks_with_unique_ids(
    spark, warehouse, settings
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"})
    date_expr = (
        "date_add(DATE '2024-03-09', IF(id % 3 = 0, 0, int(id % 7))) AS captured_date"
    )
    df = spark.range(150_000, numPartitions=8).selectExpr(
        date_expr, "hash(id) AS duration_seconds"
    )
    for load_id in ("first", "second"):
        warehouse.load(
            "travel_times",
            tables.repartition_by_period(df, "captured_date", 150_000, 7),
            load_id,
        )
    assert list_partition_periods(warehouse.raw("travel_times")).count("2024-03-09") > 4
    assert warehouse.read("travel_times").select("id").distinct().count() == 300_000


def test_id_high_water_mark_is_preserved_across_lower_id_and_empty_loads(
    spark, warehouse
):
    table = warehouse.raw("travel_times")
    for load_id, ids, expected_max_id in [
        ("z", [], 0),
        ("y", [-5], -5),
        ("x", [3, 70], 70),
        ("w", [9], 70),
        ("v", [], 70),
    ]:
        warehouse.load(
            "travel_times",
            make_dataframe(spark, "travel_times", [{"id": row_id} for row_id in ids]),
            load_id,
        )
        assert table.highest_id() == expected_max_id
    assert table.load_ids() == list("zyxwv")
    history = to_sorted_tuples(
        load_history(warehouse, "travel_times"),
        "load_number",
        "row_count",
        "highest_id",
        "ids_are_new",
    )
    assert history == [
        (1, 0, None, True),
        (2, 1, -5, True),
        (3, 2, 70, True),
        (4, 1, 9, False),
        (5, 0, None, True),
    ]


def test_table_with_only_empty_loads_can_be_opened(spark, warehouse):
    assert [ingest_responses(warehouse).written for _ in range(2)] == [0, 0]
    new_session = spark.newSession()
    catalog.open_warehouse(new_session, warehouse.root.path)
    assert (
        new_session.table("travel_times").count() == 0
        and len(list_data_files(warehouse.raw("travel_times"))) == 1
    )


def test_concurrent_write_conflict_commits_nothing(warehouse, monkeypatch):
    write_rows = tables.write_rows

    def write_after_concurrent_commit(*args, **kwargs):
        monkeypatch.setattr(tables, "write_rows", write_rows)
        ingest_responses(warehouse, (1, DAYS[0]))
        return write_rows(*args, **kwargs)

    monkeypatch.setattr(tables, "write_rows", write_after_concurrent_commit)
    with pytest.raises(tables.WriteConflict):
        ingest_responses(warehouse, (1, DAYS[0]), (2, DAYS[0]))
    assert ingest_responses(warehouse, (1, DAYS[0]), (2, DAYS[0])).written == 1
    assert (
        len(set(to_sorted_tuples(warehouse.read("travel_times"), "id")))
        == warehouse.raw("travel_times").row_count()
        == 2
    )


def test_unnumbered_unpartitioned_loads_remain_readable(spark, warehouse):
    table = warehouse.raw("travel_times")
    for response_id, row_id in [(1, 2**45), (2, 5)]:
        parsed_df = parse_responses(
            make_dataframe(
                spark, "route_responses", make_responses((response_id, DAYS[0]))
            )
        )
        folder = Path(table.folder.path, f"load=responses-{response_id}")
        folder.mkdir(parents=True)
        pq.write_table(
            extract_measurements(parsed_df)
            .toArrow()
            .append_column("id", pa.array([row_id])),
            folder / "part.parquet",
        )
        (folder / "_summary.json").write_text(
            json.dumps({"rows": 1, "highest_id": row_id})
        )

    (new_row,) = (
        ingest_responses(warehouse, (1, DAYS[0]), (2, DAYS[0]), (3, DAYS[0]))
        .rows(warehouse)
        .collect()
    )
    assert new_row.response_id == 3 and new_row.id > 2**45
    new_session = spark.newSession()
    catalog.open_warehouse(new_session, warehouse.root.path)
    assert (
        new_session.table("travel_times").count()
        == table.read().count()
        == table.row_count()
        == 3
    )
