"""Tests for batch job outputs, failure recovery and idempotency."""

from datetime import date, datetime

import pytest

from railgauge.cli import main
from railgauge.operators.constraints import ConstraintError, verify_foreign_keys
from railgauge.operators.ridership import line_comparison
from railgauge.plans import capture, ingest, merges, publish, refresh, star
from railgauge.plans.setup import set_up_warehouse
from railgauge.sources.warehouse import RAW_TABLES
from tests.odd_rows import make_response_body
from tests.support import (
    InjectedFailure,
    assert_same_rows,
    make_dataframe,
    make_records,
    to_sorted_tuples,
)

NOW = datetime(2027, 1, 5, 8)
LATER = datetime(2027, 2, 5, 8)
MANUAL_ENTRY_COLUMNS = "report_month line_name daily_avg_passengers"
PAGE_HTML = "<table><tr><th>Month<th>Blue<th>Purple<tr><td>2024-01<td>10<td>20<tr><td>soon<td>30<td>0</table>"


@pytest.fixture
def inputs(landing):
    landing.add(
        "monthly_ridership",
        [{"id": 2**40, "line_name": "blue", "daily_avg_passengers": 30}],
    )
    landing.add(
        "fiscal_ridership", [{"id": 7, "line_name": "silom", "daily_avg_passengers": 5}]
    )
    stations = [("B", 13.0, 100.0, True), ("D", 13.1, 100.1, True)]
    landing.add(
        "stations",
        make_records("station_code latitude longitude is_interchange", *stations),
    )
    route = {"from_station_code": "B", "to_station_code": "D"}
    landing.add(
        "travel_times",
        [route | {"time_slot": "morning_rush", "duration_seconds": 300}] * 2,
    )
    responses = make_records(
        "response_id captured_at body",
        *[(1, "2024-01-02 08:00", make_response_body())] * 2,
        (2, "2024-01-02 12:00", make_response_body()),
        (3, "2024-01-02 12:00", "timed out"),
    )
    landing.add("route_responses", [route | response for response in responses])
    landing.add("ridership_pages", [{"html": PAGE_HTML}, {"html": "<p>Moved</p>"}])
    grid = [["Year", "Silom"], ["2024", "7"], ["2025", "1e20"]]
    pages = [
        ("a.pdf", 1, "total ridership of 9 million", [grid], None),
        ("b.pdf", 1, None, None, "cut off"),
    ]
    landing.add(
        "report_pages",
        make_records("source_file page_num page_text grids read_error", *pages),
    )
    months = ["2024-01-01", "2024-02-01", "2024-02-01", " Feb"]
    landing.add(
        "ridership_backfill",
        make_records(
            MANUAL_ENTRY_COLUMNS,
            *((month, "blue", str(n)) for n, month in enumerate(months, 1)),
        ),
    )
    return landing.inputs


@pytest.fixture
def seeded(inputs, warehouse):
    warehouse.seed(inputs, *RAW_TABLES)
    return warehouse


def test_setup_quarantines_rejected_rows_and_resumes_after_failure(
    landing, inputs, warehouse, crash
):
    landing.add(
        "stations",
        [
            {"station_code": "B"},
            {"station_code": "C" * 21},
            {"station_code": "E", "name_en": None},
        ],
    )
    crash("raw/stations")
    with pytest.raises(InjectedFailure):
        set_up_warehouse(inputs, warehouse)
    row_counts = to_sorted_tuples(
        set_up_warehouse(inputs, warehouse),
        "table_name",
        "loaded_rows",
        "rejected_rows",
    )
    assert {("stations", 2, 3), ("travel_times", 2, 0), ("dim_date", 3287, 0)} < set(
        row_counts
    )
    reasons = [
        "name_en is missing",
        "station_code is longer than 20",
        "station_code is repeated",
    ]
    assert to_sorted_tuples(
        warehouse.quarantine("stations").read(), "reject_reason"
    ) == [(reason,) for reason in reasons]
    assert warehouse.read("travel_times").count() == 2
    assert warehouse.mart("fact_travel_time").read().columns[0] == "travel_time_id"


def test_setup_raises_on_duplicate_id(landing, warehouse):
    landing.add("travel_times", [{"id": 1}, {"id": 1}])
    with pytest.raises(ConstraintError, match="id is not unique"):
        set_up_warehouse(landing.inputs, warehouse)
    assert warehouse.raw("travel_times").load_ids() == []


@pytest.mark.parametrize(
    ("job", "written", "counts"),
    [
        (ingest.ingest_pages, 2, {"records": 2, "rejected": 1, "quarantined_pages": 0}),
        (ingest.load_backfill, 3, {"rejected": 1}),
        (ingest.merge_new_ridership, 1, {"skipped": 2, "rejected": 1}),
    ],
)
def test_load_is_atomic_and_retries_are_idempotent(
    inputs, seeded, crash, job, written, counts
):
    crash("raw/monthly_ridership")
    with pytest.raises(InjectedFailure):
        job(inputs, seeded, NOW)
    assert seeded.read("monthly_ridership").count() == 1
    for _ in range(2):
        report = job(inputs, seeded, NOW)
        assert (report.written, report.counts) == (written, counts)
    ids = [row.id for row in seeded.read("monthly_ridership").collect()]
    assert len(ids) == len(set(ids)) == 1 + written
    assert min(ids) == 2**40


def test_page_ingestion_quarantines_invalid_input_once(inputs, seeded):
    assert [
        ingest.ingest_pages(inputs, seeded, run_time).counts["quarantined_pages"]
        for run_time in (NOW, LATER)
    ] == [1, 0]
    quarantined_df = seeded.quarantine("ridership_pages").read()
    assert to_sorted_tuples(quarantined_df, "html") == [("<p>Moved</p>",)]
    assert all(
        "capture_date=2024-01-01" in file for file in quarantined_df.inputFiles()
    )
    rejected_df = seeded.quarantine("page_figures").read()
    assert set(
        to_sorted_tuples(rejected_df, "period_text", "value_text", "reject_reason")
    ) == {("soon", "30", "invalid_period")}


def test_report_ingestion_excludes_free_text_figures_from_ridership(inputs, seeded):
    report = ingest.ingest_reports(inputs.read("report_pages"), seeded, NOW)
    assert (report.written, report.counts) == (
        1,
        {"failed_files": 1, "rejected": 1, "quoted_figures": 1},
    )
    inserted_df = seeded.read("fiscal_ridership").filter("id > 7").drop("id")
    assert to_sorted_tuples(inserted_df) == [
        (2024, None, "BTS Silom Line", None, 7, None, "a.pdf", NOW)
    ]
    assert to_sorted_tuples(seeded.side_table("quoted_figures").read(), "value") == [
        (9.0,)
    ]
    assert to_sorted_tuples(seeded.quarantine("report_files").read()) == [
        ("b.pdf", 1, "cut off")
    ]


def test_backfill_merge_is_idempotent_and_quarantines_raw_text(inputs, seeded):
    assert [
        ingest.merge_new_ridership(inputs, seeded, run_time).written
        for run_time in (NOW, LATER)
    ] == [1, 0]
    quarantined_df = seeded.quarantine("ridership_backfill").read()
    assert set(to_sorted_tuples(quarantined_df, "report_month", "reject_reason")) == {
        (" Feb", "report_month")
    }


def test_corrections_upsert_is_atomic_and_idempotent(inputs, warehouse, crash):
    crash("current_ridership/version=2")
    with pytest.raises(InjectedFailure):
        merges.upsert_ridership_corrections(inputs, inputs, warehouse, NOW)
    assert to_sorted_tuples(
        warehouse.mart("current_ridership").read(), "daily_avg_passengers"
    ) == [(30,)]
    first_df, second_df = (
        merges.upsert_ridership_corrections(inputs, inputs, warehouse, NOW)
        for _ in range(2)
    )
    assert to_sorted_tuples(first_df, "daily_avg_passengers", "action") == [
        (1, "updated"),
        (3, "inserted"),
    ]
    assert_same_rows(second_df.drop("action"), first_df.drop("action"))


def test_responses_are_deduplicated_across_slots_and_runs(inputs, seeded):
    responses_df = inputs.read("route_responses")
    reports = [
        capture.capture_travel_times(responses_df, seeded, slot)
        for slot in ("morning_rush", None, None)
    ]
    assert [(report.written, report.counts["dropped"]) for report in reports] == [
        (1, 0),
        (1, 1),
        (0, 1),
    ]
    assert (
        len(set(to_sorted_tuples(seeded.read("travel_times"), "id")))
        == seeded.raw("travel_times").row_count()
        == 4
    )


def test_response_in_unpartitioned_load_is_not_reloaded(spark, seeded):
    records = make_records(
        "response_id captured_at body",
        (1, "2024-01-30", make_response_body()),
        (2, "2024-01-30", make_response_body()),
    )
    responses_df = make_dataframe(spark, "route_responses", records)
    existing_df = responses_df.filter("response_id = 1").selectExpr(
        "response_id", "to_date(captured_at) AS captured_date"
    )
    seeded.load(
        "travel_times", existing_df, f"{capture.RESPONSE_LOAD_PREFIX}-undivided"
    )
    assert to_sorted_tuples(
        capture.capture_travel_times(responses_df, seeded).rows(seeded), "response_id"
    ) == [(2,)]


def test_route_requests_for_single_slot(inputs, warehouse):
    requests_df = capture.write_route_requests(
        inputs, warehouse, date(1970, 1, 1), "midday"
    )
    coordinates = ("13.0000000,100.0000000", "13.1000000,100.1000000")
    assert to_sorted_tuples(requests_df) == [
        ("B", "D", "midday", *coordinates, "transit", "rail", 5 * 3600)
    ]


@pytest.mark.parametrize("earlier_rows", [0, 3000])
def test_views_reflect_new_loads_but_marts_require_rebuild(
    spark, inputs, seeded, earlier_rows
):
    existing_records = [{"line_name": "blue", "daily_avg_passengers": 1}] * earlier_rows
    seeded.load(
        "monthly_ridership",
        make_dataframe(spark, "monthly_ridership", existing_records),
        "earlier",
    )
    publish.publish_layers(seeded, seeded)
    ingest.load_backfill(inputs, seeded, NOW)
    assert spark.table("stage_monthly_ridership").count() == earlier_rows + 4
    assert to_sorted_tuples(spark.table("ridership_combined"), "ridership_id") == [
        (n + 1,) for n in range(earlier_rows + 5)
    ]
    assert seeded.mart("line_comparison").row_count() == 2
    assert ("line_comparison", 3) in to_sorted_tuples(
        publish.publish_layers(seeded, seeded, "marts"), "relation", "row_count"
    )


def test_monthly_refresh_retries_reports_failed_step_and_resumes(
    inputs, warehouse, crash
):
    crash("marts/line_comparison", times=3)
    with pytest.raises(refresh.StepFailed, match="publish marts"):
        refresh.monthly_refresh(inputs, warehouse, NOW, retry_delay=0)
    crash("marts/peak_analysis", times=2)
    result = refresh.monthly_refresh(inputs, warehouse, NOW, retry_delay=0)
    comparison_df = warehouse.mart("line_comparison").read()
    expected = [
        ("BTS Silom Line", 5, 7),
        ("MRT Blue Line", 20, None),
        ("MRT Purple Line", 20, None),
    ]
    assert (
        to_sorted_tuples(
            comparison_df, "line_name", "avg_daily_passengers", "total_passengers"
        )
        == expected
    )
    assert (result.pages.written, result.reports.written, result.quality.passed) == (
        2,
        1,
        True,
    )
    assert warehouse.mart("quality_report").row_count() == 31


def test_travel_refresh_recovers_from_failure_after_load_commits(
    inputs, warehouse, crash
):
    crash("load=responses", after_publishing=True)
    result = refresh.travel_refresh(inputs, warehouse, NOW.date(), retry_delay=0)
    assert to_sorted_tuples(
        warehouse.mart("peak_analysis").read(), "sample_count", "avg_duration_seconds"
    ) == [(3, 400.0)]
    assert (
        result.rows_without_minutes,
        warehouse.mart("route_requests").row_count(),
    ) == (0, 4)


def test_late_arriving_rows_update_comparison_regardless_of_load_time(
    landing, warehouse
):
    def land_and_verify_update(line, extracted_at):
        landing.add(
            "monthly_ridership",
            [
                {
                    "line_name": line,
                    "daily_avg_passengers": 10,
                    "extracted_at": extracted_at,
                }
            ],
        )
        updated_df = merges.update_line_comparison(landing.inputs, warehouse)
        rebuilt_df = line_comparison(
            *map(landing.inputs.read, ("monthly_ridership", "fiscal_ridership"))
        )
        assert_same_rows(updated_df.drop("change_type"), rebuilt_df)
        assert_same_rows(warehouse.mart("line_comparison").read(), rebuilt_df)
        return [
            change_type
            for _, change_type in to_sorted_tuples(
                updated_df, "line_name", "change_type"
            )
        ]

    assert land_and_verify_update("a", "2026-01-01 00:00") == ["inserted"]
    assert land_and_verify_update("b", "2026-02-01 00:00") == ["updated", "inserted"]
    assert land_and_verify_update("c", None) == ["updated", "updated", "inserted"]
    assert land_and_verify_update("c", "2025-01-01 00:00") == ["unchanged"] * 3
    mart = warehouse.mart("line_comparison")
    version_path = mart.folder.latest_version().path
    merges.update_line_comparison(landing.inputs, warehouse)
    assert (mart.folder.latest_version().path, mart.notes()["loaded_until"]) == (
        version_path,
        "2026-02-01T00:00:00",
    )


def test_holiday_merge_updates_only_holiday_columns(landing, warehouse):
    landing.add(
        "public_holidays",
        [{"holiday_date": "2024-05-01", "holiday_name": "Labour Day"}],
    )
    original_df = star.get_or_create_dim_date(warehouse)
    first_df, second_df = (
        merges.merge_calendar_holidays(landing.inputs, warehouse) for _ in range(2)
    )
    changed_df = first_df.subtract(original_df)
    assert to_sorted_tuples(
        changed_df, "date_id", "is_thai_holiday", "holiday_name"
    ) == [(20240501, True, "Labour Day")]
    assert_same_rows(second_df, first_df)


def test_station_surrogate_keys_are_stable(spark, inputs, warehouse):
    class UpdatedStationSource:
        def read(self, table):
            return make_dataframe(
                spark,
                table,
                make_records("station_code name_en", ("A", "new"), ("D", "renamed")),
            )

    initial_df = star.load_dim_station(inputs, warehouse, NOW.date())
    assert_same_rows(star.load_dim_station(inputs, warehouse, LATER.date()), initial_df)
    updated_df = star.load_dim_station(UpdatedStationSource(), warehouse, LATER.date())
    assert to_sorted_tuples(
        updated_df, "station_key", "station_code", "name_en", "effective_from"
    ) == [
        (1, "B", "X", NOW.date()),
        (2, "D", "Renamed", NOW.date()),
        (3, "A", "New", LATER.date()),
    ]


def test_duplicate_station_does_not_fan_out_joins(landing, inputs, warehouse):
    landing.add(
        "stations",
        [
            {
                "station_code": "B",
                "name_en": "later",
                "latitude": 1,
                "is_interchange": True,
            }
        ],
    )
    landing.add(
        "travel_times",
        [
            {
                "from_station_code": "B",
                "to_station_code": "D",
                "time_slot": "morning_rush",
            }
        ],
    )
    assert star.load_fact_travel_time(inputs, warehouse, NOW.date()).count() == 3
    assert to_sorted_tuples(
        publish.build_relation(inputs, "peak_analysis"),
        "from_station_name",
        "sample_count",
    ) == [("x", 3)]
    assert (
        capture.write_route_requests(inputs, warehouse, NOW.date(), "midday").count()
        == 1
    )


def test_fact_date_range_read_prunes_month_partitions(landing, warehouse, tmp_path):
    days = ["2024-01-31", "2024-02-01", "2024-02-29", "2024-03-01", "1970-01-01"]
    landing.add("travel_times", [{"captured_date": day} for day in days])
    assert [
        star.load_fact_travel_time(landing.inputs, warehouse, NOW.date()).count()
        for _ in range(2)
    ] == [5, 5]
    for file in tmp_path.glob("**/month_id=20240[13]/*.parquet"):
        # Corrupt these files so the read fails unless their partitions are pruned.
        file.write_bytes(b"not parquet")
    february_df = star.read_fact_travel_time(
        warehouse, (date(2024, 2, 1), date(2024, 2, 28))
    )
    assert to_sorted_tuples(february_df, "date_id") == [(20240201,)]


def test_orphaned_foreign_key_raises(spark):
    facts_df = spark.createDataFrame([(1,), (None,), (9,)], "line_key long")
    verify_foreign_keys(facts_df, {"line_key": spark.range(10)})
    with pytest.raises(ConstraintError, match="'missing_value': '9'"):
        verify_foreign_keys(facts_df, {"line_key": spark.range(9)})


def test_cli_exits_nonzero_on_failed_assertions(landing, inputs, warehouse, capsys):
    def run_job(job):
        return main([job, "--inputs", landing.path, "--warehouse", warehouse.root.path])

    assert [run_job(job) for job in ("setup", "load-star", "test")] == [0, 0, 0]
    landing.add(
        "ridership_backfill",
        make_records(MANUAL_ENTRY_COLUMNS, ("2024-03-01", "teal", "1")),
    )
    assert [run_job(job) for job in ("load-backfill", "test")] == [0, 1]
    assert "accepted_values" in capsys.readouterr().out
    main(
        [
            "open",
            "--warehouse",
            warehouse.root.path,
            "--sql",
            "SELECT max(line_name) FROM ridership_combined",
        ]
    )
    assert "teal" in capsys.readouterr().out
