"""One small test case per report, with hand-calculated expected results."""

import math
from datetime import date

import pytest

from railgauge.queries import analysis, quality, star, travel, trips, warehouse
from railgauge.sources.schemas import SchemaError
from tests.support import make_arrow_table, assert_same_rows, make_records

MONDAY, SATURDAY = "2024-01-08", "2024-01-13"
MEASUREMENT_COLUMNS = (
    "from_station_code to_station_code time_slot captured_date duration_seconds"
)
MONTHLY_COLUMNS = "line_name report_month daily_avg_passengers"
BLUE_LINE = "MRT Blue Line"


@pytest.fixture
def expect(spark, landing):
    """Seed the landing tables with three stations and return a helper that asserts a query's result rows."""
    stations = [
        ("A", "alpha", "blue", 13, 100, True),
        ("B", "beta", "silom", 13, 100, True),
    ]
    stations += [("C", "gamma", "blue", 13, 100, False)]
    landing.add(
        "stations",
        make_records(
            "station_code name_en line_name latitude longitude is_interchange",
            *stations,
        ),
    )

    def assert_query_result(query, *expected_rows: tuple, columns: str = "*") -> None:
        assert_same_rows(
            query(spark, landing.path).select(*columns.split()), list(expected_rows)
        )

    return assert_query_result


def test_monthly_line_stats_count_reports_without_daily_average(landing, expect):
    rows = [
        ("blue", "2024-01-01", daily_avg, 300) for daily_avg in (10, 21, 0, None)
    ] + [("red", "2024-01-01", None, 50)]
    landing.add(
        "monthly_ridership",
        make_records(f"{MONTHLY_COLUMNS} monthly_total_passengers", *rows),
    )
    expect(
        warehouse.monthly_line_stats,
        (date(2024, 1, 1), BLUE_LINE, "BEM", 4, 15.5, 1200, None),
        (date(2024, 1, 1), "red", "Other", 1, None, 50, None),
    )


def test_duplicate_json_keys_do_not_make_response_malformed(landing, expect):
    def make_body(
        distance: str, extra_fields: str = "", duration: str = '{"value":1,"value":600}'
    ) -> str:
        element = (
            f'{{"status":"OK","duration":{duration},"distance":{{"value":{distance}}}}}'
        )
        return f'{{"status":"NO","status":"OK",{extra_fields}"rows":[{{"elements":[{element}]}}]}}'

    notes = '"note":1,"note":2,'
    bodies = [
        make_body("900", notes),
        make_body('"x"', notes),
        make_body('"x"', duration='{"value":"600"}'),
        make_body('"x"', "'a':1,"),
    ]
    landing.add("route_responses", make_records("response_id body", *enumerate(bodies)))
    expect(
        travel.parse_route_responses,
        (0, "ok", 600, 900),
        (1, "ok", 600, None),
        (2, "no_duration", None, None),
        (3, "malformed", None, None),
        columns="response_id outcome duration_seconds distance_meters",
    )


def test_missing_column_raises_schema_error_in_batch_and_streaming_queries(
    spark, landing
):
    for file in (landing.folder / "travel_times.parquet").iterdir():
        file.unlink()
    landing.add(
        "travel_times",
        make_arrow_table("travel_times", [{}] * 3).drop_columns("duration_seconds"),
    )
    for query in (warehouse.peak_analysis, travel.stream_route_stats):
        with pytest.raises(
            SchemaError, match="duration_seconds should be int but is missing"
        ):
            query(spark, landing.path)


def test_station_congestion(landing, expect):
    # The mean duration is 200 seconds from A to B and 50 seconds from A to C.
    rows = [
        ("A", "B", "midday", MONDAY, 300),
        ("A", "B", "midday", SATURDAY, 100),
        ("A", "B", "midday", MONDAY, 0),
    ]
    rows += [("A", "C", "midday", MONDAY, 50), ("A", "B", "midday", "2024-01-14", 200)]
    rows += [("Z", "A", "x", "2018-01-01", 7)]
    landing.add("travel_times", make_records(MEASUREMENT_COLUMNS, *rows))
    landing.add("public_holidays", [{"holiday_date": "2024-01-14"}] * 2)
    expect(
        travel.station_congestion,
        ("A", "alpha", "midday", "working", 2, 2, 1.25),
        ("A", "alpha", "midday", "weekend", 1, 1, 0.5),
        ("A", "alpha", "midday", "holiday", 1, 1, 1.0),
        ("Z", None, "x", "unknown", 1, 1, 1.0),
    )


def test_worst_rush_routes(landing, expect):
    durations = {("A", "B"): (600, 900), ("A", "Z"): (60, 360), ("B", "A"): (600, 540)}
    slots = ("midday", "morning_rush")
    rows = [
        (*route, slot, MONDAY, duration)
        for route in durations
        for slot, duration in zip(slots, durations[route])
    ]
    rows += [
        ("A", "C", "morning_rush", MONDAY, 9_000),
        ("A", "B", "evening_rush", SATURDAY, 9_000),
    ]
    landing.add("travel_times", make_records(MEASUREMENT_COLUMNS, *rows * 3))
    expect(
        travel.worst_rush_routes,
        ("morning_rush", 1, "A", "B", "alpha", "beta", 15.0, 10.0, 5.0, 3),
        ("morning_rush", 2, "A", "Z", "alpha", None, 6.0, 1.0, 5.0, 3),
        ("morning_rush", 3, "B", "A", "beta", "alpha", 9.0, 10.0, -1.0, 3),
    )


def test_capture_coverage(landing, expect):
    rows = [
        ("A", "B", "midday", MONDAY, 5),
        ("B", "A", "midday", MONDAY, 5),
        ("A", "B", "late_night", MONDAY, None),
    ]
    landing.add(
        "travel_times",
        make_records(
            MEASUREMENT_COLUMNS, *rows * 2, ("A", "B", "midday", "1970-01-01", 5)
        ),
    )
    missed_slots = [
        (date(2024, 1, 8), slot, 1, 0, 1, 0)
        for slot in ("morning_rush", "evening_rush", "late_night")
    ]
    expect(
        travel.capture_coverage, (date(2024, 1, 8), "midday", 1, 1, 0, 2), *missed_slots
    )


def test_operator_totals(landing, expect):
    rows = [
        ("blue", "2024-01-01", 10, 1),
        ("Blue", "2024-01-15", 20, None),
        ("purple", "2024-01-01", 7, 2),
    ]
    landing.add(
        "monthly_ridership", make_records(f"{MONTHLY_COLUMNS} revenue_thb", *rows)
    )
    fiscal_rows = [("gold", None, 4), ("gold", "Q1", 9)]
    landing.add(
        "fiscal_ridership",
        make_records("line_name quarter daily_avg_passengers", *fiscal_rows),
    )
    expect(
        analysis.operator_totals,
        ("BEM", "monthly", date(2024, 1, 1), 22.0, 3.0, 2),
        ("BTSC", "annual", date(2023, 4, 1), 4.0, None, 1),
    )


def test_ridership_slump(landing, expect):
    ridership = {
        "2019-01": 90,
        "2019-02": 110,
        "2020-02": 1,
        "2020-04": 25,
        "2021-01": 25,
        "2022-01": 99,
        "2022-06": 100,
    }
    rows = [
        ("blue", f"{month}-01", daily_avg) for month, daily_avg in ridership.items()
    ]
    landing.add(
        "monthly_ridership",
        make_records(MONTHLY_COLUMNS, *rows, ("new", "2020-04-01", 5)),
    )
    expect(
        analysis.ridership_slump,
        (BLUE_LINE, 100.0, date(2020, 4, 1), 25.0, 75.0, date(2022, 6, 1)),
    )


def test_calendar_growth(landing, expect):
    rows = [
        ("blue", "2023-01-01", 800),
        ("blue", "2023-07-01", 801),
        ("blue", "2024-01-01", 600),
    ]
    landing.add(
        "monthly_ridership",
        make_records(MONTHLY_COLUMNS, *rows, ("blue", "2023-12-01", 0)),
    )
    expect(
        analysis.calendar_growth,
        (BLUE_LINE, date(2023, 1, 1), 800.0, None, None, None, None, None),
        (BLUE_LINE, date(2023, 7, 1), 801.0, date(2023, 1, 1), 800.0, 0.13, None, None),
        (
            BLUE_LINE,
            date(2024, 1, 1),
            600.0,
            date(2023, 7, 1),
            801.0,
            -25.09,
            800.0,
            -25.0,
        ),
    )


def test_reconcile_report_totals(landing, expect):
    rows = [
        ("a", "Total", 100),
        ("a", "silom", 999),
        ("a", "Silom line", 30),
        ("a", "gold", 60),
        ("b", "gold", 1),
    ]
    landing.add(
        "fiscal_ridership",
        make_records("source_file line_name total_passengers", *rows),
    )
    expect(quality.reconcile_report_totals, ("a", 2024, None, 100, 90, 2, 10, False))


def test_star_reports_and_key_coverage(landing, expect):
    rows = [
        ("A", "B", "midday", MONDAY, 600, 3_000),
        ("C", "B", "midday", "2024-03-31", 1_200, 12_000),
    ]
    rows += [
        ("A", "B", "midday", MONDAY, 0, 500),
        ("A", "B", "midday", MONDAY, None, 500),
    ]
    rows += [
        ("A", "Z", "midday", MONDAY, 1, 1),
        ("A", "Z", "midday", "2018-01-01", 1, 1),
    ]
    landing.add(
        "travel_times", make_records(f"{MEASUREMENT_COLUMNS} distance_meters", *rows)
    )
    expect(
        star.star_travel_report,
        (2024, 1, BLUE_LINE, "BTS Silom Line", "midday", 4, 10.0, 30.0),
    )

    landing.add(
        "rail_lines",
        make_records(
            "line_key line_name operator total_length_km", (7, BLUE_LINE, "BEM", 40)
        ),
    )
    rows = [
        ("blue", "2024-03-01", 100, 10, 50),
        ("blue", "2023-04-01", 300, 90, None),
        ("red", "2024-03-01", 1, 1, 1),
    ]
    landing.add(
        "monthly_ridership",
        make_records(f"{MONTHLY_COLUMNS} monthly_total_passengers revenue_thb", *rows),
    )
    expect(
        star.star_ridership_report,
        (7, BLUE_LINE, "BEM", "monthly", 2024, 2, 200.0, 5.0, 5.0),
    )

    expect(
        star.star_schema,
        ("fact_ridership", "date_id", 3, 0),
        ("fact_ridership", "line_key", 3, 1),
        ("fact_travel_time", "date_id", 6, 1),
        ("fact_travel_time", "from_station_key", 6, 0),
        ("fact_travel_time", "to_station_key", 6, 2),
    )


def test_upserts_latest_change_per_station(landing, expect):
    changes = [
        ("A", "newest", "2027-02-01"),
        ("A", "older", "2027-01-09"),
        ("A", "undated", None),
    ]
    changes += [
        ("B", " BETA ", None),
        ("0", "first", "2027-01-09"),
        ("0", "second", "2027-01-09"),
    ]
    defaults = {
        "line_name": "silom",
        "latitude": 13,
        "longitude": 100,
        "is_interchange": True,
    }
    landing.add(
        "station_changes",
        [
            defaults | change
            for change in make_records("station_code name_en loaded_at", *changes)
        ],
    )
    expect(
        star.apply_station_changes,
        (1, "A", "Newest", date(2027, 1, 5), "updated"),
        (2, "B", "Beta", date(2027, 1, 5), "unchanged"),
        (3, "C", "Gamma", date(2027, 1, 5), "unchanged"),
        (4, "0", "Second", date(2027, 2, 5), "inserted"),
        columns="station_key station_code name_en effective_from change_type",
    )


def test_travel_time_profile_and_condition_effects(landing, expect):
    rows = [
        (MONDAY, 9, 30.0),
        (SATURDAY, 10, 10.0),
        (None, 10, 30.0),
        (MONDAY, 24, 50.0),
        (MONDAY, 9, math.inf),
    ]
    landing.add("trips", make_records("trip_date trip_hour travel_time_min", *rows))
    expect(
        trips.travel_time_profile,
        ("hour", "9", 1, 30.0),
        ("hour", "10", 2, 20.0),
        ("is_rush_hour", "true", 1, 30.0),
        ("is_rush_hour", "false", 2, 20.0),
        ("is_weekend", "true", 1, 10.0),
        ("is_weekend", "false", 2, 40.0),
    )
    expect(trips.condition_effects, (30.0, 20.0, 50.0, 10.0, 40.0, 75.0))


def test_rule_baseline_metrics(landing, expect):
    # All stations share coordinates, so at noon on a Monday the rule estimates 3 minutes with a transfer, else 0.
    rows = [
        ("alpha", "beta", 2.0),
        ("alpha", "gamma", 4.0),
        ("beta", "alpha", 3.0),
        ("beta", "alpha", None),
    ]
    monday_noon = {"trip_date": MONDAY, "trip_hour": 12}
    landing.add(
        "trips",
        [
            monday_noon | trip
            for trip in make_records("origin destination travel_time_min", *rows)
        ],
    )
    expect(
        trips.rule_baseline_metrics,
        (
            "line",
            BLUE_LINE,
            2,
            2.5,
            math.sqrt(17 / 2),
            1 - 17 / 2,
            1.5,
            math.sqrt(12.5),
        ),
        ("line", "BTS Silom Line", 1, 0.0, 0.0, None, 0.0, None),
        ("all", "all", 3, 5 / 3, math.sqrt(17 / 3), 1 - 17 / 2, 1.0, math.sqrt(7)),
    )
