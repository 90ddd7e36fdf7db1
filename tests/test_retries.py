"""Test that failed responses are quarantined exactly once and only retryable requests are retried."""

from datetime import date

from railgauge import cli
from railgauge.plans import capture, retries
from tests.odd_rows import make_response_body
from tests.support import make_dataframe, make_records, to_sorted_tuples
from tests.test_dated_loads import list_files_excluding_days, corrupt_files

DAY = date(2026, 5, 4)
# Synthetic routing API responses.
BUSY = make_response_body(status="OVER_QUERY_LIMIT")
DENIED = make_response_body(status="REQUEST_DENIED")
NO_ROUTE_RESPONSE = make_response_body(element_status="ZERO_RESULTS")


def make_responses(*rows: tuple) -> list[dict]:
    columns = "response_id from_station_code to_station_code captured_at body"
    return make_records(
        columns,
        *((response_id, *route, ts, body) for response_id, route, ts, body in rows),
    )


def run_quarantine(warehouse, *rows: tuple) -> int:
    responses_df = make_dataframe(
        warehouse.spark, "route_responses", make_responses(*rows)
    )
    capture.capture_travel_times(responses_df, warehouse)
    return retries.quarantine_responses(responses_df, warehouse)


def test_latest_attempt_sets_state_and_late_measurement_resolves_request(warehouse):
    attempts_by_route = {
        "AB": [BUSY],
        "AC": [BUSY, None, "{"],
        "AD": [BUSY, DENIED],
        "AE": [NO_ROUTE_RESPONSE],
        "AF": [NO_ROUTE_RESPONSE, BUSY],
        "AG": [make_response_body(0), BUSY],
    }
    attempts = [
        (route, f"{DAY} 08:00", body)
        for route, bodies in attempts_by_route.items()
        for body in bodies
    ]
    rows = [(response_id, *row) for response_id, row in enumerate(attempts)]
    assert run_quarantine(warehouse, *rows, *[rows[0]] * 500) == len(rows) - 1
    expected = [
        ("B", 1, "retry"),
        ("C", 3, "exhausted"),
        ("D", 2, "refused"),
        ("E", 1, "unroutable"),
        ("F", 2, "retry"),
    ]
    columns = ("to_station_code", "attempts", "state")
    assert to_sorted_tuples(retries.failed_requests(warehouse), *columns) == expected

    late_rows = (98, "AB", f"{DAY} 09:59", make_response_body()), (
        99,
        "AC",
        f"{DAY} 10:00",
        make_response_body(),
    )
    assert run_quarantine(warehouse, *rows, *late_rows) == 0
    assert (
        to_sorted_tuples(retries.failed_requests(warehouse), *columns) == expected[1:]
    )


def test_retry_planning_reads_only_files_for_load_date(landing, warehouse):
    stations = ((code, 13.7, 100.5, True) for code in "ABC")
    landing.add(
        "stations",
        make_records("station_code latitude longitude is_interchange", *stations),
    )
    retryable = [
        (1, "AB", f"{DAY} 08:00", BUSY),
        (2, "AB", f"{DAY} 08:05", BUSY),
        (3, "BC", f"{DAY} 12:00", None),
    ]
    ineligible = [
        (4, "AC", f"{DAY} 08:00", NO_ROUTE_RESPONSE),
        (5, "BA", f"{DAY} 08:00", BUSY),
    ]
    other_days = [
        (6, "BC", "2026-05-03 08:00", BUSY),
        (7, "AB", "2026-05-05 08:00", make_response_body()),
    ]
    landing.add("route_responses", make_responses(*retryable, *ineligible, *other_days))
    options = [
        "--inputs",
        landing.path,
        "--warehouse",
        warehouse.root.path,
        "--load-time",
        f"{DAY}T13:00",
    ]
    assert (
        cli.main(["stream-failures", *options])
        == cli.main(["keep-failures", *options])
        == 0
    )

    for table in (
        warehouse.raw("travel_times"),
        retries.response_quarantine(warehouse),
    ):
        assert corrupt_files(
            [
                file
                for file in list_files_excluding_days(table, str(DAY))
                if "load=responses" in str(file)
            ]
        )
    expected_retries = [("A", "B", "morning_rush", 3), ("B", "C", "midday", 2)]
    for max_attempts, expected in (
        ("3", expected_retries),
        ("2", expected_retries[1:]),
    ):
        assert cli.main(["plan-retries", *options, "--attempts", max_attempts]) == 0
        retries_df = warehouse.mart("retry_requests").read()
        assert (
            to_sorted_tuples(
                retries_df,
                "from_station_code",
                "to_station_code",
                "time_slot",
                "attempt",
            )
            == expected
        )
