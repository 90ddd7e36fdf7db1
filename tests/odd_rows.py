"""Small synthetic datasets covering edge cases for every input table."""

import json
import random
from datetime import date, datetime, timedelta

from tests.support import make_records

MAX_AMOUNT = "9999999999999999.99"
MAX_INT = 2**31 - 1


def make_response_body(
    duration=600, distance=5000, status="OK", element_status="OK"
) -> str:
    element = {
        "status": element_status,
        "duration": {"value": duration},
        "distance": {"value": distance},
    }
    return json.dumps({"rows": [{"elements": [element]}], "status": status})


def _stations() -> list[dict]:
    return make_records(
        "station_code name_en name_th line_name operator latitude longitude num_exits is_interchange",
        ("AK9", " ka-RI's 4TH ", " สยาม ", "SUKHUMVIT", "bts", 13.7, 100.5, None, True),
        ("AK10", "Twin", None, "blue and purple", "bem", 13.8, None, 0, True),
        ("B1", "Twin", "\tคู่", "Pink", "x srtet y", 13.9, 100.7, 3, True),
        ("b1", "équi_nox\t", "", "Tram ", " BTS", "-0.0000001", "-100.25", 1, True),
        ("C1", "", None, "gold", "BTSC", 0, 0, 2, None),
        ("C2", "\U0001f686 Depot", None, "gold", "Other", 13.7, 100.5, 2, True),
        ("C3", "Ａ Depot", None, "yellow", "Other", 13.75, 100.55, 2, False),
        ("D1", "Lost", None, "silom", "BTS", None, 100.1, 2, True),
        ("E" * 21, "N" * 101, None, "silom", "BTS", 13.1, 100.1, 2, False),
    )


def _travel_times(rng: random.Random) -> list[dict]:
    station_codes = ["AK10", "AK9", "B1", "b1 "]
    dates = [
        "2024-03-09",
        "2024-03-10",
        "2024-03-11",
        "2024-03-14",
        "2018-12-31",
        "2028-01-01",
    ]
    # 02:00-03:00 on 10 March 2024 is a DST gap in New York, the test session's time zone.
    timestamps = [
        None,
        "2024-03-10 02:30:00",
        "2024-03-10 02:30:00.250000",
        "2024-03-11 23:59:59.999999",
    ]
    columns = "from_station_code to_station_code time_slot duration_seconds distance_meters captured_date captured_at"
    choices = (
        station_codes,
        station_codes,
        ["morning_rush", "morning_rush", "midday", "evening_rush", "Midday"],
        [None, 0, -3, 3, 9, 603, 609, 1200],
        [None, 0, 5, 1005, 8500],
        dates,
        timestamps,
    )
    return make_records(
        columns,
        *(tuple(map(rng.choice, choices)) for _ in range(900)),
        *[("N1", "N2", "midday", None, None, "2024-03-11", None)] * 3,
        *[("N1", "N2", "morning_rush", 60, 10, "2024-03-11", None)] * 3,
        *(
            ("H1", "H2", "midday", MAX_INT - offset, MAX_INT, "2024-03-11", None)
            for offset in (0, 1, 2)
        ),
        *(
            ("H2", "H1", "midday", -MAX_INT - 1 + offset, 1, "2024-03-11", None)
            for offset in (0, 1, 2)
        ),
    )


def _route_responses() -> list[dict]:
    bodies = [
        *(
            make_response_body(duration=value)
            for value in (0, -5, 12.0, "12", None, MAX_INT, MAX_INT + 1, 10**30, True)
        ),
        *(make_response_body(distance=value) for value in (None, 1.5, "far", 2**40)),
        *(make_response_body(status=value) for value in ("ok", "OK ", None)),
        *(make_response_body(element_status=value) for value in ("NOT_FOUND", None)),
        *(
            make_response_body() + suffix
            for suffix in (" \n", "x", "]", ",1", make_response_body())
        ),
        *(
            None,
            "",
            "null",
            "7",
            f"[{make_response_body()}]",
            make_response_body()[:-1],
            make_response_body().replace('"', "'"),
            "{}",
        ),
        make_response_body().replace("}]}]", "}, 7]}, 8]"),
        make_response_body().replace('{"value": 5000}', "5000"),
        make_response_body().replace('{"rows"', '{"note": 1, "note": 2, "rows"'),
        make_response_body().replace('{"rows"', '{"seal": "wax", "rows"'),
        make_response_body().replace('{"rows"', '{"note": [NaN], "rows"'),
        *(
            f'{{"status": "OK", "rows": {rows}}}'
            for rows in ("[]", "null", "[null]", '[{"elements": [null]}]')
        ),
    ]
    start = datetime(2024, 3, 10)
    rows = [
        {
            "response_id": 2**33 + i,
            "captured_at": start + timedelta(minutes=150 * i),
            "body": body,
        }
        for i, body in enumerate([*bodies, *[make_response_body()] * 10])
    ]
    return rows + rows[::3] + rows[::6]


def _monthly_ridership(rng: random.Random) -> list[dict]:
    amounts = [
        None,
        0,
        -5,
        "0.01",
        "100.50",
        "199.99",
        200,
        800,
        2_000_000,
        "2000000.01",
    ]
    choices = (
        [
            date(year, month, day)
            for year in range(2018, 2025)
            for month in (1, 4, 9, 10)
            for day in (1, 1, 15)
        ],
        [
            "BLUE line",
            "purple/blue",
            " Purple",
            "MRT Red",
            "MRT Red ",
            "mrt red",
            "BTS Gold Line",
            "\U0001f686",
            "Ａ",
        ],
        amounts,
        amounts,
        amounts,
        [
            None,
            "2025-12-31 23:59:59.999999",
            "2026-01-01 00:00",
            "2027-01-05 08:00",
            "2027-06-01 00:00",
        ],
    )
    months = [
        date(year, month, 1) for year in range(2019, 2025) for month in range(1, 13)
    ]
    return make_records(
        "report_month line_name daily_avg_passengers monthly_total_passengers revenue_thb extracted_at",
        *(tuple(map(rng.choice, choices)) for _ in range(700)),
        *(
            (month, "MRT Flat", "1234.57", None, "0.10", None)
            for month in months + months[::5] * 2
        ),
        ("2030-01-01", "Huge", "999999999999.99", MAX_AMOUNT, MAX_AMOUNT, None),
        ("2030-01-01", "Huge", None, MAX_AMOUNT, MAX_AMOUNT, None),
        ("2024-01-01", "L" * 51, 1, 1, 1, None),
    )


def _fiscal_ridership(rng: random.Random) -> list[dict]:
    amounts = [None, 0, -1, 100, 200, 300, 3_000_000]
    choices = (
        [2018, 2019, 2020, 2024, 2027, 2028, MAX_INT],
        [None, None, "", "annual", "Q1", "first quarter"],
        ["Sukhumvit & Silom", "SILOM", "Gold total", "Total", "total", "Monorail"],
        amounts,
        amounts,
        amounts,
        [None, "a.pdf", "b|c.pdf"],
        [None, "2025-06-05 08:00", "2026-06-05 08:00"],
    )
    return make_records(
        "fiscal_year quarter line_name daily_avg_passengers total_passengers revenue_thb source_file extracted_at",
        *(tuple(map(rng.choice, choices)) for _ in range(500)),
    )


def _ridership_backfill(rng: random.Random) -> list[dict]:
    valid_numbers = [None, "12", " +12.005 ", "-0.005", "0", "007", MAX_AMOUNT]
    invalid_numbers = [
        "",
        "1,000",
        "NaN",
        "1e3",
        "12.",
        ".5",
        "๑๒",
        "12\n",
        "\t12",
        MAX_AMOUNT + "5",
    ]
    numbers = valid_numbers * 8 + invalid_numbers
    choices = (
        ["2024-01-01", " 2024-02-29 ", "2024-01-15", "2031-05-01"] * 5
        + [None, "2023-02-29", "2024-1-1", "2024-01"],
        ["BLUE line", "MRT Red", "new line", "", "ก" * 50, "\U0001f686" * 50] * 3
        + [None, "ก" * 51],
        numbers,
        numbers,
        numbers,
        [None, "2024-03-10 02:30:00", " 2026-01-01 00:00:00"] * 5
        + ["2024-01-01 24:00:00", "2024-01-01T08:00:00", ""],
    )
    return make_records(
        "report_month line_name daily_avg_passengers monthly_total_passengers revenue_thb extracted_at",
        *(tuple(map(rng.choice, choices)) for _ in range(400)),
    )


def _odd_report_pages() -> list[dict]:
    grid = [
        [
            "Total by year",
            "\xa0SUKHUMVIT\n",
            "สีลม",
            "Gold total",
            "ทอง",
            None,
            "Notes",
        ],
        ["FY2023/24", "1,234.565", "๑๒", "1e3", "0", "5", "6", "extra"],
        ["พ.ศ. 2566", "1\xa0000", "-3", "12d", "nan"],
        ["2024", "1e17", "0.004", None, "+.5"],
        ["2009", "1"],
        [None, "1"],
        [],
        None,
    ]
    text = (
        "Total ridership of 12.5 million. Overall\xa0passengers 1.2.3 million, total passenger ๑,๒ million. "
        "Green line:\n0million; silom line 3. million. Average daily ridership of 7,500. Average daily ridership 2.5."
    )
    return make_records(
        "source_file page_num page_text grids read_error",
        (
            "รายงาน 1.pdf",
            1,
            text,
            [
                grid,
                None,
                [],
                [None],
                [["Total"]],
                [["Year", "Gold"], ["2020", "4"]],
                grid,
            ],
            None,
        ),
        ("รายงาน 1.pdf", 2, text, [], None),
        ("รายงาน 1.pdf", 3, None, None, None),
        ("รายงาน 1.pdf", 4, text, [grid], ""),
        ("รายงาน 1.pdf", 5, text, [grid], None),
        ("รายงาน 1.pdf", 6, text, [grid], "later failure"),
        ("broken.pdf", 1, text, [grid], "bad header"),
        ("shouting.PDF", 1, text, [grid], None),
        ("_100% *new*/old.pdf", 7, text, [None], None),
    )


def _odd_ridership_pages() -> list[dict]:
    def html_table(*rows: str) -> str:
        return (
            "<table>"
            + "".join("<tr><td>" + "<td>".join(row.split("|")) for row in rows)
            + "</table>"
        )

    pages = [
        None,
        "",
        "<p>No table\r\n</p>",
        html_table("Station|Exits", "A|2"),
        html_table("Blue|Purple|Month", "1|2"),
        html_table("Month|Blue", "|"),
        html_table("Month|Blue|Monthly total", "2024-01|5|2024-02", "2024-03|6"),
        html_table(
            "PERIOD|purple|blue|Blue 2",
            "2024-01-15|-5|0|x",
            "march 2024|๑,๒๓๔.๕๖๕|1 000|1e2",
            "2024-01|1e16|7",
        ),
        html_table(
            "Month|Blue",
            "Sept 2024|1",
            "2024-02-30|1",
            "May  2024|1",
            "2024-05|0.001",
            "2024-06|1&nbsp;000",
        ),
        f"<!-- {html_table('Month|Blue', '2020-01|1')} --><script>'{html_table('Month|Blue', '2020-01|1')}'</script>",
        html_table("Month|Blue", f"2024-07|1{html_table('Month|Purple', '2024-07|9')}2")
        + "<table><tr><th>Month<tr><td>2",
    ]
    return [
        {"html": html, "fetched_at": f"2024-03-{10 + i % 2} 02:30"}
        for i, html in enumerate(pages * 2)
    ]


def _odd_trips(rng: random.Random) -> list[dict]:
    station_names = [
        " ka-RI's 4TH ",
        "équi_nox\t",
        "",
        "\U0001f686 Depot",
        "Ａ Depot",
    ] * 4 + [None, "Twin", "twin", "Lost"]
    choices = (
        [
            None,
            "2024-04-30",
            "2024-05-01",
            "2024-05-04",
            "2024-10-31",
            "2024-11-03",
            "2028-01-01",
        ],
        [None, -1, 24, *range(24)],
        station_names,
        station_names,
        [None, None, float("nan"), float("inf"), 0.0, 12.5, 14.0, 31.2, 400.0],
    )
    return make_records(
        "trip_date trip_hour origin destination travel_time_min",
        *(tuple(map(rng.choice, choices)) for _ in range(500)),
        ("2024-05-01", 8, "N" * 101, "N" * 101, None),
    )


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "stations": _stations(),
        "travel_times": _travel_times(rng),
        "route_responses": _route_responses(),
        "monthly_ridership": _monthly_ridership(rng),
        "fiscal_ridership": _fiscal_ridership(rng),
        "ridership_backfill": _ridership_backfill(rng),
        "report_pages": _odd_report_pages(),
        "ridership_pages": _odd_ridership_pages(),
        "trips": _odd_trips(rng),
        "public_holidays": make_records(
            "holiday_date holiday_name",
            *[
                ("2024-05-01", "b"),
                ("2024-05-01", "B"),
                ("2024-05-01", None),
                ("2024-03-09", None),
            ]
            * 2,
            ("2028-01-01", "Outside"),
        ),
        "rail_lines": make_records(
            "line_code line_name total_length_km color",
            ("L1", "MRT Blue Line", 47, None),
            ("L2", "MRT Blue Line", 5, "c" * 21),
            ("L3", "MRT Red", 0, None),
            ("L4", "BTS Gold Line", None, None),
        ),
        "station_demand": make_records(
            "daily_est latitude longitude",
            *[
                (100, 13.1, 100.1),
                (100, 13.1, 100.1),
                (90_000, 13.9, 100.1),
                (0, 13.5, 100.1),
            ],
            *[
                (None, 13.0, 100.0),
                (5, float("nan"), 100.0),
                (5, 13.0, float("-inf")),
                (5, None, 100.0),
            ],
        ),
    }
