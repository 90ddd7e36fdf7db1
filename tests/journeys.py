"""Test helpers for generating a small synthetic rail network and asserting on Spark job counts."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta

import numpy as np

from tests.support import LandingZone, make_records

STOPS = 20
MEASURED = 1500
AWAITING = 50
CAPTURED = 400


def add_network(landing: LandingZone) -> LandingZone:
    """Add stations on two lines, plus trips and measurements whose durations increase with distance and hour."""
    rng = np.random.default_rng(7)
    coordinates = (rng.integers(0, 14, (STOPS, 2)) / 64).tolist()
    lines = ("MRT Blue Line", "BTS Silom Line")
    stations = [
        (f"S{i}", f"Stop {i}", lines[i % 2], 13 + lat_offset, 100 + lon_offset)
        for i, (lat_offset, lon_offset) in enumerate(coordinates)
    ]
    landing.add(
        "stations",
        make_records("station_code name_en line_name latitude longitude", *stations),
    )

    def generate_trips(count: int) -> Iterator[tuple]:
        for origin, dest, day, hour in rng.integers(
            0, (STOPS, STOPS, 365, 24), (count, 4)
        ).tolist():
            minutes = (
                5
                + 250 * np.hypot(*np.subtract(coordinates[origin], coordinates[dest]))
                + hour / 4
                + rng.uniform(0, 2)
            )
            yield origin, dest, date(2026, 1, 1) + timedelta(day), hour, float(minutes)

    trips = [
        (f"Stop {origin}", f"Stop {dest}", day, hour, minutes if i < MEASURED else None)
        for i, (origin, dest, day, hour, minutes) in enumerate(
            generate_trips(MEASURED + AWAITING)
        )
    ]
    landing.add(
        "trips",
        make_records("origin destination trip_date trip_hour travel_time_min", *trips),
    )
    travel_times = [
        (
            f"S{origin}",
            f"S{dest}",
            int(90 * minutes),
            day,
            datetime(day.year, day.month, day.day, hour),
        )
        for origin, dest, day, hour, minutes in generate_trips(CAPTURED)
    ]
    columns = (
        "from_station_code to_station_code duration_seconds captured_date captured_at"
    )
    landing.add("travel_times", make_records(columns, *travel_times))
    return landing


@contextmanager
def fewer_jobs_than(spark, limit: int) -> Iterator[None]:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup(job_group_id)) < limit
