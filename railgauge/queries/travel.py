"""Queries that plan, capture and analyse travel times between stations."""

from pyspark.sql import DataFrame, SparkSession

from railgauge.functions.dates import TIME_SLOTS
from railgauge.operators import capture_plan, routes
from railgauge.operators.responses import MEASUREMENT_COLUMNS, parse_responses
from railgauge.plans import capture, retries
from railgauge.plans.history import load_history
from railgauge.plans.rollups import route_rollup
from railgauge.queries.context import LOAD_DATE, set_up_run
from railgauge.runtime import repartition_if_small
from railgauge.sources.inputs import InputFolder
from railgauge.streaming import travel as streams


def station_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pair of interchange stations to measure, with the great-circle distance between them."""
    return capture_plan.build_station_pairs(
        InputFolder(spark, data_dir).read("stations")
    )


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one day's routing requests for every interchange pair and time slot."""
    return capture.write_route_requests(*set_up_run(spark, data_dir), LOAD_DATE)


def parse_route_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored routing response and label it as valid or with its failure reason."""
    responses = parse_responses(
        repartition_if_small(InputFolder(spark, data_dir).read("route_responses"))
    )
    return responses.drop(*routes.ROUTE_KEY, "captured_at")


def capture_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid routing responses to the raw travel times table and return the new rows."""
    inputs, warehouse = set_up_run(spark, data_dir, "travel_times")
    appended_df = capture.capture_travel_times(
        inputs.read("route_responses"), warehouse
    ).rows(warehouse)
    return appended_df.select("id", *MEASUREMENT_COLUMNS)


def capture_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each time slot, run a catch-up load for all slots, and return the raw table's load history."""
    inputs, warehouse = set_up_run(spark, data_dir, "travel_times")
    for slot in (*TIME_SLOTS, None):
        capture.capture_travel_times(inputs.read("route_responses"), warehouse, slot)
    return load_history(warehouse, "travel_times").drop(
        "load_id", "lowest_id", "highest_id"
    )


def quarantine_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the routing responses with no measurement, including body and failure reason."""
    inputs, warehouse = set_up_run(spark, data_dir)
    retries.quarantine_responses(inputs.read("route_responses"), warehouse)
    return retries.read_quarantined_responses(warehouse)


def capture_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the planned routes that were measured or are missing, per day and time slot."""
    inputs = InputFolder(spark, data_dir)
    return capture_plan.capture_coverage(
        inputs.read("travel_times"), inputs.read("stations")
    )


def route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics per route and time slot, including groups with too few samples for the peak analysis."""
    return routes.route_stats(InputFolder(spark, data_dir).read("travel_times"))


def worst_rush_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten weekday routes with the largest delay relative to midday in each rush-hour slot."""
    inputs = InputFolder(spark, data_dir)
    return routes.worst_rush_routes(
        inputs.read("travel_times"), inputs.read("stations")
    )


def station_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel time relative to the route average, by origin station, time slot and day type."""
    inputs = InputFolder(spark, data_dir)
    return routes.station_congestion(
        *map(inputs.read, ("travel_times", "stations", "public_holidays"))
    )


def approx_route_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles for typical and tail travel times per route and time slot."""
    return routes.route_percentiles(InputFolder(spark, data_dir).read("travel_times"))


def approx_route_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of measured routes and route-days per month and time slot."""
    return routes.route_coverage(InputFolder(spark, data_dir).read("travel_times"))


def stream_travel_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the routing responses as a stream, exactly once, and return the captured travel times."""
    return streams.stream_travel_capture(*set_up_run(spark, data_dir)).select(
        "id", *MEASUREMENT_COLUMNS
    )


def stream_peak_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored measurements, stream new ones into the rollup, and return the peak analysis."""
    inputs, warehouse = set_up_run(spark, data_dir, "stations", "travel_times")
    route_rollup(warehouse).update()
    return streams.stream_peak_analysis(inputs, warehouse)


def stream_failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a streaming capture and return the retry state of each route, slot and day with only failed responses."""
    return streams.stream_failed_requests(*set_up_run(spark, data_dir))


def stream_capture_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the responses and return the response count and failure rate per three-hour polling window."""
    return streams.stream_capture_health(*set_up_run(spark, data_dir))


def stream_route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the measurements and return statistics per route and time slot."""
    return streams.stream_route_stats(*set_up_run(spark, data_dir))


def stream_latest_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the measurements and return the latest travel time per route and time slot."""
    return streams.stream_latest_travel_time(*set_up_run(spark, data_dir))
