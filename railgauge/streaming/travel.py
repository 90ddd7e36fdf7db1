"""Streaming jobs for routing responses and travel-time measurements.

A response may be redelivered at any time. Tracking every id in the state store would make it grow without
bound, so responses are instead deduplicated against the matching date partitions of the target table.
"""

from pyspark.sql import DataFrame

from railgauge.operators import routes
from railgauge.operators.responses import parse_responses, poll_health
from railgauge.plans.capture import (
    CAPTURE_TIME_COLUMN,
    RESPONSE_LOAD_PREFIX,
    ResponseBatch,
    capture_travel_times,
)
from railgauge.plans.retries import (
    failed_requests,
    quarantine_responses,
    response_quarantine,
)
from railgauge.plans.rollups import update_peak_analysis
from railgauge.sources.inputs import InputFolder
from railgauge.sources.schemas import get_schema
from railgauge.sources.tables import new_load_id
from railgauge.sources.warehouse import Warehouse
from railgauge.streaming.runner import (
    run_foreach_batch,
    upsert_stream_aggregation,
    read_or_empty,
)


def stream_travel_capture(
    inputs: InputFolder, warehouse: Warehouse, files_per_batch: int | None = None
) -> DataFrame:
    """Append each valid response to the raw ``travel_times`` table exactly once and return all captured rows."""
    table = warehouse.raw("travel_times")
    responses_df = inputs.stream("route_responses", files_per_batch)
    run_foreach_batch(
        responses_df,
        table.folder,
        lambda batch_df, _: capture_travel_times(batch_df, warehouse),
    )
    return table.read_loads(
        RESPONSE_LOAD_PREFIX, get_schema("travel_times").add("response_id", "long")
    )


def stream_peak_analysis(
    inputs: InputFolder, warehouse: Warehouse, files_per_batch: int | None = None
) -> DataFrame:
    """Ingest responses like :func:`stream_travel_capture` and refresh ``peak_analysis`` after each micro-batch.

    The two jobs can run alternately against the same warehouse. The mart covers all raw travel times, regardless
    of which job loaded them.
    """
    warehouse.seed(inputs, "stations", "travel_times")
    mart, has_published = warehouse.mart("peak_analysis"), False

    def process_batch(batch_df: DataFrame, _: int) -> None:
        nonlocal has_published
        capture_travel_times(batch_df, warehouse)
        update_peak_analysis(warehouse)
        has_published = True

    run_foreach_batch(
        inputs.stream("route_responses", files_per_batch), mart.folder, process_batch
    )
    return mart.read() if has_published else update_peak_analysis(warehouse)


def stream_failed_requests(
    inputs: InputFolder, warehouse: Warehouse, files_per_batch: int | None = None
) -> DataFrame:
    """Ingest valid responses, quarantine the rest, and return the requests that still have no measurement.

    Ingestion works as in :func:`stream_travel_capture`. Every response is written exactly once, to either the raw
    table or the quarantine table, even if a run is interrupted between the two writes.
    """
    warehouse.seed(inputs, "stations", "travel_times")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Ingest before quarantining, so a request that succeeds in this batch is never reported as failed.
        if capture_travel_times(batch_df, warehouse).counts["dropped"]:
            quarantine_responses(batch_df, warehouse)

    run_foreach_batch(
        inputs.stream("route_responses", files_per_batch),
        response_quarantine(warehouse).folder,
        process_batch,
    )
    return failed_requests(warehouse)


def stream_capture_health(
    inputs: InputFolder, warehouse: Warehouse, files_per_batch: int | None = None
) -> DataFrame:
    """Update the ``capture_health`` mart with the response count and invalid-response rate for each poll."""
    outcomes_table = warehouse.side_table("response_outcomes", CAPTURE_TIME_COLUMN)
    health_table = warehouse.mart("capture_health")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        previous_load_ids = outcomes_table.load_ids()
        batch = ResponseBatch.of(batch_df)
        if batch.size:
            new_outcomes_df = batch.new_rows(
                batch.rows.select("response_id", CAPTURE_TIME_COLUMN, "outcome"),
                outcomes_table,
            )
            outcomes_table.append(
                new_outcomes_df,
                new_load_id(RESPONSE_LOAD_PREFIX),
                follows=previous_load_ids,
            )
            # Recompute the windows for the batch's dates instead of incrementing them, so replays are idempotent.
            health_table.upsert(
                poll_health(batch.stored_in(outcomes_table, "outcome")),
                ["window_start"],
            )

    responses_df = inputs.stream("route_responses", files_per_batch)
    run_foreach_batch(responses_df, health_table.folder, process_batch)
    return read_or_empty(health_table, poll_health(parse_responses(responses_df)))


def stream_route_stats(
    inputs: InputFolder, warehouse: Warehouse, files_per_batch: int | None = None
) -> DataFrame:
    """Update the ``route_stats`` mart with statistics grouped by route, time slot and weekend flag."""
    stats_df = routes.route_stats(inputs.stream("travel_times", files_per_batch))
    return upsert_stream_aggregation(
        stats_df, warehouse.mart("route_stats"), routes.ROUTE_GROUP_KEY
    )


def stream_latest_travel_time(
    inputs: InputFolder, warehouse: Warehouse, files_per_batch: int | None = None
) -> DataFrame:
    """Update the ``latest_travel_time`` mart with the most recent measurement for each route and time slot."""
    latest_df = routes.get_latest_travel_times(
        inputs.stream("travel_times", files_per_batch)
    )
    return upsert_stream_aggregation(
        latest_df, warehouse.mart("latest_travel_time"), routes.ROUTE_SLOT_KEY
    )
