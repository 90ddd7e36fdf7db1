"""Quarantine unusable route responses and plan retries for their requests.

Quarantined responses are stored by day, like measurements, so planning a day's retries reads only that day's files.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from railgauge.operators import retries
from railgauge.operators.capture_plan import route_requests
from railgauge.operators.responses import unusable_responses, with_day_and_slot
from railgauge.plans.capture import (
    CAPTURE_TIME_COLUMN,
    RESPONSE_LOAD_PREFIX,
    ResponseBatch,
)
from railgauge.sources.tables import AppendTable, new_load_id
from railgauge.sources.warehouse import Warehouse

_QUARANTINE_SCHEMA = """
    response_id long, from_station_code string, to_station_code string, captured_at timestamp_ntz,
    outcome string, status string, element_status string, body string"""


def response_quarantine(warehouse: Warehouse) -> AppendTable:
    return warehouse.quarantine("route_responses", CAPTURE_TIME_COLUMN)


def quarantine_responses(responses_df: DataFrame, warehouse: Warehouse) -> int:
    """Quarantine unusable responses, deduplicating across redeliveries and reruns; return the number added."""
    table = response_quarantine(warehouse)
    existing_load_ids = table.load_ids()
    batch = ResponseBatch.of(responses_df, unusable_responses)
    if not batch.size:
        return 0
    return table.append(
        batch.new_rows(batch.rows, table),
        new_load_id(RESPONSE_LOAD_PREFIX),
        follows=existing_load_ids,
    )


def read_quarantined_responses(
    warehouse: Warehouse, days: Collection[date] | None = None
) -> DataFrame:
    """Read the quarantined responses with their body and failure reason, optionally filtered to ``days``."""
    return response_quarantine(warehouse).read_loads(
        RESPONSE_LOAD_PREFIX, StructType.fromDDL(_QUARANTINE_SCHEMA), days
    )


def failed_requests(
    warehouse: Warehouse,
    days: Collection[date] | None = None,
    max_attempts: int = retries.MAX_ATTEMPTS,
) -> DataFrame:
    """Return failed requests with no measurement in any load, optionally filtered to ``days``. Bodies are not read."""
    raw_table = warehouse.raw("travel_times")
    failures_df = with_day_and_slot(read_quarantined_responses(warehouse, days))
    return retries.find_failed_requests(
        failures_df, raw_table.read_loads("", raw_table.schema, days), max_attempts
    )


def write_retry_requests(
    warehouse: Warehouse,
    service_date: date,
    slot: str | None = None,
    max_attempts: int = retries.MAX_ATTEMPTS,
) -> DataFrame:
    """Publish the planned requests that the collector should retry, for one slot of ``service_date`` or all four."""
    planned_df = route_requests(warehouse.read("stations"), service_date, slot)
    table = warehouse.mart("retry_requests")
    table.replace(
        retries.retry_requests(
            planned_df, failed_requests(warehouse, [service_date], max_attempts)
        )
    )
    return table.read()
