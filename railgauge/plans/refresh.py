"""The recurring monthly and travel-time refresh jobs. Every step is idempotent, so rerun a job to resume it."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial
from typing import TypeVar

from railgauge.plans.capture import capture_travel_times, write_route_requests
from railgauge.plans.ingest import LoadReport, ingest_pages, ingest_reports
from railgauge.plans.publish import LAYERS, QualityResult, publish_layer, run_assertions
from railgauge.plans.rollups import update_peak_analysis
from railgauge.runtime import run_concurrently
from railgauge.sources.inputs import InputFolder
from railgauge.sources.warehouse import RAW_TABLES, Warehouse

log = logging.getLogger(__name__)

T = TypeVar("T")

MAX_RETRIES = 2
RETRY_DELAY_SECONDS = 5.0


class StepFailed(RuntimeError):
    """Raised when a job step fails after exhausting its retries."""

    def __init__(self, step: str):
        super().__init__(
            f"Step '{step}' failed {MAX_RETRIES + 1} times; run the job again to resume"
        )
        self.step = step


def run_step(
    name: str, action: Callable[[], T], retry_delay: float = RETRY_DELAY_SECONDS
) -> T:
    """Run ``action``, retrying up to ``MAX_RETRIES`` times before raising :class:`StepFailed` from the last error."""
    for attempt in range(1, MAX_RETRIES + 1):
        try:
            return action()
        except Exception:
            log.exception("Step '%s' failed on attempt %d", name, attempt)
            time.sleep(retry_delay)
    try:
        return action()
    except Exception as error:
        raise StepFailed(name) from error


@dataclass(frozen=True)
class MonthlyRun:
    """Load reports and data quality results of a monthly refresh."""

    pages: LoadReport
    reports: LoadReport
    quality: QualityResult


def monthly_refresh(
    inputs: InputFolder,
    warehouse: Warehouse,
    load_time: datetime,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> MonthlyRun:
    """Ingest pages and reports, rebuild all models and run the assertions. Failed assertions cause no rollback.

    ``load_time`` identifies the run; pass the same value to resume it.
    """
    run_with_retry = partial(run_step, retry_delay=retry_delay)
    run_with_retry("seed raw tables", lambda: warehouse.seed(inputs, *RAW_TABLES))
    pages_load, reports_load = run_concurrently(
        warehouse.spark,
        partial(
            run_with_retry,
            "ingest pages",
            lambda: ingest_pages(inputs, warehouse, load_time),
        ),
        partial(
            run_with_retry,
            "ingest reports",
            lambda: ingest_reports(inputs.read("report_pages"), warehouse, load_time),
        ),
    )
    for layer in LAYERS:
        run_with_retry(
            f"publish {layer}", partial(publish_layer, warehouse, warehouse, layer)
        )
    return MonthlyRun(
        pages_load,
        reports_load,
        run_with_retry("run assertions", lambda: run_assertions(warehouse, warehouse)),
    )


@dataclass(frozen=True)
class TravelRun:
    """Load report of a travel-time refresh and the number of rows in the new mart with a null duration."""

    capture: LoadReport
    rows_without_minutes: int


def travel_refresh(
    inputs: InputFolder,
    warehouse: Warehouse,
    service_date: date,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> TravelRun:
    """Write the route requests for ``service_date``, load the landed responses and update the peak analysis.

    The update is incremental: it does not reread measurements aggregated by an earlier run.
    """
    run_with_retry = partial(run_step, retry_delay=retry_delay)
    run_with_retry(
        "seed raw tables", lambda: warehouse.seed(inputs, "stations", "travel_times")
    )
    _, capture_load = run_concurrently(
        warehouse.spark,
        partial(
            run_with_retry,
            "write requests",
            lambda: write_route_requests(warehouse, warehouse, service_date),
        ),
        partial(
            run_with_retry,
            "load responses",
            lambda: capture_travel_times(inputs.read("route_responses"), warehouse),
        ),
    )
    peak_df = run_with_retry(
        "publish peak analysis", lambda: update_peak_analysis(warehouse)
    )
    null_duration_count = peak_df.filter("avg_duration_minutes IS NULL").count()
    if null_duration_count:
        log.warning("%d rows of peak_analysis have no duration", null_duration_count)
    return TravelRun(capture_load, null_duration_count)
