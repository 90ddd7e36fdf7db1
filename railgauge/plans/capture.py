"""Travel time capture: publish route requests for the collector and ingest its responses."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, expr, to_date

from railgauge.functions.dates import resolve_time_slots, time_slot
from railgauge.operators.capture_plan import route_requests
from railgauge.operators.responses import extract_measurements, parse_responses
from railgauge.plans.ingest import Counts, LoadReport, load_once
from railgauge.runtime import checkpoint, repartition_if_small
from railgauge.sources.inputs import TableSource
from railgauge.sources.tables import AppendTable, repartition_by_period, new_load_id
from railgauge.sources.warehouse import Warehouse

RESPONSE_LOAD_PREFIX = "responses"
CAPTURE_TIME_COLUMN = "captured_at"


@dataclass(frozen=True)
class ResponseBatch:
    """Checkpointed parsed responses and their observed metrics. ``days`` is bounded by the calendar range."""

    rows: DataFrame
    size: int
    unusable: int
    days: Sequence[date]

    @classmethod
    def of(
        cls,
        raw_responses: DataFrame,
        parse: Callable[[DataFrame], DataFrame] = parse_responses,
    ) -> "ResponseBatch":
        observation = Observation()
        metrics = (
            count("*").alias("size"),
            expr("count_if(outcome != 'ok') AS unusable"),
            expr(
                f"array_join(collect_set(string(to_date({CAPTURE_TIME_COLUMN}))), ' ') AS days"
            ),
        )
        parsed_df = checkpoint(
            parse(repartition_if_small(raw_responses)).observe(observation, *metrics)
        )
        row_count, unusable_count, capture_dates = (
            observation.get[name] for name in ("size", "unusable", "days")
        )
        return cls(
            parsed_df,
            row_count,
            unusable_count,
            sorted(map(date.fromisoformat, capture_dates.split())),
        )

    def stored_in(self, table: AppendTable, *columns: str) -> DataFrame:
        """Read the given columns of the responses already in ``table`` for this batch's capture dates.

        A late-arriving response adds only the files for its own date to the scan, not the dates in between.
        """
        schema = (
            self.rows.withColumn("captured_date", to_date(CAPTURE_TIME_COLUMN))
            .select(*columns, table.dated_by)
            .schema
        )
        return table.read_loads(RESPONSE_LOAD_PREFIX, schema, self.days)

    def new_rows(self, df: DataFrame, table: AppendTable) -> DataFrame:
        """Drop the batch rows in ``df`` whose response is already in ``table`` and repartition the rest for writing.

        Duplicates have the same capture time as the original, so only this batch's dates are scanned.
        """
        if any(
            load_id.startswith(RESPONSE_LOAD_PREFIX) for load_id in table.load_ids()
        ):
            df = df.join(
                self.stored_in(table, "response_id"), "response_id", "left_anti"
            )
        return repartition_by_period(df, table.dated_by, self.size, len(self.days))


def write_route_requests(
    source: TableSource,
    warehouse: Warehouse,
    service_date: date,
    slot: str | None = None,
) -> DataFrame:
    """Publish the collector's route requests for one time slot, or all four if ``slot`` is None."""
    table = warehouse.mart("route_requests")
    table.replace(route_requests(source.read("stations"), service_date, slot))
    return table.read()


def capture_travel_times(
    raw_responses: DataFrame, warehouse: Warehouse, slot: str | None = None
) -> LoadReport:
    """Append valid responses to the raw travel times table for one time slot, or all four if ``slot`` is None.

    The load is idempotent: rows are deduplicated on ``response_id``, so each response is loaded once
    regardless of redeliveries or reruns.
    """
    if slot is not None:
        raw_responses = raw_responses.filter(
            time_slot("captured_at").isin(resolve_time_slots(slot))
        )

    def prepare_load() -> tuple[DataFrame, Counts]:
        batch = ResponseBatch.of(raw_responses)
        return batch.new_rows(
            extract_measurements(batch.rows), warehouse.raw("travel_times")
        ), {"dropped": batch.unusable}

    return load_once(
        warehouse, "travel_times", new_load_id(RESPONSE_LOAD_PREFIX), prepare_load
    )
