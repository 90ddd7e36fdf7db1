"""Ingest ridership into the raw tables from web pages, annual reports and manually entered backfill data.

Loads are idempotent: the load id is derived from the source and load time, and each write is atomic, with side
tables first and the raw table last. Rerunning an interrupted job with the same load time creates no duplicates.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from railgauge.functions.dates import timestamp_ntz_literal
from railgauge.operators import corrections, pages, reports
from railgauge.operators.constraints import filter_accepted_rows, rejected_rows
from railgauge.operators.ordering import with_row_number
from railgauge.runtime import checkpoint, run_concurrently, repartition_if_small
from railgauge.sources.inputs import TableSource
from railgauge.sources.report_files import Decoder, decode_report_files
from railgauge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Counts = dict[str, int]


@dataclass(frozen=True)
class LoadReport:
    """Summary of a load: rows written to the raw table, plus other ``counts`` such as rejected or skipped rows."""

    table: str
    load_id: str
    written: int
    counts: Counts

    def rows(self, warehouse: Warehouse) -> DataFrame:
        """Read the rows written by this load, including their lineage columns."""
        return warehouse.raw(self.table).read_load(self.load_id)


def load_once(
    warehouse: Warehouse,
    table_name: str,
    load_id: str,
    prepare: Callable[[], tuple[DataFrame, Counts]],
) -> LoadReport:
    """Append the rows returned by ``prepare``, or return the existing report if this load is already committed."""
    raw_table = warehouse.raw(table_name)
    existing_load_ids = raw_table.load_ids()
    if load_id not in existing_load_ids:
        df, counts = prepare()
        warehouse.load(table_name, df, load_id, counts, follows=existing_load_ids)
    report = LoadReport(
        table_name, load_id, raw_table.load_size(load_id), raw_table.load_notes(load_id)
    )
    log.info("%s", report)
    return report


def _make_load_id(source: str, load_time: datetime) -> str:
    return f"{source}-{load_time:%Y%m%dT%H%M%S}"


def ingest_pages(
    inputs: TableSource, warehouse: Warehouse, load_time: datetime
) -> LoadReport:
    """Append the monthly figures parsed from stored web pages, using each page's fetch time as ``extracted_at``."""
    load_id = _make_load_id("pages", load_time)

    def prepare() -> tuple[DataFrame, Counts]:
        parsed_df = checkpoint(
            pages.parse_pages(repartition_if_small(inputs.read("ridership_pages")))
        )

        def validate_figures() -> tuple[DataFrame, int]:
            figures_df = checkpoint(pages.page_figures(parsed_df))
            return figures_df, warehouse.quarantine("page_figures").append(
                rejected_rows(figures_df), load_id
            )

        record_count, (figures_df, rejected_count), quarantined_count = (
            run_concurrently(
                warehouse.spark,
                pages.extract_page_records(parsed_df).count,
                validate_figures,
                lambda: quarantine_pages(parsed_df, warehouse),
            )
        )
        accepted_df = (
            filter_accepted_rows(figures_df)
            .drop("period_text", "value_text")
            .withColumnRenamed("fetched_at", "extracted_at")
        )
        return accepted_df, {
            "records": record_count,
            "rejected": rejected_count,
            "quarantined_pages": quarantined_count,
        }

    return load_once(warehouse, "monthly_ridership", load_id, prepare)


def quarantine_pages(parsed_df: DataFrame, warehouse: Warehouse) -> int:
    """Quarantine pages that produced no records, partitioned by fetch date, and return the number added.

    Pages that are already quarantined are skipped.
    """
    quarantine = warehouse.quarantine("ridership_pages")
    rejected_df = pages.filter_pages_without_records(parsed_df)
    if quarantine.load_ids():
        rejected_df = rejected_df.join(
            quarantine.read().select("page_id"), "page_id", "left_anti"
        )
    rejected_df = checkpoint(rejected_df)
    # Range partitioning yields about one file per day while still splitting days that are too large for one task.
    partitioned_df = rejected_df.repartitionByRange(
        max(rejected_df.rdd.getNumPartitions(), 1), "capture_date", "page_id"
    )
    return quarantine.append(partitioned_df, partition_by=["capture_date"])


def store_report_pages(
    files_df: DataFrame, decoder: Decoder, warehouse: Warehouse
) -> DataFrame:
    """Decode report files into the ``report_pages`` table and return a per-file summary of what was readable."""
    table = warehouse.mart("report_pages")
    table.replace(decode_report_files(files_df, decoder))
    return reports.summarize_files(files_df, table.read())


def ingest_reports(
    report_pages_df: DataFrame, warehouse: Warehouse, load_time: datetime
) -> LoadReport:
    """Append the annual line totals extracted from the tables in decoded reports.

    Figures quoted in prose have no year or unit, so they are written to a side table and excluded from
    ridership.
    """
    load_id = _make_load_id("reports", load_time)

    def prepare() -> tuple[DataFrame, Counts]:
        readable_df = reports.filter_readable_pages(report_pages_df)
        figures_df = checkpoint(reports.report_figures(readable_df))
        failed_count, rejected_count, quoted_count = run_concurrently(
            warehouse.spark,
            lambda: warehouse.quarantine("report_files").append(
                reports.find_first_failures(report_pages_df), load_id
            ),
            lambda: warehouse.quarantine("report_figures").append(
                rejected_rows(figures_df), load_id
            ),
            lambda: warehouse.side_table("quoted_figures").append(
                reports.quoted_figures(readable_df), load_id
            ),
        )
        accepted_df = (
            filter_accepted_rows(figures_df)
            .drop("value_text")
            .withColumn("extracted_at", timestamp_ntz_literal(load_time))
        )
        return accepted_df, {
            "failed_files": failed_count,
            "rejected": rejected_count,
            "quoted_figures": quoted_count,
        }

    return load_once(warehouse, "fiscal_ridership", load_id, prepare)


def validate_backfill(
    inputs: TableSource, warehouse: Warehouse, load_time: datetime
) -> tuple[DataFrame, int]:
    """Quarantine invalid backfill rows with their raw text; return the valid rows and the rejected count."""
    parsed_df = checkpoint(
        corrections.parse_backfill(
            repartition_if_small(inputs.read("ridership_backfill")), load_time
        )
    )
    quarantine = warehouse.quarantine("ridership_backfill")
    rejected_count = quarantine.append(
        corrections.filter_rejected_backfill(parsed_df),
        _make_load_id("backfill", load_time),
    )
    return corrections.filter_accepted_backfill(parsed_df), rejected_count


def load_backfill(
    inputs: TableSource, warehouse: Warehouse, load_time: datetime
) -> LoadReport:
    """Append all valid backfill rows without deduplicating them."""

    def prepare() -> tuple[DataFrame, Counts]:
        accepted_df, rejected_count = validate_backfill(inputs, warehouse, load_time)
        return accepted_df, {"rejected": rejected_count}

    return load_once(
        warehouse, "monthly_ridership", _make_load_id("backfill", load_time), prepare
    )


def merge_new_ridership(
    inputs: TableSource, warehouse: Warehouse, load_time: datetime
) -> LoadReport:
    """Append only backfill rows whose line and month are missing from the raw table, assigning ids in input order."""
    table_name = "monthly_ridership"

    def prepare() -> tuple[DataFrame, Counts]:
        accepted_df, rejected_count = validate_backfill(inputs, warehouse, load_time)
        new_df = checkpoint(
            corrections.find_new_line_months(accepted_df, warehouse.read(table_name))
        )
        counts = {
            "skipped": accepted_df.count() - new_df.count(),
            "rejected": rejected_count,
        }
        return (
            with_row_number(
                new_df,
                ["row_id"],
                "id",
                first=warehouse.raw(table_name).highest_id() + 1,
            ),
            counts,
        )

    return load_once(warehouse, table_name, _make_load_id("merge", load_time), prepare)
