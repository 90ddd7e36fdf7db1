"""Ingestion queries that parse and load web pages, annual reports and manually entered rows."""

from pyspark.sql import DataFrame, SparkSession

from railgauge.operators import corrections, pages, reports
from railgauge.operators.constraints import rejected_rows
from railgauge.plans import ingest, merges
from railgauge.queries.context import LOAD_TIME, set_up_run
from railgauge.runtime import repartition_if_small
from railgauge.sources.inputs import InputFolder
from railgauge.streaming import pages as page_stream


def _parsed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.parse_pages(
        repartition_if_small(InputFolder(spark, data_dir).read("ridership_pages"))
    )


def _readable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.filter_readable_pages(
        InputFolder(spark, data_dir).read("report_pages")
    )


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the body rows of every HTML table in the stored pages, each with its table header."""
    return pages.extract_table_rows(_parsed_pages(spark, data_dir))


def map_header_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the period and numeric values from each scraped row by matching header keywords."""
    return pages.extract_page_records(_parsed_pages(spark, data_dir))


def quarantine_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the HTML of pages that produced no ridership records and return the quarantined rows."""
    _, warehouse = set_up_run(spark, data_dir)
    ingest.quarantine_pages(_parsed_pages(spark, data_dir), warehouse)
    return warehouse.quarantine("ridership_pages").read()


def rejected_page_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scraped values that fail validation, with their raw text and reject reason."""
    rejected = rejected_rows(pages.page_figures(_parsed_pages(spark, data_dir)))
    return rejected.select(
        *pages.RECORD_KEY, "line_name", "period_text", "value_text", "reject_reason"
    )


def ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append ridership records from the stored web pages to the raw monthly table and return the new rows."""
    inputs, warehouse = set_up_run(spark, data_dir, "monthly_ridership")
    appended = ingest.ingest_pages(inputs, warehouse, LOAD_TIME).rows(warehouse)
    return appended.select(
        "id",
        *pages.RECORD_KEY,
        "report_month",
        "line_name",
        "daily_avg_passengers",
        "extracted_at"
    )


def stream_page_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the pages as a stream and return the latest published value per line and month."""
    latest_figures = page_stream.stream_page_figures(*set_up_run(spark, data_dir))
    return latest_figures.select(
        "report_month",
        "line_name",
        "daily_avg_passengers",
        "page_id",
        "fetched_at",
        "figure_count",
    )


def report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every table from the annual reports and flag likely ridership tables."""
    return reports.extract_report_tables(_readable_pages(spark, data_dir))


def mine_text_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ridership metrics from the free text of the annual reports."""
    return reports.quoted_figures(_readable_pages(spark, data_dir))


def ingest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append annual totals from the report tables to the raw fiscal table and return the new rows."""
    inputs, warehouse = set_up_run(spark, data_dir, "fiscal_ridership")
    appended = ingest.ingest_reports(
        inputs.read("report_pages"), warehouse, LOAD_TIME
    ).rows(warehouse)
    return appended.select(
        "id", *reports.CELL_KEY, "fiscal_year", "line_name", "total_passengers"
    )


def load_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manual backfill and return every parsed row, with a reject reason if it was quarantined."""
    inputs, warehouse = set_up_run(spark, data_dir, "monthly_ridership")
    loaded = ingest.load_backfill(inputs, warehouse, LOAD_TIME).rows(warehouse)
    quarantined = (
        warehouse.quarantine("ridership_backfill").read().drop("reject_reason")
    )
    rejected = corrections.parse_backfill(quarantined, LOAD_TIME).drop("original")
    return rejected.unionByName(loaded.drop("id"), allowMissingColumns=True)


def merge_new_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return the backfill rows whose (month, line) key is not yet in the raw monthly table."""
    inputs, warehouse = set_up_run(spark, data_dir, "monthly_ridership")
    inserted = ingest.merge_new_ridership(inputs, warehouse, LOAD_TIME).rows(warehouse)
    return inserted.select("id", "row_id", *corrections.FIGURE_COLUMNS)


def upsert_ridership_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert manual corrections and return the latest record per line and month."""
    inputs, warehouse = set_up_run(spark, data_dir)
    return merges.upsert_ridership_corrections(inputs, inputs, warehouse, LOAD_TIME)
