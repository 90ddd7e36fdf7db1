"""Queries for warehouse setup, staging models, marts and scheduled refreshes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from railgauge.operators import ridership
from railgauge.operators.columns import create_small_dataframe
from railgauge.plans import catalog, ingest, merges, publish, refresh
from railgauge.plans.setup import set_up_warehouse
from railgauge.queries.context import (
    LOAD_DATE,
    LOAD_TIME,
    set_up_run,
    load_combined_ridership,
)
from railgauge.sources.inputs import InputFolder
from railgauge.sources.warehouse import Warehouse

LAST_PUBLISH_TIME = datetime(2026, 1, 1)


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the raw and star schema tables, load the seed data and return each table's row count."""
    return set_up_warehouse(*set_up_run(spark, data_dir))


def stage_monthly_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the monthly feed with standardised line names and only positive measures."""
    return publish.build_relation(
        InputFolder(spark, data_dir), "stage_monthly_ridership"
    )


def stage_fiscal_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the fiscal feed with standardised line names, year start and end dates, and only positive measures."""
    return publish.build_relation(
        InputFolder(spark, data_dir), "stage_fiscal_ridership"
    )


def stage_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the stations with cleaned names, standardised lines and operators, and default values."""
    return publish.build_relation(InputFolder(spark, data_dir), "stage_stations")


def ridership_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both ridership feeds, assign row IDs and publish the result as a view."""
    return publish.publish_model(*set_up_run(spark, data_dir), "ridership_combined")


def line_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ridership, revenue, growth, market share and rank per line and month."""
    return publish.publish_model(*set_up_run(spark, data_dir), "line_comparison")


def line_comparison_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line comparison with growth over 12 calendar months, for lines that do not report monthly."""
    return ridership.compare_lines(
        ridership.line_month_sums(load_combined_ridership(spark, data_dir)),
        by_calendar=True,
    )


def monthly_line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrounded monthly metrics per line, with a source record count that reveals duplicates."""
    return ridership.monthly_line_stats(load_combined_ridership(spark, data_dir))


def peak_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish duration, variability, speed, ranks and rush-hour penalty per route, time slot and weekend flag."""
    return publish.publish_model(*set_up_run(spark, data_dir), "peak_analysis")


def publish_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all six models in dependency order and return their row counts."""
    return publish.publish_layers(*set_up_run(spark, data_dir))


def open_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open the warehouse in a new session and count each relation's rows before and after another writer's load."""
    inputs, warehouse = set_up_run(spark, data_dir)
    set_up_warehouse(inputs, warehouse)
    publish.publish_layers(warehouse, warehouse)

    reader_session = spark.newSession()
    relations = catalog.open_warehouse(reader_session, warehouse.root.path)
    counts_at_open = catalog.count_relation_rows(reader_session, relations)
    ingest.load_backfill(inputs, Warehouse(spark, warehouse.root.path), LOAD_TIME)
    counts_after_load = catalog.count_relation_rows(reader_session, relations)
    rows = [
        (*relation, *counts)
        for relation, *counts in zip(relations, counts_at_open, counts_after_load)
    ]
    return create_small_dataframe(
        spark,
        rows,
        f"{catalog.RELATION_COLUMNS}, rows_at_open bigint, rows_after_load bigint",
    )


def monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full monthly refresh (ingestion, all models and all assertions) and return the line comparison."""
    inputs, warehouse = set_up_run(spark, data_dir)
    refresh.monthly_refresh(inputs, warehouse, LOAD_TIME)
    return warehouse.mart("line_comparison").read()


def travel_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the day's requests, load the landed responses and return the peak analysis."""
    inputs, warehouse = set_up_run(spark, data_dir)
    refresh.travel_refresh(inputs, warehouse, LOAD_DATE)
    return warehouse.mart("peak_analysis").read()


def merge_calendar_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the holiday list into the stored date dimension's holiday columns and return the result."""
    calendar = merges.merge_calendar_holidays(*set_up_run(spark, data_dir))
    return calendar.select(
        "date_id", "full_date", "is_weekend", "is_thai_holiday", "holiday_name"
    )


def merge_late_ridership(
    spark: SparkSession, data_dir: str, since: datetime = LAST_PUBLISH_TIME
) -> DataFrame:
    """Merge late-arriving ridership into the line comparison and show how each row changed after ``since``."""
    inputs, warehouse = set_up_run(spark, data_dir)
    merges.update_line_comparison(inputs, warehouse, loaded_before=since)
    return merges.update_line_comparison(inputs, warehouse)
