"""Create the warehouse and load its seed data."""

from functools import partial

from pyspark.sql import DataFrame

from railgauge.operators.calendar import build_date_dimension
from railgauge.operators.columns import create_small_dataframe
from railgauge.operators.constraints import (
    filter_accepted_rows,
    rejected_rows,
    verify_unique,
    with_reject_reason,
)
from railgauge.plans.star import FACT_PARTITION_COLUMN
from railgauge.runtime import run_concurrently
from railgauge.sources.inputs import InputFolder
from railgauge.sources.schemas import SCHEMAS
from railgauge.sources.warehouse import INITIAL_LOAD_ID, RAW_TABLES, Warehouse

EMPTY_STAR_TABLES = ("dim_station", "fact_ridership", "fact_travel_time")

_TableCounts = tuple[str, str, int, int]


def set_up_warehouse(inputs: InputFolder, warehouse: Warehouse) -> DataFrame:
    """Create the raw and star schema tables, and return the loaded and rejected row counts of each.

    Rows that violate a constraint are quarantined with a reason. A missing column or type mismatch fails the job
    before anything is written, and a duplicate id fails that table's load. Existing tables are left unchanged.
    """
    spark = warehouse.spark
    run_concurrently(
        spark, *(partial(inputs.verify, table) for table in (*RAW_TABLES, "rail_lines"))
    )
    marts = {
        table: create_small_dataframe(spark, [], SCHEMAS[table])
        for table in EMPTY_STAR_TABLES
    }
    marts["fact_travel_time"] = marts["fact_travel_time"].selectExpr(
        "*", f"int(NULL) AS {FACT_PARTITION_COLUMN}"
    )
    marts["dim_date"] = build_date_dimension(spark)
    table_counts = run_concurrently(
        spark,
        *(partial(_create_raw, inputs, warehouse, table) for table in RAW_TABLES),
        partial(_create_line_dimension, inputs, warehouse),
        *(partial(_create_mart, warehouse, table, df) for table, df in marts.items()),
    )
    return create_small_dataframe(
        spark,
        table_counts,
        "layer string, table_name string, loaded_rows bigint, rejected_rows bigint",
    )


def _quarantine_invalid_rows(
    inputs: InputFolder, warehouse: Warehouse, table: str
) -> DataFrame:
    """Quarantine the input rows that violate a constraint and return the valid rows."""
    df = inputs.read(table)
    verify_unique(df, df.columns[0])
    validated_df = with_reject_reason(df, table)
    warehouse.quarantine(table).append(rejected_rows(validated_df), INITIAL_LOAD_ID)
    return filter_accepted_rows(validated_df)


def _create_raw(inputs: InputFolder, warehouse: Warehouse, table: str) -> _TableCounts:
    if warehouse.needs_starting_data(table):
        warehouse.load(
            table, _quarantine_invalid_rows(inputs, warehouse, table), INITIAL_LOAD_ID
        )
    return (
        "raw",
        table,
        warehouse.raw(table).row_count(),
        warehouse.quarantine(table).row_count(),
    )


def _create_line_dimension(inputs: InputFolder, warehouse: Warehouse) -> _TableCounts:
    dim_line = warehouse.mart("dim_line")
    if not dim_line.exists():
        dim_line.replace(_quarantine_invalid_rows(inputs, warehouse, "rail_lines"))
    return (
        "marts",
        "dim_line",
        dim_line.row_count(),
        warehouse.quarantine("rail_lines").row_count(),
    )


def _create_mart(warehouse: Warehouse, table: str, rows: DataFrame) -> _TableCounts:
    mart = warehouse.mart(table)
    if not mart.exists():
        mart.replace(
            rows,
            [FACT_PARTITION_COLUMN] if FACT_PARTITION_COLUMN in rows.columns else [],
        )
    return "marts", table, mart.row_count(), 0
