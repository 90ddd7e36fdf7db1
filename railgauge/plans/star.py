"""Load the star schema. Dimensions load first, and a fact table is published only if its foreign keys are valid."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from railgauge.operators import star
from railgauge.operators.calendar import build_date_dimension
from railgauge.operators.constraints import (
    verify_foreign_keys,
    verify_required,
    verify_unique,
)
from railgauge.operators.ordering import top_row_per_key
from railgauge.operators.staging import stage_stations
from railgauge.plans.publish import build_relation
from railgauge.runtime import run_concurrently
from railgauge.sources.inputs import TableSource
from railgauge.sources.warehouse import Warehouse

# The travel-time fact table is partitioned by month (yyyyMM).
FACT_PARTITION_COLUMN = "month_id"


def get_or_create_dim_date(warehouse: Warehouse) -> DataFrame:
    """Return the date dimension, creating it if it does not exist."""
    table = warehouse.mart("dim_date")
    if not table.exists():
        table.replace(build_date_dimension(warehouse.spark))
    return table.read()


def load_dim_line(inputs: TableSource, warehouse: Warehouse) -> DataFrame:
    """Overwrite the line dimension with ``rail_lines``, which already contains the line keys."""
    table = warehouse.mart("dim_line")
    table.replace(
        inputs.read("rail_lines"), verify=lambda df: verify_unique(df, "line_key")
    )
    return table.read()


def load_dim_station(
    source: TableSource, warehouse: Warehouse, load_date: date
) -> DataFrame:
    """Upsert stations by code, deduplicating to the row with the lowest id for each code."""
    deduplicated_df = top_row_per_key(
        source.read("stations"), ["station_code"], ["id"], highest=False
    )
    return _upsert_stations(stage_stations(deduplicated_df), warehouse, load_date)


def apply_station_changes(
    inputs: TableSource, warehouse: Warehouse, load_date: date
) -> DataFrame:
    """Upsert the latest ``station_changes`` record for each station code, preserving existing surrogate keys.

    Each record is a full row image, so a null clears the stored value. The latest ``loaded_at`` wins, with nulls
    treated as oldest and ties broken by the highest ``change_id``. The operation is idempotent.
    """
    latest_df = top_row_per_key(
        inputs.read("station_changes"), ["station_code"], ["loaded_at", "change_id"]
    )
    return _upsert_stations(stage_stations(latest_df), warehouse, load_date)


def _upsert_stations(
    staged_df: DataFrame, warehouse: Warehouse, load_date: date
) -> DataFrame:
    table = warehouse.mart("dim_station")

    def verify_constraints(df: DataFrame) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: verify_unique(df, "station_code"),
            lambda: verify_required(df, "dim_station"),
        )

    if table.exists():
        table.replace(
            star.merge_station_dimension(table.read(), staged_df, load_date),
            verify=verify_constraints,
        )
    else:
        table.replace(
            star.build_station_dimension(staged_df, load_date),
            verify=verify_constraints,
        )
    return table.read()


def load_fact_ridership(
    inputs: TableSource, source: TableSource, warehouse: Warehouse
) -> DataFrame:
    """Rebuild the ridership fact table from the raw feeds in ``source`` and ``rail_lines`` in ``inputs``."""
    dates_df, lines_df, ridership_df = run_concurrently(
        warehouse.spark,
        lambda: get_or_create_dim_date(warehouse),
        lambda: load_dim_line(inputs, warehouse),
        lambda: build_relation(source, "ridership_combined"),
    )
    foreign_keys = {
        "date_id": dates_df.select("date_id"),
        "line_key": lines_df.select("line_key"),
    }
    table = warehouse.mart("fact_ridership")
    table.replace(
        star.build_ridership_facts(ridership_df, lines_df),
        verify=lambda df: verify_foreign_keys(df, foreign_keys),
    )
    return table.read()


def load_fact_travel_time(
    source: TableSource, warehouse: Warehouse, load_date: date
) -> DataFrame:
    """Rebuild the travel-time fact table, partitioned by month for pruning in :func:`read_fact_travel_time`."""
    dates_df, stations_df = run_concurrently(
        warehouse.spark,
        lambda: get_or_create_dim_date(warehouse),
        lambda: load_dim_station(source, warehouse, load_date),
    )
    # Rebalance to write few files per month while still splitting months that are too large for one task.
    facts_df = (
        star.build_travel_facts(source.read("travel_times"), stations_df)
        .withColumn(FACT_PARTITION_COLUMN, expr("int(date_id div 100)"))
        .hint("rebalance", FACT_PARTITION_COLUMN)
    )
    station_keys_df = stations_df.select("station_key")
    foreign_keys = {
        "date_id": dates_df.select("date_id"),
        "from_station_key": station_keys_df,
        "to_station_key": station_keys_df,
    }
    warehouse.mart("fact_travel_time").replace(
        facts_df,
        [FACT_PARTITION_COLUMN],
        verify=lambda df: verify_foreign_keys(df, foreign_keys),
    )
    return read_fact_travel_time(warehouse)


def load_star_schema(
    inputs: TableSource, source: TableSource, warehouse: Warehouse, load_date: date
) -> DataFrame:
    """Load all dimension and fact tables, and return the number of unmatched fact rows for each foreign key."""
    get_or_create_dim_date(warehouse)
    ridership_df, travel_df = run_concurrently(
        warehouse.spark,
        lambda: load_fact_ridership(inputs, source, warehouse),
        lambda: load_fact_travel_time(source, warehouse, load_date),
    )
    return star.key_coverage(
        "fact_ridership", ridership_df, ["date_id", "line_key"]
    ).unionByName(
        star.key_coverage(
            "fact_travel_time",
            travel_df,
            ["date_id", "from_station_key", "to_station_key"],
        )
    )


def read_fact_travel_time(
    warehouse: Warehouse, date_range: tuple[date, date] | None = None
) -> DataFrame:
    """Read the travel-time facts, optionally filtered to an inclusive ``date_range`` with partition pruning."""
    facts_df = warehouse.mart("fact_travel_time").read()
    if date_range is not None and FACT_PARTITION_COLUMN in facts_df.columns:
        start_date_id, end_date_id = (int(f"{day:%Y%m%d}") for day in date_range)
        pruned_df = facts_df.filter(
            col(FACT_PARTITION_COLUMN).between(start_date_id // 100, end_date_id // 100)
        )
        facts_df = pruned_df.filter(col("date_id").between(start_date_id, end_date_id))
    return facts_df.drop(FACT_PARTITION_COLUMN)
