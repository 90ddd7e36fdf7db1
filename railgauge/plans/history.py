"""Load history and per-load statistics for raw tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    nullifzero,
    regexp_extract,
    substring_index,
    to_date,
    zeroifnull,
)

from railgauge.operators.columns import create_small_dataframe
from railgauge.sources.warehouse import Warehouse


def load_history(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Return one row per load of a raw table, including empty loads, with statistics computed from the stored data.

    ``source`` is the load id prefix. ``day_count``, ``first_day`` and ``last_day`` are null unless the table has a
    date column and the load has rows. ``ids_are_new`` is true if the load's ids are unique and greater than those
    of all earlier loads.
    """
    raw_table = warehouse.raw(table_name)
    loads_df = create_small_dataframe(
        warehouse.spark,
        enumerate(raw_table.load_ids(), 1),
        "load_number int, load_id string",
    )
    load_id = regexp_extract("_metadata.file_path", r".*/load=([\w.-]+)", 1).alias(
        "load_id"
    )
    day = to_date(raw_table.dated_by) if raw_table.dated_by else lit(None).cast("date")
    stats_df = (
        raw_table.read()
        .groupBy(load_id)
        .agg(
            count("*").alias("row_count"),
            nullifzero(count_distinct(day)).alias("day_count"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            count_distinct("id").alias("ids"),
            F.min("id").alias("lowest_id"),
            F.max("id").alias("highest_id"),
        )
    )
    # An unpartitioned window is fine here because there is only one row per load.
    previous_max_id = F.max("highest_id").over(
        Window.orderBy("load_number").rowsBetween(Window.unboundedPreceding, -1)
    )
    has_invalid_ids = (col("ids") < col("row_count")) | (
        col("lowest_id") <= previous_max_id
    )
    return loads_df.join(stats_df, "load_id", "left").select(
        "load_number",
        "load_id",
        substring_index("load_id", "-", 1).alias("source"),
        zeroifnull("row_count").alias("row_count"),
        "day_count",
        "first_day",
        "last_day",
        "lowest_id",
        "highest_id",
        (~has_invalid_ids.eqNullSafe(True)).alias("ids_are_new"),
    )
