"""Queries that load the star schema and build reports from it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from railgauge.functions.dates import date_dimension_key
from railgauge.operators import star
from railgauge.operators.calendar import build_date_dimension
from railgauge.operators.corrections import with_change_type
from railgauge.operators.routes import ROUTE_KEY
from railgauge.plans import star as loads
from railgauge.queries.context import LOAD_DATE, set_up_run, load_combined_ridership
from railgauge.sources.inputs import InputFolder

NEXT_LOAD_DATE = date(2027, 2, 5)


def load_dim_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the station dimension with surrogate keys and effective dates."""
    return loads.load_dim_station(*set_up_run(spark, data_dir), LOAD_DATE)


def apply_station_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the next month's changes to the station dimension and label each row with its change type."""
    inputs, warehouse = set_up_run(spark, data_dir)
    old_df = loads.load_dim_station(inputs, warehouse, LOAD_DATE)
    return with_change_type(
        loads.apply_station_changes(inputs, warehouse, NEXT_LOAD_DATE),
        old_df,
        ["station_code"],
    )


def load_fact_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ridership fact table, replacing dates and line names with dimension keys."""
    inputs, warehouse = set_up_run(spark, data_dir)
    return loads.load_fact_ridership(inputs, inputs, warehouse)


def load_fact_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the travel-time fact table, replacing dates and station codes with dimension keys."""
    return loads.load_fact_travel_time(*set_up_run(spark, data_dir), LOAD_DATE)


def star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all dimensions and both fact tables, and count the unmatched fact rows per dimension key."""
    inputs, warehouse = set_up_run(spark, data_dir)
    return loads.load_star_schema(inputs, inputs, warehouse, LOAD_DATE)


def star_travel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report travel time and speed between lines by quarter and time slot.

    Measurements are pre-aggregated before the station key lookup.
    """
    inputs, warehouse = set_up_run(spark, data_dir)
    stations = loads.load_dim_station(inputs, warehouse, LOAD_DATE)
    travel_times = inputs.read("travel_times").withColumn(
        "date_id", date_dimension_key(col("captured_date"))
    )
    quarterly_sums = star.route_quarter_sums(
        travel_times, build_date_dimension(spark), ROUTE_KEY
    )
    return star.build_travel_report(
        star.with_station_keys(quarterly_sums, stations), stations
    )


def star_ridership_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ridership, ridership per kilometre and revenue per passenger by line and fiscal year."""
    lines = InputFolder(spark, data_dir).read("rail_lines")
    facts = star.with_ridership_keys(load_combined_ridership(spark, data_dir), lines)
    return star.build_ridership_report(facts, build_date_dimension(spark), lines)
