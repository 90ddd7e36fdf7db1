"""Shared defaults and setup that keep the predefined queries deterministic without extra arguments."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from railgauge.operators.ridership import stack_ridership
from railgauge.runtime import new_workspace_path
from railgauge.sources.inputs import InputFolder
from railgauge.sources.warehouse import Warehouse

LOAD_TIME = datetime(2027, 1, 5, 8, 0)
LOAD_DATE = LOAD_TIME.date()


def load_combined_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and union the monthly and fiscal ridership tables in ``data_dir``."""
    inputs = InputFolder(spark, data_dir)
    return stack_ridership(
        inputs.read("monthly_ridership"), inputs.read("fiscal_ridership")
    )


def set_up_run(
    spark: SparkSession, data_dir: str, *seed_tables: str
) -> tuple[InputFolder, Warehouse]:
    """Return the inputs and a new warehouse with the raw tables in ``seed_tables`` copied from the inputs."""
    inputs = InputFolder(spark, data_dir)
    warehouse = Warehouse(spark, new_workspace_path(spark))
    warehouse.seed(inputs, *seed_tables)
    return inputs, warehouse
