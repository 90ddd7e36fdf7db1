"""Data quality checks for the warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from railgauge.operators import warehouse_checks as checks
from railgauge.operators.calendar import build_date_dimension
from railgauge.plans.publish import build_relation, run_assertions
from railgauge.queries.context import set_up_run, load_combined_ridership
from railgauge.sources.inputs import InputFolder


def _make_relation_loader(spark: SparkSession, data_dir: str) -> checks.RelationLoader:
    return partial(build_relation, InputFolder(spark, data_dir), with_ranks=False)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count for each of the 31 assertions on raw tables, staging views and marts."""
    return run_assertions(*set_up_run(spark, data_dir)).report


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging and mart rows that violate a not-null assertion."""
    return checks.find_null_violations(_make_relation_loader(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate natural keys in the raw tables."""
    return checks.find_duplicate_natural_keys(_make_relation_loader(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line names that staging could not map to a known line, with their row counts."""
    return checks.find_unknown_lines(_make_relation_loader(spark, data_dir))


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return combined ridership rows whose daily passenger count is out of range."""
    return checks.find_out_of_range_ridership(
        build_relation(InputFolder(spark, data_dir), "ridership_combined")
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return date, line and station foreign keys in the fact tables that have no matching dimension row."""
    read_table = InputFolder(spark, data_dir).read
    ridership = load_combined_ridership(spark, data_dir)
    return checks.find_missing_dimension_rows(
        ridership,
        read_table("travel_times"),
        build_date_dimension(spark),
        read_table("rail_lines"),
        read_table("stations"),
    )


def reconcile_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each report's stated passenger total against the sum of its per-line totals."""
    return checks.reconcile_report_totals(
        build_relation(InputFolder(spark, data_dir), "stage_fiscal_ridership")
    )
