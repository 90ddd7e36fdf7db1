"""Check physical plans for patterns that are harmless on test data but do not scale to a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame

from railgauge.operators import ordering, reports, ridership, routes
from railgauge.operators.lookups import broadcast_if_small
from railgauge.operators.star import with_ridership_keys
from railgauge.operators.trips import resolve_trip_stations
from railgauge.queries import analysis, ingestion, quality, star, travel, trips
from railgauge.runtime import repartition_if_small
from railgauge.sources.inputs import InputFolder
from tests.support import make_dataframe

SHUFFLE_PATTERN = re.compile(r"\bExchange (?:hash|range)partitioning\((\w+)")


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def assert_scalable(plan: str) -> None:
    assert not re.findall("Python|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "query",
    [
        travel.parse_route_responses,
        travel.worst_rush_routes,
        travel.station_congestion,
        ingestion.mine_text_metrics,
        quality.check_unique,
        quality.check_references,
        star.star_ridership_report,
        analysis.compare_operators,
        analysis.policy_impact_test,
        trips.rule_baseline_metrics,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, small_data_dir, plan_of, query
):
    assert_scalable(plan_of(query(spark, small_data_dir)))


def test_marts_aggregate_before_shuffle(spark, small_data_dir, plan_of, monkeypatch):
    # Disable checkpointing so the plan shows the full lineage back to the scan.
    monkeypatch.setattr(
        ordering, "checkpoint_and_measure", lambda df, _: (df, df.count())
    )
    read = InputFolder(spark, small_data_dir).read
    assert_scalable(
        plan_of(
            ridership.line_comparison(
                read("monthly_ridership"), read("fiscal_ridership")
            )
        )
    )
    peak_plan = plan_of(routes.peak_analysis(read("travel_times"), read("stations")))
    assert_scalable(peak_plan)
    above_scan = peak_plan[: peak_plan.index("FileScan parquet [from_station_code")]
    assert "partial_count" in above_scan[above_scan.rindex("Exchange") :]


def test_predicate_pushdown_and_column_pruning(spark, small_data_dir, plan_of):
    plan = plan_of(quality.reconcile_report_totals(spark, small_data_dir), "formatted")
    assert "GreaterThanOrEqual(fiscal_year,2019)" in plan and "revenue_thb" not in plan
    plan = plan_of(travel.worst_rush_routes(spark, small_data_dir), "formatted")
    assert "distance_meters" not in plan and "captured_at" not in plan


def test_documents_are_parsed_once(spark, small_data_dir, plan_of):
    assert (
        plan_of(ingestion.rejected_page_figures(spark, small_data_dir)).count(
            "ArrowEvalPython"
        )
        == 1
    )
    valid_df = travel.parse_route_responses(spark, small_data_dir).filter(
        "outcome = 'ok'"
    )
    assert plan_of(valid_df).count("from_json(StructField(parts") == 1


def test_report_pages_are_not_shuffled_by_file(
    spark, small_data_dir, plan_of, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    readable_df = reports.filter_readable_pages(
        InputFolder(spark, small_data_dir).read("report_pages")
    )
    assert not SHUFFLE_PATTERN.findall(plan_of(reports.report_figures(readable_df)))


def test_broadcasts_only_when_measured_size_is_within_threshold(
    spark, plan_of, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for max_bytes, expected in ((10_000, True), (100, False)):
        joined_df = spark.range(1_000).join(
            broadcast_if_small(spark.range(100), max_bytes), "id"
        )
        assert ("BroadcastHashJoin" in plan_of(joined_df), joined_df.count()) == (
            expected,
            100,
        )


def test_input_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(1_000, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_if_small(df) is df


@pytest.fixture
def skew_splits(settings, plan_of):
    """Disable auto-broadcast and return a function that runs a query and counts its AQE skew joins."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )

    def count_skew_joins(df: DataFrame) -> int:
        assert len(df.collect()) == 100_000
        return plan_of(df).count("skew=true")

    return count_skew_joins


@pytest.fixture
def busy(spark):
    return spark.range(100_000, numPartitions=8).selectExpr(
        "string(IF(id % 10 > 0, 0, id)) AS name", "hash(id) AS n"
    )


def test_skewed_line_key_uses_skew_join(spark, busy, skew_splits):
    df = busy.selectExpr(
        "name AS line_name", "DATE '2024-01-01' AS period_date", "n AS revenue_thb"
    )
    assert (
        skew_splits(
            with_ridership_keys(
                df, make_dataframe(spark, "rail_lines", [{"line_name": "0"}] * 2)
            )
        )
        == 1
    )


def test_skewed_station_key_uses_skew_join_for_origin_and_destination(
    spark, busy, skew_splits
):
    df = busy.selectExpr(
        "name AS origin",
        "name AS destination",
        "DATE '2024-01-01' AS trip_date",
        "n AS trip_hour",
    )
    assert (
        skew_splits(
            resolve_trip_stations(
                df, make_dataframe(spark, "stations", [{"name_en": "0"}] * 2)
            )
        )
        == 2
    )


def test_large_report_uses_skew_join(busy, skew_splits, monkeypatch):
    monkeypatch.setattr(
        reports, "broadcast_if_small", lambda df: broadcast_if_small(df, most_bytes=0)
    )
    pages_df = busy.selectExpr(
        "name || '.pdf' AS source_file",
        "n AS page_num",
        "NULL AS page_text",
        "NULL AS grids",
    )
    error_df = busy.sparkSession.sql(
        "SELECT 'bad.pdf' AS source_file, 1 AS page_num, 'torn' AS read_error"
    )
    assert (
        skew_splits(
            reports.filter_readable_pages(
                pages_df.unionByName(error_df, allowMissingColumns=True)
            )
        )
        == 1
    )
