"""Tests that views reflect changes to their source tables and that a new session can query warehouse tables by name."""

import re
from datetime import date

import pytest

from railgauge.plans import catalog, publish, star
from railgauge.plans.setup import set_up_warehouse
from railgauge.sources.schemas import get_schema
from railgauge.sources.warehouse import Warehouse
from tests.support import InjectedFailure, make_dataframe, to_sorted_tuples

REPORT = {"line_name": "blue", "daily_avg_passengers": 1}


def test_views_reflect_new_input_files(spark, landing, warehouse):
    publish.publish_layers(landing.inputs, warehouse)
    for count in (1, 2):
        landing.add("monthly_ridership", [REPORT])
        assert [
            spark.table(name).count()
            for name in ("stage_monthly_ridership", "ridership_combined")
        ] == [count] * 2


@pytest.mark.parametrize(
    "line",
    ["'blue'", "concat('Regional Line ', id % 150001)"],
    ids=["one line", "many lines"],
)
def test_view_assigns_row_numbers_in_parallel_after_small_table_grows(
    spark, landing, warehouse, settings, line
):
    landing.add("monthly_ridership", [REPORT])
    warehouse.seed(landing.inputs, "monthly_ridership", "fiscal_ridership")
    publish.publish_model(warehouse, warehouse, "ridership_combined")
    single_month_df = spark.range(400_000).selectExpr(
        "DATE '2024-01-01' AS report_month",
        f"{line} AS line_name",
        "1::decimal(18,2) AS daily_avg_passengers",
    )
    Warehouse(spark, warehouse.root.path).load(
        "monthly_ridership", single_month_df, "by-another-writer"
    )

    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    view_df = spark.table("ridership_combined")
    rows = (
        view_df.selectExpr("ridership_id", "line_name", "spark_partition_id() AS task")
        .toArrow()
        .to_pandas()
    )
    rows = rows.sort_values("ridership_id")
    assert (
        list(rows.ridership_id) == list(range(1, 400_002))
        and rows.line_name.is_monotonic_increasing
    )
    assert rows.task.nunique() == 8 and rows.task.value_counts().max() < 120_000
    # Windows are partitioned by range rather than by date; only range bounds and counts are shuffled to one partition.
    plan = view_df._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"windowspecdefinition\((\w+)", plan)) == {"_range"}
    single_partition_inputs = re.findall(
        r"SinglePartition.*\n\W+(\w+)\(keys=\[(\w*)", plan
    )
    assert set(single_partition_inputs) == {
        ("HashAggregate", "_range"),
        ("ObjectHashAggregate", ""),
    }
    assert (
        len(single_partition_inputs) == plan.count("SinglePartition")
        and "_bounds" not in plan
    )


def test_new_session_reads_only_committed_loads_and_current_versions(
    spark, landing, warehouse, crash, tmp_path
):
    landing.add("monthly_ridership", [REPORT])
    landing.add("travel_times", [{}])
    set_up_warehouse(landing.inputs, warehouse)
    for _ in range(2):
        publish.publish_layers(warehouse, warehouse, "marts")
    new_session = spark.newSession()
    files_before = set(tmp_path.rglob("*"))
    relations = catalog.open_warehouse(new_session, warehouse.root.path)
    assert (
        catalog.open_warehouse(new_session, warehouse.root.path) == relations
        and len(relations) == 15
    )
    assert set(tmp_path.rglob("*")) == files_before
    assert (
        new_session.table("fact_travel_time").columns
        == get_schema("fact_travel_time").names
    )

    def get_row_counts() -> list[int]:
        names = (
            "monthly_ridership",
            "ridership_combined",
            "line_comparison",
            "fact_travel_time",
        )
        return [new_session.table(name).count() for name in names]

    assert get_row_counts() == [1, 1, 1, 0]
    new_line_df = make_dataframe(
        spark, "monthly_ridership", [REPORT | {"id": 99, "line_name": "purple"}]
    )
    crash("load=stopped")
    with pytest.raises(InjectedFailure):
        warehouse.load("monthly_ridership", new_line_df, "stopped")
    warehouse.load("monthly_ridership", new_line_df, "finished")
    assert get_row_counts() == [2, 2, 1, 0]

    publish.publish_layers(warehouse, warehouse, "marts")
    facts_df = star.load_fact_travel_time(warehouse, warehouse, date(2027, 1, 5))
    assert get_row_counts() == [2, 2, 2, 1] and to_sorted_tuples(
        new_session.table("fact_travel_time")
    ) == to_sorted_tuples(facts_df)

    fact_table = warehouse.mart("fact_travel_time")
    fact_table.replace(fact_table.read().where("false"), [star.FACT_PARTITION_COLUMN])
    for file in tmp_path.glob("**/fact_travel_time/version=2/*/*.parquet"):
        # Corrupt the superseded version so that any attempt to read it fails.
        file.write_bytes(b"not parquet")
    assert get_row_counts() == [2, 2, 2, 0]


def test_open_warehouse_raises_when_warehouse_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no warehouse"):
        catalog.open_warehouse(spark, str(tmp_path))
