"""Build the warehouse models from the raw tables, publish them and run data quality checks."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from railgauge.operators import ridership, routes, staging
from railgauge.operators.columns import create_small_dataframe
from railgauge.operators.quality import count_failures
from railgauge.operators.warehouse_checks import ASSERTIONS
from railgauge.runtime import run_concurrently
from railgauge.sources.inputs import TableSource
from railgauge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Materialization of each layer, in dependency order.
LAYERS = {"staging": "view", "intermediate": "view", "marts": "table"}

_QUALITY_REPORT_SCHEMA = "relation string, column_name string, check_name string, failures bigint, passed boolean"


@dataclass(frozen=True)
class Model:
    """Definition of a relation over raw tables: SQL for a view, or a DataFrame function for a mart.

    ``present`` sorts a mart for display, since row order is not preserved in storage.
    """

    layer: str
    raw_tables: tuple[str, ...]
    definition: str | Callable[..., DataFrame]
    present: Callable[[DataFrame], DataFrame] = lambda df: df


_RIDERSHIP_FEEDS = ("monthly_ridership", "fiscal_ridership")

MODELS = {
    "stage_monthly_ridership": Model(
        "staging", ("monthly_ridership",), staging.STAGED_MONTHLY_RIDERSHIP_SQL
    ),
    "stage_fiscal_ridership": Model(
        "staging", ("fiscal_ridership",), staging.STAGED_FISCAL_RIDERSHIP_SQL
    ),
    "stage_stations": Model("staging", ("stations",), staging.STAGED_STATIONS_SQL),
    "ridership_combined": Model(
        "intermediate", _RIDERSHIP_FEEDS, ridership.COMBINED_RIDERSHIP_SQL
    ),
    "line_comparison": Model(
        "marts",
        _RIDERSHIP_FEEDS,
        ridership.line_comparison,
        ridership.newest_month_first,
    ),
    "peak_analysis": Model(
        "marts",
        ("travel_times", "stations"),
        routes.peak_analysis,
        routes.slowest_first,
    ),
}


def build_relation(
    source: TableSource, name: str, with_ranks: bool = True
) -> DataFrame:
    """Read a raw table or compute a model from ``source``.

    Ranking materializes the entire mart. Without ranks, Spark can prune the columns that the caller does not read.
    """
    if name not in MODELS:
        return source.read(name)
    model = MODELS[name]
    raw_dfs = [source.read(table) for table in model.raw_tables]
    if callable(model.definition):
        return model.definition(*raw_dfs, with_ranks)
    return raw_dfs[0].sparkSession.sql(
        model.definition, **dict(zip(model.raw_tables, raw_dfs))
    )


def view_sql(source: TableSource, name: str) -> str:
    """Return the SQL for a staging or intermediate model, which reads the contents of ``source`` at query time."""
    model = MODELS[name]
    return model.definition.format(
        **{table: f"({source.live_sql(table)})" for table in model.raw_tables}
    )


def create_view(spark: SparkSession, name: str, query: str) -> None:
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {query}")


def publish_model(source: TableSource, warehouse: Warehouse, name: str) -> DataFrame:
    """Publish a model as a live temporary view or a fully rebuilt table, and return its DataFrame."""
    if LAYERS[MODELS[name].layer] == "view":
        create_view(warehouse.spark, name, view_sql(source, name))
        return warehouse.spark.table(name)
    warehouse.mart(name).replace(build_relation(source, name))
    return MODELS[name].present(warehouse.mart(name).read())


def publish_layer(
    source: TableSource, warehouse: Warehouse, layer: str
) -> dict[str, DataFrame]:
    """Publish a layer's models concurrently, as they are independent, and return their DataFrames by name."""
    if layer not in LAYERS:
        raise ValueError(f"Unknown layer {layer!r}; choose from {', '.join(LAYERS)}")
    names = [name for name, model in MODELS.items() if model.layer == layer]
    published = run_concurrently(
        warehouse.spark,
        *(partial(publish_model, source, warehouse, name) for name in names),
    )
    return dict(zip(names, published))


def publish_layers(
    source: TableSource, warehouse: Warehouse, layer: str | None = None
) -> DataFrame:
    """Publish one layer, or all layers in dependency order, and return the row count of each published relation."""
    published = {}
    for layer_name in [layer] if layer else LAYERS:
        published |= publish_layer(source, warehouse, layer_name)
    counts = run_concurrently(warehouse.spark, *(df.count for df in published.values()))
    summary_rows = [
        (name, MODELS[name].layer, LAYERS[MODELS[name].layer], count)
        for name, count in zip(published, counts)
    ]
    return create_small_dataframe(
        warehouse.spark,
        summary_rows,
        "relation string, layer string, materialized string, row_count bigint",
    )


@dataclass(frozen=True)
class QualityResult:
    """The stored data quality report, with one row per assertion, and the number of failed assertions."""

    report: DataFrame
    failed_assertions: int

    @property
    def passed(self) -> bool:
        return self.failed_assertions == 0


def run_assertions(source: TableSource, warehouse: Warehouse) -> QualityResult:
    """Evaluate all assertions without stopping on failures, and write the results to ``quality_report``.

    Published marts are checked as stored. Unpublished marts are computed for the check, without ranks.
    """

    def check_relation(relation: str) -> list[tuple]:
        mart = warehouse.mart(relation)
        df = (
            mart.read()
            if mart.exists()
            else build_relation(source, relation, with_ranks=False)
        )
        failures = count_failures(df, ASSERTIONS[relation])
        return [
            (relation, assertion.column, assertion.check, count, count == 0)
            for assertion, count in failures.items()
        ]

    results = list(
        chain(
            *run_concurrently(
                warehouse.spark,
                *(partial(check_relation, relation) for relation in ASSERTIONS),
            )
        )
    )
    table = warehouse.mart("quality_report")
    table.replace(
        create_small_dataframe(
            warehouse.spark, results, _QUALITY_REPORT_SCHEMA
        ).coalesce(1)
    )
    failed_count = sum(not passed for *_, passed in results)
    if failed_count:
        log.warning("%d of %d assertions failed", failed_count, len(results))
    return QualityResult(table.read(), failed_count)
