"""Register a stored warehouse in a Spark session so that its relations can be queried by name."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from railgauge.operators.columns import create_small_dataframe
from railgauge.plans.publish import LAYERS, MODELS, create_view, view_sql
from railgauge.runtime import run_concurrently
from railgauge.sources.schemas import SCHEMAS, get_schema
from railgauge.sources.warehouse import RAW_TABLES, Warehouse

RELATION_COLUMNS = "relation string, layer string, materialized string"


class Relation(NamedTuple):
    name: str
    layer: str
    materialized: str


def open_warehouse(spark: SparkSession, path: str) -> list[Relation]:
    """Register a warehouse's raw tables, views and marts as temporary views, and return the relations.

    This is read-only and needs neither a metastore nor the session that built the warehouse. Each query sees
    the loads and versions committed by any writer before it starts.
    """
    warehouse = Warehouse(spark, path)
    loaded_tables = [table for table in RAW_TABLES if warehouse.raw(table).load_ids()]
    queries = {
        Relation(table, "raw", "table"): warehouse.live_sql(table)
        for table in loaded_tables
    }
    for name, model in MODELS.items():
        if LAYERS[model.layer] == "view" and set(model.raw_tables) <= set(
            loaded_tables
        ):
            queries[Relation(name, model.layer, "view")] = view_sql(warehouse, name)
    for name in warehouse.mart_names():
        schema = get_schema(name) if name in SCHEMAS else None
        queries[Relation(name, "marts", "table")] = warehouse.mart(name).live_sql(
            schema
        )
    if not queries:
        raise FileNotFoundError(f"There is no warehouse at {path}")
    run_concurrently(
        spark,
        *(
            partial(create_view, spark, relation.name, query)
            for relation, query in queries.items()
        ),
    )
    return list(queries)


def count_relation_rows(spark: SparkSession, relations: list[Relation]) -> list[int]:
    """Return the current row count of each relation."""
    return run_concurrently(
        spark,
        *(
            lambda name=relation.name: spark.table(name).count()
            for relation in relations
        ),
    )


def describe_relations(spark: SparkSession, relations: list[Relation]) -> DataFrame:
    summary_rows = [
        (*relation, count)
        for relation, count in zip(relations, count_relation_rows(spark, relations))
    ]
    return create_small_dataframe(
        spark, summary_rows, f"{RELATION_COLUMNS}, row_count bigint"
    )
