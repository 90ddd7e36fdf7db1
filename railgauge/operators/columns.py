"""Small helpers for assembling DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema).toNullable()
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that must be computed only once per row.

    Predicate pushdown inlines an expression into every downstream filter on its result, repeating expensive
    parsing. Spark does not inline across a generator, so the values are exploded from a one-element array.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return df.withColumn("_values", values).selectExpr(
        "* EXCEPT (_values)", "inline_outer(array(_values))"
    )
