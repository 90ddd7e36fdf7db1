"""Helpers for building small tables and comparing results."""

import io
import itertools
import math
import os
import re
import time
from contextlib import redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from railgauge.sources.inputs import InputFolder
from railgauge.sources.schemas import SCHEMAS, get_schema

INPUT_TABLES = [
    name for name in SCHEMAS if not name.startswith(("dim_", "fact_", "journeys"))
]

# Default values, by data type, for non-nullable columns that a test does not set.
_REQUIRED_COLUMN_DEFAULTS = {
    "string": "x",
    "int": 2024,
    "date": "2024-01-01",
    "timestamp_ntz": "2024-01-01 08:00",
}


class InjectedFailure(Exception):
    """Raised by tests to simulate a failure."""


def _convert_value(value, data_type: pa.DataType):
    if value is None:
        return None
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    return value


def make_arrow_table(table: str, rows: list[dict], ids=None) -> pa.Table:
    """Build an Arrow table from partial rows, using the schema of ``table``.

    Missing IDs auto-increment, other required columns get default values, and nullable columns default to null.
    """
    spark_schema = get_schema(table)
    schema = to_arrow_schema(spark_schema.toNullable())
    ids = ids or itertools.count(1)
    records = []
    for row in rows:
        assert set(row) <= set(spark_schema.names), row
        row_id = next(ids)
        defaults = {
            f.name: _REQUIRED_COLUMN_DEFAULTS.get(f.dataType.simpleString(), row_id)
            for f in spark_schema
            if not f.nullable
        }
        records.append(
            {
                name: _convert_value(value, schema.field(name).type)
                for name, value in (defaults | row).items()
            }
        )
    return pa.Table.from_pylist(records, schema)


def make_dataframe(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table, rows), get_schema(table).toNullable()
    )


def make_records(columns: str, *rows) -> list[dict]:
    """Convert tuples to dictionaries keyed by the space-separated names in ``columns``."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


class LandingZone:
    """An input folder initialized with empty tables, to which tests add one Parquet file at a time."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.folder = folder
        self.path = str(folder)
        self.inputs = InputFolder(spark, self.path)
        self._files = itertools.count()
        self._ids = itertools.count(1)
        self._started = time.time()
        for table in INPUT_TABLES:
            (folder / f"{table}.parquet").mkdir(parents=True)
            self.add(table, [])

    def add(self, table: str, rows: list[dict] | pa.Table, days_old: int = 0) -> None:
        file_index = next(self._files)
        file = self.folder / f"{table}.parquet" / f"part-{file_index}.parquet"
        pq.write_table(
            (
                rows
                if isinstance(rows, pa.Table)
                else make_arrow_table(table, rows, self._ids)
            ),
            file,
        )
        # Streaming file sources process files in order of modification time.
        os.utime(file, (self._started + file_index - days_old * 86_400,) * 2)


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan of ``df``."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue()
    )
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(sql).arrow())


def to_sorted_tuples(rows: DataFrame | pa.Table | list, *columns: str) -> list[tuple]:
    """Return the rows as deterministically sorted tuples, optionally selecting ``columns`` from a DataFrame."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return sorted(map(tuple, rows), key=_sort_key)


def _sort_key(row: tuple) -> list:
    """Build a sort key with non-float values first, so floating-point error does not affect row order."""
    exact_keys = [
        (1, repr(value) if isinstance(value, list) else value) for value in row
    ]
    float_keys = [
        (1, round(value, 6)) if isinstance(value, float) else (0,) for value in row
    ]
    exact_mask = [value is not None and not isinstance(value, float) for value in row]
    return [
        key if is_exact else (0,) for key, is_exact in zip(exact_keys, exact_mask)
    ] + float_keys


def _is_close(actual, expected) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert (
        actual.columns == expected.column_names
    ), f"{actual.columns} != {expected.column_names}"
    assert_same_rows(actual, expected)
