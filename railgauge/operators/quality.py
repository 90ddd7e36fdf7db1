"""Generic data quality checks. Each check returns its violations, so an empty result means it passed."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    isnull,
    shiftright,
    when,
)

from railgauge.operators.columns import union_all


def find_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and any ``extra_aggs``. Keys containing nulls are ignored."""
    grouped = df.dropna(subset=list(key_cols)).groupBy(*key_cols)
    return grouped.agg(count("*").alias("row_count"), *extra_aggs).filter(
        "row_count > 1"
    )


def find_unaccepted_values(
    df: DataFrame, column: str, accepted_values: Iterable[str]
) -> DataFrame:
    """Return values not in ``accepted_values``, with their ``row_count``. Nulls are ignored."""
    return (
        df.filter(~col(column).isin(*accepted_values))
        .groupBy(column)
        .agg(count("*").alias("row_count"))
    )


def find_out_of_range_rows(
    df: DataFrame, column: str, lower_bound: float, upper_bound: float
) -> DataFrame:
    """Return rows whose value is outside the inclusive bounds. Nulls are ignored."""
    return df.filter(~col(column).between(lower_bound, upper_bound))


def find_null_values(
    df: DataFrame, columns: Sequence[str], key_cols: Sequence[str]
) -> DataFrame:
    """Return one row per null in ``columns``, with the column name and the ``|``-delimited ``key_cols`` values."""
    null_col_names = array(*(when(isnull(name), name) for name in columns))
    row_key = concat_ws(
        "|", *(expr(f"coalesce(string({name}), 'null')") for name in key_cols)
    )
    return (
        df.filter(" OR ".join(f"{name} IS NULL" for name in columns))
        .select(explode(null_col_names).alias("column_name"), row_key.alias("row_key"))
        .filter("column_name IS NOT NULL")
    )


def find_orphan_keys(df: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Return non-null foreign key values that are missing from their column's entry in ``dimensions``.

    Values of all columns are counted in a single pass before the join, so frequent values do not cause skew.
    """

    def unpivot(table: DataFrame, columns: Iterable[str]) -> DataFrame:
        pairs = [f"'{column}', string({column})" for column in columns]
        return table.selectExpr(
            f"stack({len(pairs)}, {', '.join(pairs)}) AS (column_name, missing_value)"
        )

    valid_keys = union_all(
        unpivot(dimension.toDF(column), [column])
        for column, dimension in dimensions.items()
    )
    key_counts = (
        unpivot(df, dimensions)
        .dropna()
        .groupBy(*valid_keys.columns)
        .agg(count("*").alias("row_count"))
    )
    return key_counts.join(valid_keys, valid_keys.columns, "left_anti")


@dataclass(frozen=True)
class Assertion:
    """A data quality check on one column. ``allowed`` holds the accepted values or the two bounds of a range."""

    column: str
    check: Literal["not_null", "unique", "accepted_values", "range"]
    allowed: tuple = ()

    @property
    def counts_values(self) -> bool:
        """Whether failures are counted in distinct values rather than in rows."""
        return self.check in ("unique", "accepted_values")

    def failures(self) -> Column:
        """Return an aggregate that counts failures per group. Requires grouping by ``column`` if ``counts_values``."""
        value = col(self.column)
        match self.check:
            case "not_null":
                return count_if(value.isNull())
            case "range":
                return count_if(~value.between(*self.allowed))
            case "unique":
                return (count(value) > 1).cast("long")
            case "accepted_values":
                return (count_if(~value.isin(*self.allowed)) > 0).cast("long")
        raise ValueError(f"Unknown check {self.check!r}")


def count_failures(
    df: DataFrame, assertions: Sequence[Assertion]
) -> dict[Assertion, int]:
    """Count the failures of each assertion. Row-level checks share a pass with the first distinct-value check."""
    default_group_col = next(
        (assertion.column for assertion in assertions if assertion.counts_values), None
    )
    assertions_by_group_col: dict[str | None, list[Assertion]] = {}
    for assertion in assertions:
        assertions_by_group_col.setdefault(
            assertion.column if assertion.counts_values else default_group_col, []
        ).append(assertion)
    counts = {}
    for group_col, group_assertions in assertions_by_group_col.items():
        counts |= _count_in_one_pass(df, group_col, group_assertions)
    return counts


def _count_in_one_pass(
    df: DataFrame, group_col: str | None, assertions: Sequence[Assertion]
) -> dict[Assertion, int]:
    def sum_failures(
        group_keys: list, failure_aggs: dict[Assertion, Column]
    ) -> dict[Assertion, int]:
        aliases = [f"_{i}" for i in range(len(failure_aggs))]
        group_counts = df.groupBy(*group_keys).agg(
            *(agg.alias(alias) for alias, agg in zip(aliases, failure_aggs.values()))
        )
        return dict(
            zip(failure_aggs, group_counts.agg(*map(F.sum, aliases)).fillna(0).first())
        )

    failure_aggs = {assertion: assertion.failures() for assertion in assertions}
    unique_assertion = Assertion(group_col, "unique")
    if [assertion for assertion in assertions if assertion.counts_values] == [
        unique_assertion
    ] and dict(df.dtypes)[group_col] == "bigint":
        # Fast path: IDs are usually consecutive and unique, so one bitmask per 64 IDs verifies uniqueness with
        # a much smaller shuffle. Fall back to grouping by value only if duplicates are found.
        bitmask = expr(f"bit_or(shiftleft(1L, int({group_col} & 63)))")
        counts = sum_failures(
            [shiftright(group_col, 6)],
            failure_aggs | {unique_assertion: count(group_col) - bit_count(bitmask)},
        )
        if counts[unique_assertion] == 0:
            return counts
    return sum_failures([group_col] if group_col else [], failure_aggs)
