"""Table constraints: required columns, maximum text lengths, unique keys and foreign keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, length, when

from railgauge.operators.lookups import build_lookup_table
from railgauge.operators.quality import (
    Assertion,
    count_failures,
    find_orphan_keys,
    find_duplicate_keys,
)
from railgauge.sources.schemas import MAX_TEXT_LENGTHS, UNIQUE_KEY_COLUMNS, get_schema

_MAX_ERROR_EXAMPLES = 5


class ConstraintError(ValueError):
    """Raised for a constraint violation that cannot be resolved by rejecting individual rows."""


def with_reject_reason(df: DataFrame, table: str) -> DataFrame:
    """Add ``reject_reason``: the first constraint of ``table`` that a row violates, or null.

    Among otherwise valid rows with the same unique key, only the one with the lowest id is accepted.
    """
    schema = get_schema(table)
    reasons = []
    for field in schema:
        if not field.nullable:
            reasons.append(when(isnull(field.name), f"{field.name} is missing"))
        if max_length := MAX_TEXT_LENGTHS.get(field.name):
            reasons.append(
                when(
                    length(field.name) > max_length,
                    f"{field.name} is longer than {max_length}",
                )
            )
    checked_df = df.withColumn("reject_reason", coalesce(*reasons))
    if table not in UNIQUE_KEY_COLUMNS:
        return checked_df

    id_col = schema.names[0]
    key_col = UNIQUE_KEY_COLUMNS[table]
    min_ids = build_lookup_table(
        filter_accepted_rows(checked_df), key_col, id_col, [id_col]
    ).toDF(key_col, "_owner")
    reason = coalesce(
        "reject_reason", when(col(id_col) != col("_owner"), f"{key_col} is repeated")
    )
    return checked_df.join(min_ids, key_col, "left").select(
        *df.columns, reason.alias("reject_reason")
    )


def filter_accepted_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows with a null ``reject_reason``, dropping that column."""
    return checked_df.filter(isnull("reject_reason")).drop("reject_reason")


def rejected_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows that have a ``reject_reason``."""
    return checked_df.filter(isnotnull("reject_reason"))


def verify_unique(df: DataFrame, column: str) -> None:
    """Raise :class:`ConstraintError` if ``column`` contains duplicates."""
    if any(count_failures(df, [Assertion(column, "unique")]).values()):
        _raise_on_violations(
            find_duplicate_keys(df, [column]), f"{column} is not unique"
        )


def verify_required(df: DataFrame, table: str) -> None:
    """Raise :class:`ConstraintError` if a non-nullable column of ``table`` contains a null."""
    required_cols = [field.name for field in get_schema(table) if not field.nullable]
    violations = df.select(*required_cols).filter(
        " OR ".join(f"{name} IS NULL" for name in required_cols)
    )
    _raise_on_violations(violations, f"{table} lacks required values")


def verify_foreign_keys(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> None:
    """Raise :class:`ConstraintError` if a non-null foreign key is missing from its column's entry in ``dimensions``."""
    _raise_on_violations(
        find_orphan_keys(facts, dimensions), "Keys are missing from their dimension"
    )


def _raise_on_violations(violations: DataFrame, message: str) -> None:
    if examples := violations.take(_MAX_ERROR_EXAMPLES):
        raise ConstraintError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )
