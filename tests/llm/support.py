"""Helpers for building small test corpora and inspecting results."""

import hashlib
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from railgauge.operators.columns import create_small_dataframe

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "bucket",
    "class_id",
    "decoded",
    "digest",
    "document",
    "kept",
    "label",
    "licenses",
    "matches",
    "n_words",
    "node",
    "PII",
    "rows",
    "score",
    "secrets",
    "shard",
    "sketch",
    "text_hash",
    "token_ids",
    "toxic",
    "toxicity",
    "odd.name",
    "a_ids",
    "groups",
    "language",
    "length",
    "part",
    "prefix",
    "row",
    "size",
    "source",
)


def documents(spark: SparkSession, rows: Iterable) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs, or from plain texts with ids assigned from 0."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_small_dataframe(spark, pairs, "doc_id long, text string")


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def collect_by_doc_id(df: DataFrame) -> dict[int, Row]:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def column(df: DataFrame, name: str) -> list:
    return [
        row[name]
        for _, row in sorted(collect_by_doc_id(df.select("doc_id", name)).items())
    ]


def random_words(rng: random.Random, count: int, vocabulary: int = 10**6) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_worker(df: DataFrame) -> bool:
    return any(
        keyword in get_executed_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
