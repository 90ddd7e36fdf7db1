"""Parse manually entered ridership history, merge it as a backfill and apply it as corrections."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    nvl2,
    struct,
    trim,
    when,
)

from railgauge.functions.dates import month_start, timestamp_ntz_literal
from railgauge.functions.names import MONTHLY_LINE_KEYWORDS, canonical_line
from railgauge.functions.parsing import (
    parse_strict_amount,
    parse_strict_date,
    parse_strict_timestamp,
)
from railgauge.operators.columns import with_columns_evaluated_once
from railgauge.operators.ordering import top_row_per_key
from railgauge.operators.ridership import LINE_MONTH_KEY
from railgauge.sources.schemas import MAX_TEXT_LENGTHS

MEASURES = ("daily_avg_passengers", "monthly_total_passengers", "revenue_thb")
FIGURE_COLUMNS = (*LINE_MONTH_KEY, *MEASURES, "extracted_at")


def parse_backfill(backfill: DataFrame, load_time: datetime) -> DataFrame:
    """Parse each text field to its type, or null if it is invalid, and keep the raw text in ``original``.

    ``reject_reason`` names the first column that is invalid or is required and missing. A null
    ``extracted_at`` defaults to ``load_time``.
    """
    typed = struct(
        parse_strict_date(trim("report_month")).alias("report_month"),
        when(
            length("line_name") <= MAX_TEXT_LENGTHS["line_name"], col("line_name")
        ).alias("line_name"),
        *(parse_strict_amount(trim(name)).alias(name) for name in MEASURES),
        nvl2(
            "extracted_at",
            parse_strict_timestamp(trim("extracted_at")),
            timestamp_ntz_literal(load_time),
        ).alias("extracted_at"),
    )
    missing = [when(isnull(f"typed.{name}"), name) for name in LINE_MONTH_KEY]
    invalid = [
        when(isnull(f"typed.{name}") & isnotnull(name), name)
        for name in (*MEASURES, "extracted_at")
    ]
    return with_columns_evaluated_once(backfill, typed=typed).select(
        "row_id",
        "typed.*",
        coalesce(*missing, *invalid).alias("reject_reason"),
        struct(*FIGURE_COLUMNS).alias("original"),
    )


def filter_accepted_backfill(typed: DataFrame) -> DataFrame:
    """Return the valid rows with their parsed values."""
    return typed.filter("reject_reason IS NULL").select("row_id", *FIGURE_COLUMNS)


def filter_rejected_backfill(typed: DataFrame) -> DataFrame:
    """Return the rejected rows with their raw values and reject reason."""
    return typed.filter("reject_reason IS NOT NULL").select(
        "row_id", "original.*", "reject_reason"
    )


def find_new_line_months(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the candidate with the lowest ``row_id`` for each exact date and line name not in ``existing``."""
    deduplicated = top_row_per_key(
        candidates, LINE_MONTH_KEY, ["row_id"], highest=False
    )
    return deduplicated.join(
        existing.select(*LINE_MONTH_KEY).distinct(), list(LINE_MONTH_KEY), "left_anti"
    )


def get_current_figures(rows: DataFrame, tie_breaker: str) -> DataFrame:
    """Return the most recently loaded row for each calendar month and canonical line."""
    normalized = rows.select(
        month_start("report_month").alias("report_month"),
        expr(canonical_line("line_name", MONTHLY_LINE_KEYWORDS)).alias("line_name"),
        *MEASURES,
        "extracted_at",
        tie_breaker,
    )
    return top_row_per_key(
        normalized, LINE_MONTH_KEY, ["extracted_at", tie_breaker]
    ).drop(tie_breaker)


def apply_corrections(current: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert ``corrections`` into ``current`` and add the ``action`` taken for each row.

    Both inputs come from :func:`get_current_figures`. A correction applies unless the current row is more recent.
    """
    combined = current.withColumn("is_correction", lit(False)).unionByName(
        corrections.withColumn("is_correction", lit(True))
    )
    latest_row = F.max(struct("extracted_at", "is_correction", *MEASURES))
    return (
        combined.groupBy(*LINE_MONTH_KEY)
        .agg(latest_row.alias("winner"), count("*").alias("rivals"))
        .select(*LINE_MONTH_KEY, "winner.*", "rivals")
        .selectExpr(
            *FIGURE_COLUMNS,
            "CASE WHEN NOT is_correction THEN 'kept' WHEN rivals > 1 THEN 'updated' ELSE 'inserted' END AS action",
        )
    )


def with_change_type(
    updated: DataFrame, earlier: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``change_type`` to ``updated``: 'inserted', 'updated' or 'unchanged' relative to ``earlier``."""
    values = struct(*(name for name in updated.columns if name not in keys))
    change_type = when(isnull("_earlier"), "inserted").when(
        col("_earlier") == values, "unchanged"
    )
    joined = updated.join(
        earlier.select(*keys, values.alias("_earlier")), list(keys), "left"
    )
    return joined.select(
        *updated.columns, change_type.otherwise("updated").alias("change_type")
    )
