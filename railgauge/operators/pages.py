"""Extract monthly ridership from stored web pages.

:func:`parse_pages` parses the HTML once; the other functions build on its output. Extraction needs no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_position,
    col,
    exists,
    expr,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
)

from railgauge.functions.dates import month_start
from railgauge.functions.html import extract_html_tables
from railgauge.functions.names import (
    BLUE_LINE,
    PURPLE_LINE,
    KeywordRules,
    label_by_keyword,
)
from railgauge.functions.parsing import (
    normalize_digits,
    parse_amount,
    parse_number,
    parse_period,
)
from railgauge.operators.columns import with_columns_evaluated_once
from railgauge.operators.ridership import LINE_MONTH_KEY

# Header keywords that identify each column role. The first match wins.
HEADER_ROLES: KeywordRules = {
    "period_text": ["month", "period"],
    "blue_line": ["blue"],
    "purple_line": ["purple"],
    "total": ["total"],
}
LINE_BY_ROLE = {"blue_line": BLUE_LINE, "purple_line": PURPLE_LINE}
RECORD_KEY = ("page_id", "table_idx", "row_idx")


def _classify_headers(headers: Column | str) -> Column:
    return transform(headers, lambda header: label_by_keyword(header, HEADER_ROLES))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page's HTML into ``tables`` and set ``has_records`` if any body row has a period cell.

    ``html`` is retained only for pages without records, so the result is cheap to store and read back.
    """

    def has_record(table: Column) -> Column:
        max_cells = array_max(transform(table["body"], lambda row: size(row["cells"])))
        return (
            array_position(_classify_headers(table["headers"]), "period_text")
            .between(1, max_cells)
            .eqNullSafe(True)
        )

    return (
        with_columns_evaluated_once(pages, tables=extract_html_tables(col("html")))
        .withColumn("has_records", exists("tables", has_record))
        .selectExpr(
            "page_id",
            "url",
            "fetched_at",
            "tables",
            "has_records",
            "IF(has_records, NULL, html) AS html",
        )
    )


def _explode_body_rows(parsed_pages: DataFrame) -> DataFrame:
    tables = parsed_pages.select(
        "page_id", "fetched_at", posexplode("tables").alias("table_idx", "table")
    )
    return with_columns_evaluated_once(
        tables, roles=_classify_headers("table.headers")
    ).select(
        "page_id",
        "fetched_at",
        "table_idx",
        "table.headers",
        "roles",
        inline("table.body"),
    )


def extract_table_rows(parsed_pages: DataFrame) -> DataFrame:
    """Return the body rows of all tables, each with its table's headers."""
    return _explode_body_rows(parsed_pages).select(*RECORD_KEY, "headers", "cells")


def _extract_record_cells(parsed_pages: DataFrame) -> DataFrame:
    """Return the cell text per role for body rows with a period cell. If columns share a role, use the last."""

    def get_cell(role: str) -> Column:
        reverse_position = f"int(nullif(array_position(backwards, '{role}'), 0))"
        return expr(f"get(cells, size(backwards) - {reverse_position}) AS {role}")

    return (
        _explode_body_rows(parsed_pages)
        .withColumn("backwards", expr("reverse(slice(roles, 1, size(cells)))"))
        .filter(array_contains("backwards", "period_text"))
        .select(*RECORD_KEY, "fetched_at", *map(get_cell, HEADER_ROLES))
    )


def extract_page_records(parsed_pages: DataFrame) -> DataFrame:
    """Return the period text and parsed numeric values of each body row that has a period cell."""
    numeric_cols = [
        parse_number(normalize_digits(role)).alias(role)
        for role in HEADER_ROLES
        if role != "period_text"
    ]
    return _extract_record_cells(parsed_pages).select(
        *RECORD_KEY, "period_text", *numeric_cols
    )


def page_figures(parsed_pages: DataFrame) -> DataFrame:
    """Unpivot to one row per record and line with a non-zero value, setting ``reject_reason`` on invalid rows."""
    line_structs = [
        struct(lit(line).alias("line_name"), col(role).alias("value_text"))
        for role, line in LINE_BY_ROLE.items()
    ]
    digits = normalize_digits("value_text")
    records = with_columns_evaluated_once(
        _extract_record_cells(parsed_pages),
        report_month=parse_period(col("period_text")),
    )
    cells = records.select("*", inline(array(*line_structs)))
    figures = with_columns_evaluated_once(
        cells, number=parse_number(digits), daily_avg_passengers=parse_amount(digits)
    )
    return figures.filter("number != 0").selectExpr(
        *RECORD_KEY,
        "report_month",
        "line_name",
        "daily_avg_passengers",
        "fetched_at",
        "period_text",
        "value_text",
        """CASE
            WHEN report_month IS NULL THEN 'invalid_period'
            WHEN daily_avg_passengers IS NULL THEN 'value_too_large'
        END AS reject_reason""",
    )


def filter_pages_without_records(parsed_pages: DataFrame) -> DataFrame:
    """Return the pages that produced no records, with their raw HTML."""
    return parsed_pages.filter("NOT has_records").selectExpr(
        "page_id", "url", "date(fetched_at) AS capture_date", "html"
    )


def to_figure_candidates(figures: DataFrame) -> DataFrame:
    """Convert valid :func:`page_figures` rows to the input/output schema of :func:`get_latest_figures`."""
    return figures.filter("reject_reason IS NULL").select(
        month_start("report_month").alias("report_month"),
        "line_name",
        "daily_avg_passengers",
        *RECORD_KEY,
        "fetched_at",
        lit(1).cast("long").alias("figure_count"),
    )


def get_latest_figures(candidates: DataFrame) -> DataFrame:
    """Return the most recently fetched figure and the total figure count for each line and month.

    ``candidates`` may include a previous result, which lets a stream update the table incrementally.
    """
    latest = F.max(struct("fetched_at", *RECORD_KEY, "daily_avg_passengers"))
    return (
        candidates.groupBy(*LINE_MONTH_KEY)
        .agg(latest.alias("latest"), F.sum("figure_count").alias("figure_count"))
        .select(*LINE_MONTH_KEY, "latest.*", "figure_count")
    )
