"""Extract yearly ridership from the decoded pages of annual reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    count,
    get,
    inline,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
)

from railgauge.functions.names import REPORT_HEADER_LINE_KEYWORDS, label_by_keyword
from railgauge.functions.parsing import (
    COMMAS_AND_WHITESPACE,
    normalize_digits,
    parse_amount,
    parse_number,
    parse_year,
    strip_white_space,
)
from railgauge.operators.columns import with_columns_evaluated_once
from railgauge.operators.lookups import broadcast_if_small, build_lookup_table
from railgauge.runtime import repartition_if_small
from railgauge.sources.report_files import REPORT_SUFFIX

PAGE_KEY = ("source_file", "page_num")
CELL_KEY = (*PAGE_KEY, "table_idx", "row_idx", "col_idx")

# A table is classified as ridership data if any header contains one of these keywords.
RIDERSHIP_KEYWORDS = (
    "passenger",
    "ridership",
    "trip",
    "ผู้โดยสาร",
    "เที่ยว",
    "sukhumvit",
    "silom",
    "สุขุมวิท",
    "สีลม",
    "green",
    "total",
)

_QUOTED_NUMBER = "[0-9๐-๙][0-9๐-๙,.]*+"
# Patterns for figures quoted in page text: (1) a network total, (2) a line total and (3) a daily average.
QUOTE_PATTERNS = {
    1: rf"(total|overall)\s+(ridership|passengers?)\s+(of\s+)?{_QUOTED_NUMBER}\s*million",
    2: rf"(sukhumvit|silom|green)\s+line[:\s]+{_QUOTED_NUMBER}\s*million",
    3: rf"average\s+daily\s+(ridership|passengers?)\s+(of\s+)?{_QUOTED_NUMBER}",
}


def _filter_report_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(col("source_file").endswith(REPORT_SUFFIX))


def find_first_failures(pages: DataFrame) -> DataFrame:
    """Return the first failed page and its error message for each report with a read error."""
    failed_pages = _filter_report_pages(pages).filter("read_error IS NOT NULL")
    return build_lookup_table(
        failed_pages, "source_file", "page_num", ["page_num", "read_error"]
    )


def filter_readable_pages(pages: DataFrame) -> DataFrame:
    """Return the pages of each report that precede its first read error.

    Uses a join because a window would put all pages of a very large report in a single task.
    """
    failures = find_first_failures(pages).selectExpr(
        "source_file", "page_num AS failed_page"
    )
    return (
        repartition_if_small(_filter_report_pages(pages))
        .join(broadcast_if_small(failures), "source_file", "left")
        .filter("failed_page IS NULL OR page_num < failed_page")
        .select(*PAGE_KEY, "page_text", "grids")
    )


def summarize_files(files: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the page, table and character counts read from each of ``files``, and its first read error, if any."""
    totals = (
        filter_readable_pages(pages)
        .groupBy("source_file")
        .agg(
            count("*").alias("pages_read"),
            F.sum(array_size("grids")).alias("grid_count"),
            F.sum(length("page_text")).alias("text_chars"),
        )
    )
    return (
        files.select("source_file")
        .join(totals, "source_file", "left")
        .fillna(0)
        .join(find_first_failures(pages).drop("page_num"), "source_file", "left")
    )


def _extract_table_grids(readable_pages: DataFrame) -> DataFrame:
    def normalize_header(header: Column) -> Column:
        return strip_white_space(lower(coalesce(header, lit(""))))

    grids = readable_pages.select(
        *PAGE_KEY, posexplode("grids").alias("table_idx", "grid")
    )
    headers = transform(coalesce(get("grid", 0), array()), normalize_header)
    has_keyword = array_join("headers", " ").rlike("|".join(RIDERSHIP_KEYWORDS))
    is_ridership = has_keyword & (array_size("grid") >= 2)
    return with_columns_evaluated_once(grids, headers=headers).withColumn(
        "is_ridership", is_ridership
    )


def extract_report_tables(readable_pages: DataFrame) -> DataFrame:
    """Return one row per table, with its row count, normalized headers and ``is_ridership`` flag."""
    return _extract_table_grids(readable_pages).selectExpr(
        *PAGE_KEY,
        "table_idx",
        "coalesce(array_size(grid), 0) AS row_count",
        "headers",
        "is_ridership",
    )


def report_figures(readable_pages: DataFrame) -> DataFrame:
    """Unpivot ridership tables to one row per positive value, with its fiscal year and line.

    The year comes from the row's first cell and the line from the column header. ``reject_reason`` flags
    values too large to load.
    """
    line_names = transform(
        "headers", lambda header: label_by_keyword(header, REPORT_HEADER_LINE_KEYWORDS)
    )
    body_rows = (
        with_columns_evaluated_once(
            _extract_table_grids(readable_pages).filter("is_ridership"),
            lines=line_names,
        )
        .select(
            *PAGE_KEY,
            "table_idx",
            "lines",
            posexplode("grid").alias("row_idx", "cells"),
        )
        .filter("row_idx > 0")
    )
    cells = (
        with_columns_evaluated_once(body_rows, fiscal_year=parse_year(get("cells", 0)))
        .filter("fiscal_year IS NOT NULL")
        .select("*", posexplode("lines").alias("col_idx", "line_name"))
        .filter("line_name IS NOT NULL")
        .withColumn("value_text", get("cells", "col_idx"))
    )
    digits = normalize_digits("value_text", COMMAS_AND_WHITESPACE)
    figures = with_columns_evaluated_once(
        cells, number=parse_number(digits), total_passengers=parse_amount(digits)
    )
    return figures.filter("number > 0").selectExpr(
        *CELL_KEY,
        "fiscal_year",
        "line_name",
        "total_passengers",
        "value_text",
        "IF(total_passengers IS NULL, 'value_too_large', NULL) AS reject_reason",
    )


def quoted_figures(readable_pages: DataFrame) -> DataFrame:
    """Extract figures quoted in the text of pages that contain a table. Values in millions are not scaled."""
    match_structs = [
        struct(
            lit(pattern_no).alias("pattern_no"),
            regexp_extract_all("text", lit(f"(?U){pattern}"), 0).alias("matches"),
        )
        for pattern_no, pattern in QUOTE_PATTERNS.items()
    ]
    valid_matches = F.filter("matches", lambda match: ~match.like("%.%.%"))
    value = normalize_digits(regexp_extract("text_match", _QUOTED_NUMBER, 0)).try_cast(
        "double"
    )
    return (
        readable_pages.filter("array_size(grids) > 0 AND page_text IS NOT NULL")
        .select(*PAGE_KEY, lower("page_text").alias("text"))
        .select(*PAGE_KEY, inline(array(*match_structs)))
        .select(
            *PAGE_KEY,
            "pattern_no",
            posexplode(valid_matches).alias("match_idx", "text_match"),
        )
        .withColumn("value", value)
    )
