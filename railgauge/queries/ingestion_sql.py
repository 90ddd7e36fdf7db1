"""DuckDB reference queries for report extraction and backfills, run against views named after the input tables."""

from railgauge.queries.warehouse_sql import (
    LAYERS_AFTER_SETUP,
    MONTHLY_LINE_NAME,
    WAREHOUSE_SETUP,
)

# In DuckDB, \s matches only ASCII whitespace.
_WHITESPACE_PATTERN = r"[\s\v\x{85}\pZ]"
_NUMBER_PATTERN = "[0-9๐-๙][0-9๐-๙,.]*"
_TO_ASCII_DIGITS = "'๐๑๒๓๔๕๖๗๘๙,', '0123456789'"

READABLE_PAGES = """
FROM report_pages page WHERE ends_with(source_file, '.pdf') AND NOT EXISTS (
    FROM report_pages bad
    WHERE bad.source_file = page.source_file AND bad.page_num <= page.page_num AND bad.read_error IS NOT NULL)
"""

REPORT_GRIDS = f"""
SELECT *, list_transform(ifnull(grid[1], []),
              lambda cell: regexp_replace(lower(ifnull(cell, '')), '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')) AS headers,
       len(list_filter(headers, lambda header: regexp_matches(header,
           'passenger|ridership|trip|ผู้โดยสาร|เที่ยว|sukhumvit|silom|สุขุมวิท|สีลม|green|total'))) > 0 AS is_ridership
FROM (SELECT source_file, page_num, (generate_subscripts(grids, 1) - 1)::INT AS table_idx, unnest(grids) AS grid
      FROM ({READABLE_PAGES}))
"""

REPORT_TABLES = f"""
SELECT source_file, page_num, table_idx, ifnull(len(grid), 0)::INT AS row_count, headers,
       is_ridership AND row_count >= 2 AS is_ridership
FROM ({REPORT_GRIDS})
"""

REPORT_FIGURES = rf"""
WITH grid_rows AS (
    SELECT *, (generate_subscripts(grid, 1) - 1)::INT AS row_idx, unnest(grid) AS cells
    FROM ({REPORT_GRIDS}) WHERE is_ridership
), grid_cells AS (
    SELECT *, (generate_subscripts(cells, 1) - 1)::INT AS col_idx,
           translate(regexp_replace(unnest(cells), '{_WHITESPACE_PATTERN}', '', 'g'), {_TO_ASCII_DIGITS}) AS digits
    FROM grid_rows WHERE row_idx > 0
), figures AS (
    SELECT source_file, page_num, table_idx, row_idx, col_idx,
           ifnull(try_cast(regexp_extract(cells[1], '20[12][0-9]') AS INT),
                  try_cast(regexp_extract(cells[1], '25[567][0-9]') AS INT) - 543) AS fiscal_year,
           CASE WHEN regexp_matches(headers[col_idx + 1], 'sukhumvit|สุขุมวิท') THEN 'BTS Sukhumvit Line'
                WHEN regexp_matches(headers[col_idx + 1], 'silom|สีลม') THEN 'BTS Silom Line'
                WHEN regexp_matches(headers[col_idx + 1], 'total|รวม') THEN 'BTS Total'
                WHEN regexp_matches(headers[col_idx + 1], 'gold|ทอง') THEN 'BTS Gold Line' END AS line_name,
           try_cast(digits AS DECIMAL(18,2)) AS total_passengers
    FROM grid_cells
    WHERE regexp_full_match(digits, '\+?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND try_cast(digits AS DOUBLE) > 0
)
FROM figures WHERE COLUMNS(*) IS NOT NULL
"""

MINE_TEXT_METRICS = rf"""
-- How prose quotes a network total, one line's total and a daily average.
WITH patterns(pattern_no, pattern) AS (VALUES
    (1, '(total|overall)\s+(ridership|passengers?)\s+(of\s+)?{_NUMBER_PATTERN}\s*million'),
    (2, '(sukhumvit|silom|green)\s+line(:|\s)+{_NUMBER_PATTERN}\s*million'),
    (3, 'average\s+daily\s+(ridership|passengers?)\s+(of\s+)?{_NUMBER_PATTERN}')
), found AS (
    SELECT source_file, page_num, pattern_no,
           list_filter(regexp_extract_all(lower(page_text), replace(pattern, '\s', '{_WHITESPACE_PATTERN}')),
                       lambda hit: len(string_split(hit, '.')) <= 2) AS hits
    FROM ({READABLE_PAGES}), patterns WHERE len(grids) > 0
)
SELECT *, translate(regexp_extract(text_match, '{_NUMBER_PATTERN}'), {_TO_ASCII_DIGITS})::DOUBLE AS value
FROM (SELECT * EXCLUDE (hits), (generate_subscripts(hits, 1) - 1)::INT AS match_idx, unnest(hits) AS text_match
      FROM found)
"""


def _cast_if_matches(column: str, pattern: str, sql_type: str) -> str:
    trimmed = f"trim(raw.{column}, ' ')"
    return f"if(regexp_full_match({trimmed}, '{pattern}'), try_cast({trimmed} AS {sql_type}), NULL)"


_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_AMOUNT_PATTERN_AND_TYPE = (r"[+-]?\d+(\.\d+)?", "DECIMAL(18,2)")

LOAD_BACKFILL = f"""
SELECT row_id, typed.*,
       CASE WHEN typed.report_month IS NULL THEN 'report_month'
            WHEN typed.line_name IS NULL THEN 'line_name'
            WHEN typed.daily_avg_passengers IS NULL AND raw.daily_avg_passengers IS NOT NULL
                THEN 'daily_avg_passengers'
            WHEN typed.monthly_total_passengers IS NULL AND raw.monthly_total_passengers IS NOT NULL
                THEN 'monthly_total_passengers'
            WHEN typed.revenue_thb IS NULL AND raw.revenue_thb IS NOT NULL THEN 'revenue_thb'
            WHEN typed.extracted_at IS NULL THEN 'extracted_at' END AS reject_reason
FROM ridership_backfill raw, LATERAL (
    SELECT {_cast_if_matches("report_month", _DATE_PATTERN, "DATE")} AS report_month,
           if(len(raw.line_name) <= 50, raw.line_name, NULL) AS line_name,
           {_cast_if_matches("daily_avg_passengers", *_AMOUNT_PATTERN_AND_TYPE)} AS daily_avg_passengers,
           {_cast_if_matches("monthly_total_passengers", *_AMOUNT_PATTERN_AND_TYPE)} AS monthly_total_passengers,
           {_cast_if_matches("revenue_thb", *_AMOUNT_PATTERN_AND_TYPE)} AS revenue_thb,
           if(raw.extracted_at IS NULL, TIMESTAMP '2027-01-05 08:00:00',
              {_cast_if_matches("extracted_at", _TIMESTAMP_PATTERN, "TIMESTAMP")}) AS extracted_at
) typed
"""

MERGE_NEW_RIDERSHIP = f"""
SELECT (SELECT ifnull(max(id), 0) FROM monthly_ridership) + row_number() OVER (ORDER BY row_id) AS id, *
FROM (
    SELECT DISTINCT ON (report_month, line_name) * EXCLUDE (reject_reason)
    FROM ({LOAD_BACKFILL}) ANTI JOIN monthly_ridership USING (report_month, line_name)
    WHERE reject_reason IS NULL ORDER BY row_id
)
"""


def _latest_per_line_month(relation: str, tie_breaker: str) -> str:
    return f"""
    SELECT DISTINCT ON (1, 2) date_trunc('month', report_month)::DATE AS month, {MONTHLY_LINE_NAME} AS line,
           struct_pack(daily_avg_passengers, monthly_total_passengers, revenue_thb, extracted_at) AS figure
    FROM {relation} ORDER BY extracted_at DESC NULLS LAST, {tie_breaker} DESC"""


UPSERT_RIDERSHIP_CORRECTIONS = f"""
WITH accepted AS (FROM ({LOAD_BACKFILL}) WHERE reject_reason IS NULL), decided AS (
    SELECT month, line, stored.figure AS stored_figure, correction.figure AS corrected_figure,
           CASE WHEN stored.line IS NULL THEN 'inserted'
                WHEN correction.figure.extracted_at >= ifnull(stored.figure.extracted_at, '-infinity')
                THEN 'updated' ELSE 'kept' END AS action
    FROM ({_latest_per_line_month("monthly_ridership", "id")}) stored
    FULL JOIN ({_latest_per_line_month("accepted", "row_id")}) correction USING (month, line)
)
SELECT month AS report_month, line AS line_name,
       unnest(if(action = 'kept', stored_figure, corrected_figure)), action
FROM decided
"""

RELATION_SIZES_AROUND_BACKFILL = f"""
WITH relations AS (
    FROM ({LAYERS_AFTER_SETUP}) UNION ALL SELECT table_name, layer, 'table', loaded_rows FROM ({WAREHOUSE_SETUP})
), loaded AS (
    SELECT count(*) AS raw, count(coalesce(daily_avg_passengers, monthly_total_passengers)) AS staged
    FROM ({LOAD_BACKFILL}) WHERE reject_reason IS NULL
)
SELECT relation, layer, materialized, row_count AS rows_at_open,
       row_count + CASE
           WHEN relation = 'monthly_ridership' THEN raw
           WHEN relation IN ('stage_monthly_ridership', 'ridership_combined') THEN staged
           ELSE 0
       END AS rows_after_load
FROM relations, loaded
"""
