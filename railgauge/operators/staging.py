"""Staging layer: standardize names and null out invalid measures in the raw tables.

Models are SQL templates with ``{raw table}`` placeholders, because only views defined in SQL refresh their
file listing on every query. The functions run the same SQL against DataFrames.
"""

from pyspark.sql import DataFrame

from railgauge.functions.dates import CALENDAR_END, CALENDAR_START, FISCAL_START_MONTH
from railgauge.functions.names import (
    FISCAL_LINE_KEYWORDS,
    MONTHLY_LINE_KEYWORDS,
    STATION_LINE_KEYWORDS,
    canonical_line,
    canonical_operator,
    title_case,
)

DEFAULT_EXIT_COUNT = 2


def _null_if_nonpositive_sql(*columns: str) -> str:
    return ", ".join(f"IF({name} > 0, {name}, NULL) AS {name}" for name in columns)


STAGED_MONTHLY_RIDERSHIP_SQL = f"""
    SELECT id, report_month, {canonical_line("line_name", MONTHLY_LINE_KEYWORDS)} AS line_name,
           {_null_if_nonpositive_sql("daily_avg_passengers", "monthly_total_passengers", "revenue_thb")},
           'BEM' AS data_source, extracted_at
    FROM {{monthly_ridership}}
    WHERE daily_avg_passengers IS NOT NULL OR monthly_total_passengers IS NOT NULL"""

STAGED_FISCAL_RIDERSHIP_SQL = f"""
    SELECT id, fiscal_year, quarter, {canonical_line("line_name", FISCAL_LINE_KEYWORDS)} AS line_name,
           make_date(fiscal_year - 1, {FISCAL_START_MONTH}, 1) AS period_start,
           make_date(fiscal_year, {FISCAL_START_MONTH}, 1) - 1 AS period_end,
           {_null_if_nonpositive_sql("daily_avg_passengers", "total_passengers", "revenue_thb")},
           source_file, 'BTS' AS data_source, extracted_at
    FROM {{fiscal_ridership}}
    WHERE fiscal_year BETWEEN {CALENDAR_START.year} AND {CALENDAR_END.year}"""

STAGED_STATIONS_SQL = f"""
    SELECT station_code, {title_case("trim(name_en)")} AS name_en, trim(name_th) AS name_th,
           {canonical_line("line_name", STATION_LINE_KEYWORDS)} AS line_name, {canonical_operator("operator")} AS operator,
           latitude, longitude, opened_date, coalesce(num_exits, {DEFAULT_EXIT_COUNT}) AS num_exits,
           coalesce(is_interchange, false) AS is_interchange, interchange_lines
    FROM {{stations}}
    WHERE station_code IS NOT NULL"""


def stage_monthly_ridership(raw_df: DataFrame) -> DataFrame:
    """Stage rows that have a passenger count. Non-positive counts are set to null without dropping the row."""
    return raw_df.sparkSession.sql(
        STAGED_MONTHLY_RIDERSHIP_SQL, monthly_ridership=raw_df
    )


def stage_fiscal_ridership(raw_df: DataFrame) -> DataFrame:
    """Stage rows within the calendar range. Period bounds span the full fiscal year, even for quarterly rows."""
    return raw_df.sparkSession.sql(STAGED_FISCAL_RIDERSHIP_SQL, fiscal_ridership=raw_df)


def stage_stations(raw_df: DataFrame) -> DataFrame:
    """Normalize station, line and operator names, and fill in defaults for exit count and interchange flag."""
    return raw_df.sparkSession.sql(STAGED_STATIONS_SQL, stations=raw_df)
