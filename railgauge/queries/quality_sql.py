"""DuckDB reference queries for the data quality checks, run against views named after the input tables."""

from railgauge.queries.warehouse_sql import (
    LINE_COMPARISON,
    PEAK_ANALYSIS,
    RIDERSHIP_COMBINED,
    STAGE_FISCAL_RIDERSHIP,
    STAGE_MONTHLY_RIDERSHIP,
    STAGE_STATIONS,
)

_WITH_MODELS = f"""
WITH stage_monthly_ridership AS ({STAGE_MONTHLY_RIDERSHIP}), stage_fiscal_ridership AS ({STAGE_FISCAL_RIDERSHIP}),
     stage_stations AS ({STAGE_STATIONS}), ridership_combined AS ({RIDERSHIP_COMBINED}),
     line_comparison AS ({LINE_COMPARISON}), peak_analysis AS ({PEAK_ANALYSIS})
"""

CHECK_ACCEPTED_VALUES = f"""{_WITH_MODELS}
SELECT 'stage_monthly_ridership' AS relation, line_name, count(*) AS row_count FROM stage_monthly_ridership
WHERE line_name NOT IN ('MRT Blue Line', 'MRT Purple Line') GROUP BY ALL
UNION ALL
SELECT 'stage_fiscal_ridership', line_name, count(*) FROM stage_fiscal_ridership
WHERE line_name NOT IN ('BTS Sukhumvit Line', 'BTS Silom Line', 'BTS Gold Line', 'BTS Total') GROUP BY ALL
"""

CHECK_RANGE = f"""
SELECT ridership_id, line_name, period_date, daily_avg_passengers FROM ({RIDERSHIP_COMBINED})
WHERE daily_avg_passengers NOT BETWEEN 0 AND 2000000
"""

_NOT_NULL_COLUMNS = {
    "monthly_ridership": "id line_name",
    "fiscal_ridership": "id fiscal_year",
    "stations": "station_code name_en",
    "travel_times": "id",
    "stage_monthly_ridership": "line_name daily_avg_passengers",
    "stage_fiscal_ridership": "line_name fiscal_year",
    "stage_stations": "station_code name_en latitude longitude",
    "ridership_combined": "ridership_id line_name period_date",
    "line_comparison": "line_name avg_daily_passengers market_share_pct",
    "peak_analysis": "avg_duration_minutes",
}
_NOT_NULL_PAIRS = [
    (relation, column)
    for relation, columns in _NOT_NULL_COLUMNS.items()
    for column in columns.split()
]
_VIOLATION_SOURCES = [
    *(
        (relation, column, "not_null", f"{relation} WHERE {column} IS NULL")
        for relation, column in _NOT_NULL_PAIRS
    ),
    *(
        (
            relation,
            column,
            "unique",
            f"(SELECT 1 FROM {relation} GROUP BY {column} HAVING count({column}) > 1)",
        )
        for relation, column in _NOT_NULL_PAIRS
        if column in ("id", "station_code", "ridership_id")
    ),
    *(
        (
            relation,
            "line_name",
            "accepted_values",
            f"unaccepted WHERE relation = '{relation}'",
        )
        for relation in ("stage_monthly_ridership", "stage_fiscal_ridership")
    ),
    ("ridership_combined", "daily_avg_passengers", "range", f"({CHECK_RANGE})"),
]

QUALITY_REPORT = f"{_WITH_MODELS}, unaccepted AS ({CHECK_ACCEPTED_VALUES})" + " UNION ALL ".join(
    f"""SELECT '{relation}' AS relation, '{column}' AS column_name, '{check}' AS check_name,
               count(*) AS failures, count(*) = 0 AS passed FROM {violation_source}"""
    for relation, column, check, violation_source in _VIOLATION_SOURCES
)

CHECK_NOT_NULL = _WITH_MODELS + " UNION ALL ".join(
    f"""SELECT '{relation}' AS relation, '{column}' AS column_name, concat_ws('|', {key_exprs}) AS row_key
        FROM {relation} WHERE {column} IS NULL"""
    for relation, columns, key_exprs in [
        ("stage_monthly_ridership", "daily_avg_passengers", "id"),
        ("stage_stations", "latitude longitude", "station_code"),
        (
            "line_comparison",
            "avg_daily_passengers market_share_pct",
            "report_month, line_name",
        ),
        (
            "peak_analysis",
            "avg_duration_minutes",
            "from_station_code, to_station_code, time_slot, ifnull(is_weekend::TEXT, 'null')",
        ),
    ]
    for column in columns.split()
)

CHECK_UNIQUE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, array_to_string(fields, '|') AS key_value, count(*) AS row_count,
               min(id) AS first_id, max(id) AS last_id
        FROM (SELECT id, [{key_exprs}] AS fields FROM {table}) WHERE list_count(fields) = len(fields)
        GROUP BY fields HAVING count(*) > 1"""
    for table, key_exprs in {
        "monthly_ridership": "report_month::TEXT, line_name",
        "fiscal_ridership": "source_file, fiscal_year::TEXT, ifnull(quarter, 'annual'), line_name",
        "travel_times": "from_station_code, to_station_code, time_slot, strftime(captured_at, '%Y-%m-%d %X.%f')",
        "stations": "name_en",
    }.items()
)

CHECK_REFERENCES = _WITH_MODELS + " UNION ALL ".join(
    f"""SELECT '{relation}' AS relation, '{column}' AS column_name, {column}::TEXT AS missing_value,
               count(*) AS row_count
        FROM {relation} WHERE {column} NOT {in_dimension_predicate} GROUP BY ALL"""
    for relation, column, in_dimension_predicate in [
        ("ridership_combined", "period_date", "BETWEEN '2019-01-01' AND '2027-12-31'"),
        ("ridership_combined", "line_name", "IN (SELECT line_name FROM rail_lines)"),
        ("travel_times", "captured_date", "BETWEEN '2019-01-01' AND '2027-12-31'"),
        ("travel_times", "from_station_code", "IN (SELECT station_code FROM stations)"),
        ("travel_times", "to_station_code", "IN (SELECT station_code FROM stations)"),
    ]
)

RECONCILE_REPORT_TOTALS = f"""
SELECT source_file, fiscal_year, quarter,
       max(total_passengers) FILTER (line_name = 'BTS Total') AS stated_total,
       ifnull(sum(total_passengers) FILTER (line_name <> 'BTS Total'), 0)::DECIMAL(28,2) AS lines_total,
       count(*) - 1 AS line_count, (stated_total - lines_total)::DECIMAL(28,2) AS difference,
       difference = 0 AS is_consistent
FROM (
    SELECT DISTINCT ON (source_file, fiscal_year, quarter, line_name) * FROM ({STAGE_FISCAL_RIDERSHIP})
    WHERE source_file IS NOT NULL AND total_passengers IS NOT NULL ORDER BY id DESC
) GROUP BY 1, 2, 3 HAVING stated_total IS NOT NULL
"""
