"""The warehouse models in DuckDB SQL, over views named after the input tables."""


def round_half_away(numerator: str, denominator: str, places: int) -> str:
    """Build SQL that divides an integer by a positive integer exactly, rounding half away from zero."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    scale = 10**places
    return f"((sign({dividend}) * ((2 * {scale} * abs({dividend}) + {divisor}) // (2 * {divisor})))::DOUBLE / {scale})"


def to_cents(amount: str) -> str:
    """Build SQL that converts an amount to an integer number of hundredths."""
    return f"(({amount})::DECIMAL(30,2) * 100)::HUGEINT"


def _normalize_line_name(**canonical_names: str) -> str:
    cases = (
        f"WHEN contains(lower(line_name), '{keyword}') THEN '{name}'"
        for keyword, name in canonical_names.items()
    )
    return f"CASE {' '.join(cases)} ELSE line_name END"


# Map each source's keywords to canonical line names. The first match wins.
MONTHLY_LINE_NAME = _normalize_line_name(blue="MRT Blue Line", purple="MRT Purple Line")
FISCAL_LINE_NAME = _normalize_line_name(
    sukhumvit="BTS Sukhumvit Line",
    silom="BTS Silom Line",
    gold="BTS Gold Line",
    total="BTS Total",
)
STATION_LINE_NAME = _normalize_line_name(
    sukhumvit="BTS Sukhumvit Line",
    silom="BTS Silom Line",
    gold="BTS Gold Line",
    blue="MRT Blue Line",
    purple="MRT Purple Line",
    yellow="MRT Yellow Line",
    pink="MRT Pink Line",
)

STAGE_MONTHLY_RIDERSHIP = f"""
SELECT id, report_month, {MONTHLY_LINE_NAME} AS line_name,
       if(COLUMNS('passengers|revenue') > 0, COLUMNS('passengers|revenue'), NULL),
       'BEM' AS data_source, extracted_at
FROM monthly_ridership WHERE coalesce(daily_avg_passengers, monthly_total_passengers) IS NOT NULL
"""

STAGE_FISCAL_RIDERSHIP = f"""
SELECT id, fiscal_year, quarter, {FISCAL_LINE_NAME} AS line_name,
       make_date(fiscal_year - 1, 4, 1) AS period_start, make_date(fiscal_year, 3, 31) AS period_end,
       if(COLUMNS('passengers|revenue') > 0, COLUMNS('passengers|revenue'), NULL),
       source_file, 'BTS' AS data_source, extracted_at
FROM fiscal_ridership WHERE fiscal_year BETWEEN 2019 AND 2027
"""

STAGE_STATIONS = rf"""
SELECT station_code,
       array_to_string(list_transform(letters, lambda letter, i: if(
           i > 1 AND regexp_matches(letters[i - 1], '[\pL\pN]'), lower(letter), upper(letter))), '') AS name_en,
       trim(name_th, ' ') AS name_th, {STATION_LINE_NAME} AS line_name,
       CASE WHEN upper(operator) IN ('BTSC', 'BTS') THEN 'BTSC' WHEN operator ILIKE 'BEM' THEN 'BEM'
            WHEN operator ILIKE '%SRTET%' THEN 'SRTET' ELSE operator END AS operator,
       latitude, longitude, opened_date, ifnull(num_exits, 2) AS num_exits,
       is_interchange IS TRUE AS is_interchange, interchange_lines
FROM (SELECT *, string_split(trim(name_en, ' '), '') AS letters FROM stations)
"""

RIDERSHIP_COMBINED = f"""
SELECT row_number() OVER (ORDER BY period_date, line_name, data_source, id) AS ridership_id,
       period_date, line_name,
       CASE left(line_name, 3) WHEN 'BTS' THEN 'BTSC' WHEN 'MRT' THEN 'BEM' ELSE 'Other' END AS operator,
       daily_avg_passengers, total_passengers, revenue_thb, data_source, grain
FROM (
    SELECT * RENAME (report_month AS period_date, monthly_total_passengers AS total_passengers),
           'monthly' AS grain
    FROM ({STAGE_MONTHLY_RIDERSHIP})
    UNION ALL BY NAME
    SELECT * RENAME (period_start AS period_date), if(quarter IS NULL, 'annual', 'quarterly') AS grain
    FROM ({STAGE_FISCAL_RIDERSHIP}) WHERE line_name <> 'BTS Total'
)
"""

_LINE_MONTHS = f"""
SELECT date_trunc('month', period_date)::DATE AS report_month, line_name, operator,
       sum({to_cents("daily_avg_passengers")}) AS s, count(daily_avg_passengers) AS n, count(*) AS report_count,
       s::DOUBLE / n AS m, sum(total_passengers) AS passengers, sum(revenue_thb) AS revenue
FROM ({RIDERSHIP_COMBINED}) GROUP BY 1, 2, 3
"""

MONTHLY_LINE_STATS = f"""
SELECT report_month, line_name, operator, report_count, m / 100 AS avg_daily_passengers,
       passengers::DECIMAL(28,2) AS total_passengers, revenue::DECIMAL(28,2) AS total_revenue_thb
FROM ({_LINE_MONTHS})
"""

_COMPARISON = f"""
WITH numbered AS (SELECT *, {{report_no}} AS report_no FROM ({_LINE_MONTHS}))
SELECT a.report_month, a.line_name, a.operator,
       {round_half_away("a.s", "100 * a.n", 0)}::BIGINT AS avg_daily_passengers,
       a.passengers::DECIMAL(28,2) AS total_passengers, a.revenue::DECIMAL(28,2) AS total_revenue_thb,
       {round_half_away("b.s", "100 * b.n", 0)}::BIGINT AS prev_year_daily_passengers,
       {round_half_away("100 * (a.s * b.n - b.s * a.n)", "b.s * a.n", 2)} AS yoy_growth_pct,
       floor(1e4 * a.m / fsum(a.m) OVER market + 0.5 + 1e-10) / 100 AS market_share_pct,
       (rank() OVER (market ORDER BY a.m DESC NULLS FIRST))::INT AS ridership_rank,
       year(a.report_month)::INT AS year, month(a.report_month)::INT AS month
FROM numbered a LEFT JOIN numbered b ON a.line_name = b.line_name AND a.report_no = b.report_no + 12
WINDOW market AS (PARTITION BY a.report_month)
"""
LINE_COMPARISON = _COMPARISON.format(
    report_no="row_number() OVER (PARTITION BY line_name ORDER BY report_month)"
)
LINE_COMPARISON_BY_CALENDAR = _COMPARISON.format(
    report_no="date_diff('month', DATE '2000-01-01', report_month)"
)

ROUTE_GROUPS = """
SELECT from_station_code, to_station_code, time_slot,
       if(year(captured_date) BETWEEN 2019 AND 2027, isodow(captured_date) > 5, NULL) AS is_weekend,
       count(*) AS sample_count, count(duration_seconds) AS n, sum(duration_seconds) AS seconds,
       count(distance_meters) AS k, sum(distance_meters) AS meters,
       (n * sum(duration_seconds::HUGEINT * duration_seconds) - seconds * seconds)::DOUBLE
           / nullif(n * (n - 1), 0) AS variance,
       min(duration_seconds) AS min_duration_seconds, max(duration_seconds) AS max_duration_seconds
FROM travel_times GROUP BY 1, 2, 3, 4
"""

PEAK_ANALYSIS = f"""
WITH kept AS (
    SELECT *, {round_half_away("seconds", "60 * n", 1)} AS minutes FROM ({ROUTE_GROUPS}) WHERE sample_count >= 3
)
SELECT from_station_code, to_station_code, a.name_en AS from_station_name, b.name_en AS to_station_name,
       a.line_name AS from_line, b.line_name AS to_line, time_slot, is_weekend,
       seconds / n AS avg_duration_seconds, minutes AS avg_duration_minutes,
       sqrt(variance) AS duration_stddev, min_duration_seconds, max_duration_seconds,
       meters / k AS avg_distance_meters, {round_half_away("meters", "1000 * k", 2)} AS avg_distance_km,
       if(seconds > 0, {round_half_away("36 * meters * n", "10 * seconds * k", 1)}, NULL) AS avg_speed_kmh,
       sample_count,
       (rank() OVER (slot ORDER BY minutes DESC NULLS FIRST))::INT AS slowest_rank,
       (rank() OVER (slot ORDER BY variance DESC NULLS FIRST))::INT AS most_variable_rank,
       round(minutes - (min((time_slot <> 'midday', time_slot, minutes)) OVER route)[3], 1)
           AS rush_hour_penalty_minutes
FROM kept
LEFT JOIN stations a ON a.station_code = from_station_code
LEFT JOIN stations b ON b.station_code = to_station_code
WINDOW slot AS (PARTITION BY time_slot, is_weekend),
       route AS (PARTITION BY from_station_code, to_station_code, is_weekend)
"""

PUBLISH_LAYERS = " UNION ALL ".join(
    f"""SELECT '{relation}' AS relation, '{layer}' AS layer, '{materialization}' AS materialized, count(*) AS row_count
        FROM ({query})"""
    for relation, layer, materialization, query in [
        ("stage_monthly_ridership", "staging", "view", STAGE_MONTHLY_RIDERSHIP),
        ("stage_fiscal_ridership", "staging", "view", STAGE_FISCAL_RIDERSHIP),
        ("stage_stations", "staging", "view", STAGE_STATIONS),
        ("ridership_combined", "intermediate", "view", RIDERSHIP_COMBINED),
        ("line_comparison", "marts", "table", LINE_COMPARISON),
        ("peak_analysis", "marts", "table", PEAK_ANALYSIS),
    ]
)

_LENGTH_VIOLATIONS = {
    "monthly_ridership": "len(line_name) > 50",
    "fiscal_ridership": "len(quarter) > 10 OR len(line_name) > 50 OR len(source_file) > 255",
    "stations": """len(station_code) > 20 OR greatest(len(name_en), len(name_th)) > 100
                   OR greatest(len(line_name), len(operator)) > 50""",
    "travel_times": "greatest(len(from_station_code), len(to_station_code), len(time_slot)) > 20",
}

_VALID_ROW_CTES = ", ".join(
    f"{table} AS (FROM main.{table} WHERE ({violation}) IS NOT TRUE)"
    for table, violation in _LENGTH_VIOLATIONS.items()
)
LAYERS_AFTER_SETUP = f"WITH {_VALID_ROW_CTES} {PUBLISH_LAYERS}"

WAREHOUSE_SETUP = " UNION ALL ".join(
    f"""SELECT '{layer}' AS layer, '{table}' AS table_name,
               count(*) FILTER (({length_violation}) IS NOT TRUE) AS loaded_rows,
               count(*) FILTER ({length_violation}) AS rejected_rows
        FROM {source}"""
    for layer, table, source, length_violation in [
        *(
            ("raw", table, table, violation)
            for table, violation in _LENGTH_VIOLATIONS.items()
        ),
        (
            "marts",
            "dim_line",
            "rail_lines",
            "greatest(len(line_code), len(color)) > 20 OR greatest(len(line_name), len(operator)) > 50",
        ),
        ("marts", "dim_date", "range(3287)", "false"),
        ("marts", "dim_station", "range(0)", "false"),
        ("marts", "fact_ridership", "range(0)", "false"),
        ("marts", "fact_travel_time", "range(0)", "false"),
    ]
)

MERGE_CALENDAR_HOLIDAYS = """
SELECT strftime(full_date, '%Y%m%d')::INT AS date_id, full_date, isodow(full_date) > 5 AS is_weekend,
       count(holiday_date) > 0 AS is_thai_holiday, min(holiday_name) AS holiday_name
FROM (SELECT DATE '2019-01-01' + range::INT AS full_date FROM range(3287))
LEFT JOIN public_holidays ON holiday_date = full_date GROUP BY full_date
"""

MERGE_LATE_RIDERSHIP = f"""
WITH earlier AS (
    WITH monthly_ridership AS (FROM main.monthly_ridership WHERE (extracted_at >= '2026-01-01') IS NOT TRUE),
         fiscal_ridership AS (FROM main.fiscal_ridership WHERE (extracted_at >= '2026-01-01') IS NOT TRUE)
    FROM ({LINE_COMPARISON})
), updated AS ({LINE_COMPARISON}), unchanged AS (FROM updated INTERSECT FROM earlier)
SELECT updated.*, CASE WHEN unchanged.year IS NOT NULL THEN 'unchanged'
                       WHEN earlier.year IS NOT NULL THEN 'updated' ELSE 'inserted' END AS change_type
FROM updated LEFT JOIN earlier USING (report_month, line_name)
LEFT JOIN unchanged USING (report_month, line_name)
"""
