"""DuckDB SQL for the star schema and its reports, run against views named after the input tables."""

from railgauge.queries.warehouse_sql import RIDERSHIP_COMBINED, STAGE_STATIONS


def _date_id(date_col: str) -> str:
    return f"if(year({date_col}) BETWEEN 2019 AND 2027, strftime({date_col}, '%Y%m%d')::INT, NULL) AS date_id"


DIM_STATION = f"""
SELECT row_number() OVER (ORDER BY station_code) AS station_key, *, NULL::TEXT AS zone,
       DATE '2027-01-05' AS effective_from, DATE '9999-12-31' AS effective_to
FROM ({STAGE_STATIONS})
"""

FACT_RIDERSHIP = f"""
SELECT ridership_id, {_date_id("period_date")}, NULL::BIGINT AS station_key,
       (SELECT min(line_key) FROM rail_lines WHERE rail_lines.line_name = combined.line_name) AS line_key,
       daily_avg_passengers AS daily_passengers, total_passengers AS monthly_passengers,
       revenue_thb, data_source, grain
FROM ({RIDERSHIP_COMBINED}) combined
"""

FACT_TRAVEL_TIME = f"""
WITH dim_station AS ({DIM_STATION})
SELECT id AS travel_time_id, {_date_id("captured_date")},
       (SELECT station_key FROM dim_station WHERE station_code = from_station_code) AS from_station_key,
       (SELECT station_key FROM dim_station WHERE station_code = to_station_code) AS to_station_key,
       time_slot, duration_seconds, distance_meters
FROM travel_times
"""

KEY_COVERAGE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) AS fact_count,
               count(*) - count({key}) AS unmatched_count
        FROM ({fact_sql})"""
    for table, fact_sql, foreign_keys in [
        ("fact_ridership", FACT_RIDERSHIP, ["date_id", "line_key"]),
        (
            "fact_travel_time",
            FACT_TRAVEL_TIME,
            ["date_id", "from_station_key", "to_station_key"],
        ),
    ]
    for key in foreign_keys
)

STAR_TRAVEL_REPORT = f"""
WITH staged AS ({STAGE_STATIONS})
SELECT year(captured_date)::INT AS year, quarter(captured_date)::INT AS quarter,
       a.line_name AS from_line, b.line_name AS to_line, time_slot,
       count(*) AS sample_count, avg(duration_seconds) / 60 AS avg_duration_minutes,
       3.6::DOUBLE * sum(distance_meters) FILTER (duration_seconds > 0)
           / sum(duration_seconds) FILTER (duration_seconds > 0 AND distance_meters IS NOT NULL) AS speed_kmh
FROM travel_times
JOIN staged a ON a.station_code = from_station_code JOIN staged b ON b.station_code = to_station_code
WHERE year(captured_date) BETWEEN 2019 AND 2027 GROUP BY ALL
"""

STAR_RIDERSHIP_REPORT = f"""
SELECT line_key, line_name, operator, grain,
       (date_id // 10000 + (date_id % 10000 >= 401)::INT)::INT AS fiscal_year, count(*) AS fact_count,
       sum(daily_passengers)::DOUBLE / count(daily_passengers) AS avg_daily_passengers,
       avg_daily_passengers / nullif(any_value(total_length_km), 0) AS daily_passengers_per_km,
       (sum(revenue_thb) FILTER (monthly_passengers IS NOT NULL))::DOUBLE
           / (sum(monthly_passengers) FILTER (revenue_thb IS NOT NULL))::DOUBLE AS revenue_per_passenger
FROM ({FACT_RIDERSHIP}) JOIN rail_lines USING (line_key) WHERE date_id IS NOT NULL GROUP BY 1, 2, 3, 4, 5
"""
