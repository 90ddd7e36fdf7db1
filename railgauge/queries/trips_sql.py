"""DuckDB SQL for trip features, statistics and the rule-based baseline, run against views named after the inputs."""

from railgauge.queries.travel_sql import DISTANCE_KM
from railgauge.queries.warehouse_sql import STATION_LINE_NAME

_RESOLVED_TRIPS = f"""
WITH named AS (
    SELECT DISTINCT ON (name_en) name_en, {STATION_LINE_NAME} AS line, latitude, longitude
    FROM stations ORDER BY id
)
SELECT trips.*, a.line AS origin_line, b.line AS dest_line, round({DISTANCE_KM}, 2) AS distance_km,
       CASE WHEN trip_date IS NULL THEN 'missing_date'
            WHEN (trip_hour BETWEEN 0 AND 23) IS NOT TRUE THEN 'invalid_hour'
            WHEN a.name_en IS NULL THEN 'unknown_origin' WHEN b.name_en IS NULL THEN 'unknown_destination'
            WHEN distance_km IS NULL THEN 'missing_coordinates' END AS reject_reason
FROM trips LEFT JOIN named a ON a.name_en = origin LEFT JOIN named b ON b.name_en = destination
"""

REJECTED_TRIPS = f"""
SELECT trip_id, origin, destination, reject_reason FROM ({_RESOLVED_TRIPS}) WHERE reject_reason IS NOT NULL
"""

TRIP_FEATURES = f"""
SELECT trip_id, trip_date, trip_hour, (isodow(trip_date) - 1)::INT AS day_of_week,
       month(trip_date)::INT AS month, day_of_week >= 5 AS is_weekend,
       trip_date IN (SELECT holiday_date FROM public_holidays) AS is_holiday,
       month(trip_date) BETWEEN 5 AND 10 AS is_rainy_season, trip_hour IN (7, 8, 9, 17, 18, 19) AS is_rush_hour,
       origin, destination, origin_line, dest_line, distance_km,
       (origin_line <> dest_line)::INT AS num_interchanges, travel_time_min
FROM ({_RESOLVED_TRIPS}) WHERE reject_reason IS NULL
"""

_MEASURED_TRIPS = """
SELECT trip_date, travel_time_min AS minutes, if(trip_hour BETWEEN 0 AND 23, trip_hour, NULL) AS hour,
       hour IN (7, 8, 9, 17, 18, 19) AS is_rush_hour, isodow(trip_date) > 5 AS is_weekend
FROM trips WHERE isfinite(travel_time_min)
"""

TRIP_SUMMARY = f"""
SELECT count(*) AS trip_count, min(trip_date) AS first_date, max(trip_date) AS last_date,
       avg(minutes) AS mean_minutes, min(minutes) AS min_minutes, max(minutes) AS max_minutes
FROM ({_MEASURED_TRIPS})
"""

TRAVEL_TIME_PROFILE = " UNION ALL ".join(
    f"""SELECT '{dimension}' AS dimension, {dimension}::TEXT AS level, count(*) AS trip_count,
               avg(minutes) AS mean_minutes
        FROM ({_MEASURED_TRIPS}) WHERE {dimension} IS NOT NULL GROUP BY ALL"""
    for dimension in ("is_rush_hour", "is_weekend", "hour")
)

CONDITION_EFFECTS = f"""
SELECT avg(minutes) FILTER (is_rush_hour) AS rush_minutes,
       avg(minutes) FILTER (NOT is_rush_hour) AS non_rush_minutes,
       100 * (rush_minutes / nullif(non_rush_minutes, 0) - 1) AS rush_uplift_pct,
       avg(minutes) FILTER (is_weekend) AS weekend_minutes, avg(minutes) FILTER (NOT is_weekend) AS weekday_minutes,
       100 * (1 - weekend_minutes / nullif(weekday_minutes, 0)) AS weekend_saving_pct
FROM ({_MEASURED_TRIPS})
"""

TRAVEL_TIME_BY_DISTANCE = f"""
SELECT floor(distance_km)::INT AS distance_band_km, num_interchanges, count(*) AS trip_count,
       avg(distance_km) AS mean_distance_km, avg(travel_time_min) AS mean_minutes,
       min(travel_time_min) AS min_minutes, max(travel_time_min) AS max_minutes,
       stddev_samp(travel_time_min) AS stddev_minutes
FROM ({TRIP_FEATURES}) WHERE isfinite(travel_time_min) GROUP BY ALL
"""

RULE_BASED_TRAVEL_TIME = f"""
SELECT trip_id, 2.5 * distance_km + 3 * num_interchanges AS base_minutes,
       if(is_rush_hour AND NOT (is_weekend OR is_holiday), 1.275, 1)::DOUBLE
           * if(is_weekend OR is_holiday, 0.85, 1) * if(is_rainy_season, 1.075, 1) AS multiplier,
       base_minutes * multiplier AS estimated_min, travel_time_min
FROM ({TRIP_FEATURES})
"""

RULE_BASELINE_METRICS = f"""
SELECT if(grouping(origin_line) = 1, 'all', 'line') AS scope, ifnull(origin_line, 'all') AS origin_line,
       count(*) AS trip_count, avg(abs(residual)) AS mae, sqrt(avg(residual ** 2)) AS rmse,
       if(count(DISTINCT minutes) > 1, 1 - sum(residual ** 2) / regr_syy(minutes, minutes), NULL) AS r2,
       avg(residual) AS mean_residual, stddev_samp(residual) AS stddev_residual
FROM (SELECT trip_id, travel_time_min AS minutes, minutes - estimated_min AS residual
      FROM ({RULE_BASED_TRAVEL_TIME}) WHERE isfinite(travel_time_min))
JOIN ({TRIP_FEATURES}) USING (trip_id) GROUP BY ROLLUP (origin_line) HAVING count(*) > 0
"""

ENCODE_FEATURES = f"""
WITH features AS ({TRIP_FEATURES}), indicators AS (
    SELECT trip_id, travel_time_min, unnest([1, 2, 3, 4]) AS block,
           unnest([origin, destination, origin_line, dest_line]) AS level
    FROM features
), positions AS (
    SELECT block, level, (8 + row_number() OVER (ORDER BY block, level))::INT AS position
    FROM indicators WHERE isfinite(travel_time_min) GROUP BY block, level
), hot AS (
    SELECT trip_id, list(position ORDER BY position) AS hot_positions
    FROM indicators JOIN positions USING (block, level) GROUP BY trip_id
)
SELECT trip_id,
       [trip_hour, day_of_week, month, is_weekend::INT, is_holiday::INT, is_rainy_season::INT,
        is_rush_hour::INT, distance_km, num_interchanges] AS numeric_features,
       ifnull(hot_positions, []) AS hot_positions, (SELECT 9 + count(*) FROM positions)::INT AS n_features
FROM features LEFT JOIN hot USING (trip_id)
"""

_MEASUREMENTS_AS_TRIPS = f"""
WITH coded AS (SELECT DISTINCT ON (station_code) station_code, name_en FROM stations ORDER BY id),
trips AS (
    SELECT id AS trip_id, a.name_en AS origin, b.name_en AS destination, captured_date AS trip_date,
           hour(captured_at) AS trip_hour, duration_seconds / 60 AS travel_time_min
    FROM travel_times LEFT JOIN coded a ON a.station_code = from_station_code
                      LEFT JOIN coded b ON b.station_code = to_station_code),
judged AS (
    SELECT * REPLACE (CASE WHEN reject_reason IS NOT NULL THEN reject_reason
                           WHEN travel_time_min IS NULL THEN 'missing_duration'
                           WHEN travel_time_min <= 0 THEN 'invalid_duration' END AS reject_reason)
    FROM ({_RESOLVED_TRIPS}))
"""

UNUSABLE_MEASUREMENTS = f"""{_MEASUREMENTS_AS_TRIPS}
SELECT trip_id, origin, destination, reject_reason FROM judged WHERE reject_reason IS NOT NULL
"""

MEAN_TRAVEL_TIME_ERRORS = f"""{_MEASUREMENTS_AS_TRIPS},
usable AS (SELECT travel_time_min, trip_date >= '2026-07-01' AS is_test FROM judged WHERE reject_reason IS NULL),
training AS (SELECT count(*) AS train_size, avg(travel_time_min) AS mean FROM usable WHERE NOT is_test)
SELECT 'mean' AS model_name, train_size, count(*) AS test_size, avg(abs(travel_time_min - mean)) AS mae,
       sqrt(avg((travel_time_min - mean) ** 2)) AS rmse, false AS is_active
FROM usable, training WHERE is_test AND train_size > 0 GROUP BY train_size
"""
