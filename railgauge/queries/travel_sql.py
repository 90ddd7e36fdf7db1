"""DuckDB SQL for travel-time planning, capture and analysis, run against views named after the input tables."""

from railgauge.queries.warehouse_sql import PEAK_ANALYSIS, ROUTE_GROUPS

# Great-circle (haversine) distance between the stations aliased as a and b.
DISTANCE_KM = """
2 * 6371 * asin(sqrt(
    sin(radians(b.latitude - a.latitude) / 2) ** 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2))"""

_STATION_PAIRS_JOIN = """
stations a JOIN stations b ON a.station_code < b.station_code
    AND a.is_interchange AND b.is_interchange AND a.latitude IS NOT NULL AND b.latitude IS NOT NULL"""

_TIME_SLOT_VALUES = """
(VALUES ('morning_rush', TIME '07:30'), ('midday', TIME '12:00'),
        ('evening_rush', TIME '18:00'), ('late_night', TIME '22:00')) slots(time_slot, departure)"""

STATION_PAIRS = f"""
SELECT a.station_code AS from_station_code, b.station_code AS to_station_code,
       a.name_en AS from_station_name, b.name_en AS to_station_name, {DISTANCE_KM} AS distance_km
FROM {_STATION_PAIRS_JOIN}
"""

ROUTE_REQUESTS = f"""
SELECT a.station_code AS from_station_code, b.station_code AS to_station_code, time_slot,
       a.latitude || ',' || a.longitude AS origins, b.latitude || ',' || b.longitude AS destinations,
       'transit' AS mode, 'rail' AS transit_mode,
       epoch(DATE '2027-01-05' + departure)::BIGINT - 7 * 3600 AS departure_epoch
FROM {_STATION_PAIRS_JOIN}, {_TIME_SLOT_VALUES}
"""

# DuckDB accepts NaN and Infinity as numbers, but neither is valid JSON.
_IS_JSON = r"""json_valid(body) AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '', 'g'), 'NaN|Inf')"""


def _json_integer(path: str) -> str:
    return f"if(json_type(element, '{path}') LIKE '%BIGINT', try_cast(element ->> '{path}' AS INT), NULL)"


PARSE_ROUTE_RESPONSES = f"""
WITH fields AS (
    SELECT response_id, deliveries, if({_IS_JSON}, body, NULL)::JSON AS answer,
           answer -> '$.rows[0].elements[0]' AS element,
           answer ->> '$.status' AS status, element ->> '$.status' AS element_status,
           {_json_integer("$.duration.value")} AS seconds, {_json_integer("$.distance.value")} AS meters
    FROM (SELECT response_id, body, count(*) AS deliveries FROM route_responses GROUP BY ALL)
)
SELECT response_id, deliveries,
       CASE WHEN json_type(answer) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN status IS DISTINCT FROM 'OK' THEN 'request_failed'
            WHEN ifnull(json_type(element), 'NULL') = 'NULL' THEN 'no_element'
            WHEN element_status IS DISTINCT FROM 'OK' THEN 'route_failed'
            WHEN seconds IS NULL THEN 'no_duration' ELSE 'ok' END AS outcome,
       status, element_status,
       if(outcome = 'ok', seconds, NULL) AS duration_seconds, if(outcome = 'ok', meters, NULL) AS distance_meters
FROM fields
"""

_CAPTURE_SLOT = """
CASE WHEN hour(captured_at) < 10 THEN 'morning_rush' WHEN hour(captured_at) < 15 THEN 'midday'
     WHEN hour(captured_at) < 20 THEN 'evening_rush' ELSE 'late_night' END"""

CAPTURED_MEASUREMENTS = f"""
SELECT DISTINCT response_id, from_station_code, to_station_code, {_CAPTURE_SLOT} AS time_slot,
       duration_seconds, distance_meters, captured_at::DATE AS captured_date, captured_at
FROM ({PARSE_ROUTE_RESPONSES}) JOIN route_responses USING (response_id) WHERE outcome = 'ok'
"""

UNUSABLE_RESPONSES = f"""
SELECT DISTINCT response_id, from_station_code, to_station_code, captured_at, outcome, status, element_status, body
FROM ({PARSE_ROUTE_RESPONSES}) JOIN route_responses USING (response_id) WHERE outcome != 'ok'
"""

FAILED_REQUESTS = f"""
WITH failures AS (
    SELECT *, {_CAPTURE_SLOT} AS time_slot, captured_at::DATE AS captured_date FROM ({UNUSABLE_RESPONSES})),
measured AS (FROM travel_times WHERE duration_seconds IS NOT NULL UNION ALL BY NAME FROM ({CAPTURED_MEASUREMENTS}))
SELECT from_station_code, to_station_code, time_slot, captured_date, count(*) OVER request AS attempts,
       captured_at AS last_attempt_at, outcome AS last_outcome,
       CASE WHEN status IN ('INVALID_REQUEST', 'REQUEST_DENIED') THEN 'refused'
            WHEN outcome = 'route_failed' AND element_status IN ('NOT_FOUND', 'ZERO_RESULTS') THEN 'unroutable'
            WHEN attempts >= 3 THEN 'exhausted' ELSE 'retry' END AS state
FROM failures ANTI JOIN measured USING (from_station_code, to_station_code, time_slot, captured_date)
WINDOW request AS (PARTITION BY from_station_code, to_station_code, time_slot, captured_date)
QUALIFY row_number() OVER (request ORDER BY captured_at DESC, response_id DESC) = 1
"""

CAPTURE_LOAD_HISTORY = f"""
WITH loaded AS (
    SELECT 1 AS load_number, captured_date FROM travel_times
    UNION ALL
    SELECT 1 + list_position(['morning_rush', 'midday', 'evening_rush', 'late_night'], time_slot), captured_date
    FROM ({CAPTURED_MEASUREMENTS}))
SELECT load_number::INT AS load_number, IF(load_number = 1, 'initial', 'responses') AS source,
       count(captured_date) AS row_count, nullif(count(DISTINCT captured_date), 0) AS day_count,
       min(captured_date) AS first_day, max(captured_date) AS last_day, true AS ids_are_new
FROM generate_series(1, 6) AS loads(load_number) LEFT JOIN loaded USING (load_number) GROUP BY load_number
"""

TRAVEL_REFRESH = f"""
WITH travel_times AS (FROM main.travel_times UNION ALL BY NAME FROM ({CAPTURED_MEASUREMENTS}))
FROM ({PEAK_ANALYSIS})
"""

CAPTURE_COVERAGE = f"""
WITH planned AS ({STATION_PAIRS}), days AS (
    SELECT unnest(generate_series(min(captured_date), max(captured_date), INTERVAL 1 DAY))::DATE AS captured_date
    FROM travel_times WHERE year(captured_date) BETWEEN 2019 AND 2027
)
SELECT captured_date, time_slot, (SELECT count(*) FROM planned) AS planned_pairs,
       count(DISTINCT (from_station_code, to_station_code))
           FILTER (from_station_name IS NOT NULL AND duration_seconds IS NOT NULL) AS measured_pairs,
       (SELECT count(*) FROM planned) - measured_pairs AS missing_pairs,
       count(id) FILTER (from_station_name IS NULL) AS unplanned_rows
FROM days CROSS JOIN {_TIME_SLOT_VALUES}
LEFT JOIN travel_times USING (captured_date, time_slot)
LEFT JOIN planned USING (from_station_code, to_station_code)
GROUP BY captured_date, time_slot
"""

WORST_RUSH_ROUTES = f"""
WITH weekdays AS (FROM ({PEAK_ANALYSIS}) WHERE NOT is_weekend)
SELECT rush.time_slot,
       (row_number() OVER (PARTITION BY rush.time_slot
            ORDER BY rush.rush_hour_penalty_minutes DESC, from_station_code, to_station_code))::INT
           AS penalty_rank,
       from_station_code, to_station_code, rush.from_station_name, rush.to_station_name,
       rush.avg_duration_minutes, midday.avg_duration_minutes AS midday_minutes,
       rush.rush_hour_penalty_minutes, rush.sample_count
FROM weekdays rush JOIN weekdays midday USING (from_station_code, to_station_code)
WHERE rush.time_slot IN ('morning_rush', 'evening_rush') AND midday.time_slot = 'midday'
  AND rush.rush_hour_penalty_minutes IS NOT NULL
QUALIFY penalty_rank <= 10
"""

STATION_CONGESTION = """
SELECT from_station_code, name_en AS station_name, time_slot,
       CASE WHEN year(captured_date) NOT BETWEEN 2019 AND 2027 THEN 'unknown'
            WHEN captured_date IN (SELECT holiday_date FROM public_holidays) THEN 'holiday'
            WHEN isodow(captured_date) > 5 THEN 'weekend' ELSE 'working' END AS day_type,
       count(*) AS sample_count, count(DISTINCT to_station_code) AS route_count, avg(ratio) AS congestion_index
FROM (
    SELECT *, duration_seconds / avg(duration_seconds) OVER (PARTITION BY from_station_code, to_station_code)
           AS ratio
    FROM travel_times WHERE duration_seconds > 0
) LEFT JOIN stations ON station_code = from_station_code
GROUP BY 1, 2, 3, 4
"""

CAPTURE_HEALTH = f"""
SELECT time_bucket(INTERVAL 3 HOUR, captured_at) AS window_start, window_start + INTERVAL 3 HOUR AS window_end,
       count(*) AS response_count, count(*) FILTER (outcome = 'ok') AS usable_count,
       100 * (response_count - usable_count) / response_count AS failure_pct
FROM ({PARSE_ROUTE_RESPONSES})
JOIN (SELECT DISTINCT response_id, captured_at FROM route_responses) USING (response_id)
GROUP BY 1
"""

ROUTE_STATS = f"""
SELECT from_station_code, to_station_code, time_slot, is_weekend, sample_count,
       sample_count >= 3 AS is_well_sampled, seconds / n AS avg_duration_seconds,
       sqrt(variance) AS duration_stddev, min_duration_seconds, max_duration_seconds,
       meters / k AS avg_distance_meters
FROM ({ROUTE_GROUPS})
"""

LATEST_TRAVEL_TIME = """
SELECT DISTINCT ON (from_station_code, to_station_code, time_slot)
       from_station_code, to_station_code, time_slot, id, duration_seconds, distance_meters, captured_at
FROM travel_times WHERE duration_seconds IS NOT NULL AND captured_at IS NOT NULL
ORDER BY captured_at DESC, id DESC
"""
