"""Parse and validate routing service responses, and compute health metrics for each poll."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    from_json,
    get,
    get_json_object,
    lit,
    struct,
    to_date,
    when,
    window,
    xxhash64,
)

from railgauge.functions.dates import time_slot
from railgauge.operators.columns import with_columns_evaluated_once
from railgauge.operators.routes import ROUTE_KEY, ROUTE_SLOT_KEY

POLL_INTERVAL = "3 hours"
MEASUREMENT_COLUMNS = (
    "response_id",
    *ROUTE_SLOT_KEY,
    "duration_seconds",
    "distance_meters",
    "captured_date",
    "captured_at",
)

_IDENTITY_COLUMNS = ("response_id", *ROUTE_KEY, "captured_at")
_OUTCOME_SQL = """CASE
    WHEN has_element IS NULL THEN 'malformed'
    WHEN status IS DISTINCT FROM 'OK' THEN 'request_failed'
    WHEN NOT has_element THEN 'no_element'
    WHEN element_status IS DISTINCT FROM 'OK' THEN 'route_failed'
    WHEN duration IS NULL THEN 'no_duration'
    ELSE 'ok'
END"""

# Schema of a body wrapped with its hash, ``seal`` (see _parse_response_bodies). ``unfit`` is the corrupt record
# column, where Spark puts the raw text if it does not match the schema.
_WRAPPED_BODY_SCHEMA = """
    parts array<struct<
        status: string,
        rows: array<struct<elements: array<struct<
            status: string, duration: struct<value: int>, distance: struct<value: int>>>>>,
        seal: bigint>>,
    unfit string"""
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "unfit",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def _extract_typed_fields(response: Column) -> Column:
    element = get(get(response["rows"], 0)["elements"], 0)
    return struct(
        response["status"].alias("status"),
        element.isNotNull().alias("has_element"),
        element["status"].alias("element_status"),
        element["duration"]["value"].alias("duration"),
        element["distance"]["value"].alias("distance"),
    )


def _extract_untyped_fields(body: Column) -> Column:
    """Parse each :func:`_extract_typed_fields` field separately, so one type mismatch does not affect the rest."""

    def parse_field(parent_json: Column, name: str, data_type: str) -> Column:
        return from_json(parent_json, f"`{name}` {data_type}")[name]

    row = get(parse_field(body, "rows", "array<string>"), 0)
    # Array entries are returned as JSON text, so a string containing JSON looks like an object.
    # A JSON path only resolves inside actual objects, which distinguishes the two.
    has_elements = get_json_object(body, "$.rows[0].elements").isNotNull()
    element = when(has_elements, get(parse_field(row, "elements", "array<string>"), 0))
    has_status = get_json_object(row, "$.elements[0].status").isNotNull()
    return struct(
        parse_field(body, "status", "string").alias("status"),
        element.isNotNull().alias("has_element"),
        when(has_status, parse_field(element, "status", "string")).alias(
            "element_status"
        ),
        parse_field(element, "duration", "struct<value: int>")["value"].alias(
            "duration"
        ),
        parse_field(element, "distance", "struct<value: int>")["value"].alias(
            "distance"
        ),
    )


def _parse_response_bodies(deliveries: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Extract the required fields from each body. All are null unless the body is exactly one JSON object.

    Most bodies match the declared schema. The rest are reparsed without it to distinguish type mismatches
    from malformed JSON. Durations and distances are accepted only as 32-bit JSON integers.
    Both paths use the last value of a duplicate JSON key.
    """
    # Spark stops parsing after the first JSON value. Wrap the body in an array, followed by its own hash,
    # to detect trailing content.
    body_hash = xxhash64("body")
    wrapped_body = concat(
        lit('{"parts":['),
        "body",
        lit(',{"seal":'),
        body_hash.cast("string"),
        lit("}]}"),
    )
    parsed = with_columns_evaluated_once(
        deliveries,
        declared=from_json(wrapped_body, _WRAPPED_BODY_SCHEMA, _STRICT_JSON_OPTIONS),
    )

    response = get("declared.parts", 0)
    corrupt_record = col("declared.unfit")
    matches_schema = (
        corrupt_record.isNull()
        & response.isNotNull()
        & (get("declared.parts", 1)["seal"] == body_hash)
    )
    hash_matches = get_json_object(corrupt_record, "$.parts[1].seal") == body_hash.cast(
        "string"
    )
    is_strict_json = from_json(
        corrupt_record, "unfit string, no_such_field string", _STRICT_JSON_OPTIONS
    )["unfit"].isNull()
    is_json_object = (
        corrupt_record.isNotNull()
        & col("body").rlike(r"\A\s*\{")
        & hash_matches
        & is_strict_json
    )
    fields = when(matches_schema, _extract_typed_fields(response)).when(
        is_json_object, _extract_untyped_fields(col("body"))
    )
    return with_columns_evaluated_once(parsed, fields=fields).select(
        *_IDENTITY_COLUMNS, *passthrough_cols, "fields.*"
    )


def parse_responses(deliveries: DataFrame) -> DataFrame:
    """Return one row per response with its ``deliveries`` count, ``outcome`` and measurements.

    Bodies are parsed map-side and never shuffled. Redeliveries are exact copies, so grouping by the parsed
    fields deduplicates them, mostly before the shuffle.
    """
    parsed = _parse_response_bodies(deliveries)
    responses = parsed.groupBy(*parsed.columns).agg(count("*").alias("deliveries"))
    return responses.withColumn("outcome", expr(_OUTCOME_SQL)).selectExpr(
        *_IDENTITY_COLUMNS,
        "deliveries",
        "outcome",
        "status",
        "element_status",
        "IF(outcome = 'ok', duration, NULL) AS duration_seconds",
        "IF(outcome = 'ok', distance, NULL) AS distance_meters",
    )


def unusable_responses(deliveries: DataFrame) -> DataFrame:
    """Return one row per response without a measurement, with its ``outcome``, statuses and raw ``body``.

    Only these bodies are shuffled, and redeliveries are deduplicated map-side first.
    """
    responses = _parse_response_bodies(deliveries, "body").withColumn(
        "outcome", expr(_OUTCOME_SQL)
    )
    return (
        responses.filter("outcome != 'ok'")
        .select(*_IDENTITY_COLUMNS, "outcome", "status", "element_status", "body")
        .distinct()
    )


def with_day_and_slot(responses: DataFrame) -> DataFrame:
    """Add ``captured_date`` and ``time_slot`` columns derived from ``captured_at``."""
    return responses.withColumns(
        {"time_slot": time_slot("captured_at"), "captured_date": to_date("captured_at")}
    )


def extract_measurements(responses: DataFrame) -> DataFrame:
    """Convert usable parsed responses to travel-time rows, assigning time slots by capture hour."""
    return with_day_and_slot(responses.filter("outcome = 'ok'")).select(
        *MEASUREMENT_COLUMNS
    )


def poll_health(responses: DataFrame) -> DataFrame:
    """Compute response counts and the percentage of unusable responses for each polling window."""
    return (
        responses.groupBy(window("captured_at", POLL_INTERVAL))
        .agg(
            count("*").alias("response_count"),
            expr("count_if(outcome = 'ok') AS usable_count"),
        )
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "response_count",
            "usable_count",
            "100 * (response_count - usable_count) / response_count AS failure_pct",
        )
    )
