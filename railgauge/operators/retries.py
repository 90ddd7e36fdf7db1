"""Find routing requests that have only failed responses and determine which to retry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from railgauge.operators.routes import ROUTE_SLOT_KEY

MAX_ATTEMPTS = 3
REQUEST_KEY = (*ROUTE_SLOT_KEY, "captured_date")

# Non-retryable service statuses, at the request level and the route level respectively.
_REJECTED_STATUSES = ("INVALID_REQUEST", "REQUEST_DENIED")
_UNROUTABLE_STATUSES = ("NOT_FOUND", "ZERO_RESULTS")


def find_failed_requests(
    failures: DataFrame, travel_times: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return each route, slot and day with unusable responses in ``failures`` and no duration in ``travel_times``.

    The latest attempt, by capture time and then ID, determines ``state``: ``refused`` or ``unroutable`` for a
    non-retryable status, ``exhausted`` once ``max_attempts`` is reached, and ``retry`` otherwise. Both sides are
    reduced to one row per request before the join, so high-volume routes do not cause skew.
    """
    last_attempt = F.max(
        struct("captured_at", "response_id", "outcome", "status", "element_status")
    ).alias("last")
    attempted_requests = failures.groupBy(*REQUEST_KEY).agg(
        count("*").alias("attempts"), last_attempt
    )
    successful_requests = (
        travel_times.filter("duration_seconds IS NOT NULL")
        .select(*REQUEST_KEY)
        .distinct()
    )
    state = (
        when(col("last.status").isin(*_REJECTED_STATUSES), "refused")
        .when(
            (col("last.status") == "OK")
            & col("last.element_status").isin(*_UNROUTABLE_STATUSES),
            "unroutable",
        )
        .when(col("attempts") >= max_attempts, "exhausted")
        .otherwise("retry")
    )
    return attempted_requests.join(
        successful_requests, list(REQUEST_KEY), "left_anti"
    ).select(
        *REQUEST_KEY,
        "attempts",
        col("last.captured_at").alias("last_attempt_at"),
        col("last.outcome").alias("last_outcome"),
        state.alias("state"),
    )


def retry_requests(
    planned_requests: DataFrame, failed_requests: DataFrame
) -> DataFrame:
    """Return the planned requests marked for retry, with their next ``attempt``. Inputs must cover the same day."""
    retries = failed_requests.filter("state = 'retry'").selectExpr(
        *ROUTE_SLOT_KEY, "attempts + 1 AS attempt"
    )
    return planned_requests.join(retries, list(ROUTE_SLOT_KEY))
