"""Trip feature engineering, summary statistics and a rule-based travel time estimator."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    isnull,
    month,
    rint,
    stddev_samp,
    struct,
    weekday,
    when,
)

from railgauge.functions.arithmetic import is_finite
from railgauge.functions.dates import (
    is_rainy_season,
    is_rush_hour,
    is_valid_hour,
    is_weekend,
)
from railgauge.functions.geo import haversine_km
from railgauge.functions.names import STATION_LINE_KEYWORDS, canonical_line
from railgauge.operators.calendar import flag_holidays
from railgauge.operators.lookups import build_lookup_table
from railgauge.operators.routes import attach_stations

LABEL_COLUMN = "travel_time_min"

# Rule-based estimator: base minutes per kilometre and interchange, and multipliers for travel conditions.
MINUTES_PER_KM = 2.5
MINUTES_PER_INTERCHANGE = 3.0
WORKDAY_RUSH_FACTOR = 1.275
NON_WORKDAY_FACTOR = 0.85
RAINY_SEASON_FACTOR = 1.075


def resolve_trip_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Join the origin and destination stations as ``start`` and ``end``, and set ``reject_reason`` on invalid trips.

    Names must match exactly. Duplicate station names resolve to the lowest id.
    """
    line_name = expr(canonical_line("line_name", STATION_LINE_KEYWORDS)).alias(
        "line_name"
    )
    locations = stations.select(
        "name_en", "id", struct(line_name, "latitude", "longitude").alias("place")
    )
    station_lookup = build_lookup_table(locations, "name_en", "id", ["place"])
    coordinate_columns = (
        "start.latitude",
        "start.longitude",
        "end.latitude",
        "end.longitude",
    )
    reject_reason = (
        when(isnull("trip_date"), "missing_date")
        .when(~is_valid_hour(col("trip_hour")).eqNullSafe(True), "invalid_hour")
        .when(isnull("start"), "unknown_origin")
        .when(isnull("end"), "unknown_destination")
        .when(
            expr(" OR ".join(f"{name} IS NULL" for name in coordinate_columns)),
            "missing_coordinates",
        )
    )
    return (
        trips.join(station_lookup.toDF("origin", "start"), "origin", "left")
        .join(station_lookup.toDF("destination", "end"), "destination", "left")
        .withColumn("reject_reason", reject_reason)
    )


def rejected_trips(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the trips excluded by :func:`trip_features`, each with its first matching reject reason."""
    rejected = resolve_trip_stations(trips, stations).filter(
        "reject_reason IS NOT NULL"
    )
    return rejected.select("trip_id", "origin", "destination", "reject_reason")


def trip_features(
    trips: DataFrame, stations: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Build calendar and route features for valid trips. Shared by training and scoring."""
    valid_trips = resolve_trip_stations(trips, stations).filter("reject_reason IS NULL")
    start, end = col("start"), col("end")
    return flag_holidays(valid_trips, "trip_date", holidays).select(
        "trip_id",
        "trip_date",
        "trip_hour",
        weekday("trip_date").alias("day_of_week"),
        month("trip_date").alias("month"),
        is_weekend("trip_date").alias("is_weekend"),
        "is_holiday",
        is_rainy_season("trip_date").alias("is_rainy_season"),
        is_rush_hour(col("trip_hour")).alias("is_rush_hour"),
        "origin",
        "destination",
        start["line_name"].alias("origin_line"),
        end["line_name"].alias("dest_line"),
        (rint(haversine_km(start, end) * 100) / 100).alias("distance_km"),
        (start["line_name"] != end["line_name"]).cast("int").alias("num_interchanges"),
        LABEL_COLUMN,
    )


def measurements_to_journeys(
    travel: DataFrame, stations: DataFrame, *extra_exprs: str
) -> DataFrame:
    """Convert route measurements to prediction requests. Station codes are mapped to names, or null if unmatched."""
    return attach_stations(travel, stations).selectExpr(
        "id AS request_id",
        "from_station_name AS origin",
        "to_station_name AS destination",
        "captured_date AS trip_date",
        "hour(captured_at) AS trip_hour",
        *extra_exprs,
    )


def measurements_to_trips(travel: DataFrame, stations: DataFrame) -> DataFrame:
    """Convert route measurements to trips, using the duration in minutes as the label."""
    journeys = measurements_to_journeys(
        travel, stations, f"duration_seconds / 60 AS {LABEL_COLUMN}"
    )
    return journeys.withColumnRenamed("request_id", "trip_id")


def rejected_measurements(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return :func:`rejected_trips` plus trips whose duration is null or non-positive and thus not a usable label."""
    duration_reason = when(isnull(LABEL_COLUMN), "missing_duration").when(
        col(LABEL_COLUMN) <= 0, "invalid_duration"
    )
    flagged_trips = resolve_trip_stations(trips, stations).withColumn(
        "reject_reason", coalesce("reject_reason", duration_reason)
    )
    return flagged_trips.filter("reject_reason IS NOT NULL").select(
        "trip_id", "origin", "destination", "reject_reason"
    )


def filter_labeled(trips: DataFrame) -> DataFrame:
    """Return the trips or feature rows with a finite travel time label."""
    return trips.filter(is_finite(LABEL_COLUMN))


def filter_unlabeled(trips: DataFrame) -> DataFrame:
    """Return the trips or feature rows with a null travel time label."""
    return trips.filter(isnull(LABEL_COLUMN))


def trip_summary(trips: DataFrame) -> DataFrame:
    """Summarize labeled trips in one row: count, date range and mean, min and max travel time."""
    return filter_labeled(trips).selectExpr(
        "count(*) AS trip_count",
        "min(trip_date) AS first_date",
        "max(trip_date) AS last_date",
        f"avg({LABEL_COLUMN}) AS mean_minutes",
        f"min({LABEL_COLUMN}) AS min_minutes",
        f"max({LABEL_COLUMN}) AS max_minutes",
    )


def _time_conditions() -> dict[str, Column]:
    """Return rush-hour, weekend and hour expressions, each null if its input hour or date is missing or invalid."""
    hour = when(is_valid_hour(col("trip_hour")), col("trip_hour"))
    return {
        "is_rush_hour": is_rush_hour(hour),
        "is_weekend": is_weekend("trip_date"),
        "hour": hour,
    }


def travel_time_profile(trips: DataFrame) -> DataFrame:
    """Compute mean travel time separately by rush-hour flag, weekend flag and hour of day."""
    dimensions = _time_conditions()
    # Pre-aggregate to a few dozen rows before unpivoting by dimension.
    group_totals = (
        filter_labeled(trips)
        .withColumns(dimensions)
        .groupBy(*dimensions)
        .agg(count("*").alias("trips"), F.sum(LABEL_COLUMN).alias("minutes"))
    )
    return (
        group_totals.withColumns(
            {name: col(name).cast("string") for name in dimensions}
        )
        .unpivot(["trips", "minutes"], list(dimensions), "dimension", "level")
        .filter("level IS NOT NULL")
        .groupBy("dimension", "level")
        .agg(
            F.sum("trips").alias("trip_count"),
            expr("sum(minutes) / sum(trips) AS mean_minutes"),
        )
    )


def condition_effects(trips: DataFrame) -> DataFrame:
    """Compute the percentage increase in mean travel time during rush hour and the decrease at weekends."""
    labeled_trips = filter_labeled(trips).withColumns(_time_conditions())
    return labeled_trips.selectExpr(
        f"avg({LABEL_COLUMN}) FILTER (WHERE is_rush_hour) AS rush_minutes",
        f"avg({LABEL_COLUMN}) FILTER (WHERE NOT is_rush_hour) AS non_rush_minutes",
        f"avg({LABEL_COLUMN}) FILTER (WHERE is_weekend) AS weekend_minutes",
        f"avg({LABEL_COLUMN}) FILTER (WHERE NOT is_weekend) AS weekday_minutes",
    ).selectExpr(
        "rush_minutes",
        "non_rush_minutes",
        "100 * (try_divide(rush_minutes, non_rush_minutes) - 1) AS rush_uplift_pct",
        "weekend_minutes",
        "weekday_minutes",
        "100 * (1 - try_divide(weekend_minutes, weekday_minutes)) AS weekend_saving_pct",
    )


def travel_time_by_distance(features: DataFrame) -> DataFrame:
    """Compute travel time statistics by 1 km distance bucket and number of interchanges."""
    grouped = filter_labeled(features).groupBy(
        expr("int(floor(distance_km)) AS distance_band_km"), "num_interchanges"
    )
    return grouped.agg(
        count("*").alias("trip_count"),
        avg("distance_km").alias("mean_distance_km"),
        avg(LABEL_COLUMN).alias("mean_minutes"),
        F.min(LABEL_COLUMN).alias("min_minutes"),
        F.max(LABEL_COLUMN).alias("max_minutes"),
        stddev_samp(LABEL_COLUMN).alias("stddev_minutes"),
    )


def with_rule_estimate(features: DataFrame) -> DataFrame:
    """Add the rule-based ``base_minutes``, ``multiplier`` and their product, ``estimated_min``."""
    day_factor = (
        when(col("is_weekend") | col("is_holiday"), NON_WORKDAY_FACTOR)
        .when(col("is_rush_hour"), WORKDAY_RUSH_FACTOR)
        .otherwise(1.0)
    )
    season_factor = when(col("is_rainy_season"), RAINY_SEASON_FACTOR).otherwise(1.0)
    base_minutes = (
        col("distance_km") * MINUTES_PER_KM
        + col("num_interchanges") * MINUTES_PER_INTERCHANGE
    )
    multiplier = day_factor * season_factor
    return features.withColumns(
        {
            "base_minutes": base_minutes,
            "multiplier": multiplier,
            "estimated_min": base_minutes * multiplier,
        }
    )
