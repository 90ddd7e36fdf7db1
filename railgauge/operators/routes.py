"""Route-level travel time statistics, peak analysis and congestion reports.

Measurements are always aggregated by route and time slot first. Station names, ranks and penalties
are added to the much smaller result, so those steps are unaffected by input size or route skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_first,
    isnotnull,
    percentile_approx,
    row_number,
    sqrt,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
    when,
    xxhash64,
)

from railgauge.functions.arithmetic import (
    rounded_ratio,
    sample_variance,
    sum_of_squares,
)
from railgauge.functions.dates import (
    BASELINE_SLOT,
    RUSH_SLOTS,
    in_calendar,
    is_weekend,
    month_start,
)
from railgauge.operators.calendar import flag_holidays
from railgauge.operators.lookups import build_lookup_table
from railgauge.operators.ordering import rank_within, top_row_per_key, without_ranks

ROUTE_KEY = ("from_station_code", "to_station_code")
ROUTE_SLOT_KEY = (*ROUTE_KEY, "time_slot")
ROUTE_GROUP_KEY = (*ROUTE_SLOT_KEY, "is_weekend")
MIN_SAMPLES = 3

PEAK_COLUMNS = (
    *ROUTE_KEY,
    "from_station_name",
    "to_station_name",
    "from_line",
    "to_line",
    "time_slot",
    "is_weekend",
    "avg_duration_seconds",
    "avg_duration_minutes",
    "duration_stddev",
    "min_duration_seconds",
    "max_duration_seconds",
    "avg_distance_meters",
    "avg_distance_km",
    "avg_speed_kmh",
    "sample_count",
    "slowest_rank",
    "most_variable_rank",
    "rush_hour_penalty_minutes",
)

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1_000
# Theta sketches are exact up to 2**14 distinct values, with a standard error of about 0.8% above that.
_SKETCH_BITS = 14


def attach_stations(routes: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the origin and destination station names and lines, without normalization. Unmatched codes get null."""
    station_lookup = build_lookup_table(
        stations, "station_code", "id", ["name_en", "line_name"]
    )
    for prefix in ("from", "to"):
        prefixed_lookup = station_lookup.toDF(
            f"{prefix}_station_code", f"{prefix}_station_name", f"{prefix}_line"
        )
        routes = routes.join(prefixed_lookup, f"{prefix}_station_code", "left")
    return routes


def route_sums(travel: DataFrame) -> DataFrame:
    """Compute exact counts, sums and min/max values per route, time slot and weekend flag. Supports streaming.

    Dates outside the calendar range get a null weekend flag and are grouped separately.
    """
    capture_date = col("captured_date")
    return travel.groupBy(
        *ROUTE_SLOT_KEY,
        when(in_calendar(capture_date), is_weekend(capture_date)).alias("is_weekend"),
    ).agg(
        count("*").alias("sample_count"),
        count("duration_seconds").alias("duration_count"),
        F.sum("duration_seconds").alias("duration_sum"),
        sum_of_squares(col("duration_seconds")).alias("duration_squares"),
        F.min("duration_seconds").alias("min_duration_seconds"),
        F.max("duration_seconds").alias("max_duration_seconds"),
        count("distance_meters").alias("distance_count"),
        F.sum("distance_meters").alias("distance_sum"),
    )


def merge_route_sums(first: DataFrame, second: DataFrame) -> DataFrame:
    """Merge two :func:`route_sums` results. The aggregates are integers, so no rounding error accumulates."""
    min_max_funcs = {"min_duration_seconds": F.min, "max_duration_seconds": F.max}
    metric_dtypes = first.drop(*ROUTE_GROUP_KEY).dtypes
    agg_exprs = (
        min_max_funcs.get(name, F.sum)(name).cast(dtype).alias(name)
        for name, dtype in metric_dtypes
    )
    return first.unionByName(second).groupBy(*ROUTE_GROUP_KEY).agg(*agg_exprs)


def route_statistics(travel: DataFrame) -> DataFrame:
    """Return :func:`route_sums` with unrounded means and standard deviation added."""
    return _with_statistics(route_sums(travel))


def _with_statistics(sums: DataFrame) -> DataFrame:
    variance = sample_variance(
        col("duration_count"), col("duration_sum"), col("duration_squares")
    )
    is_well_sampled = col("sample_count") >= MIN_SAMPLES
    return _with_means(
        sums.withColumns(
            {"duration_variance": variance, "is_well_sampled": is_well_sampled}
        )
    )


def _with_means(sums: DataFrame) -> DataFrame:
    return sums.withColumns(
        {
            "avg_duration_seconds": try_divide("duration_sum", "duration_count"),
            "duration_stddev": sqrt("duration_variance"),
            "avg_distance_meters": try_divide("distance_sum", "distance_count"),
        }
    )


def route_stats(travel: DataFrame) -> DataFrame:
    """Select the published columns of :func:`route_statistics`, including groups below ``MIN_SAMPLES``."""
    return route_statistics(travel).select(
        *ROUTE_GROUP_KEY,
        "sample_count",
        "is_well_sampled",
        "avg_duration_seconds",
        "duration_stddev",
        "min_duration_seconds",
        "max_duration_seconds",
        "avg_distance_meters",
    )


def _compute_route_timings(sums: DataFrame) -> DataFrame:
    """Compute the mean duration in minutes, baseline and rush-hour penalty for each well-sampled group.

    The baseline is the route's midday slot, falling back to its first slot in alphabetical order.
    """
    avg_minutes = rounded_ratio(
        col("duration_sum").cast("decimal(19,0)"), col("duration_count") * 60, 1
    )
    timings = (
        _with_statistics(sums)
        .filter("is_well_sampled")
        .withColumn("avg_duration_minutes", avg_minutes)
    )
    slot_window = Window.partitionBy(*ROUTE_KEY, "is_weekend").orderBy(
        col("time_slot") != BASELINE_SLOT, "time_slot"
    )
    baseline = struct(
        *(
            F.first(name).over(slot_window).alias(name)
            for name in ("time_slot", "avg_duration_minutes")
        )
    )
    return timings.withColumn("baseline", baseline).selectExpr(
        "*",
        "round(avg_duration_minutes - baseline.avg_duration_minutes, 1) AS rush_hour_penalty_minutes",
    )


def _with_speed(sums: DataFrame) -> DataFrame:
    """Add the mean distance in kilometres and the speed in km/h."""
    total_seconds = col("duration_sum").cast("decimal(19,0)")
    duration_count = col("duration_count")
    total_meters = col("distance_sum").cast("decimal(19,0)")
    distance_count = col("distance_count")
    speed = rounded_ratio(
        total_meters * duration_count * 36, total_seconds * distance_count * 10, 1
    )
    return sums.withColumns(
        {
            "avg_distance_km": rounded_ratio(total_meters, distance_count * 1000, 2),
            "avg_speed_kmh": when(total_seconds > 0, speed),
        }
    )


def peak_analysis(
    travel: DataFrame, stations: DataFrame, with_ranks: bool = True
) -> DataFrame:
    """Compute duration, variability, speed, ranks and rush-hour penalty per well-sampled route and time slot."""
    return peak_analysis_from_sums(route_sums(travel), stations, with_ranks)


def peak_analysis_from_sums(
    sums: DataFrame, stations: DataFrame, with_ranks: bool = True
) -> DataFrame:
    """Compute :func:`peak_analysis` from pre-aggregated :func:`route_sums`."""
    rank_columns = {
        "slowest_rank": "avg_duration_minutes",
        "most_variable_rank": "duration_variance",
    }
    rank_fn = rank_within if with_ranks else without_ranks
    # Ranking materializes and shuffles every input column, so derive means and speeds afterwards.
    required_columns = (
        *sums.drop("duration_squares").columns,
        *rank_columns.values(),
        "rush_hour_penalty_minutes",
    )
    ranked = rank_fn(
        _compute_route_timings(sums).select(*required_columns),
        ["time_slot", "is_weekend"],
        rank_columns,
    )
    return _with_speed(_with_means(attach_stations(ranked, stations))).select(
        *PEAK_COLUMNS
    )


def slowest_first(peak: DataFrame) -> DataFrame:
    """Sort the peak analysis by time slot, weekend flag and descending mean duration."""
    return peak.orderBy(
        "time_slot",
        asc_nulls_last("is_weekend"),
        desc_nulls_first("avg_duration_minutes"),
        *ROUTE_KEY,
    )


def worst_rush_routes(
    travel: DataFrame, stations: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` weekday routes per rush-hour slot, ranked by delay relative to their midday baseline."""
    weekday_rush_timings = _compute_route_timings(route_sums(travel)).filter(
        ~col("is_weekend")
        & col("time_slot").isin(*RUSH_SLOTS)
        & (col("baseline.time_slot") == BASELINE_SLOT)
        & isnotnull("rush_hour_penalty_minutes")
    )
    # Spark pushes the row_number limit down to each task before the shuffle.
    penalty_window = Window.partitionBy("time_slot").orderBy(
        desc("rush_hour_penalty_minutes"), *ROUTE_KEY
    )
    ranked = weekday_rush_timings.withColumn(
        "penalty_rank", row_number().over(penalty_window)
    )
    return attach_stations(
        ranked.filter(col("penalty_rank") <= top_n), stations
    ).selectExpr(
        "time_slot",
        "penalty_rank",
        *ROUTE_KEY,
        "from_station_name",
        "to_station_name",
        "avg_duration_minutes",
        "baseline.avg_duration_minutes AS midday_minutes",
        "rush_hour_penalty_minutes",
        "sample_count",
    )


def station_congestion(
    travel: DataFrame, stations: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Compute the mean ratio of duration to the overall route mean per origin station, time slot and day type."""
    capture_date = col("captured_date")
    day_type = (
        when(~in_calendar(capture_date), "unknown")
        .when(col("is_holiday"), "holiday")
        .when(is_weekend(capture_date), "weekend")
        .otherwise("working")
    )
    group_totals = (
        flag_holidays(travel.filter("duration_seconds > 0"), "captured_date", holidays)
        .groupBy(*ROUTE_SLOT_KEY, day_type.alias("day_type"))
        .agg(count("*").alias("samples"), F.sum("duration_seconds").alias("seconds"))
    )
    route_window = Window.partitionBy(*ROUTE_KEY)
    route_mean = F.sum("seconds").over(route_window) / F.sum("samples").over(
        route_window
    )
    congestion = (
        group_totals.withColumn("ratio_sum", col("seconds") / route_mean)
        .groupBy("from_station_code", "time_slot", "day_type")
        .agg(
            F.sum("samples").alias("sample_count"),
            count("*").alias("route_count"),
            (F.sum("ratio_sum") / F.sum("samples")).alias("congestion_index"),
        )
    )
    station_names = build_lookup_table(
        stations, "station_code", "id", ["name_en"]
    ).toDF("from_station_code", "station_name")
    return station_names.join(congestion, "from_station_code", "right")


def get_latest_travel_times(travel: DataFrame) -> DataFrame:
    """Return the latest measurement with a non-null duration per route and time slot. Supports streaming."""
    valid_measurements = travel.filter(
        "duration_seconds IS NOT NULL AND captured_at IS NOT NULL"
    )
    columns = (
        *ROUTE_SLOT_KEY,
        "id",
        "duration_seconds",
        "distance_meters",
        "captured_at",
    )
    return top_row_per_key(
        valid_measurements.select(*columns), ROUTE_SLOT_KEY, ["captured_at", "id"]
    )


def route_percentiles(travel: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p95 durations per route and time slot, using bounded memory."""
    percentiles = percentile_approx(
        "duration_seconds", [0.5, 0.9, 0.95], _PERCENTILE_ACCURACY
    )
    return (
        travel.filter("duration_seconds IS NOT NULL")
        .groupBy(*ROUTE_SLOT_KEY)
        .agg(count("*").alias("duration_count"), percentiles.alias("p"))
        .filter(col("duration_count") >= MIN_SAMPLES)
        .selectExpr(
            *ROUTE_SLOT_KEY,
            "duration_count",
            "p[0] AS p50_seconds",
            "p[1] AS p90_seconds",
            "p[2] AS p95_seconds",
        )
    )


def route_coverage(travel: DataFrame) -> DataFrame:
    """Compute approximate distinct counts of routes and route-days per month and time slot, using bounded memory."""
    distinct_keys = {
        "approx_routes": ROUTE_KEY,
        "approx_route_days": (*ROUTE_KEY, "captured_date"),
    }
    return travel.groupBy(
        month_start("captured_date").alias("capture_month"), "time_slot"
    ).agg(
        count("*").alias("sample_count"),
        *(
            theta_sketch_estimate(
                theta_sketch_agg(xxhash64(*columns), _SKETCH_BITS)
            ).alias(name)
            for name, columns in distinct_keys.items()
        ),
    )
