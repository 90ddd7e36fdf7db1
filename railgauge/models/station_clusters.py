"""K-means clustering of stops by demand and location."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    when,
)

from railgauge.functions.arithmetic import is_finite
from railgauge.models.kmeans import Clustering, assign_clusters, fit_best_clusterings
from railgauge.operators.columns import create_small_dataframe

FEATURES = ("daily_est", "latitude", "longitude")
SCALED_FEATURES = tuple(f"z_{name}" for name in FEATURES)
CLUSTER_COUNT = 4
ELBOW_SIZES = range(2, 8)

# Each cluster is assigned the first tier whose threshold its mean daily demand exceeds.
TRAFFIC_TIER_THRESHOLDS = {
    "High traffic hub": 65_000,
    "Major station": 40_000,
    "Medium station": 25_000,
}
DEFAULT_TRAFFIC_TIER = "Local station"

MEMBER_COLUMNS = ("site_id", "site_name", "daily_est", "cluster", "cluster_name")
PASSENGERS_PER_PIXEL = 8_000


def standardize(demand_df: DataFrame) -> DataFrame:
    """Keep stops whose features are all finite and add z-score columns. Constant features get a z-score of 0."""
    valid_df = demand_df.filter(
        isnotnull("daily_est") & is_finite("latitude") & is_finite("longitude")
    )
    stats = valid_df.selectExpr(
        *(
            f"struct(avg({name}), IF(min({name}) < max({name}), stddev_pop({name}), 0))"
            for name in FEATURES
        )
    ).first()
    return valid_df.withColumns(
        {
            scaled_name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, scaled_name, (mean, stddev) in zip(
                FEATURES, SCALED_FEATURES, stats
            )
        }
    )


def fit_clusters(stops_df: DataFrame, k_values: Iterable[int]) -> dict[int, Clustering]:
    """Return the best clustering of the standardised stops for each k in ``k_values``."""
    return fit_best_clusterings(stops_df.select(*SCALED_FEATURES), k_values)


def elbow_curve(stops_df: DataFrame, clusterings: dict[int, Clustering]) -> DataFrame:
    """Return the inertia for each k, skipping values of k with too few distinct stops."""
    rows = [
        (k, clustering.point_count, clustering.inertia)
        for k, clustering in sorted(clusterings.items())
        if clustering.k == k
    ]
    return create_small_dataframe(
        stops_df.sparkSession, rows, "k int, site_count bigint, inertia double"
    )


def cluster_stops(
    stops_df: DataFrame, clustering: Clustering | None
) -> tuple[DataFrame, DataFrame]:
    """Return the stops with their cluster ID and name, and a profile of each cluster. Cluster 0 is the busiest.

    ``clustering`` is None when there are no stops.
    """
    assigned_df = (
        assign_clusters(stops_df, SCALED_FEATURES, clustering.centres)
        if clustering
        else stops_df.withColumn("cluster", lit(0))
    )
    means = {f"mean_{name}": avg(name) for name in FEATURES}
    tier_cases = [
        when(means["mean_daily_est"] > threshold, tier)
        for tier, threshold in TRAFFIC_TIER_THRESHOLDS.items()
    ]
    profile_df = assigned_df.groupBy("cluster").agg(
        coalesce(*tier_cases, lit(DEFAULT_TRAFFIC_TIER)).alias("cluster_name"),
        count("*").alias("site_count"),
        *(mean.alias(name) for name, mean in means.items()),
    )
    return (
        assigned_df.join(
            broadcast(profile_df.select("cluster", "cluster_name")), "cluster", "left"
        ),
        profile_df,
    )


def build_map_markers(members_df: DataFrame) -> DataFrame:
    """Return one map marker per clustered stop, with labels, coordinates and a radius proportional to demand."""
    radius = (col("daily_est") / PASSENGERS_PER_PIXEL).alias("marker_radius")
    return members_df.select(
        *MEMBER_COLUMNS, "line_name", "latitude", "longitude", radius
    )
