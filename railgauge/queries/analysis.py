"""Ridership analysis queries: recovery, growth, revenue, fare policy impact, forecasts and station clusters."""

from pyspark.sql import DataFrame, SparkSession

from railgauge.models import forecast, station_clusters
from railgauge.operators import policy, series
from railgauge.plans import study
from railgauge.queries.context import set_up_run, load_combined_ridership
from railgauge.sources.inputs import InputFolder


def _load_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.monthly_series(InputFolder(spark, data_dir).read("monthly_ridership"))


def _load_standardized_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_clusters.standardize(
        InputFolder(spark, data_dir).read("station_demand")
    )


def _clustered_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    stops = _load_standardized_stops(spark, data_dir)
    num_clusters = station_clusters.CLUSTER_COUNT
    assignments, _ = station_clusters.cluster_stops(
        stops, station_clusters.fit_clusters(stops, [num_clusters]).get(num_clusters)
    )
    return assignments


def operator_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ridership and revenue across lines by operator and period."""
    return series.operator_totals(load_combined_ridership(spark, data_dir))


def compare_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two main operators' daily ridership by year and their recovery relative to 2019."""
    return series.compare_operators(operator_totals(spark, data_dir))


def recovery_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's yearly mean ridership as a percentage of its 2019 baseline."""
    return series.recovery_index(_load_monthly_series(spark, data_dir))


def ridership_slump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's ridership drop during the pandemic and the month it recovered to its 2019 baseline."""
    return series.ridership_slump(_load_monthly_series(spark, data_dir))


def calendar_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's growth since its previous reported month and its year-over-year growth."""
    return series.calendar_growth(_load_monthly_series(spark, data_dir))


def revenue_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between revenue and ridership for each line."""
    return series.revenue_correlation(_load_monthly_series(spark, data_dir))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of revenue on ridership for each line over the observed range."""
    return series.revenue_trend(_load_monthly_series(spark, data_dir))


def policy_impact_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each line's ridership increased after the October 2023 fare policy and report the effect size."""
    return policy.compute_policy_impact(
        policy.label_policy_period(_load_monthly_series(spark, data_dir))
    )


def policy_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts of each line's ridership before and after the fare policy."""
    return policy.box_plot_summary(
        policy.label_policy_period(_load_monthly_series(spark, data_dir))
    )


def forecast_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's fitted history and 180-day daily forecast, with an 80% prediction interval."""
    return forecast.forecast_ridership(_load_monthly_series(spark, data_dir))


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's latest observation, six-month forecast and expected growth."""
    return forecast.summarize_forecast(forecast_ridership(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast on a holdout of each line's last six months against a naive (no-change) baseline."""
    return forecast.backtest_forecast(_load_monthly_series(spark, data_dir))


def standardize_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return z-scores of each stop's demand and coordinates."""
    return _load_standardized_stops(spark, data_dir).select(
        "site_id", *station_clusters.SCALED_FEATURES
    )


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elbow curve of the stop clustering for k = 2 to 7."""
    stops = _load_standardized_stops(spark, data_dir)
    return station_clusters.elbow_curve(
        stops, station_clusters.fit_clusters(stops, station_clusters.ELBOW_SIZES)
    )


def cluster_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stop to one of four clusters by demand and location, labeled by traffic level."""
    return _clustered_stops(spark, data_dir).select(*station_clusters.MEMBER_COLUMNS)


def station_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map marker position, size and label for each clustered stop."""
    return station_clusters.build_map_markers(_clustered_stops(spark, data_dir))


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's size, mean demand, centroid and name. Assignments are stored as one row per stop."""
    return study.store_clusters(*set_up_run(spark, data_dir), with_elbow=False)


def ridership_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ridership study, persist its marts and return summary metrics per line."""
    inputs, output = set_up_run(spark, data_dir)
    return study.run_ridership_study(inputs, inputs, output)
