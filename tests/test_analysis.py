"""Tests for worked examples and for analyses with no SQL reference: p-values, sketches, forecasts and clustering."""

from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import unix_date

from railgauge.models import forecast
from railgauge.models.kmeans import fit_best_clusterings
from railgauge.models.station_clusters import SCALED_FEATURES
from railgauge.operators import capture_plan, policy, ridership, routes, series
from railgauge.plans.study import run_ridership_study
from railgauge.queries import analysis, travel
from railgauge.sources.inputs import InputFolder
from tests.support import (
    assert_same_rows,
    make_dataframe,
    make_records,
    run_sql,
    to_sorted_tuples,
)


def quarter_starts(first_year, count):
    return [date(first_year + i // 4, 1 + 3 * (i % 4), 1) for i in range(count)]


def month_starts(first_year, count):
    return [date(first_year + i // 12, 1 + i % 12, 1) for i in range(count)]


def reports(spark, dates, values):
    rows = make_records(
        "report_month daily_avg_passengers",
        *zip(dates, (round(float(v), 2) for v in values), strict=True),
    )
    return make_dataframe(spark, "monthly_ridership", rows)


def test_yoy_growth_lags_twelve_rows_unless_by_calendar(spark):
    monthly_df = reports(
        spark, quarter_starts(2021, 13), [250] + [300] * 7 + [440, 1, 1, 1, 460]
    )
    sums_df = ridership.line_month_sums(
        ridership.stack_ridership(
            monthly_df, make_dataframe(spark, "fiscal_ridership", [])
        )
    )
    for by_calendar, expected in ((False, (250, 84.0)), (True, (440, 4.55))):
        latest_df = ridership.compare_lines(sums_df, by_calendar).where("year = 2024")
        assert to_sorted_tuples(
            latest_df, "prev_year_daily_passengers", "yoy_growth_pct"
        ) == [expected]


def test_peak_analysis_for_single_route(spark):
    means = {
        "evening_rush": 1800,
        "late_night": 1200,
        "midday": 1320,
        "morning_rush": 1680,
    }
    samples = [
        (slot, mean + offset, 8500)
        for slot, mean in means.items()
        for offset in (-60, 0, 60)
    ]
    df = make_dataframe(
        spark,
        "travel_times",
        make_records("time_slot duration_seconds distance_meters", *samples),
    )
    columns = (
        "time_slot",
        "duration_stddev",
        "avg_speed_kmh",
        "rush_hour_penalty_minutes",
    )
    assert to_sorted_tuples(
        routes.peak_analysis(df, make_dataframe(spark, "stations", [{}, {}])), *columns
    ) == [
        ("evening_rush", 60.0, 17.0, 8.0),
        ("late_night", 60.0, 25.5, -2.0),
        ("midday", 60.0, 23.2, 0.0),
        ("morning_rush", 60.0, 18.2, 6.0),
    ]


@pytest.mark.parametrize("count", [1, 23])
def test_station_pairs_are_complete_across_blocks(spark, count):
    codes = [f"S{i}" for i in range(count)]
    stations_df = make_dataframe(
        spark,
        "stations",
        [{"station_code": c, "latitude": 1, "is_interchange": True} for c in codes],
    )
    pairs_df = capture_plan.build_station_pairs(stations_df, block_size=4)
    assert to_sorted_tuples(pairs_df, *routes.ROUTE_KEY) == list(
        combinations(sorted(codes), 2)
    )


@pytest.mark.parametrize("direction", [1, -1])
def test_policy_impact_is_significant_only_for_increase(spark, direction):
    values = [
        100 + direction * value
        for value in (42, 48, 52, 55, 58, 60, 62, 68, 70, 71, 73, 75)
    ]
    labelled_df = policy.label_policy_period(
        series.monthly_series(reports(spark, quarter_starts(2022, 12), values))
    )
    result = policy.compute_policy_impact(labelled_df).first()
    expected = (direction * 5.9740, 8.1850, direction * 3.2734)
    assert (
        result.t_statistic,
        result.degrees_of_freedom,
        result.cohens_d,
    ) == pytest.approx(expected, abs=1e-4)
    assert result.p_one_tailed == pytest.approx(
        0.000152 if direction > 0 else 0.999848, abs=1e-6
    )
    assert result.p_two_tailed == pytest.approx(0.000304, abs=2e-6)
    assert (result.is_significant, result.effect_size) == (direction > 0, "large")


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    query = """SELECT from_station_code, to_station_code, time_slot, list_sort(list(duration_seconds))
               FROM travel_times WHERE duration_seconds IS NOT NULL GROUP BY ALL HAVING count(*) >= 3"""
    estimates = to_sorted_tuples(travel.approx_route_percentiles(spark, folder))
    for estimate, (*key, durations) in zip(
        estimates, to_sorted_tuples(run_sql(query, folder)), strict=True
    ):
        sample_size = len(durations)
        assert estimate[:4] == (*key, sample_size)
        for quantile, value in zip((0.5, 0.9, 0.95), estimate[4:]):
            ranks = np.flatnonzero(np.array(durations) == value) + 1
            assert (
                np.abs(ranks - quantile * sample_size).min() <= 0.01 * sample_size + 1
            )


def test_route_counts_are_exact_at_low_cardinality(spark, data_dir):
    query = """SELECT date_trunc('month', captured_date)::DATE, time_slot, count(*),
                      count(DISTINCT (from_station_code, to_station_code)),
                      count(DISTINCT (from_station_code, to_station_code, captured_date))
               FROM travel_times GROUP BY ALL"""
    assert_same_rows(
        travel.approx_route_coverage(spark, data_dir), run_sql(query, data_dir)
    )


def test_route_counts_are_close_at_high_cardinality_and_ignore_duplicates(spark):
    df = spark.range(300_000).selectExpr(
        "string(id % 100000) AS from_station_code",
        "'x' AS to_station_code",
        "'midday' AS time_slot",
        "date_add(DATE '2024-01-01', int(id div 100000)) AS captured_date",
    )
    counts, counts_with_duplicates = (
        routes.route_coverage(input_df).first()[3:]
        for input_df in (df, df.union(df).repartition(3))
    )
    assert counts == pytest.approx((100_000, 300_000), rel=0.05)
    assert counts_with_duplicates == counts


def test_forecast_recovers_piecewise_trend_and_seasonality_despite_outlier(spark):
    def true_value(day):
        elapsed_days = (day - date(2019, 1, 1)).days
        return (
            10_000
            - 2 * elapsed_days
            + 7 * max(elapsed_days - 900, 0)
            + 600 * np.sin(2 * np.pi * elapsed_days / 365.25)
        )

    dates = month_starts(2019, 72)
    values = [true_value(day) for day in dates] + np.random.default_rng(0).normal(
        0, 40, 72
    )
    values[66] = 2_000_000
    future_df = forecast.forecast_ridership(
        series.monthly_series(reports(spark, dates, values))
    ).where("is_future")
    predictions = to_sorted_tuples(future_df, "ds", "yhat")
    assert [day for day, _ in predictions] == [
        dates[-1] + timedelta(offset) for offset in range(1, 181)
    ]
    assert [yhat for _, yhat in predictions] == pytest.approx(
        [true_value(day) for day, _ in predictions], rel=0.02
    )


@pytest.mark.parametrize(
    "values", [[5], [5, 5], [0.01, 1e15], [1e15, 0.01, 1], [7] * 30]
)
def test_forecasts_of_degenerate_series_are_finite_and_ordered(spark, values):
    forecast_df = forecast.forecast_ridership(
        series.monthly_series(reports(spark, month_starts(2020, len(values)), values))
    )
    intervals = np.array(
        forecast_df.select("yhat_lower", "yhat", "yhat_upper").collect()
    ).reshape(-1, 3)
    assert len(intervals) == (len(values) + 180 if len(values) > 1 else 0)
    assert np.isfinite(intervals).all() and (np.diff(intervals) >= 0).all()


def test_forecast_fits_seasonality_on_series_shorter_than_one_year():
    days = np.array([(day - date(1970, 1, 1)).days for day in month_starts(2024, 11)])
    values = 1_000 + 100 * np.sin(2 * np.pi * days / 365.25)
    yhat, _, _ = forecast.LineForecastModel(
        days, values, forecast.ForecastSettings(changepoints=0)
    ).predict(days)
    assert yhat == pytest.approx(values, rel=0.01)


def test_forecast_beats_linear_baseline_with_calibrated_intervals(spark, data_dir):
    history_df = (
        analysis.forecast_ridership(spark, data_dir)
        .where("NOT is_future")
        .withColumn("day", unix_date("ds"))
    )
    long_series = (
        history_df.toPandas().groupby("line_name").filter(lambda line: len(line) >= 24)
    )
    baseline_errors = [
        np.abs(
            np.polyval(np.polyfit(line.day, line.actual, 1), line.day) / line.actual - 1
        )
        for _, line in long_series.groupby("line_name")
    ]
    assert (long_series.yhat / long_series.actual - 1).abs().median() < np.median(
        np.concatenate(baseline_errors)
    )
    assert (
        0.7
        <= long_series.actual.between(
            long_series.yhat_lower, long_series.yhat_upper
        ).mean()
        <= 0.97
    )
    assert (
        analysis.forecast_summary(spark, data_dir).toPandas().growth_pct.abs().median()
        < 30
    )


def test_backtest_is_accurate_on_held_out_months(spark, data_dir):
    held_out = analysis.forecast_backtest(spark, data_dir).toPandas()
    assert (held_out.yhat / held_out.actual - 1).abs().median() < 0.1
    assert (
        held_out.actual.between(held_out.yhat_lower, held_out.yhat_upper).mean() > 0.6
    )


def test_backtest_does_not_leak_held_out_months(spark):
    def run_backtest(held_out_value):
        monthly_df = reports(
            spark, month_starts(2020, 30), [*range(100, 124), *[held_out_value] * 6]
        )
        return to_sorted_tuples(
            forecast.backtest_forecast(series.monthly_series(monthly_df)).drop("actual")
        )

    assert run_backtest(1) == run_backtest(9_999)
    assert [(row[1], row[2]) for row in run_backtest(1)] == [
        (day, 123.0) for day in month_starts(2022, 6)
    ]


@pytest.fixture(scope="module")
def scaled(spark, data_dir):
    return (
        analysis.standardize_stations(spark, data_dir).toPandas().set_index("site_id")
    )


def reference_kmeans_inertia(points, k):
    """Return the lowest inertia from ten k-means runs with k-means++ initialization."""
    best_inertia = np.inf
    rng = np.random.default_rng(k)
    for _ in range(10):
        centroids = rng.choice(points, 1)
        while len(centroids) < k:
            min_distances = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=min_distances / min_distances.sum())]
            )
        for _ in range(60):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[labels == cluster].mean(axis=0)
                    for cluster in np.unique(labels)
                ]
            )
        best_inertia = min(best_inertia, distances.min(axis=1).sum())
    return best_inertia


def test_elbow_curve_matches_reference_kmeans(spark, data_dir, scaled):
    curve = to_sorted_tuples(analysis.elbow_curve(spark, data_dir))
    assert [row[:2] for row in curve] == [(k, len(scaled)) for k in range(2, 8)]
    assert (np.diff([inertia for *_, inertia in curve]) < 0).all()
    for k, _, inertia in curve:
        assert inertia <= 1.02 * reference_kmeans_inertia(scaled.to_numpy(), k)


def test_clustering_converges_is_deterministic_and_matches_mllib_inertia(
    spark, data_dir, scaled
):
    assignments_df = analysis.cluster_stations(spark, data_dir)
    stations = scaled.join(assignments_df.toPandas().set_index("site_id"))
    centroids = stations.groupby("cluster")[list(SCALED_FEATURES)].mean().to_numpy()
    distances = ((scaled.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == stations.cluster).mean() >= 0.99
    assembler = VectorAssembler(inputCols=list(SCALED_FEATURES), outputCol="features")
    mllib_model = KMeans(k=4, seed=1).fit(
        assembler.transform(analysis.standardize_stations(spark, data_dir))
    )
    assert distances.min(axis=1).sum() <= 1.01 * mllib_model.summary.trainingCost

    profile_df = analysis.cluster_profile(spark, data_dir)
    expected = (
        stations.groupby(["cluster", "cluster_name"])
        .daily_est.agg(["size", "mean"])
        .reset_index()
    )
    assert expected["mean"].is_monotonic_decreasing and list(expected.cluster) == [
        0,
        1,
        2,
        3,
    ]
    assert_same_rows(
        profile_df.select(*profile_df.columns[:4]),
        list(expected.itertuples(index=False)),
    )


def test_clustering_is_robust_to_extreme_outliers(spark, data_dir, landing):
    stations = pq.read_table(f"{data_dir}/station_demand.parquet").select(
        ["daily_est", "latitude", "longitude"]
    )
    first, second, *others = stations.drop_null().to_pylist()
    landing.add(
        "station_demand",
        [
            first | {"latitude": 0, "longitude": 0},
            second | {"daily_est": 600_000},
            *others,
        ],
    )
    scaled = (
        analysis.standardize_stations(spark, landing.path)
        .toPandas()
        .set_index("site_id")
    )
    for k, _, inertia in to_sorted_tuples(analysis.elbow_curve(spark, landing.path)):
        assert inertia <= 1.15 * reference_kmeans_inertia(scaled.to_numpy(), k)
    labels = (
        analysis.cluster_stations(spark, landing.path)
        .toPandas()
        .set_index("site_id")
        .cluster
    )
    clustering_inertia = (
        ((scaled - scaled.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
    )
    assert clustering_inertia <= 1.05 * reference_kmeans_inertia(scaled.to_numpy(), 4)


def test_kmeans_reports_non_convergence(spark, data_dir, caplog):
    points_df = analysis.standardize_stations(spark, data_dir).select(*SCALED_FEATURES)
    assert not fit_best_clusterings(points_df, [7], starts=2, most_passes=1)[
        7
    ].converged
    assert "2 of 2 starts for k = 7 did not converge" in caplog.text


def test_cluster_count_is_capped_by_distinct_stations(spark, odd_dir):
    curve = to_sorted_tuples(analysis.elbow_curve(spark, odd_dir))
    assert [row[:2] for row in curve] == [(2, 4), (3, 4)] and curve[1][
        2
    ] == pytest.approx(0)
    assert to_sorted_tuples(
        analysis.cluster_stations(spark, odd_dir), "cluster", "daily_est"
    ) == [
        (0, 90_000),
        (1, 100),
        (1, 100),
        (2, 0),
    ]


def test_map_marker_radius_scales_with_demand(spark, odd_dir):
    markers = to_sorted_tuples(
        analysis.station_map(spark, odd_dir),
        "cluster_name",
        "latitude",
        "marker_radius",
    )
    assert markers[0] == ("High traffic hub", 13.9, 11.25) and len(markers) == 4


def test_empty_input_returns_no_clusters(spark, landing):
    for query in (
        analysis.elbow_curve,
        analysis.cluster_stations,
        analysis.cluster_profile,
        analysis.ridership_study,
    ):
        assert to_sorted_tuples(query(spark, landing.path)) == []


def test_near_duplicate_stations_still_produce_four_clusters(spark, landing):
    demands = [25_000, 25_000, 25_001, 25_002, 10**9]
    landing.add(
        "station_demand",
        [
            {"daily_est": demand, "latitude": 1.0, "longitude": 2.0}
            for demand in demands
        ],
    )
    assert to_sorted_tuples(
        analysis.cluster_profile(spark, landing.path),
        "cluster",
        "cluster_name",
        "site_count",
    ) == [
        (0, "High traffic hub", 1),
        (1, "Medium station", 1),
        (2, "Medium station", 1),
        (3, "Local station", 2),
    ]


def test_ridership_study_matches_individual_analyses(spark, small_data_dir, warehouse):
    inputs = InputFolder(spark, small_data_dir)
    findings_df = run_ridership_study(inputs, inputs, warehouse)
    expected_df = (
        series.monthly_series(inputs.read("monthly_ridership"))
        .groupBy("line_name")
        .count()
    )
    policy_impact_df = analysis.policy_impact_test(spark, small_data_dir)
    for analysis_df in (
        analysis.recovery_index(spark, small_data_dir)
        .where("year = 2024")
        .select("line_name", "recovery_pct"),
        analysis.revenue_correlation(spark, small_data_dir).select(
            "line_name", "pearson_r"
        ),
        policy_impact_df.select("line_name", "difference", "p_one_tailed", "cohens_d"),
        analysis.forecast_summary(spark, small_data_dir).select(
            "line_name", "growth_pct"
        ),
    ):
        expected_df = expected_df.join(analysis_df, "line_name", "left")
    assert_same_rows(findings_df, expected_df)
    assert_same_rows(
        warehouse.mart("cluster_profile").read(),
        analysis.cluster_profile(spark, small_data_dir),
    )
    assignments_df = analysis.cluster_stations(spark, small_data_dir)
    assert_same_rows(
        warehouse.mart("cluster_stations").read().select(assignments_df.columns),
        assignments_df,
    )
    for name in (
        "compare_operators",
        "revenue_trend",
        "elbow_curve",
        "cluster_stations",
        "policy_box_summary",
    ):
        assert warehouse.mart(name).row_count() > 0
