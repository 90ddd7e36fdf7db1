"""Tests for encoding, training, saving and applying the travel-time model.

Most tests use small ensembles because they cover the pipeline rather than model quality. Tests marked
slow train the full-size candidate models and take a few minutes.
"""

import json
import subprocess
import sys
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.functions import vector_to_array

from railgauge.models import encoding, evaluation
from railgauge.models.regressors import (
    default_regressors,
    fit_and_predict,
    get_labelled_trips,
)
from railgauge.models.store import ModelError, ModelStore
from railgauge.models.tuning import Candidate
from railgauge.operators.columns import create_small_dataframe
from railgauge.operators.trips import filter_labeled
from railgauge.plans import travel_model
from railgauge.queries import trips
from railgauge.sources.inputs import InputFolder
from railgauge.sources.schemas import SCHEMAS, SchemaError
from railgauge.streaming.trips import stream_score_trips
from tests.support import InjectedFailure, assert_same_rows, to_sorted_tuples


def short_regressors():
    regressors = default_regressors()
    regressors["forest"].setNumTrees(3)
    regressors["boosted"].setMaxIter(3)
    return regressors


@pytest.fixture(scope="module")
def odd_features(spark, odd_dir):
    return travel_model.build_features(InputFolder(spark, odd_dir))


@pytest.fixture(scope="module")
def odd_store(spark, odd_dir, tmp_path_factory):
    store = ModelStore(spark, str(tmp_path_factory.mktemp("model")))
    travel_model.train_travel_model(
        InputFolder(spark, odd_dir), store, short_regressors()
    )
    return store


def test_split_is_balanced_per_month_and_independent_of_partitioning(spark, data_dir):
    split_df = trips.split_train_test(spark, data_dir)
    counts_df = split_df.selectExpr(
        "trunc(trip_date, 'month') AS month", "int(split = 'test') AS test", "1 AS trip"
    )
    for _, test_count, trip_count in (
        counts_df.rollup("month").sum("test", "trip").collect()
    ):
        assert abs(test_count - 0.2 * trip_count) <= 2 * trip_count**0.5 + 1
    assert_same_rows(
        encoding.with_train_test_split(split_df.drop("split").repartition(5)), split_df
    )


def test_published_encoding_matches_model_feature_vectors(odd_features):
    encoder = encoding.fit_encoder(filter_labeled(odd_features))
    vectors = dict(
        encoder.transform(odd_features)
        .select("trip_id", vector_to_array("features"))
        .collect()
    )
    rows = encoding.encode_trips(
        odd_features, encoding.fit_vocabulary(filter_labeled(odd_features))
    ).collect()
    assert len(rows) == len(vectors) and {len(row.hot_positions) for row in rows} == {
        0,
        4,
    }
    for trip_id, numeric, hot_positions, size in rows:
        assert vectors[trip_id] == numeric + [
            float(i in hot_positions) for i in range(len(numeric), size)
        ]


def test_linear_fit_matches_least_squares_solution(spark, data_dir):
    features_df = get_labelled_trips(
        travel_model.build_features(InputFolder(spark, data_dir))
    )
    train_df = (
        encoding.fit_encoder(features_df)
        .transform(features_df)
        .where("split = 'train'")
    )
    vectors, labels = map(
        np.array,
        zip(*train_df.select(vector_to_array("features"), "travel_time_min").collect()),
    )
    min_sse = np.sum((vectors @ np.linalg.lstsq(vectors, labels)[0] - labels) ** 2)

    fitted = trips.fit_linear(spark, data_dir).toPandas()
    residuals = fitted.travel_time_min - fitted.predicted_min
    is_train = fitted.split == "train"
    assert (residuals[is_train] ** 2).sum() == pytest.approx(min_sse, rel=1e-6)
    assert abs(residuals[is_train].mean()) < 1e-6
    assert (
        residuals[~is_train].abs().mean()
        < (fitted.travel_time_min[~is_train] - labels.mean()).abs().mean() / 2
    )


@pytest.mark.parametrize("name", ["linear", "forest", "boosted"])
def test_holdout_labels_do_not_leak_into_predictions(odd_features, name):
    perturbed_df = encoding.with_train_test_split(odd_features).selectExpr(
        "* EXCEPT (split, travel_time_min)",
        "travel_time_min + IF(split = 'test', 500, 0) AS travel_time_min",
    )
    expected_df, actual_df = (
        fit_and_predict(df, short_regressors()[name])
        for df in (odd_features, perturbed_df)
    )
    assert_same_rows(
        expected_df.select("trip_id", "predicted_min"),
        actual_df.select("trip_id", "predicted_min"),
    )


def test_saved_metadata_describes_best_model(odd_store, odd_features):
    comparison = odd_store.table("comparison").collect()
    metadata = odd_store.record()
    best = min(comparison, key=lambda row: row.mae)
    assert (
        [row.model_name for row in comparison if row.is_best]
        == [best.model_name]
        == [metadata["model_name"]]
    )
    assert all(row.fit_seconds > 0 for row in comparison)
    assert (
        metadata["train_size"] + metadata["test_size"]
        == filter_labeled(odd_features).count()
    )
    assert (
        metadata["n_features"] == len(metadata["features"])
        and metadata["features"][9] == "origin_"
    )

    scored_df = odd_store.load().transform(
        get_labelled_trips(odd_features).where("split = 'test'")
    )
    actual, predicted = np.array(
        scored_df.select("travel_time_min", "predicted_min").collect()
    ).T
    errors = actual - predicted
    mse = np.mean(errors**2)
    expected = {
        "mae": np.abs(errors).mean(),
        "rmse": np.sqrt(mse),
        "r2": 1 - mse / actual.var(),
    }
    assert metadata["metrics"] == pytest.approx(expected)


def test_failed_training_keeps_previous_model_and_metadata_mismatch_raises(
    spark, odd_dir, tmp_path, crash
):
    store = ModelStore(spark, str(tmp_path))
    regressors = {"linear": default_regressors()["linear"]}
    travel_model.train_travel_model(InputFolder(spark, odd_dir), store, regressors)
    crash("version=2")
    with pytest.raises(InjectedFailure):
        travel_model.train_travel_model(
            InputFolder(spark, odd_dir), store, {"other": regressors["linear"]}
        )
    metadata = store.record()
    assert metadata["model_name"] == "linear"

    version_dir = Path(store.folder.latest_version().path)
    (version_dir / "record.json").write_text(
        json.dumps(metadata | {"features": metadata["features"][::-1]})
    )
    (version_dir / ".record.json.crc").unlink(missing_ok=True)
    with pytest.raises(ModelError, match="differ"):
        store.load()


def test_training_is_skipped_without_labeled_trips(spark, landing):
    training_queries = (
        trips.train_travel_model,
        trips.tune_travel_model,
        trips.fit_forest,
    )
    for query in (
        *training_queries,
        trips.feature_importance,
        trips.residual_histogram,
    ):
        assert to_sorted_tuples(query(spark, landing.path)) == []
    assert to_sorted_tuples(trips.residual_summary(spark, landing.path)) == [
        (None, 0, None, None, None, None)
    ]


def test_missing_model_raises_only_when_there_are_trips_to_score(spark, landing):
    for query in (
        trips.predict_travel_time,
        trips.score_journeys,
        trips.stream_score_trips,
    ):
        assert to_sorted_tuples(query(spark, landing.path)) == []
    landing.add("stations", [{"name_en": "A", "latitude": 1, "longitude": 1}])
    landing.add(
        "trips",
        [
            {
                "trip_date": "2024-01-01",
                "trip_hour": 8,
                "origin": "A",
                "destination": "A",
            }
        ],
    )
    with pytest.raises(Exception, match="No model has been saved"):
        trips.predict_travel_time(spark, landing.path)


@pytest.mark.parametrize("name", ["linear", "forest", "boosted"])
def test_identical_features_predict_mean_training_label(landing, name):
    landing.add("stations", [{"name_en": "A", "latitude": 1, "longitude": 1}])
    trip = {
        "trip_date": "2024-01-01",
        "trip_hour": 8,
        "origin": "A",
        "destination": "A",
    }
    landing.add(
        "trips", [trip | {"travel_time_min": float(minutes)} for minutes in range(20)]
    )
    fitted = fit_and_predict(
        travel_model.build_features(landing.inputs), short_regressors()[name]
    ).toPandas()
    labels = fitted.travel_time_min[fitted.split == "train"]
    # The forest needs a wider tolerance: each of its three trees predicts the mean of its own bootstrap sample.
    tolerance = 3 * labels.sem() / 3**0.5 if name == "forest" else 1e-5
    assert list(fitted.predicted_min) == [fitted.predicted_min[0]] * 20
    assert fitted.predicted_min[0] == pytest.approx(labels.mean(), abs=tolerance)


def forest_predictions(spark, input_dir: str) -> list[list]:
    features_df = travel_model.build_features(InputFolder(spark, input_dir))
    return [
        list(row)
        for row in to_sorted_tuples(
            fit_and_predict(features_df, short_regressors()["forest"])
        )
    ]


def test_forest_is_deterministic_across_core_counts(spark, data_dir):
    script = (
        "import json; from railgauge.runtime import build_session; from tests import test_travel_model as tests; "
        "spark = build_session('local[1]', {'spark.sql.shuffle.partitions': '3'}); "
        f"print(json.dumps(tests.forest_predictions(spark, {data_dir!r})))"
    )
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1], timeout=600
    )
    assert_same_rows(
        json.loads(stdout.splitlines()[-1]), forest_predictions(spark, data_dir)
    )


def test_journeys_are_scored_like_trips_or_rejected_with_reason(
    spark, odd_dir, odd_store, landing, warehouse
):
    inputs = InputFolder(spark, odd_dir)
    for table in ("stations", "public_holidays"):
        landing.add(table, pq.read_table(f"{odd_dir}/{table}.parquet"))
    journeys_df = (
        inputs.read("trips")
        .withColumnRenamed("trip_id", "request_id")
        .drop("travel_time_min")
    )
    scored_df = travel_model.score_journeys(
        journeys_df, landing.inputs, odd_store, warehouse
    )

    predictions_df = odd_store.score(travel_model.build_features(inputs)).select(
        "trip_id", "distance_km", "predicted_min"
    )
    rejected_df = trips.rejected_trips(spark, odd_dir).select(
        "trip_id", "reject_reason"
    )
    expected_df = predictions_df.unionByName(rejected_df, allowMissingColumns=True)
    assert_same_rows(
        scored_df.select("request_id", *expected_df.columns[1:]), expected_df
    )
    assert_same_rows(scored_df.select(journeys_df.columns), journeys_df)

    empty_df = create_small_dataframe(spark, [], SCHEMAS["journeys"])
    assert (
        travel_model.score_journeys(
            empty_df, landing.inputs, odd_store, warehouse
        ).count()
        == 0
    )
    for invalid_df in (
        journeys_df.drop("origin"),
        journeys_df.withColumn("trip_hour", journeys_df.trip_hour.cast("string")),
    ):
        with pytest.raises(SchemaError):
            travel_model.score_journeys(
                invalid_df, landing.inputs, odd_store, warehouse
            )


def test_tuning_saves_candidate_with_lowest_cross_validation_error(
    spark, small_data_dir, tmp_path
):
    inputs = InputFolder(spark, small_data_dir)
    store = ModelStore(spark, str(tmp_path))
    single_candidate_df = travel_model.tune_travel_model(
        inputs, store, [Candidate(2, 1)], folds=2
    )
    candidates = [Candidate(2, 1), Candidate(5, 1), Candidate(2, 3)]
    report_df = travel_model.tune_travel_model(inputs, store, candidates, folds=2)
    smallest_candidate_df = report_df.where("tree_count = 2 AND max_depth = 1")
    assert_same_rows(
        smallest_candidate_df.select("fold", "mae"),
        single_candidate_df.select("fold", "mae"),
    )

    results = report_df.toPandas()
    metadata = store.record()
    by_candidate = results.groupby(["tree_count", "max_depth"])
    assert list(by_candidate.validation_size.sum()) == [metadata["train_size"]] * 3
    assert list(results.cv_mae) == pytest.approx(
        list(by_candidate.mae.transform("mean"))
    )
    assert (
        list(results.is_best)
        == list(results.cv_mae == results.cv_mae.min())
        == list(results.test_mae.notna())
    )
    assert metadata["settings"] == {"tree_count": 2, "max_depth": 3}
    scored_df = store.score(
        get_labelled_trips(travel_model.build_features(inputs)).where("split = 'test'")
    )
    test_mae = scored_df.selectExpr(
        "avg(abs(travel_time_min - predicted_min))"
    ).first()[0]
    assert results.test_mae.max() == pytest.approx(test_mae)


def test_streaming_predictions_match_batch_across_restarts(
    spark, odd_dir, odd_store, landing, warehouse
):
    all_trips = pq.read_table(f"{odd_dir}/trips.parquet")
    for table in ("stations", "public_holidays"):
        landing.add(table, pq.read_table(f"{odd_dir}/{table}.parquet"))
    for chunk in (all_trips[250:], all_trips[:250]):
        landing.add("trips", chunk)
        stream_score_trips(landing.inputs, odd_store, warehouse)
    # Delete the last commit marker to simulate a crash, so the stream replays that micro-batch.
    for marker in Path(warehouse.root.path).glob(
        "scored_trips/_checkpoint/commits/*1*"
    ):
        marker.unlink()
    streamed_df = stream_score_trips(landing.inputs, odd_store, warehouse)

    batch_df = travel_model.predict_travel_times(landing.inputs, odd_store, warehouse)
    expected_df = batch_df.unionByName(
        warehouse.mart("unscorable_trips").read(), allowMissingColumns=True
    )
    assert_same_rows(streamed_df, expected_df.select(*streamed_df.columns))
    assert streamed_df.count() == all_trips["travel_time_min"].null_count
    assert np.isfinite(batch_df.toPandas().predicted_min).all()


@pytest.mark.parametrize(
    "residuals", [[3.0], [2.0, 2.0], [i / 10 for i in range(-20, 31)], [0.0, 0.5, 1e6]]
)
def test_residual_histogram_matches_numpy(spark, residuals):
    df = create_small_dataframe(
        spark,
        [(value, 0.0) for value in residuals],
        "travel_time_min double, predicted_min double",
    )
    counts, edges = (array.tolist() for array in np.histogram(residuals, 50))
    assert_same_rows(
        evaluation.residual_histogram(df),
        list(zip(range(1, 51), edges, edges[1:], counts)),
    )


@pytest.mark.slow
def test_default_forest_beats_mean_baseline_and_stays_within_label_range(
    spark, small_data_dir
):
    fitted = trips.fit_forest(spark, small_data_dir).toPandas()
    train = fitted[fitted.split == "train"]
    test = fitted[fitted.split == "test"]
    assert fitted.predicted_min.between(
        train.travel_time_min.min(), train.travel_time_min.max()
    ).all()
    baseline_mae = (test.travel_time_min - train.travel_time_min.mean()).abs().mean()
    assert (test.travel_time_min - test.predicted_min).abs().mean() < baseline_mae / 2


@pytest.mark.slow
def test_default_boosted_model_beats_mean_baseline_and_has_lower_training_error_than_linear(
    spark, small_data_dir
):
    def compute_training_sse(fitted) -> float:
        return (
            (fitted.travel_time_min - fitted.predicted_min)[fitted.split == "train"]
            ** 2
        ).sum()

    fitted = trips.fit_boosted(spark, small_data_dir).toPandas()
    train = fitted[fitted.split == "train"]
    test = fitted[fitted.split == "test"]
    baseline_mae = (test.travel_time_min - train.travel_time_min.mean()).abs().mean()
    assert (test.travel_time_min - test.predicted_min).abs().mean() <= baseline_mae / 2
    assert compute_training_sse(fitted) < compute_training_sse(
        trips.fit_linear(spark, small_data_dir).toPandas()
    )


@pytest.mark.slow
def test_default_models_fit_sample_trips_end_to_end(spark, small_data_dir):
    comparison = (
        trips.train_travel_model(spark, small_data_dir)
        .toPandas()
        .set_index("model_name")
    )
    assert sorted(comparison.index) == ["boosted", "forest", "linear"]
    assert (comparison.r2 > 0.6).all() and (comparison.mae <= comparison.rmse).all()

    summary = trips.residual_summary(spark, small_data_dir).first()
    assert (summary.model_name, summary.test_size) == (
        comparison.mae.idxmin(),
        comparison.test_size.iloc[0],
    )
    assert abs(summary.mean_residual) < summary.stddev_residual / 2
    assert (
        trips.residual_histogram(spark, small_data_dir).toPandas().trip_count.sum()
        == summary.test_size
    )

    top_features = (
        trips.feature_importance(spark, small_data_dir)
        .toPandas()
        .sort_values("importance_rank")
    )
    assert (
        list(top_features.importance_rank) == list(range(1, 16))
        and top_features.importance.is_monotonic_decreasing
    )
    assert set(top_features.model_name) == {comparison.mae.drop("linear").idxmin()}
    assert "distance_km" in set(top_features.feature[top_features.is_top_five])

    rule_based_df = trips.rule_based_travel_time(spark, small_data_dir).where(
        "travel_time_min IS NULL"
    )
    joined = rule_based_df.join(
        trips.predict_travel_time(spark, small_data_dir), "trip_id", "full"
    ).toPandas()
    assert (
        np.abs(joined.predicted_min - joined.estimated_min).to_numpy().mean()
        < joined.estimated_min.mean() / 4
    )
