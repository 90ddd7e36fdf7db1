"""Tests that gradient boosting matches MLlib, runs few Spark jobs and is independent of the partition count."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark import RDD
from pyspark.ml.regression import GBTRegressor

from railgauge.models import boosting
from railgauge.models.evaluation import residual_summary
from railgauge.models.regressors import (
    TrainingData,
    default_regressors,
    fit_and_predict,
    get_labelled_trips,
)
from railgauge.models.store import ModelStore
from railgauge.models.tuning import Candidate, cross_validate
from railgauge.plans.travel_model import build_features, train_travel_model
from railgauge.queries import trips
from tests.journeys import MEASURED, add_network, fewer_jobs_than
from tests.support import assert_same_rows, to_sorted_tuples


def test_small_dataset_runs_fewer_jobs_than_trees(spark, landing):
    with fewer_jobs_than(spark, 40):
        predictions = trips.fit_boosted(spark, add_network(landing).path).toPandas()
    errors = (predictions.travel_time_min - predictions.predicted_min).abs()
    assert (
        len(predictions) == MEASURED and errors[predictions.split == "test"].mean() < 1
    )


def test_training_predictions_match_mllib(landing):
    features_df = build_features(add_network(landing).inputs)
    params = {"maxIter": 5, "maxDepth": 4, "maxBins": 128}
    actual, expected = (
        dict(
            to_sorted_tuples(
                fit_and_predict(features_df, regressor).where("split = 'train'"),
                "trip_id",
                "predicted_min",
            )
        )
        for regressor in (
            default_regressors()["boosted"].setParams(**params),
            GBTRegressor(**params),
        )
    )
    assert actual == pytest.approx(expected, rel=1e-9)


def test_predictions_are_independent_of_partition_count(landing, monkeypatch):
    features_df = build_features(add_network(landing).inputs)
    regressor = default_regressors()["boosted"].setMaxIter(5)
    expected = to_sorted_tuples(fit_and_predict(features_df, regressor))
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(boosting, "partition_count", lambda num_rows: 3)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)
    assert_same_rows(fit_and_predict(features_df, regressor), expected)


def test_candidates_differing_only_in_tree_count_are_evaluated_in_one_pass(
    spark, landing
):
    data = TrainingData.of(build_features(add_network(landing).inputs))
    with fewer_jobs_than(spark, 30):
        grid_result = cross_validate(
            data, [Candidate(num_trees, 3) for num_trees in range(1, 9)], folds=2
        )
    single_result = cross_validate(data, [Candidate(4, 3)], folds=2)
    assert grid_result.errors[Candidate(4, 3)] == pytest.approx(
        single_result.errors[Candidate(4, 3)]
    )
    assert grid_result.best == Candidate(8, 3)


def test_distributed_training_matches_local_residuals_with_fewer_jobs_than_levels(
    spark, landing, tmp_path, monkeypatch
):
    inputs = add_network(landing).inputs
    store = ModelStore(spark, str(tmp_path / "model"))
    regressors = {"boosted": default_regressors()["boosted"].setMaxIter(12)}
    train_travel_model(inputs, store, regressors)
    expected = to_sorted_tuples(residual_summary(store.table("held_out")))
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(boosting, "partition_count", lambda num_rows: 2)
    with mock.patch.object(
        RDD, "reduce", autospec=True, side_effect=RDD.reduce
    ) as reduce_spy:
        train_travel_model(inputs, store, regressors)
    assert (
        0
        < reduce_spy.call_count
        < sum(tree.depth for tree in store.load().stages[-1].trees)
    )
    assert_same_rows(residual_summary(store.table("held_out")), expected)


def test_training_data_stores_all_trips_compactly(landing):
    features_df = build_features(add_network(landing).inputs)
    data = TrainingData.of(features_df.coalesce(1))
    assert_same_rows(data.trips, to_sorted_tuples(get_labelled_trips(features_df)))
    assert (data.train_size, data.test_size) == (
        data.training_trips.count(),
        data.test_trips.count(),
    )
    assert (
        0
        < sum(
            Path(urlparse(uri).path).stat().st_size for uri in data.trips.inputFiles()
        )
        < 30 * MEASURED
    )
