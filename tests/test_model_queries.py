"""Tests that each query trains its full-size models from scratch in fewer Spark jobs than the boosted model has trees."""

import pandas as pd
import pytest

from railgauge.queries import trips
from tests import journeys


@pytest.fixture
def run(spark, landing):
    journeys.add_network(landing)

    def run_query(query) -> pd.DataFrame:
        with journeys.fewer_jobs_than(spark, 200):
            return query(spark, landing.path).toPandas()

    return run_query


def test_training_compares_all_three_models_on_all_trips(run):
    pdf = run(trips.train_travel_model)
    assert (
        sorted(pdf.model_name) == ["boosted", "forest", "linear"]
        and (pdf.r2 > 0.9).all()
    )
    assert set(pdf.train_size + pdf.test_size) == {journeys.MEASURED}


def test_tuning_scores_every_candidate_on_every_fold(run):
    pdf = run(trips.tune_travel_model)
    mean_mae = pdf.groupby(["max_depth", "tree_count"]).mae.mean()
    assert (
        len(pdf) == 12 and pdf.is_best.sum() == 3 and mean_mae[3, 200] < mean_mae[3, 50]
    )


def test_feature_importance_ranks_distance_first(run):
    pdf = run(trips.feature_importance).sort_values("importance_rank")
    assert len(pdf) == 15 and list(pdf.feature[:2]) == ["distance_km", "trip_hour"]
    assert (pdf.importance >= 0).all() and 0.99 < pdf.importance.sum() <= 1


def test_every_pending_trip_gets_a_prediction(run):
    pdf = run(trips.predict_travel_time)
    assert (
        len(pdf) == journeys.AWAITING and pdf.predicted_min.corr(pdf.distance_km) > 0.9
    )


def test_residual_histogram_counts_every_test_trip(run):
    pdf = run(trips.residual_histogram)
    assert (
        len(pdf) == 50
        and pdf.trip_count.sum() == (run(trips.split_train_test).split == "test").sum()
    )


def test_residuals_are_small_and_unbiased(run):
    (summary,) = run(trips.residual_summary).itertuples()
    assert abs(summary.mean_residual) < summary.stddev_residual / 2 < 0.5


def test_every_captured_journey_is_scored(run):
    pdf = run(trips.score_journeys)
    assert (
        pdf.predicted_min.count() == journeys.CAPTURED
        and pdf.predicted_min.corr(pdf.distance_km) > 0.9
    )


def test_retrained_model_is_promoted_when_journeys_become_slower(run):
    pdf = run(trips.refresh_travel_model)
    assert list(pdf.model_name[pdf.is_active]) == ["successor"]
    assert set(pdf.train_size + pdf.test_size) == {journeys.CAPTURED}
