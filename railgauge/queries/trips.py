"""Queries for trip features, trip statistics and travel-time models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from railgauge.models import evaluation
from railgauge.models.regressors import (
    default_regressors,
    fit_and_predict,
    get_labelled_trips,
)
from railgauge.models.store import ModelStore
from railgauge.operators import trips
from railgauge.plans import model_upkeep, travel_model
from railgauge.queries.context import set_up_run
from railgauge.runtime import new_workspace_path, get_shared_folder
from railgauge.sources.inputs import InputFolder
from railgauge.streaming import trips as trip_stream

FIRST_TEST_DATE = date(2026, 7, 1)


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return travel_model.build_features(InputFolder(spark, data_dir))


def _fit(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    return fit_and_predict(
        _load_features(spark, data_dir), default_regressors()[model_name]
    )


def _get_model_store(inputs: InputFolder) -> ModelStore:
    """Return this application's model store, keyed by a fingerprint of the input files.

    Predictions and diagnostics read the saved model, so they all reflect the same training run.
    """
    fingerprint = inputs.fingerprint("trips", "stations", "public_holidays")
    return ModelStore(
        inputs.spark, f"{get_shared_folder(inputs.spark)}/travel-model-{fingerprint}"
    )


def _read_training_result(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    inputs = InputFolder(spark, data_dir)
    store = _get_model_store(inputs)
    travel_model.ensure_model(inputs, store)
    return travel_model.read_run_table(store, table)


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of calendar and route features shared by training and scoring."""
    return travel_model.write_trip_features(*set_up_run(spark, data_dir))


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that are invalid for training or scoring, with their rejection reasons."""
    inputs = InputFolder(spark, data_dir)
    return trips.rejected_trips(inputs.read("trips"), inputs.read("stations"))


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, date range and travel-time range of the labelled trips."""
    return trips.trip_summary(InputFolder(spark, data_dir).read("trips"))


def travel_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean travel time by rush-hour flag, by weekend flag and by hour of day."""
    return trips.travel_time_profile(InputFolder(spark, data_dir).read("trips"))


def condition_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rush-hour increase and the weekend decrease in mean travel time."""
    return trips.condition_effects(InputFolder(spark, data_dir).read("trips"))


def travel_time_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise travel time by distance band, with and without an interchange."""
    return trips.travel_time_by_distance(_load_features(spark, data_dir))


def rule_based_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each trip's travel time with the rule-based baseline, which needs no training."""
    estimates = trips.with_rule_estimate(_load_features(spark, data_dir))
    return estimates.select(
        "trip_id", "base_minutes", "multiplier", "estimated_min", trips.LABEL_COLUMN
    )


def rule_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rule-based baseline on labelled trips, overall and per origin line."""
    return evaluation.rule_baseline_metrics(_load_features(spark, data_dir))


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each trip as the model's ordered features, one-hot encoding the known stations and lines."""
    return travel_model.encode_features(*set_up_run(spark, data_dir))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 train/test split of the labelled trips."""
    return get_labelled_trips(_load_features(spark, data_dir)).select(
        "trip_id", "trip_date", "split"
    )


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model on the training set and return predictions for all labelled trips."""
    return _fit(spark, data_dir, "linear")


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the training set and return predictions for all labelled trips."""
    return _fit(spark, data_dir, "forest")


def fit_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees on the training set and return predictions for all labelled trips."""
    return _fit(spark, data_dir, "boosted")


def train_travel_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three regressors from scratch, compare them on held-out trips and save the best."""
    inputs = InputFolder(spark, data_dir)
    return travel_model.train_travel_model(inputs, _get_model_store(inputs)).drop(
        "fit_seconds"
    )


def predict_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the unlabelled trips with the saved model, training one first if none exists."""
    inputs, warehouse = set_up_run(spark, data_dir)
    return travel_model.predict_travel_times(
        inputs, _get_model_store(inputs), warehouse
    )


def score_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each route measurement to a journey and return the saved model's prediction or a rejection reason."""
    inputs, warehouse = set_up_run(spark, data_dir)
    journeys = trips.measurements_to_journeys(
        inputs.read("travel_times"), inputs.read("stations")
    )
    return travel_model.score_journeys(
        journeys, inputs, _get_model_store(inputs), warehouse
    )


def tune_travel_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate four boosted models, save the best, and return all CV errors plus its test error."""
    return travel_model.tune_travel_model(
        InputFolder(spark, data_dir), ModelStore(spark, new_workspace_path(spark))
    )


def refresh_travel_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved model, a challenger and a mean baseline on recent measurements, and flag the active model.

    The run uses its own copy of the saved model, so other queries still use the one trained on trips.
    """
    inputs = InputFolder(spark, data_dir)
    shared_store = _get_model_store(inputs)
    run_store = ModelStore(spark, new_workspace_path(spark))
    return model_upkeep.refresh_travel_model(
        inputs, run_store, FIRST_TEST_DATE, origin=shared_store
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 features by importance for the best tree model in the saved training run."""
    return evaluation.top_features(
        _read_training_result(spark, data_dir, "importances")
    )


def residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the bias and spread of the saved model's residuals on held-out trips."""
    return evaluation.residual_summary(
        _read_training_result(spark, data_dir, "held_out")
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the saved model's residuals on held-out trips in 50 equal-width bins."""
    return evaluation.residual_histogram(
        _read_training_result(spark, data_dir, "held_out")
    )


def stream_score_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a linear model, then score the unlabelled trips as a stream, exactly once each."""
    inputs, warehouse = set_up_run(spark, data_dir)
    store = ModelStore(spark, new_workspace_path(spark))
    travel_model.train_travel_model(
        inputs, store, {"linear": default_regressors()["linear"]}
    )
    return trip_stream.stream_score_trips(inputs, store, warehouse)
