"""Feature engineering, training and batch inference for the travel-time model."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from railgauge.models.encoding import encode_trips, get_feature_names, fit_vocabulary
from railgauge.models.evaluation import Comparison
from railgauge.models.regressors import (
    PREDICTION_COL,
    FittedModel,
    TrainingData,
    default_regressors,
    fit_models,
    predict_with_models,
)
from railgauge.models.store import ModelError, ModelStore
from railgauge.models.tuning import CANDIDATES, NUM_FOLDS, Candidate, cross_validate
from railgauge.operators import trips
from railgauge.operators.columns import create_small_dataframe
from railgauge.runtime import checkpoint, run_concurrently, repartition_if_small
from railgauge.sources.inputs import TableSource
from railgauge.sources.schemas import get_schema, verify_schema
from railgauge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Schemas of the tables that a training run saves with its model.
RUN_TABLES = {
    "comparison": """
        model_name string, mae double, rmse double, r2 double, train_size bigint, test_size bigint,
        n_features int, is_best boolean, fit_seconds double""",
    "held_out": f"trip_id bigint, {trips.LABEL_COLUMN} double, model_name string, {PREDICTION_COL} double",
    "importances": "model_name string, feature string, importance double",
    "rejected_trips": "trip_id bigint, origin string, destination string, reject_reason string",
}
# Schema of the additional ``fold_errors`` table saved by a tuning run.
_CV_RESULTS_SCHEMA = """
    max_depth int, tree_count int, fold int, validation_size bigint, mae double, cv_mae double, is_best boolean"""


def build_features(inputs: TableSource, journeys: DataFrame | None = None) -> DataFrame:
    """Build features for ``journeys`` (default: all trips) using the stations and holidays in ``inputs``."""
    journeys = inputs.read("trips") if journeys is None else journeys
    return trips.trip_features(
        journeys, inputs.read("stations"), inputs.read("public_holidays")
    )


def write_trip_features(inputs: TableSource, warehouse: Warehouse) -> DataFrame:
    """Write the feature table and a separate table of rejected trips with their reject reasons."""
    features_mart = warehouse.mart("trip_features")
    rejected_mart = warehouse.mart("rejected_trips")
    run_concurrently(
        warehouse.spark,
        lambda: features_mart.replace(build_features(inputs)),
        lambda: rejected_mart.replace(_rejected_trips(inputs)),
    )
    return features_mart.read()


def encode_features(inputs: TableSource, warehouse: Warehouse) -> DataFrame:
    """Encode every valid trip and write the index-to-name mapping to the ``feature_names`` mart."""
    features = build_features(inputs)
    vocabulary = fit_vocabulary(trips.filter_labeled(features))
    names_df = create_small_dataframe(
        warehouse.spark,
        list(enumerate(get_feature_names(vocabulary))),
        "position int, feature string",
    )
    warehouse.mart("feature_names").replace(names_df)
    return encode_trips(features, vocabulary)


def train_travel_model(
    inputs: TableSource,
    store: ModelStore,
    regressors: Mapping[str, Estimator] | None = None,
) -> DataFrame:
    """Fit the regressors, save the one with the lowest test MAE and return the model comparison.

    If the training or test set is empty, nothing is saved and the result is empty.
    """
    data = TrainingData.of(build_features(inputs))
    if not (data.train_size and data.test_size):
        log.warning(
            "Too few measured trips: %d to train on and %d to test",
            data.train_size,
            data.test_size,
        )
        return create_small_dataframe(store.folder.spark, [], RUN_TABLES["comparison"])
    save_best_model(
        store,
        data,
        fit_models(data, regressors or default_regressors()),
        _rejected_trips(inputs),
    )
    return store.table("comparison")


def tune_travel_model(
    inputs: TableSource,
    store: ModelStore,
    candidates: Sequence[Candidate] = CANDIDATES,
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Cross-validate boosted models, refit the best on the full training set, then evaluate and save it.

    Returns the error per candidate and fold, plus ``test_mae`` for the best candidate. If any fold or the test
    set is empty, nothing is saved and the result is empty.
    """
    spark = store.folder.spark
    data = TrainingData.of(build_features(inputs))
    cv_result = cross_validate(data, candidates, folds) if data.test_size else None
    if cv_result is None:
        log.warning("Too few measured trips for %d folds and a test", folds)
        return create_small_dataframe(
            spark, [], f"{_CV_RESULTS_SCHEMA}, test_mae double"
        )
    cv_metadata = {
        "settings": cv_result.best._asdict(),
        "folds": folds,
        "cv_mae": cv_result.mean_error(cv_result.best),
    }
    fold_errors = create_small_dataframe(
        spark, cv_result.rows(), _CV_RESULTS_SCHEMA
    ).coalesce(1)
    refitted_models = fit_models(data, {"boosted": cv_result.best.regressor()})
    save_best_model(
        store,
        data,
        refitted_models,
        _rejected_trips(inputs),
        cv_metadata,
        fold_errors=fold_errors,
    )
    test_mae = when(col("is_best"), store.record()["metrics"]["mae"])
    return store.table("fold_errors").withColumn("test_mae", test_mae)


def _rejected_trips(inputs: TableSource) -> DataFrame:
    return trips.rejected_trips(inputs.read("trips"), inputs.read("stations"))


def save_best_model(
    store: ModelStore,
    data: TrainingData,
    models: Mapping[str, FittedModel],
    rejected_df: DataFrame,
    extra_metadata: dict | None = None,
    **extra_tables: DataFrame,
) -> None:
    """Save the model with the lowest test error as the active model, with its metadata and :data:`RUN_TABLES`."""
    spark = store.folder.spark
    test_predictions = checkpoint(
        predict_with_models(repartition_if_small(data.test_trips), models)
    )
    comparison = Comparison.of(models, data, test_predictions)
    best_model = models[comparison.best].pipeline
    tables = {
        "comparison": create_small_dataframe(
            spark, comparison.rows(), RUN_TABLES["comparison"]
        ),
        "held_out": test_predictions.filter(col("model_name") == comparison.best),
        "importances": create_small_dataframe(
            spark, comparison.best_tree_importances(), RUN_TABLES["importances"]
        ),
        "rejected_trips": rejected_df,
    }
    metadata = comparison.record() | (extra_metadata or {})
    store.save(
        best_model,
        metadata,
        tables | extra_tables,
        lambda reloaded: _verify_same_predictions(best_model, reloaded, data),
    )


def _verify_same_predictions(
    fitted: PipelineModel, reloaded: PipelineModel, data: TrainingData
) -> None:
    expected = fitted.transform(data.test_trips).select(
        *data.trips.columns, col(PREDICTION_COL).alias("expected")
    )
    if (
        not reloaded.transform(expected)
        .filter(col(PREDICTION_COL) != col("expected"))
        .isEmpty()
    ):
        raise ModelError("The model predicts other values after being saved and loaded")


def read_run_table(store: ModelStore, name: str) -> DataFrame:
    """Read one of the active model's :data:`RUN_TABLES`, or return an empty DataFrame if no model is saved."""
    return (
        store.table(name)
        if store.exists()
        else create_small_dataframe(store.folder.spark, [], RUN_TABLES[name])
    )


def ensure_model(
    inputs: TableSource,
    store: ModelStore,
    regressors: Mapping[str, Estimator] | None = None,
) -> None:
    """Train and save a model if the store does not already have one."""
    if not store.exists():
        train_travel_model(inputs, store, regressors)


def predict_travel_times(
    inputs: TableSource, store: ModelStore, warehouse: Warehouse
) -> DataFrame:
    """Write predictions for unlabeled trips, routing those that cannot be scored to a separate mart."""
    ensure_model(inputs, store)
    unlabeled = trips.filter_unlabeled(inputs.read("trips"))
    scored = store.score(build_features(inputs, repartition_if_small(unlabeled)))
    predictions = scored.select(
        "trip_id",
        "origin",
        "destination",
        "trip_date",
        "trip_hour",
        "distance_km",
        PREDICTION_COL,
    )
    predictions_mart = warehouse.mart("travel_time_predictions")
    unscorable_mart = warehouse.mart("unscorable_trips")
    run_concurrently(
        warehouse.spark,
        lambda: predictions_mart.replace(predictions),
        lambda: unscorable_mart.replace(
            trips.rejected_trips(unlabeled, inputs.read("stations"))
        ),
    )
    return predictions_mart.read()


def score_journeys(
    journeys: DataFrame, inputs: TableSource, store: ModelStore, warehouse: Warehouse
) -> DataFrame:
    """Score caller-supplied journeys with the saved model and write a prediction or reject reason for each.

    ``journeys`` must match the declared ``journeys`` schema and needs no label. Only stations and holidays are
    read from ``inputs``, unless a model has to be trained first.
    """
    verify_schema("journeys", journeys.schema)
    ensure_model(inputs, store)
    request_cols = get_schema("journeys").names[1:]
    requests = repartition_if_small(
        journeys.selectExpr(
            "request_id AS trip_id",
            *request_cols,
            f"double(NULL) AS {trips.LABEL_COLUMN}",
        )
    )
    scored = store.score(build_features(inputs, requests))
    rejected = trips.resolve_trip_stations(requests, inputs.read("stations")).filter(
        "reject_reason IS NOT NULL"
    )
    estimates_mart = warehouse.mart("journey_estimates")
    rejected_mart = warehouse.mart("rejected_journeys")
    run_concurrently(
        warehouse.spark,
        lambda: estimates_mart.replace(
            scored.selectExpr(
                "trip_id AS request_id", *request_cols, "distance_km", PREDICTION_COL
            )
        ),
        lambda: rejected_mart.replace(
            rejected.selectExpr("trip_id AS request_id", *request_cols, "reject_reason")
        ),
    )
    return estimates_mart.read().unionByName(
        rejected_mart.read(), allowMissingColumns=True
    )
