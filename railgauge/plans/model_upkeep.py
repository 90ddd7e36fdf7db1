"""Evaluate the active travel-time model on captured measurements and promote a challenger that outperforms it."""

import logging
import time
from datetime import date

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit

from railgauge.models.encoding import fit_encoder
from railgauge.models.evaluation import error_metrics
from railgauge.models.regressors import (
    PREDICTION_COL,
    FittedModel,
    TrainingData,
    default_regressors,
    fit_regressor,
    build_regressor_from_model,
)
from railgauge.models.store import ModelStore
from railgauge.operators import trips
from railgauge.operators.columns import create_small_dataframe
from railgauge.plans.travel_model import build_features, ensure_model, save_best_model
from railgauge.runtime import run_concurrently, repartition_if_small
from railgauge.sources.inputs import TableSource

log = logging.getLogger(__name__)

_RESULTS_SCHEMA = "model_name string, train_size bigint, test_size bigint, mae double, rmse double, is_active boolean"


def refresh_travel_model(
    inputs: TableSource,
    store: ModelStore,
    first_test_date: date,
    source: TableSource | None = None,
    origin: ModelStore | None = None,
) -> DataFrame:
    """Train a challenger and promote it if its MAE beats both the active model and a mean baseline.

    The challenger (``successor`` in the results) uses the active model's algorithm and hyperparameters, and is
    trained on route measurements before ``first_test_date``. All three are evaluated on the remaining measurements,
    because a production model only scores future data. Measurements are read from ``source``, such as a warehouse,
    and default to ``inputs``. If no model is saved, one is first trained on the trips. If ``origin`` is given, that
    model is loaded or trained there and copied to ``store``.

    Two reports are written to the model directory: ``refresh_results``, which is returned and records the decision
    in its notes, and ``unusable_measurements``. The results are empty if there is no model or either split is empty.
    The active model is unchanged if the run is interrupted or the challenger loses.
    """
    spark = store.folder.spark
    stations_df = inputs.read("stations")
    trips_df = trips.measurements_to_trips(
        (source or inputs).read("travel_times"), stations_df
    )
    rejected_table = store.report("unusable_measurements")
    data, _ = run_concurrently(
        spark,
        lambda: TrainingData.split_at(
            build_features(inputs, trips_df.filter(col(trips.LABEL_COLUMN) > 0)),
            first_test_date,
        ),
        lambda: rejected_table.replace(
            trips.rejected_measurements(trips_df, stations_df)
        ),
    )
    prefitted = (
        {}
        if store.exists()
        else _prepare_active_model(inputs, store, origin or store, data)
    )
    results_table = store.report("refresh_results")
    decision = {"first_test_date": str(first_test_date), "active": "current"}
    if not (store.exists() and data.train_size and data.test_size):
        log.warning(
            "Nothing to compare: %d measurements to train on and %d to test",
            data.train_size,
            data.test_size,
        )
        results_table.replace(
            create_small_dataframe(spark, [], _RESULTS_SCHEMA), notes=decision
        )
        return results_table.read()

    active_model = store.load()
    challenger = prefitted.get(store.record()["model_name"]) or _fit_challenger(
        build_regressor_from_model(active_model.stages[-1]), data
    )
    metrics = _compute_test_metrics(
        data, {"current": active_model, "successor": challenger.pipeline}
    )
    if metrics["successor"]["mae"] < min(
        metrics["current"]["mae"], metrics["mean"]["mae"]
    ):
        decision["active"] = "successor"
    rows = [
        (
            name,
            data.train_size,
            data.test_size,
            model_metrics["mae"],
            model_metrics["rmse"],
            name == decision["active"],
        )
        for name, model_metrics in metrics.items()
    ]

    def promote_if_better(_: DataFrame) -> None:
        if decision["active"] == "successor":
            notes = {"refresh": decision | {"errors": metrics}}
            save_best_model(
                store,
                data,
                {store.record()["model_name"]: challenger},
                rejected_table.read(),
                notes,
            )

    # Write the results before promotion and commit them after it, so they never reference a missing model.
    results_table.replace(
        create_small_dataframe(spark, rows, _RESULTS_SCHEMA).coalesce(1),
        notes=decision,
        verify=promote_if_better,
    )
    return results_table.read()


def _prepare_active_model(
    inputs: TableSource, store: ModelStore, origin: ModelStore, data: TrainingData
) -> dict[str, FittedModel]:
    """Activate the model in ``origin``, training it if needed; return challengers prefitted on ``data``, by name.

    Boosting mostly waits on many short Spark jobs, so two concurrent fits take little longer than one. A boosted
    challenger is therefore fitted speculatively during model selection, and goes unused if another algorithm wins.
    """
    regressors, prefitted = default_regressors(), {}
    if data.train_size and data.test_size and not origin.exists():
        _, prefitted["boosted"] = run_concurrently(
            store.folder.spark,
            lambda: ensure_model(inputs, origin, regressors),
            lambda: _fit_challenger(regressors["boosted"], data),
        )
    else:
        ensure_model(inputs, origin)
    if origin is not store and origin.exists():
        store.adopt(origin)
    return prefitted


def _fit_challenger(regressor: Estimator, data: TrainingData) -> FittedModel:
    """Fit the encoder and regressor on the training split only, so newer stations are unseen, as in production."""
    start_time = time.perf_counter()
    encoder = fit_encoder(data.training_trips)
    model = fit_regressor(regressor, data.training_trips, encoder)
    return FittedModel(
        PipelineModel([*encoder.stages, model]), time.perf_counter() - start_time
    )


def _compute_test_metrics(
    data: TrainingData, models: dict[str, PipelineModel]
) -> dict[str, dict[str, float]]:
    """Return the test ``mae`` and ``rmse`` of each model and of a baseline predicting the ``mean`` training label."""
    test_df = repartition_if_small(data.test_trips)
    mean_label = data.training_trips.agg(avg(trips.LABEL_COLUMN)).first()[0]
    predictions = {name: model.transform(test_df) for name, model in models.items()}
    predictions["mean"] = test_df.withColumn(PREDICTION_COL, lit(mean_label))
    metric_actions = (
        df.agg(*error_metrics(PREDICTION_COL)).select("mae", "rmse").first
        for df in predictions.values()
    )
    return {
        name: row.asDict()
        for name, row in zip(
            predictions, run_concurrently(test_df.sparkSession, *metric_actions)
        )
    }
