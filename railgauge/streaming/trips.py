"""Streaming job that predicts travel times for unlabeled trips."""

from pyspark.sql import DataFrame

from railgauge.models.regressors import PREDICTION_COL
from railgauge.models.store import ModelStore
from railgauge.operators.trips import filter_unlabeled, rejected_trips
from railgauge.plans.travel_model import build_features
from railgauge.sources.inputs import InputFolder
from railgauge.sources.warehouse import Warehouse
from railgauge.streaming.runner import run_available_now


def stream_score_trips(
    inputs: InputFolder,
    store: ModelStore,
    warehouse: Warehouse,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score new trips with the saved model and append each prediction or reject reason to ``scored_trips``.

    The job is stateless, and Spark's file sink makes the append exactly-once.
    """
    unlabeled_df = filter_unlabeled(inputs.stream("trips", files_per_batch))
    scored_df = store.score(build_features(inputs, unlabeled_df)).select(
        "trip_id", PREDICTION_COL
    )
    rejected_df = rejected_trips(unlabeled_df, inputs.read("stations")).select(
        "trip_id", "reject_reason"
    )
    results_df = scored_df.unionByName(rejected_df, allowMissingColumns=True)

    target = warehouse.root / "scored_trips"
    run_available_now(
        results_df.writeStream.format("parquet").option("path", target.path), target
    )
    return warehouse.spark.read.schema(results_df.schema).parquet(target.path)
