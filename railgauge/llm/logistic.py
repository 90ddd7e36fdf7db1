"""Sparse logistic regression with non-negative weights, trained with projected Adam on the executors.

Regularization drives a feature's weight to zero if it only ever co-occurs with stronger features.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railgauge.llm.arrays import make_list_array, lengths_to_offsets, offsets_to_run_ids
from railgauge.llm.shards import summed
from railgauge.runtime import checkpoint, checkpoint_and_measure

EXAMPLES_SCHEMA = "features array<int>, values array<double>"
TRAINING_STEPS = 600
MAX_ENTRIES_PER_TASK = 2_000_000

_STEPS_PER_ROUND = 25
_L1_PENALTY = 0.05
_L2_PENALTY = 0.01
_BIAS_PENALTY = 10.0
# Gradients are summed as fixed-point integers so that the result does not depend on how the examples are partitioned.
_FIXED_POINT_SCALE = 2**32


def sigmoid(logit: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logit / 2)


def _accumulate_gradients(
    totals: np.ndarray, batch: pa.RecordBatch, fitted: np.ndarray
) -> np.ndarray:
    """Add a batch's loss gradient to ``totals``, which has one element per weight followed by one for the bias."""
    row_ids = offsets_to_run_ids(batch["features"].offsets.to_numpy())
    feature_ids = batch["features"].flatten().to_numpy()
    values = batch["values"].flatten().to_numpy()
    predictions = sigmoid(
        fitted[-1] + np.bincount(row_ids, values * fitted[feature_ids], len(batch))
    )
    errors = (
        (predictions - batch["label"].to_numpy())
        * batch["weight"].to_numpy()
        * _FIXED_POINT_SCALE
    )
    np.add.at(totals, feature_ids, (values * errors[row_ids]).astype(np.int64))
    totals[-1] += errors.astype(np.int64).sum()
    return totals


def _run_gradient_descent(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    state: np.ndarray,
    step_range: range,
    total_steps: int,
) -> np.ndarray:
    """Run the Adam steps in ``step_range``. ``state`` stacks the parameters and the gradient's two moment estimates."""
    fitted, first_moment, second_moment = state.copy()
    for step in step_range:
        penalties = np.append(
            _L1_PENALTY + _L2_PENALTY * fitted[:-1], _BIAS_PENALTY * fitted[-1]
        )
        gradient = gradient_fn(fitted) / _FIXED_POINT_SCALE + penalties
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        fitted -= (
            0.2
            * (1 - step / total_steps)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        fitted[:-1] = np.maximum(fitted[:-1], 0)
    return np.stack((fitted, first_moment, second_moment))


def _merge_duplicate_examples(examples: DataFrame) -> tuple[DataFrame, int]:
    merged = examples.groupBy("label", "features", "values").agg(
        F.sum("weight").alias("weight")
    )
    return checkpoint_and_measure(merged, "sum(size(features) + 1)")


def _keep_active_features(examples: DataFrame, is_active: np.ndarray) -> DataFrame:
    def filter_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask, offsets = (
                is_active[batch["features"].flatten().to_numpy()],
                batch["features"].offsets.to_numpy(),
            )
            offsets = lengths_to_offsets(mask)[offsets - offsets[0]]
            filtered = {
                name: make_list_array(offsets, batch[name].flatten().to_numpy()[mask])
                for name in ("features", "values")
            }
            yield pa.record_batch(
                {"label": batch["label"], **filtered, "weight": batch["weight"]}
            )

    return examples.mapInArrow(filter_features, examples.schema.toNullable())


def _fit_in_single_task(
    examples: DataFrame, state: np.ndarray, first_step: int, total_steps: int
) -> np.ndarray:
    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full_batch = pa.concat_batches(list(batches))
        remaining_steps = range(first_step, total_steps)
        fitted, *_ = _run_gradient_descent(
            lambda params: _accumulate_gradients(
                np.zeros(len(params), np.int64), full_batch, params
            ),
            state,
            remaining_steps,
            total_steps,
        )
        yield pa.record_batch({"fitted": fitted})

    return (
        examples.coalesce(1)
        .mapInArrow(fit_partition, "fitted double")
        .toArrow()["fitted"]
        .to_numpy()
    )


def _fit_distributed(
    examples: DataFrame, state: np.ndarray, total_steps: int, task_entries: int
) -> np.ndarray:
    """Run one Spark job per step until the active features (those not converged to zero) fit in a single task.

    The single-task solution is accepted only if, on the full dataset, no excluded feature would improve the
    objective with a positive weight.
    """

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        return summed(
            examples,
            lambda totals, batch: _accumulate_gradients(totals, batch, params),
            len(params),
        )

    step = 0
    while total_steps - step > _STEPS_PER_ROUND:
        state = _run_gradient_descent(
            compute_gradient, state, range(step, step + _STEPS_PER_ROUND), total_steps
        )
        step = step + _STEPS_PER_ROUND
        weights, mean_gradients, _ = state[:, :-1]
        is_active = (weights > 0) | (mean_gradients < 0)
        active_examples, n_entries = _merge_duplicate_examples(
            _keep_active_features(examples, is_active)
        )
        if n_entries <= task_entries:
            fitted = _fit_in_single_task(active_examples, state, step, total_steps)
            if np.all(
                compute_gradient(fitted)[:-1][~is_active] / _FIXED_POINT_SCALE
                + _L1_PENALTY
                >= 0
            ):
                return fitted
    return _run_gradient_descent(
        compute_gradient, state, range(step, total_steps), total_steps
    )[0]


def fit_logistic_regression(
    examples: DataFrame,
    n_features: int,
    total_steps: int = TRAINING_STEPS,
    task_entries: int = MAX_ENTRIES_PER_TASK,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias fitted to non-empty ``examples`` (``label``, ``weight``, ``features``, ``values``).

    Duplicate examples are merged first. If the result fits in one task, that task runs every step; otherwise each
    step's gradient is aggregated across tasks. Both paths converge to the same optimum, and no examples are
    collected to the driver.
    """
    (merged, n_entries), state = _merge_duplicate_examples(examples), np.zeros(
        (3, n_features + 1)
    )
    if n_entries <= task_entries:
        fitted = _fit_in_single_task(merged, state, 0, total_steps)
    else:
        partitioned = checkpoint(
            merged.repartition(math.ceil(n_entries / task_entries))
        )
        fitted = _fit_distributed(partitioned, state, total_steps, task_entries)
    return fitted[:-1], float(fitted[-1])
