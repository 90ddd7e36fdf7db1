"""Tune the depth and number of boosted trees by cross-validation on the training trips."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from railgauge.models.boosting import BoostedRegressor
from railgauge.models.encoding import SEED, fit_encoder
from railgauge.models.regressors import (
    PREDICTION_COL,
    TrainingData,
    default_regressors,
    fit_regressor,
)
from railgauge.operators.trips import LABEL_COLUMN
from railgauge.runtime import run_concurrently

NUM_FOLDS = 3


class Candidate(NamedTuple):
    """Hyperparameters of the boosted model. Their sort order breaks ties: fewer trees, then lower depth."""

    tree_count: int
    max_depth: int

    def regressor(self) -> BoostedRegressor:
        return default_regressors()["boosted"].setParams(
            maxIter=self.tree_count, maxDepth=self.max_depth
        )


CANDIDATES = tuple(Candidate(trees, depth) for trees in (50, 200) for depth in (3, 7))


@dataclass(frozen=True)
class CrossValidationResult:
    """The number of trips in each fold, and each candidate's mean absolute error (MAE) on each fold."""

    fold_sizes: dict[int, int]
    errors: dict[Candidate, dict[int, float]]

    def mean_error(self, candidate: Candidate) -> float:
        return fmean(self.errors[candidate].values())

    @property
    def best(self) -> Candidate:
        return min(
            self.errors, key=lambda candidate: (self.mean_error(candidate), candidate)
        )

    def rows(self) -> list[tuple]:
        """Return one row per candidate and fold: (depth, tree count, fold, fold size, MAE, mean MAE, is best)."""
        return [
            (
                candidate.max_depth,
                candidate.tree_count,
                fold,
                self.fold_sizes[fold],
                error,
                self.mean_error(candidate),
                candidate == self.best,
            )
            for candidate, errors in self.errors.items()
            for fold, error in errors.items()
        ]


def cross_validate(
    data: TrainingData,
    candidates: Sequence[Candidate] = CANDIDATES,
    folds: int = NUM_FOLDS,
) -> CrossValidationResult | None:
    """Run k-fold cross-validation for each candidate. Return ``None`` if any fold is empty.

    A trip's fold depends only on its id. A smaller ensemble is a prefix of a larger one, so only the largest of
    each depth is fitted. The fits run concurrently, and each evaluates all its tree counts in one pass over its fold.
    """
    if folds < 2 or not candidates:
        raise ValueError("Cross-validation needs a candidate and at least two folds")
    trips = data.training_trips.withColumn(
        "fold", pmod(xxhash64("trip_id", lit(SEED)), lit(folds)) + 1
    )
    fold_sizes = dict(sorted(trips.groupBy("fold").count().collect()))
    if len(fold_sizes) < folds:
        return None
    encoder = fit_encoder(data.trips)
    largest_by_depth = {
        candidate.max_depth: candidate for candidate in sorted(candidates)
    }

    def evaluate_fold(depth: int, fold: int) -> dict[int, float]:
        model = fit_regressor(
            largest_by_depth[depth].regressor(),
            trips.filter(col("fold") != fold),
            encoder,
        )
        validation_df = encoder.transform(trips.filter(col("fold") == fold))
        tree_counts = sorted(
            {
                candidate.tree_count
                for candidate in candidates
                if candidate.max_depth == depth
            }
        )
        for count in tree_counts:
            validation_df = (
                model.first(count)
                .transform(validation_df)
                .withColumnRenamed(PREDICTION_COL, f"after_{count}")
            )
        mae_exprs = (
            avg(F.abs(col(LABEL_COLUMN) - col(f"after_{count}")))
            for count in tree_counts
        )
        return dict(zip(tree_counts, validation_df.agg(*mae_exprs).first()))

    fit_args = list(product(largest_by_depth, fold_sizes))
    error_curves = dict(
        zip(
            fit_args,
            run_concurrently(
                trips.sparkSession,
                *(partial(evaluate_fold, *args) for args in fit_args),
            ),
        )
    )
    errors = defaultdict(dict)
    for candidate, fold in product(candidates, fold_sizes):
        errors[candidate][fold] = error_curves[candidate.max_depth, fold][
            candidate.tree_count
        ]
    return CrossValidationResult(fold_sizes, dict(errors))
