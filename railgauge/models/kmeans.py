"""The best of several k-means starts, each seeded from and fitted to all the points by MLlib."""

import logging
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, avg, expr

from railgauge.runtime import checkpoint, run_concurrently

log = logging.getLogger(__name__)

NUM_STARTS = 10
SEED = 42
MAX_ITERATIONS = 300

# A fit has converged when no centre moves further than this, in standard deviations.
_TOLERANCE = 0.005
_POINTS_PER_PARTITION = 100_000


@dataclass(frozen=True)
class Clustering:
    """A fit's centres, in descending order of their members' mean in the first feature."""

    centres: np.ndarray
    inertia: float
    point_count: int
    converged: bool

    @property
    def k(self) -> int:
        return len(self.centres)


def fit_best_clusterings(
    points: DataFrame,
    sizes: Iterable[int],
    starts: int = NUM_STARTS,
    seed: int = SEED,
    most_passes: int = MAX_ITERATIONS,
) -> dict[int, Clustering]:
    """The best of ``starts`` fits for each k in ``sizes``; none without points.

    ``points`` has one standardised column per feature. With fewer than k distinct points, each of them becomes
    a centre and the fit has fewer than k. A fit depends on the points, its k and the seed, and not on the other
    sizes or the cluster. One that is still moving after ``most_passes`` is logged and marked as not ``converged``.
    """
    features, count = points.columns, points.count()
    if not count:
        return {}
    # MLlib seeds each partition, so the layout must follow from the data alone. Numbering the copies of a point
    # lets a frequent one be spread as well.
    copies = points.groupBy(*features).count()
    copies = copies.withColumn(
        "part", expr(f"explode(sequence(0, count - 1, {_POINTS_PER_PARTITION}))")
    )
    laid_out = copies.repartition(
        math.ceil(count / _POINTS_PER_PARTITION), *features, "part"
    )
    copy = expr(
        f"explode(sequence(part + 1, least(part + {_POINTS_PER_PARTITION}, count)))"
    )
    points = (
        laid_out.sortWithinPartitions(*features, "part")
        .select(*features, copy)
        .select(*features)
    )
    points = checkpoint(
        points.withColumn("features", array_to_vector(array(*features)))
    )

    def fit(k: int, start: int) -> tuple[float, bool, KMeansModel]:
        model = KMeans(
            k=k, seed=seed + start, tol=_TOLERANCE, maxIter=most_passes + 1
        ).fit(points)
        return (
            round(model.summary.trainingCost, 6),
            model.summary.numIter <= most_passes,
            model,
        )

    def best(k: int) -> Clustering:
        fits = run_concurrently(
            points.sparkSession, *(partial(fit, k, start) for start in range(starts))
        )
        if moving := sum(not converged for _, converged, _ in fits):
            log.warning(
                "%d of %d starts for k = %d did not converge in %d passes",
                moving,
                starts,
                k,
                most_passes,
            )
        _, converged, model = min(fits, key=lambda fitted: fitted[0])
        centres = np.array(model.clusterCenters())
        members = assign_clusters(points, features, centres).groupBy("cluster")
        totals = sorted(
            members.agg(-avg(features[0]), F.sum("squared_distance")).collect(),
            key=lambda row: row[1],
        )
        return Clustering(
            centres[[row[0] for row in totals]],
            sum(row[2] for row in totals),
            count,
            converged,
        )

    return {k: best(k) for k in sizes}


def assign_clusters(
    rows: DataFrame, features: Sequence[str], centres: np.ndarray
) -> DataFrame:
    """Add ``cluster``, the position of the nearest centre, and the ``squared_distance`` to it."""

    def squared_distance(centre: list[float]) -> str:
        return " + ".join(
            f"pow({name} - {value!r}D, 2)" for name, value in zip(features, centre)
        )

    distances = expr(f"array({', '.join(map(squared_distance, centres.tolist()))})")
    nearest = array_position(distances, array_min(distances)).cast("int") - 1
    return rows.withColumns(
        {"cluster": nearest, "squared_distance": array_min(distances)}
    )
