"""Gradient-boosted trees with squared-error loss, fitted on one aggregated row (cell) per feature combination."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.ml.param.shared import HasMaxIter, HasStepSize
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from railgauge.models import ensembles
from railgauge.models.bundles import (
    NODES_PER_WORD,
    FeatureBundle,
    encode_box_bitmasks,
    compute_cell_bitmasks,
    box_histograms,
    bitmasks_to_box_indices,
    sum_box_values,
    bundle_features,
    downcast_counts,
)
from railgauge.models.ensembles import (
    ROWS_PER_TASK,
    EnsembleModel,
    EnsembleParams,
    EnsembleRegressor,
)
from railgauge.models.trees import Binning, Tree
from railgauge.runtime import checkpoint_and_measure, freeze_worker_gc

TREES_PER_CHECKPOINT = 20
# Launching a task and merging its histograms takes about as long as scanning this many bundled cells.
_CELLS_PER_INITIAL_PARTITION = 200_000
# Beyond this depth, traversing a tree is faster than testing all of its leaves.
_MAX_DEPTH_FOR_BOXES = 7

# Maps node boxes to histograms of weights and residual sums, indexed by node and bin.
_HistogramFn = Callable[[np.ndarray], np.ndarray]


class _ResidualBlock(NamedTuple):
    """The cells of one partition, with the trip count and residual sum of each."""

    bundles: list[FeatureBundle]
    weights: np.ndarray
    sums: np.ndarray


class _BoostingParams(EnsembleParams, HasMaxIter, HasStepSize):
    """Boosting parameters: ``maxIter`` is the number of trees and ``stepSize`` is the learning rate."""


class BoostedModel(EnsembleModel, _BoostingParams):
    """An additive ensemble in which each tree is fitted to the residuals of the preceding trees."""

    _shared_leaves: Broadcast | None = None

    def first(self, count: int) -> "BoostedModel":
        """Return the model truncated to its first ``count`` trees, equivalent to fitting with ``maxIter=count``."""
        return self._copyValues(BoostedModel(self.trees[:count])).setParams(
            maxIter=count
        )

    def _sum_of_trees(self, spark: SparkSession) -> Callable[[np.ndarray], np.ndarray]:
        """Build a predictor that finds a row's leaves in all trees at once by ANDing the bitmasks of its bins."""
        if any(tree.depth > _MAX_DEPTH_FOR_BOXES for tree in self.trees):
            return super()._sum_of_trees(spark)
        if self._shared_leaves is None:
            words, values = zip(
                *(chunk for tree in self.trees for chunk in _encode_leaves(tree))
            )
            self._shared_leaves = spark.sparkContext.broadcast(
                (np.column_stack(words), np.stack(values))
            )
        leaves = self._shared_leaves
        binning = self.trees[0].binning
        return lambda bins: sum_box_values(
            *leaves.value, bundle_features(bins, binning)
        )


class BoostedRegressor(EnsembleRegressor, _BoostingParams):
    """Follows MLlib's ``GBTRegressor``: fits the first tree to the labels and later trees to the loss gradient."""

    def setMaxIter(self, value: int) -> "BoostedRegressor":
        return self._set(maxIter=value)

    def _fit(self, dataset: DataFrame) -> BoostedModel:
        input_cols = self.getInputCols()
        totals = dataset.groupBy(*input_cols).agg(
            F.count("*").alias("weight"), F.sum(self.getLabelCol()).alias("total")
        )
        cells, n_cells = checkpoint_and_measure(totals, "count(*)")
        binning = self._binning(cells, col("weight"))
        # A single partition needs no histogram merging, which saves one Spark job per level of each tree.
        is_small = n_cells <= ROWS_PER_TASK
        partitioned = (
            cells.coalesce(1)
            if is_small
            else cells.repartition(partition_count(n_cells), *input_cols)
        )
        # Sort by hash: in feature order, consecutive rows would update the same bin and stall on each other's writes.
        partitioned = partitioned.sortWithinPartitions(xxhash64(*input_cols))
        blocks = self._blocks(partitioned, binning, col("weight"), col("total"))
        blocks = blocks.map(
            lambda block: _ResidualBlock(
                bundle_features(block[0], binning), downcast_counts(block[1]), block[2]
            )
        )
        boost_args = (
            binning,
            self.getOrDefault(self.maxDepth),
            self.getMaxIter(),
            self.getStepSize(),
        )
        if is_small:
            trees = blocks.flatMap(
                lambda block: _boost_local(block, *boost_args)
            ).collect()
        else:
            trees = list(_boost_distributed(blocks, *boost_args))
        return self._copyValues(BoostedModel(trees))


def partition_count(cells: int) -> int:
    return ensembles.partition_count(cells, _CELLS_PER_INITIAL_PARTITION)


def _scale_tree(tree: Tree, number: int, step_size: float) -> Tree:
    """Scale every tree after the first in place. The negative gradient of the squared error is twice the residual."""
    if number:
        tree.value *= 2 * step_size
        tree.gains *= 4
    return tree


def _encode_leaves(tree: Tree) -> list[tuple[np.ndarray, np.ndarray]]:
    """Encode the leaves in chunks, each as per-bin bitmasks and zero-padded leaf values indexed by bit."""
    boxes, values = tree.leaf_boxes()
    chunks = (
        slice(start, start + NODES_PER_WORD)
        for start in range(0, len(boxes), NODES_PER_WORD)
    )
    return [
        (
            encode_box_bitmasks(boxes[chunk]),
            np.pad(values[chunk], (0, NODES_PER_WORD + 1 - len(values[chunk]))),
        )
        for chunk in chunks
    ]


def _update_residuals(
    leaves: list[tuple[np.ndarray, np.ndarray]], block: _ResidualBlock
) -> _ResidualBlock:
    predictions = sum(
        values.take(
            bitmasks_to_box_indices(compute_cell_bitmasks(words, block.bundles))
        )
        for words, values in leaves
    )
    return block._replace(sums=block.sums - block.weights * predictions)


def _compute_local_histograms(block: _ResidualBlock, boxes: np.ndarray) -> np.ndarray:
    return box_histograms(encode_box_bitmasks(boxes), len(boxes), *block)


def _compute_partial_histograms(
    words: np.ndarray, count: int, block: _ResidualBlock
) -> np.ndarray:
    freeze_worker_gc()
    return box_histograms(words, count, *block)


def _compute_distributed_histograms(blocks: RDD, boxes: np.ndarray) -> np.ndarray:
    return blocks.map(
        partial(_compute_partial_histograms, encode_box_bitmasks(boxes), len(boxes))
    ).reduce(np.add)


def _grow_tree(
    histogram_fn: _HistogramFn, binning: Binning, depth: int
) -> tuple[Tree, np.ndarray]:
    """Grow a tree using histogram subtraction: aggregate the smaller child and derive its sibling from the parent.

    Returns the tree and the per-bin sums of its predictions before the last level of splits.
    """
    tree = Tree(binning, depth)
    root_box = np.ones((1, binning.starts[-1]), bool)
    stack = [(np.array([0]), 0, root_box, histogram_fn(root_box))]
    prediction_sums = np.zeros(binning.starts[-1])
    while stack:
        nodes, level, boxes, histograms = stack.pop()
        children, (weights, _) = tree.split(nodes, level, histograms)
        should_expand = np.isin(tree.child[nodes], children)
        prediction_sums += (tree.value[nodes, None] * histograms[0])[
            ~should_expand
        ].sum(axis=0)
        if not len(children):
            continue
        boxes = tree.halves(nodes[should_expand], boxes[should_expand])
        smaller_idx = np.arange(0, len(children), 2) + (weights[1::2] < weights[::2])
        child_histograms = np.empty((2, *boxes.shape))
        child_histograms[:, smaller_idx] = histogram_fn(boxes[smaller_idx])
        child_histograms[:, smaller_idx ^ 1] = (
            histograms[:, should_expand] - child_histograms[:, smaller_idx]
        )
        # Zero out rounding errors left by the subtraction in empty bins.
        child_histograms[1] *= child_histograms[0] > 0
        for start in range(0, len(children), NODES_PER_WORD):
            chunk = slice(start, start + NODES_PER_WORD)
            stack.append(
                (children[chunk], level + 1, boxes[chunk], child_histograms[:, chunk])
            )
    return tree, prediction_sums


def _grow_speculatively(
    histogram_fn: _HistogramFn, guess: Tree, depth: int, learning_rate: float
) -> tuple[Tree, Tree]:
    """Grow a tree, aggregating the root as the children of a guessed split to save a Spark job if the guess is right.

    The guess never affects which split is chosen. Returns the tree and the guess for the next tree, whose
    residuals are reduced by ``learning_rate`` times this tree's predictions.
    """
    guess_boxes, _ = guess.leaf_boxes()
    guess_histograms = histogram_fn(guess_boxes)
    root_histogram = guess_histograms.sum(axis=1, keepdims=True)
    cache = {
        box.tobytes(): guess_histograms[:, [i]] for i, box in enumerate(guess_boxes)
    } | {guess_boxes.any(axis=0).tobytes(): root_histogram}

    def get_or_compute_histograms(boxes: np.ndarray) -> np.ndarray:
        return cache[key] if (key := boxes.tobytes()) in cache else histogram_fn(boxes)

    tree, prediction_sums = _grow_tree(get_or_compute_histograms, guess.binning, depth)
    next_guess = Tree(guess.binning, 1)
    next_guess.split(
        np.array([0]),
        0,
        np.stack(
            [root_histogram[0], root_histogram[1] - learning_rate * prediction_sums]
        ),
    )
    return tree, next_guess


def _boost_local(
    block: _ResidualBlock, binning: Binning, depth: int, count: int, step_size: float
) -> Iterator[Tree]:
    for iteration in range(count):
        tree, _ = _grow_tree(partial(_compute_local_histograms, block), binning, depth)
        yield _scale_tree(tree, iteration, step_size)
        block = _update_residuals(_encode_leaves(tree), block)


def _boost_distributed(
    blocks: RDD, binning: Binning, depth: int, count: int, step_size: float
) -> Iterator[Tree]:
    """Fit trees without shuffling the residuals, using one Spark job per level to aggregate histograms."""
    # Cache deserialized blocks to avoid decompressing them in every job.
    cached_rdds = [blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)]
    guess = Tree(binning, 1)
    try:
        for iteration in range(count):
            learning_rate = 2 * step_size if iteration else 1
            tree, guess = _grow_speculatively(
                partial(_compute_distributed_histograms, cached_rdds[-1]),
                guess,
                depth,
                learning_rate,
            )
            yield _scale_tree(tree, iteration, step_size)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            residuals = cached_rdds[-1].map(
                partial(_update_residuals, _encode_leaves(tree))
            )
            cached_rdds.append(residuals.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if iteration % TREES_PER_CHECKPOINT == 0:
                cached_rdds[-1].checkpoint()
    finally:
        for residuals in cached_rdds:
            residuals.unpersist()
