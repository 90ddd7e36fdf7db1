"""A random forest regressor that grows deep subtrees in parallel, one per shuffle group.

Large nodes are split using histograms aggregated across all partitions. Deep levels have too many nodes for that,
so once a node is small enough its rows are shuffled to one group and the rest of its subtree is grown locally.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from railgauge.models.bundles import (
    NODES_PER_WORD,
    encode_box_bitmasks,
    box_histograms,
    bundle_features,
)
from railgauge.models.ensembles import (
    EnsembleModel,
    EnsembleParams,
    EnsembleRegressor,
    partition_count,
)
from railgauge.models.trees import Binning, Cells, Tree, grow_tree

CELLS_PER_BRANCH = 100_000
# Trees are grown in batches that each shuffle at most about this many cells, to bound disk usage.
CELLS_PER_WAVE = 50_000_000
_CELLS_PER_PARTITION = 1_000_000

# Inverse CDF lookup table for sampling from Poisson(1).
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([1 / (math.e * math.factorial(count)) for count in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


class _ForestParams(EnsembleParams):
    numTrees = Param(
        Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt
    )
    idCol = Param(
        Params._dummy(),
        "idCol",
        "column from which a row's draws follow",
        TypeConverters.toString,
    )


class ForestModel(EnsembleModel, _ForestParams):
    """Predicts the mean of its trees. Each tree contributes equally to the feature importances."""


class ForestRegressor(EnsembleRegressor, _ForestParams):
    """Fits each tree on its own bootstrap sample, considering every feature at every split."""

    def setNumTrees(self, value: int) -> "ForestRegressor":
        return self._set(numTrees=value)

    def _fit(self, dataset: DataFrame) -> ForestModel:
        label = col(self.getLabelCol())
        id_col = self.getOrDefault(self.idCol)
        num_trees = self.getOrDefault(self.numTrees)
        max_depth = self.getOrDefault(self.maxDepth)
        num_rows, *bounds = dataset.agg(
            F.count("*"), F.min(label), F.max(label)
        ).first()
        binning = self._binning(dataset, lit(1))
        # Sorting makes rows with identical features adjacent; adding the ID lets skewed combinations span partitions.
        sort_cols = [*self.getInputCols(), id_col]
        partitioned_df = dataset.select(*sort_cols, label).repartitionByRange(
            partition_count(num_rows), *sort_cols
        )
        # Keep 53 bits of the hash so that a double can represent it exactly.
        row_seed = shiftrightunsigned(
            xxhash64(id_col, lit("resample"), lit(self.getSeed())), 11
        )
        blocks = self._blocks(
            partitioned_df.sortWithinPartitions(*sort_cols), binning, row_seed, label
        ).map(partial(_group_rows_by_cell, binning))
        blocks.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            num_cells, trees = blocks.map(lambda block: len(block[0])).sum(), []
            for batch in np.array_split(
                range(num_trees),
                min(num_trees, math.ceil(num_trees * num_cells / CELLS_PER_WAVE)),
            ):
                trees += _grow_tree_batch(
                    blocks, num_cells, batch.tolist(), binning, max_depth
                )
        finally:
            blocks.unpersist()
        for tree in trees:
            tree.value /= num_trees
            tree.gains /= tree.gains.sum() or 1
        return self._copyValues(ForestModel(trees, bounds))


def _group_rows_by_cell(binning: Binning, block: tuple) -> tuple:
    """Group consecutive rows with identical bins into cells.

    Returns each cell's raw and bundled bins, followed by each row's cell index, seed and label.
    """
    bins, seeds, labels = block
    is_first = np.append(True, (bins[1:] != bins[:-1]).any(axis=1))
    return (
        bins[is_first],
        bundle_features(bins[is_first], binning),
        np.cumsum(is_first) - 1,
        seeds.astype(np.uint64),
        labels,
    )


def _bootstrap_cells(block: tuple, number: int) -> Cells:
    """Weight all cells by one bootstrap sample. A row's draw count is determined by ``number`` and its seed."""
    bins, _, cell_indices, seeds, labels = block
    hashes = seeds + np.uint64(number // 2 * 0x9E3779B97F4A7C15 % 2**64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(multiplier)
    # Samples form antithetic pairs, which reduces the variance of a row's total weight even with few trees.
    draws = _POISSON_LOOKUP[(~hashes if number % 2 else hashes) >> np.uint64(48)]
    return Cells(
        bins,
        np.bincount(cell_indices, draws),
        np.bincount(cell_indices, draws * labels),
    )


def _compute_histograms(boxes: dict[int, np.ndarray], block: tuple) -> Iterator[tuple]:
    """Yield each tree's histograms of weights, label sums and sampled cell counts, by node bounding box and bin."""
    for number, tree_boxes in boxes.items():
        _, weights, sums = _bootstrap_cells(block, number)
        chunks = np.split(
            tree_boxes, range(NODES_PER_WORD, len(tree_boxes), NODES_PER_WORD)
        )
        histograms = [
            box_histograms(
                encode_box_bitmasks(chunk),
                len(chunk),
                block[1],
                weights,
                sums,
                weights > 0,
            )
            for chunk in chunks
        ]
        yield number, np.concatenate(histograms, axis=1)


def _partition_cells_by_leaf(
    trees: dict[int, Tree], depths: dict[tuple[int, int], int], block: tuple
) -> Iterator[tuple]:
    for number, tree in trees.items():
        cells = _bootstrap_cells(block, number)
        cells = cells.take(np.flatnonzero(cells.weights > 0))
        leaves = tree.leaves_of(cells.bins)
        for leaf in np.flatnonzero(np.bincount(leaves)).tolist():
            if (number, leaf) in depths:
                yield (number, leaf), cells.take(np.flatnonzero(leaves == leaf))


def _split_large_nodes(
    blocks: RDD, trees: dict[int, Tree], depth: int
) -> dict[tuple[int, int], int]:
    """Split large nodes, one level per Spark job. Return each small node's remaining depth, keyed by (tree, node)."""
    large_nodes, remaining_depths, level = dict.fromkeys(trees, np.array([0])), {}, 0
    boxes = {number: tree.leaf_boxes()[0] for number, tree in trees.items()}
    while large_nodes:
        for number, histograms in (
            blocks.flatMap(partial(_compute_histograms, boxes))
            .reduceByKey(np.add)
            .collect()
        ):
            tree, nodes, tree_boxes = (
                trees[number],
                large_nodes.pop(number),
                boxes.pop(number),
            )
            children, (_, _, cell_counts) = tree.split(nodes, level, histograms)
            is_large = cell_counts > CELLS_PER_BRANCH
            remaining_depths |= {
                (number, child): depth - level - 1
                for child in children[~is_large].tolist()
            }
            if is_large.any():
                is_split = tree.child[nodes] != nodes
                large_nodes[number], boxes[number] = (
                    children[is_large],
                    tree.halves(nodes[is_split], tree_boxes[is_split])[is_large],
                )
        level += 1
    return remaining_depths


def _grow_tree_batch(
    blocks: RDD, cells: int, sample_numbers: list[int], binning: Binning, depth: int
) -> list[Tree]:
    """Grow one tree for each bootstrap sample in ``sample_numbers``."""
    trees = {number: Tree(binning, depth) for number in sample_numbers}
    if cells > CELLS_PER_BRANCH:
        depths = _split_large_nodes(blocks, trees, depth)
    else:
        depths = {(number, 0): depth for number in sample_numbers}
    partition_ids = {subtree_key: index for index, subtree_key in enumerate(depths)}
    num_partitions = max(
        blocks.context.defaultParallelism,
        math.ceil(cells * len(trees) / _CELLS_PER_PARTITION),
    )
    groups = blocks.flatMap(
        partial(_partition_cells_by_leaf, trees, depths)
    ).groupByKey(num_partitions, partition_ids.get)
    subtrees = groups.map(
        lambda group: (
            group[0],
            grow_tree(Cells.joined(group[1]), binning, depths[group[0]]),
        )
    )
    for (number, leaf), subtree in sorted(subtrees.collect()):
        trees[number].graft(leaf, subtree)
    subtrees.cleanShuffleDependencies()
    # A bootstrap sample of a very small dataset may be empty; retry with a new sample.
    retry_numbers = [number + 2**32 for number, tree in trees.items() if not tree.depth]
    replacement_trees = (
        _grow_tree_batch(blocks, cells, retry_numbers, binning, depth)
        if retry_numbers
        else []
    )
    return [tree for tree in trees.values() if tree.depth] + replacement_trees
