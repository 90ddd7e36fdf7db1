"""Histogram-based regression tree routines that each task runs on its own partition.

A categorical feature is a single input with one bin per value. Splitting off one bin is equivalent to splitting
on that value's one-hot indicator, but a row costs one addition per feature instead of one per station.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

# Gains within this relative tolerance are tied. The first feature wins, so summation order does not affect splits.
_TOLERANCE = 1e-9
# Limits the number of histograms that a task holds in memory, regardless of tree depth.
_NODES_PER_BATCH = 256
# A batch of this size stays in the CPU cache while each of its features is accumulated.
_CELLS_PER_BATCH = 16_384
# Below this size, building a histogram directly is about as fast as histogram subtraction.
_MIN_CELLS_FOR_SUBTRACTION = 64
# Subtraction loses precision if a child's sum is a smaller fraction of its parent's, e.g. its sibling has an outlier.
_MIN_FRACTION_FOR_SUBTRACTION = 0.25


class Binning:
    """Bin layout: numeric features first, then categorical features, each with a final bin for unknown values."""

    def __init__(
        self, thresholds: Sequence[Sequence[float]], category_sizes: Sequence[int]
    ):
        self.thresholds = thresholds
        self.widths = [len(edges) + 1 for edges in thresholds] + [
            size + 1 for size in category_sizes
        ]
        self.starts = np.cumsum([0, *self.widths])
        self.dtype = np.min_scalar_type(max(self.widths))

    def bins_of(self, inputs: np.ndarray) -> np.ndarray:
        numeric_bins = [
            np.searchsorted(edges, values)
            for edges, values in zip(self.thresholds, inputs.T)
        ]
        return np.column_stack([*numeric_bins, inputs[:, len(numeric_bins) :]]).astype(
            self.dtype, order="C"
        )

    def by_feature(self, bin_values: np.ndarray) -> np.ndarray:
        """Aggregate per-bin values into one value per feature vector index."""
        parts = np.split(bin_values, self.starts[1:-1])
        num_numeric = len(self.thresholds)
        return np.concatenate(
            [
                [part.sum() for part in parts[:num_numeric]],
                *(part[:-1] for part in parts[num_numeric:]),
            ]
        )


class Cells(NamedTuple):
    """Pre-aggregated training data: one row per combination of feature bins, with its trip count and label sum."""

    bins: np.ndarray
    weights: np.ndarray
    sums: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable["Cells"]) -> "Cells":
        return cls(*map(np.concatenate, zip(*parts)))

    def take(self, indices: np.ndarray) -> "Cells":
        return Cells(*(values.take(indices, axis=0) for values in self))


class Tree:
    """A regression tree in parallel arrays. A node's children are ``child`` and ``child + 1``; a leaf points to itself.

    A row goes to the second child if its bin for feature ``column`` is between ``low`` and ``low + span``.
    """

    NODE_ARRAYS = ("column", "low", "span", "child", "value")

    def __init__(self, binning: Binning, max_depth: int):
        self.binning = binning
        self.max_depth = max_depth
        self.depth = 0
        self.column, self.low, self.span, self.child, self.value = self._new_leaves(
            0, np.zeros(1)
        )
        self.gains = np.zeros(binning.starts[-1])

    def _new_leaves(self, first_id: int, values: np.ndarray) -> tuple[np.ndarray, ...]:
        count, dtype = len(values), self.binning.dtype
        sentinel_bins = np.full(count, np.iinfo(dtype).max, dtype)
        leaf_ids = np.arange(first_id, first_id + count, dtype=np.int32)
        return (
            np.zeros(count, np.int16),
            sentinel_bins,
            np.zeros(count, dtype),
            leaf_ids,
            values,
        )

    def _append(self, values: np.ndarray) -> np.ndarray:
        first_id = len(self.value)
        for name, new_entries in zip(
            self.NODE_ARRAYS, self._new_leaves(first_id, values)
        ):
            setattr(self, name, np.concatenate([getattr(self, name), new_entries]))
        return np.arange(first_id, len(self.value))

    def descend(
        self, bins: np.ndarray, row_nodes: np.ndarray, levels: int
    ) -> np.ndarray:
        """Return the node that each row reaches after descending ``levels`` levels from its node in ``row_nodes``."""
        row_starts = np.arange(0, bins.size, bins.shape[1])
        for _ in range(levels):
            # Bins are unsigned, so a bin below the range wraps around and fails the upper-bound check.
            offset = bins.take(
                row_starts + self.column.take(row_nodes)
            ) - self.low.take(row_nodes)
            row_nodes = (
                self.child.take(row_nodes) + (offset <= self.span.take(row_nodes))
            ).astype(np.intp)
        return row_nodes

    def leaves_of(self, bins: np.ndarray) -> np.ndarray:
        return self.descend(bins, np.zeros(len(bins), np.intp), self.depth)

    def predict(self, bins: np.ndarray) -> np.ndarray:
        return self.value.take(self.leaves_of(bins))

    def halves(self, parents: np.ndarray, bin_masks: np.ndarray) -> np.ndarray:
        """Return the mask of bins that can reach each child, given its parent's mask."""
        starts = self.binning.starts
        bins = np.arange(len(self.gains))
        column = self.column[parents, None]
        low = starts[column] + self.low[parents, None]
        inside = (bins >= low) & (bins <= low + self.span[parents, None])
        is_other_feature = (bins < starts[column]) | (bins >= starts[column + 1])
        return np.stack(
            [bin_masks & ~inside, bin_masks & (inside | is_other_feature)], axis=1
        ).reshape(-1, len(bins))

    def leaf_boxes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the mask of bins that can reach each leaf, and the leaf values."""
        nodes = np.array([0])
        bin_masks = np.ones((1, len(self.gains)), bool)
        leaves = []
        while len(nodes):
            is_leaf = self.child[nodes] == nodes
            leaves.append((bin_masks[is_leaf], self.value[nodes[is_leaf]]))
            parents = nodes[~is_leaf]
            nodes = (self.child[parents, None] + [0, 1]).ravel()
            bin_masks = self.halves(parents, bin_masks[~is_leaf])
        return tuple(map(np.concatenate, zip(*leaves)))

    def histograms(
        self, nodes: np.ndarray, cell_nodes: np.ndarray, cells: Cells
    ) -> np.ndarray:
        """Accumulate weights and label sums by node and bin, for the cells assigned to one of ``nodes``."""
        num_bins = len(self.gains)
        node_offsets = np.full(len(self.value), len(nodes) * num_bins)
        node_offsets[nodes] = np.arange(len(nodes)) * num_bins
        # Pack the weight and label sum into a complex number to accumulate both in one pass.
        totals = np.zeros((len(nodes) + 1) * num_bins, complex)
        for batch_start in range(0, len(cell_nodes), _CELLS_PER_BATCH):
            batch = slice(batch_start, batch_start + _CELLS_PER_BATCH)
            offsets = node_offsets.take(cell_nodes[batch])
            stats = cells.weights[batch] + 1j * cells.sums[batch]
            for bins, first_bin in zip(cells.bins[batch].T, self.binning.starts):
                np.add.at(totals[first_bin:], offsets + bins, stats)
        totals = totals.reshape(-1, num_bins)[:-1]
        return np.stack([totals.real, totals.imag])

    def split(
        self, nodes: np.ndarray, level: int, histograms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split each node to minimize squared error. The first two histograms must be the weights and label sums.

        Returns the children that can be split further, and their totals for each statistic.
        """
        starts = self.binning.starts
        num_numeric = len(self.binning.thresholds)
        node_totals = histograms[:, :, : starts[1]].sum(axis=2, keepdims=True)
        inside = histograms.copy()
        for start, end in zip(starts[:num_numeric], starts[1:]):
            np.cumsum(histograms[:, :, start:end], axis=2, out=inside[:, :, start:end])
        outside = node_totals - inside
        weight_product = inside[0] * outside[0] * node_totals[0]
        contrast = inside[1] * outside[0] - outside[1] * inside[0]
        gains = contrast**2 / np.maximum(weight_product, 1) * (weight_product > 0)
        gains[:, starts[1:] - 1] = 0

        weight = node_totals[0, :, 0]
        label_sum = node_totals[1, :, 0]
        max_gain = gains.max(axis=1)
        self.value[nodes] = label_sum / weight
        to_split = np.flatnonzero(
            (max_gain > (_TOLERANCE * label_sum) ** 2 / weight)
            & (level < self.max_depth)
        )
        best_bin = (gains >= max_gain[:, None] * (1 - _TOLERANCE)).argmax(axis=1)[
            to_split
        ]
        child_totals = np.stack(
            [outside[:, to_split, best_bin], inside[:, to_split, best_bin]], axis=2
        ).reshape(len(node_totals), -1)
        parents = nodes[to_split]
        children = self._append(child_totals[1] / child_totals[0])

        column = np.searchsorted(starts, best_bin, side="right") - 1
        self.column[parents], self.child[parents] = column, children[::2]
        self.low[parents] = np.where(column < num_numeric, 0, best_bin - starts[column])
        self.span[parents] = np.where(
            column < num_numeric, best_bin - starts[column], 0
        )
        np.add.at(self.gains, best_bin, max_gain[to_split])
        self.depth = max(self.depth, level + 1)
        return (
            (children, child_totals)
            if level + 1 < self.max_depth
            else (children[:0], child_totals[:, :0])
        )

    def graft(self, leaf: int, subtree: "Tree") -> None:
        """Replace a leaf with a subtree grown on its rows, whose ``max_depth`` is the depth remaining below the leaf."""
        node_ids = np.append(leaf, self._append(subtree.value[1:]))
        for name in self.NODE_ARRAYS:
            getattr(self, name)[node_ids] = (
                node_ids[subtree.child] if name == "child" else getattr(subtree, name)
            )
        self.gains += subtree.gains
        self.depth = max(self.depth, self.max_depth - subtree.max_depth + subtree.depth)


def _compute_sibling_histograms(
    tree: Tree,
    nodes: np.ndarray,
    cell_nodes: np.ndarray,
    cells: Cells,
    label_sums: np.ndarray,
    parent_histograms: np.ndarray,
) -> np.ndarray:
    """Compute histograms for sibling pairs, deriving the larger sibling's by subtraction where fast and accurate."""
    node_indices = cell_nodes - nodes[0]
    sizes = np.bincount(node_indices, minlength=len(nodes))
    larger = np.arange(0, len(nodes), 2) + (sizes[1::2] > sizes[::2])
    is_stable = np.abs(label_sums[larger]) >= _MIN_FRACTION_FOR_SUBTRACTION * np.abs(
        parent_histograms[1]
    ).max(axis=1)
    derived = larger[is_stable & (sizes[larger] >= _MIN_CELLS_FOR_SUBTRACTION)]
    needs_scan = np.ones(len(nodes), bool)
    needs_scan[derived] = False
    cell_indices = np.flatnonzero(needs_scan.take(node_indices))
    histograms = tree.histograms(
        nodes, cell_nodes.take(cell_indices), cells.take(cell_indices)
    )
    difference = parent_histograms[:, derived // 2] - histograms[:, derived ^ 1]
    # Zero out any floating-point residue in empty bins.
    histograms[:, derived] = difference * (difference[0] > 0)
    return histograms


def grow_tree(cells: Cells, binning: Binning, max_depth: int) -> Tree:
    """Grow a tree or subtree from cells that fit in a single task."""
    tree = Tree(binning, max_depth)
    stack = [(np.array([0]), 0, cells, np.zeros(len(cells.bins), np.intp), ())]
    while stack:
        nodes, level, cells, cell_nodes, cached_stats = stack.pop()
        if not (in_batch := (cell_nodes >= nodes[0]) & (cell_nodes <= nodes[-1])).all():
            cells = cells.take(np.flatnonzero(in_batch))
            cell_nodes = cell_nodes[in_batch]
        histograms = (
            _compute_sibling_histograms(tree, nodes, cell_nodes, cells, *cached_stats)
            if level
            else tree.histograms(nodes, cell_nodes, cells)
        )
        children, (_, label_sums) = tree.split(nodes, level, histograms)
        if len(children):
            cell_nodes = tree.descend(cells.bins, cell_nodes, 1)
            parent_histograms = histograms[:, tree.child[nodes] != nodes]
            for start in range(0, len(children), _NODES_PER_BATCH):
                batch = slice(start, start + _NODES_PER_BATCH)
                parent_batch = slice(start // 2, (start + _NODES_PER_BATCH) // 2)
                stack.append(
                    (
                        children[batch],
                        level + 1,
                        cells,
                        cell_nodes,
                        (label_sums[batch], parent_histograms[:, parent_batch]),
                    )
                )
    return tree
