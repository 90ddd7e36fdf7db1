"""Feature bundling and bitmask encoding for fast histogram aggregation over a partition's cells (aggregated rows).

Correlated features, such as calendar or route features, have few distinct combinations. They are
dictionary-encoded as one bundle, so each cell costs one addition per bundle instead of one per feature.

A tree node is represented by its box, a boolean mask of the bins its rows can fall in. Up to 64 disjoint boxes
are packed into one bitmask per bin, so the bitwise AND of the bitmasks of a row's bins identifies its node.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from railgauge.models.trees import Binning

NODES_PER_WORD = 64
# Bundling only helps when there are far fewer combinations than cells.
_CELLS_PER_COMBINATION = 24
# Sized so that a batch of bitmasks stays in the CPU cache while it is ANDed with each bundle.
_WORDS_PER_BATCH = 12_000


class FeatureBundle(NamedTuple):
    """Dictionary-encoded features: ``bins`` is indexed by (feature, combination); ``codes`` maps cells to combinations."""

    bins: np.ndarray
    codes: np.ndarray


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that holds them."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def bundle_features(bins: np.ndarray, binning: Binning) -> list[FeatureBundle]:
    """Greedily merge each feature into the previous bundle, unless that would create too many combinations."""
    bundles = []
    for column, width, start in zip(bins.T, binning.widths, binning.starts):
        if bundles:
            pairs, codes = np.unique(
                bundles[-1].codes.astype(np.intp) * width + column, return_inverse=True
            )
            if len(pairs) * _CELLS_PER_COMBINATION <= len(bins):
                merged_bins = np.vstack(
                    [bundles[-1].bins[:, pairs // width], start + pairs % width]
                )
                bundles[-1] = FeatureBundle(
                    downcast_counts(merged_bins), downcast_counts(codes)
                )
                continue
        bundles.append(
            FeatureBundle(
                downcast_counts(start + np.arange(width)[None]), downcast_counts(column)
            )
        )
    return bundles


def encode_box_bitmasks(boxes: np.ndarray) -> np.ndarray:
    """Return one bitmask per bin, with a bit set for each box that contains the bin."""
    dtype = np.min_scalar_type(2 ** len(boxes) - 1)
    return np.bitwise_or.reduce(
        boxes.astype(dtype) << np.arange(len(boxes), dtype=dtype)[:, None]
    )


def bitmasks_to_box_indices(bitmasks: np.ndarray) -> np.ndarray:
    """Return the index of each bitmask's single set bit, or the dtype's bit width if no bit is set."""
    return np.bitwise_count(bitmasks - 1)


def compute_cell_bitmasks(
    bin_masks: np.ndarray, bundles: list[FeatureBundle]
) -> np.ndarray:
    """Return one bitmask per cell with the bit of its containing box set, or zero if no box contains it."""
    cell_masks, *other_masks = (
        np.bitwise_and.reduce(bin_masks.take(bins)).take(codes)
        for bins, codes in bundles
    )
    for mask in other_masks:
        cell_masks &= mask
    return cell_masks


def box_histograms(
    bin_masks: np.ndarray,
    n_boxes: int,
    bundles: list[FeatureBundle],
    *stats: np.ndarray,
) -> np.ndarray:
    """Sum each per-cell statistic in ``stats`` by box and bin. The first statistic must be the cell weight."""
    cell_masks = compute_cell_bitmasks(bin_masks, bundles)
    rows = slice(None) if cell_masks.all() else np.flatnonzero(cell_masks != 0)
    cell_box_idx, stats = bitmasks_to_box_indices(cell_masks[rows]).astype(np.intp), [
        np.asarray(stat[rows], float) for stat in stats
    ]
    histograms = np.zeros((len(stats), n_boxes * len(bin_masks)))
    for bins, codes in bundles:
        keys = cell_box_idx * bins.shape[1] + codes[rows]
        combination_sums = [np.bincount(keys, stat) for stat in stats]
        nonempty_keys = np.flatnonzero(combination_sums[0] != 0)
        box_idx = nonempty_keys // bins.shape[1]
        flat_idx = (
            box_idx * len(bin_masks)
            + bins.take(nonempty_keys - box_idx * bins.shape[1], axis=1)
        ).ravel()
        for histogram, sums in zip(histograms, combination_sums):
            histogram += np.bincount(
                flat_idx, np.tile(sums[nonempty_keys], len(bins)), len(histogram)
            )
    return histograms.reshape(len(stats), n_boxes, -1)


def sum_box_values(
    bin_masks: np.ndarray, values: np.ndarray, bundles: list[FeatureBundle]
) -> np.ndarray:
    """Sum the values of the boxes containing each cell. ``values`` is indexed by (``bin_masks`` column, bit)."""
    lookup_tables = [
        (np.bitwise_and.reduce(bin_masks[bins]), codes) for bins, codes in bundles
    ]
    totals = np.empty(len(bundles[0].codes))
    value_offsets = np.arange(0, values.size, values.shape[1])
    batch_size = max(_WORDS_PER_BATCH // len(values), 1)
    for start in range(0, len(totals), batch_size):
        rows = slice(start, start + batch_size)
        cell_masks, *other_masks = (
            table.take(codes[rows], axis=0) for table, codes in lookup_tables
        )
        for mask in other_masks:
            cell_masks &= mask
        totals[rows] = values.take(
            value_offsets + bitmasks_to_box_indices(cell_masks)
        ).sum(axis=1)
    return totals
