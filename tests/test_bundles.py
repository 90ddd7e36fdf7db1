"""Tests that feature bundling preserves histograms, trees and predictions while reducing histogram updates."""

import numpy as np
import pytest

from railgauge.models import boosting, forest
from railgauge.models.bundles import (
    encode_box_bitmasks,
    box_histograms,
    bundle_features,
    downcast_counts,
)
from railgauge.models.trees import Binning, Cells, Tree, grow_tree
from railgauge.runtime import get_shared_folder
from tests.journeys import fewer_jobs_than

# Features: hour, rush-hour flag and distance, followed by the route's origin and destination stations.
BINNING = Binning([np.arange(23) + 0.5, [0.5], np.arange(99) + 0.5], [300, 300])


def make_cells(count: int) -> Cells:
    """Generate synthetic binned trip data for 150 routes."""
    rng = np.random.default_rng(3)
    hours = rng.integers(0, 24, count)
    routes = rng.choice(rng.integers(0, (100, 301, 301), (150, 3)), count)
    bins = BINNING.bins_of(
        np.column_stack([hours, np.isin(hours, (7, 8, 17, 18)), routes])
    )
    weights = rng.integers(1, 400, count).astype(float)
    return Cells(
        bins,
        weights,
        weights * (routes[:, 0] * (1 + hours / 24) + rng.normal(0, 1, count)),
    )


def make_block(cells: Cells) -> tuple:
    return boosting._ResidualBlock(
        bundle_features(cells.bins, BINNING), downcast_counts(cells.weights), cells.sums
    )


def test_correlated_features_are_bundled_without_changing_histograms():
    cells = make_cells(5000)
    block = make_block(cells)
    tree = grow_tree(cells, BINNING, 6)
    assert [len(bundle.bins) for bundle in block.bundles] == [2, 3]
    (boxes, _), leaf_ids = tree.leaf_boxes(), tree.leaves_of(cells.bins)
    for subset in (slice(None), slice(1, None, 3)):
        actual = box_histograms(
            encode_box_bitmasks(boxes[subset]), len(boxes[subset]), *block
        )
        np.testing.assert_allclose(
            actual, tree.histograms(np.unique(leaf_ids)[subset], leaf_ids, cells)
        )


@pytest.mark.parametrize(
    ("count", "depth"), [(1, 7), (5000, 0), (5000, 1), (5000, 7), (5000, 10)]
)
def test_bundled_boosting_matches_unbundled_trees(count, depth):
    cells = make_cells(count)
    unseen_bins = make_cells(777).bins
    for tree_index, tree in enumerate(
        boosting._boost_local(make_block(cells), BINNING, depth, 4, 0.1)
    ):
        expected = boosting._scale_tree(
            grow_tree(cells, BINNING, depth), tree_index, 0.1
        )
        np.testing.assert_allclose(
            tree.predict(unseen_bins), expected.predict(unseen_bins), atol=1e-9
        )
        cells = cells._replace(
            sums=cells.sums - cells.weights * expected.predict(cells.bins)
        )


def test_non_root_levels_aggregate_at_most_half_of_trips(monkeypatch):
    cells, trip_counts = make_cells(5000), []

    def spy_box_histograms(*args):
        histograms = box_histograms(*args)
        trip_counts.append(histograms[0, :, : BINNING.widths[0]].sum())
        return histograms

    monkeypatch.setattr(boosting, "box_histograms", spy_box_histograms)
    list(boosting._boost_local(make_block(cells), BINNING, 7, 1, 0.1))
    assert len(trip_counts) == 7 and trip_counts[0] == cells.weights.sum() >= 2 * max(
        trip_counts[1:]
    )


def test_speculative_root_splits_reduce_jobs_without_changing_trees(spark):
    cells, num_trees, depth = make_cells(5000), 10, 5
    get_shared_folder(spark)
    blocks_rdd = spark.sparkContext.parallelize(
        [make_block(cells.take(np.arange(start, 5000, 2))) for start in (0, 1)], 2
    )
    with fewer_jobs_than(spark, num_trees * depth - 2):
        trees = list(
            boosting._boost_distributed(blocks_rdd, BINNING, depth, num_trees, 0.1)
        )
    for tree, expected in zip(
        trees,
        boosting._boost_local(make_block(cells), BINNING, depth, num_trees, 0.1),
        strict=True,
    ):
        np.testing.assert_allclose(
            tree.predict(cells.bins), expected.predict(cells.bins), atol=1e-9
        )


def test_mispredicted_root_split_does_not_change_tree():
    cells = make_cells(5000)
    wrong_root = grow_tree(
        cells._replace(sums=cells.weights * cells.bins[:, 1]), BINNING, 1
    )
    tree, _ = boosting._grow_speculatively(
        lambda boxes: boosting._compute_local_histograms(make_block(cells), boxes),
        wrong_root,
        4,
        1,
    )
    assert tree.column[0] != wrong_root.column[0]
    np.testing.assert_allclose(
        tree.predict(cells.bins), grow_tree(cells, BINNING, 4).predict(cells.bins)
    )


@pytest.mark.parametrize("depth", [0, 3, 7, 9])
def test_scoring_matches_tree_traversal_and_skips_it_for_shallow_trees(
    spark, monkeypatch, depth
):
    trees = list(
        boosting._boost_local(make_block(make_cells(5000)), BINNING, depth, 12, 0.1)
    )
    unseen_bins = (
        np.random.default_rng(5)
        .integers(0, BINNING.widths, (3000, 5))
        .astype(BINNING.dtype)
    )
    bins = np.vstack([unseen_bins, make_cells(5000).bins])
    expected = sum(tree.predict(bins) for tree in trees)
    if depth <= 7:
        monkeypatch.setattr(Tree, "descend", None)
    score = boosting.BoostedModel(trees)._sum_of_trees(spark)
    np.testing.assert_allclose(score(bins), expected, atol=1e-9)
    for subset in (slice(0), slice(1), slice(7, None, 3)):
        assert score(bins[subset]).tolist() == score(bins)[subset].tolist()


def test_forest_histograms_support_more_nodes_than_bitmask_width():
    rows = make_cells(5000)
    block = forest._group_rows_by_cell(
        BINNING, (rows.bins, np.arange(5000.0), rows.sums)
    )
    tree = grow_tree(rows, BINNING, 8)
    (boxes, _), cells = tree.leaf_boxes(), forest._bootstrap_cells(block, 3)
    leaf_ids = tree.leaves_of(cells.bins)
    cell_counts, _ = tree.histograms(
        np.unique(leaf_ids), leaf_ids, cells._replace(weights=np.sign(cells.weights))
    )
    ((tree_index, actual),) = forest._compute_histograms({3: boxes}, block)
    assert tree_index == 3 and len(boxes) > 128 and not cells.weights.all()
    np.testing.assert_allclose(
        actual, [*tree.histograms(np.unique(leaf_ids), leaf_ids, cells), cell_counts]
    )


@pytest.mark.parametrize(
    ("cells", "tasks"),
    [(600_000, 2), (1_800_000, 4), (3_000_000, 6), (100_000_000, 200)],
)
def test_partition_count_uses_few_tasks_of_bounded_size(cells, tasks):
    assert (
        boosting.partition_count(cells) == tasks
        and cells / tasks <= boosting.ROWS_PER_TASK
    )
