"""Tests that the random forest is independent of how training is distributed and that its trees match MLlib's."""

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from railgauge.models import forest
from railgauge.models.encoding import fit_encoder
from railgauge.models.regressors import (
    TrainingData,
    default_regressors,
    fit_and_predict,
    fit_regressor,
)
from railgauge.models.trees import Binning, Cells, Tree, grow_tree
from railgauge.plans.travel_model import build_features
from railgauge.queries import trips
from tests.journeys import MEASURED, add_network, fewer_jobs_than
from tests.support import assert_same_rows, to_sorted_tuples
from tests.test_bundles import BINNING, make_cells


def test_forest_training_runs_few_jobs(spark, landing):
    with fewer_jobs_than(spark, 40):
        predictions = trips.fit_forest(spark, add_network(landing).path).toPandas()
    errors = (predictions.travel_time_min - predictions.predicted_min).abs()
    assert (
        len(predictions) == MEASURED and errors[predictions.split == "test"].mean() < 1
    )


def test_predictions_are_independent_of_partition_count_and_batch_and_subtree_sizes(
    landing, monkeypatch
):
    features_df = build_features(add_network(landing).inputs)
    regressor = default_regressors()["forest"].setNumTrees(4)
    expected = to_sorted_tuples(fit_and_predict(features_df, regressor))
    monkeypatch.setattr(forest, "partition_count", lambda num_rows: 3)
    monkeypatch.setattr(forest, "CELLS_PER_BRANCH", 100)
    monkeypatch.setattr(forest, "CELLS_PER_WAVE", 3000)
    assert_same_rows(fit_and_predict(features_df, regressor), expected)


def test_single_tree_training_predictions_match_mllib(landing):
    train_df = TrainingData.of(
        build_features(add_network(landing).inputs)
    ).training_trips
    encoder = fit_encoder(train_df)
    mllib_regressor = RandomForestRegressor(
        numTrees=1,
        bootstrap=False,
        maxDepth=6,
        maxBins=128,
        featureSubsetStrategy="all",
    )
    expected_df = fit_regressor(mllib_regressor, train_df, encoder).transform(
        encoder.transform(train_df)
    )
    model = fit_regressor(
        default_regressors()["forest"].setNumTrees(1), train_df, encoder
    )
    values = np.array(
        expected_df.select(
            "predicted_min", "travel_time_min", *model.getInputCols()
        ).collect(),
        float,
    )
    binning = model.trees[0].binning
    cells = Cells(binning.bins_of(values[:, 2:]), np.ones(len(values)), values[:, 1])
    assert grow_tree(cells, binning, 6).predict(cells.bins) == pytest.approx(
        values[:, 0]
    )


def test_deep_tree_supports_more_than_256_bins():
    binning = Binning([np.arange(1023) + 0.5], [300])
    labels = np.arange(1025.0)
    bins = binning.bins_of(np.column_stack([labels, np.where(labels == 1024, 299, 43)]))
    assert grow_tree(Cells(bins, np.ones(len(bins)), labels), binning, 15).predict(
        bins
    ) == pytest.approx(labels)


def test_every_tree_fits_single_row_training_set(landing):
    train_df = (
        TrainingData.of(build_features(add_network(landing).inputs))
        .trips.orderBy("trip_id")
        .limit(1)
    )
    model = fit_regressor(
        default_regressors()["forest"].setNumTrees(10), train_df, fit_encoder(train_df)
    )
    assert [tree.value[0] for tree in model.trees] == pytest.approx(
        [train_df.first().travel_time_min / 10] * 10
    )


def fit_reference_tree(cells: Cells, depth: int) -> Tree:
    tree, nodes = Tree(BINNING, depth), np.array([0])
    while len(nodes):
        nodes, _ = tree.split(
            nodes, tree.depth, tree.histograms(nodes, tree.leaves_of(cells.bins), cells)
        )
    return tree


def test_histogram_subtraction_halves_updates_without_changing_tree(monkeypatch):
    cells = make_cells(60_000)
    depth = 11
    cell_counts = []
    original_histograms = Tree.histograms
    expected = fit_reference_tree(cells, depth)

    def spy_histograms(tree, nodes, node_ids, cells):
        cell_counts.append(len(node_ids))
        return original_histograms(tree, nodes, node_ids, cells)

    monkeypatch.setattr(Tree, "histograms", spy_histograms)
    unseen_bins = (
        np.random.default_rng(5)
        .integers(0, BINNING.widths, (3000, 5))
        .astype(BINNING.dtype)
    )
    bins = np.vstack([unseen_bins, cells.bins])
    np.testing.assert_allclose(
        grow_tree(cells, BINNING, depth).predict(bins),
        expected.predict(bins),
        atol=1e-9,
    )
    assert sum(cell_counts) < len(cells.bins) * depth / 2


def test_outlier_does_not_cause_precision_loss_in_sibling_node():
    cells = make_cells(5000)
    cells.sums[0] = 1e18
    actual = grow_tree(cells, BINNING, 10)
    expected = fit_reference_tree(cells, 10)
    np.testing.assert_allclose(
        actual.predict(cells.bins), expected.predict(cells.bins), atol=1e-9
    )
