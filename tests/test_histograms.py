"""Check leaf histograms for synthetic rows and trees against a row-by-row reference implementation."""

import numpy as np
import pytest

from spokeline.learning.histograms import group_features, build_leaf_histograms
from spokeline.learning.trees import Tree


def make_random_tree(
    rng: np.random.Generator, bin_counts: list[int], depth: int
) -> Tree:
    features = [
        rng.integers(len(bin_counts), size=1 << level) for level in range(depth)
    ]
    split_bins = [rng.integers(np.take(bin_counts, level)) for level in features]
    thresholds = [
        np.where(rng.random(len(level)) < 0.2, np.inf, level) for level in split_bins
    ]
    return Tree(
        tuple(features), tuple(thresholds), *rng.integers(-8, 8, (3, 1 << depth)) / 8
    )


def find_leaf_index(tree: Tree, row: np.ndarray) -> int:
    node = 0
    for features, thresholds in zip(tree.features, tree.thresholds):
        node = 2 * node + int(row[features[node]] > thresholds[node])
    return node


@pytest.mark.parametrize("zones, bin_type", [(256, np.uint8), (300, np.uint16)])
def test_grouped_features_produce_exact_per_feature_histograms(zones, bin_type):
    rng = np.random.default_rng(0)
    bin_counts = [2, 24, zones, 1, 64, 2, 5]
    assert len(group_features(bin_counts)) == 3
    bins = np.stack([rng.integers(count, size=2000) for count in bin_counts]).astype(
        bin_type
    )
    targets = rng.integers(1000, size=2000) / 64
    fitted_tree, *growing_trees = (
        make_random_tree(rng, bin_counts, depth) for depth in (7, 6, 2, 0)
    )

    expected_histograms = [
        np.zeros((2, len(tree.values), sum(bin_counts))) for tree in growing_trees
    ]
    for row, target in zip(bins.T, targets):
        residual = target - 3 - fitted_tree.values[find_leaf_index(fitted_tree, row)]
        for tree, histogram in zip(growing_trees, expected_histograms):
            histogram[
                :, find_leaf_index(tree, row), np.cumsum([0, *bin_counts[:-1]]) + row
            ] += [[1], [residual]]
            residual -= tree.values[find_leaf_index(tree, row)]

    blocks = zip(np.split(bins, 2, axis=1), np.split(targets, 2))
    for actual, expected in zip(
        build_leaf_histograms(blocks, bin_counts, 3.0, [fitted_tree], growing_trees),
        expected_histograms,
        strict=True,
    ):
        np.testing.assert_array_equal(actual, expected)
