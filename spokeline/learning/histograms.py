"""Per-task histograms for a boosting pass: row counts and residual sums by tree, leaf, feature and bin."""

import math
from collections.abc import Iterable, Sequence

import numpy as np

from spokeline.learning.trees import Tree

# Residuals are quantized to this step. Their sums are exact up to two million, so row order cannot affect a split.
_RESIDUAL_STEP = 2.0**-32
# Features with few bins share a joint histogram of at most this many cells per leaf.
_MAX_JOINT_CELLS = 256


def group_features(bin_counts: Sequence[int]) -> list[list[int]]:
    """Group features into joint histograms, so that each group needs only one update per row."""
    groups: list[list[int]] = []
    for feature in sorted(range(len(bin_counts)), key=lambda i: -bin_counts[i]):
        for group in groups:
            if math.prod(bin_counts[i] for i in (*group, feature)) <= _MAX_JOINT_CELLS:
                group.append(feature)
                break
        else:
            groups.append([feature])
    return groups


def build_leaf_histograms(
    blocks: Iterable[tuple[np.ndarray, np.ndarray]],
    bin_counts: Sequence[int],
    base: float,
    fitted_trees: Sequence[Tree],
    growing_trees: Sequence[Tree],
) -> list[np.ndarray]:
    """Return row counts and residual sums by leaf and feature bin for each tree in ``growing_trees``."""
    groups = group_features(bin_counts)
    sizes = [math.prod(bin_counts[feature] for feature in group) for group in groups]
    # Store row counts in the real part and residual sums in the imaginary part, so one addition updates both.
    histograms = [
        [np.zeros(size * len(tree.values), complex) for size in sizes]
        for tree in growing_trees
    ]
    for bins, targets in blocks:
        residuals = targets - sum((tree.predict(bins) for tree in fitted_trees), base)
        joint_bins = [_compute_joint_bins(bins, group, bin_counts) for group in groups]
        for tree, tree_hists in zip(growing_trees, histograms):
            leaf_indices = tree.leaves_of(bins)
            increments = np.ones(len(targets), complex)
            increments.imag = np.rint(residuals / _RESIDUAL_STEP) * _RESIDUAL_STEP
            leaf_offsets = {size: leaf_indices * size for size in set(sizes)}
            for hist, size, bin_indices in zip(tree_hists, sizes, joint_bins):
                np.add.at(hist, leaf_offsets[size] + bin_indices, increments)
            residuals -= tree.values.take(leaf_indices)
    return [
        _marginalize_by_feature(tree_hists, len(tree.values), groups, bin_counts)
        for tree, tree_hists in zip(growing_trees, histograms)
    ]


def _compute_joint_bins(
    bins: np.ndarray, group: list[int], bin_counts: Sequence[int]
) -> np.ndarray:
    joint_bins = bins[group[0]].astype(np.intp)
    for feature in group[1:]:
        joint_bins *= bin_counts[feature]
        joint_bins += bins[feature]
    return joint_bins


def _marginalize_by_feature(
    histograms: list[np.ndarray],
    num_leaves: int,
    groups: list[list[int]],
    bin_counts: Sequence[int],
) -> np.ndarray:
    marginals = {}
    for hist, group in zip(histograms, groups):
        for feature in group:
            hist = hist.reshape(num_leaves, bin_counts[feature], -1)
            marginals[feature], hist = hist.sum(axis=2), hist.sum(axis=1)
    totals = np.concatenate(
        [marginals[feature] for feature in sorted(marginals)], axis=1
    )
    return np.stack([totals.real, totals.imag])
