"""Gradient-boosted regression trees with L1 and L2 regularization, which MLlib's trees do not support.

Splits and leaf values follow Chen and Guestrin (KDD 2016). Each pass is one Spark job in which every task
sums its rows' residuals per tree node, feature and bin. Only those histograms are shuffled, and their size
depends on the hyperparameters and the number of zones, never on the number of rows. The executors merge
them, find the best splits, and return only each tree's new level to the driver.

Growing one tree at a time would take trees x depth passes. Instead, training is pipelined: each pass starts
a new tree and adds one level to every unfinished tree, so the data is read only trees + depth times. A tree
chooses its splits using the provisional leaf values of earlier trees. Those are all final by its last pass,
so its own leaf values are exact.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import expr

from spokeline.execution import checkpoint
from spokeline.learning.binning import (
    BLOCK_SCHEMA,
    MAX_BINS,
    TrainingSet,
    encode_block,
    decode_blocks,
)
from spokeline.learning.ensemble import Ensemble
from spokeline.learning.histograms import build_leaf_histograms
from spokeline.learning.trees import Tree

MAX_DEPTH = 12

# Subtract finished trees' predictions from the stored targets at this interval, to bound the cost of a pass.
_TREES_PER_CHECKPOINT = 10
# Histograms are merged by tree aggregation, with about this many inputs per task at each stage.
_FAN_IN = 16
_HISTOGRAM_SCHEMA = "tree_no long, histogram binary, bytes long"
_LEVEL_SCHEMA = "tree_no long, features array<long>, thresholds array<double>, rows array<double>, residual_sums array<double>"


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting.

    Training stops early once a tree reduces the training error by a fraction of ``min_progress`` or less; if that
    is ``None``, all ``max_trees`` are grown. A split requires at least ``min_leaf_rows`` rows in each child. A
    continuous feature has at most ``max_bins`` bins.
    """

    learn_rate: float = 0.2
    max_tree_depth: int = 8
    l1_reg: float = 0.0
    l2_reg: float = 0.0
    max_trees: int = 300
    min_leaf_rows: int = 20
    min_progress: float | None = 0.005
    max_bins: int = MAX_BINS

    def __post_init__(self):
        if not 1 <= self.max_tree_depth <= MAX_DEPTH:
            raise ValueError(f"max_tree_depth must be between 1 and {MAX_DEPTH}")
        if (
            min(self.learn_rate, self.max_trees, self.min_leaf_rows) <= 0
            or min(self.l1_reg, self.l2_reg) < 0
        ):
            raise ValueError(
                "learn_rate, max_trees and min_leaf_rows must be positive, and penalties not negative"
            )

    def best_step(
        self, row_counts: np.ndarray, residual_sums: np.ndarray
    ) -> np.ndarray:
        """Return the leaf value that minimizes the regularized squared error."""
        soft_thresholded = np.sign(residual_sums) * np.maximum(
            np.abs(residual_sums) - self.l1_reg, 0
        )
        return soft_thresholded / (np.maximum(row_counts, 1) + self.l2_reg)

    def score(self, row_counts: np.ndarray, residual_sums: np.ndarray) -> np.ndarray:
        """Return the reduction in regularized error from using the optimal leaf value."""
        return np.maximum(np.abs(residual_sums) - self.l1_reg, 0) ** 2 / (
            np.maximum(row_counts, 1) + self.l2_reg
        )


def _serialize_histograms(
    histograms: Iterable[tuple[int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    for tree_no, histogram in histograms:
        compressed = pa.compress(histogram.tobytes(), "zstd", asbytes=True)
        yield pa.record_batch(
            {
                "tree_no": [tree_no],
                "histogram": [compressed],
                "bytes": [histogram.nbytes],
            }
        )


def _sum_histograms(
    batches: Iterable[pa.RecordBatch],
) -> Iterable[tuple[int, np.ndarray]]:
    """Sum the partial histograms per tree and return ``(tree_no, histogram)`` pairs."""
    totals = {}
    for batch in batches:
        for tree_no, compressed, num_bytes in zip(
            batch["tree_no"].to_pylist(), batch["histogram"], batch["bytes"].to_pylist()
        ):
            totals[tree_no] = totals.get(tree_no, 0) + np.frombuffer(
                pa.decompress(compressed.as_buffer(), num_bytes, "zstd")
            )
    return totals.items()


def _compute_next_levels(
    dataset: TrainingSet,
    base_score: float,
    finished_trees: list[Tree],
    growing_trees: list[Tree],
    params: BoostingParams,
) -> list[dict]:
    """Run one pass and return, for each growing tree in order, the best split per leaf and the resulting leaves."""
    bin_counts = [len(edges) for edges in dataset.edges]

    def build_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterable[tuple[int, np.ndarray]]:
        return enumerate(
            build_leaf_histograms(
                decode_blocks(batches),
                bin_counts,
                base_score,
                finished_trees,
                growing_trees,
            )
        )

    def find_splits(
        histograms: Iterable[tuple[int, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        for tree_no, histogram in histograms:
            level = {
                "tree_no": tree_no,
                **_find_best_splits(
                    histogram.reshape(2, -1, sum(bin_counts)), bin_counts, params
                ),
            }
            yield pa.record_batch({name: [values] for name, values in level.items()})

    blocks, num_tasks = dataset.blocks, dataset.tasks
    if num_tasks == 1:
        levels = blocks.mapInArrow(
            lambda batches: find_splits(build_histograms(batches)), _LEVEL_SCHEMA
        )
    else:
        partial_histograms = blocks.mapInArrow(
            lambda batches: _serialize_histograms(build_histograms(batches)),
            _HISTOGRAM_SCHEMA,
        )
        while num_tasks > _FAN_IN:
            num_tasks = math.ceil(num_tasks / _FAN_IN)
            partial_histograms = partial_histograms.repartition(num_tasks).mapInArrow(
                lambda batches: _serialize_histograms(_sum_histograms(batches)),
                _HISTOGRAM_SCHEMA,
            )
        # Give the oldest tree its own partition, since it has as many leaves as all the others combined.
        partitioned_histograms = partial_histograms.repartitionById(
            min(len(growing_trees), 2), expr("int(tree_no > 0)")
        )
        levels = partitioned_histograms.mapInArrow(
            lambda batches: find_splits(_sum_histograms(batches)), _LEVEL_SCHEMA
        )
    return [level.asDict() for level in sorted(levels.collect())]


def _find_best_splits(
    histogram: np.ndarray, bin_counts: Sequence[int], params: BoostingParams
) -> dict[str, np.ndarray]:
    """Find the highest-gain feature and bin for each leaf. Leaves with no positive gain are not split."""
    feature_indices = np.repeat(np.arange(len(bin_counts)), bin_counts)
    bin_indices = np.concatenate([np.arange(count) for count in bin_counts])
    # Each feature's bins sum to the leaf total, so a single cumulative sum covers all features.
    parent = histogram[:, :, : bin_counts[0]].sum(axis=2, keepdims=True)
    left = histogram.cumsum(axis=2) - parent * feature_indices
    right = parent - left
    gains = params.score(*left) + params.score(*right) - params.score(*parent)
    gains[np.minimum(left[0], right[0]) < params.min_leaf_rows] = 0

    best_idx = gains.argmax(axis=1)
    is_split = gains.max(axis=1) > 1e-9
    left_child = np.where(
        is_split, left[:, np.arange(len(best_idx)), best_idx], parent[:, :, 0]
    )
    row_counts, residual_sums = np.stack(
        [left_child, parent[:, :, 0] - left_child], axis=2
    ).reshape(2, -1)
    thresholds = np.where(is_split, bin_indices[best_idx], np.inf)
    return {
        "features": feature_indices[best_idx],
        "thresholds": thresholds,
        "rows": row_counts,
        "residual_sums": residual_sums,
    }


def _add_tree_level(tree: Tree, level: dict, params: BoostingParams) -> Tree:
    row_counts = np.array(level["rows"])
    residual_sums = np.array(level["residual_sums"])
    return Tree(
        (*tree.features, np.array(level["features"])),
        (*tree.thresholds, np.array(level["thresholds"])),
        row_counts,
        residual_sums,
        params.learn_rate * params.best_step(row_counts, residual_sums),
    )


def _update_residuals(dataset: TrainingSet, trees: list[Tree]) -> TrainingSet:
    def subtract_predictions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for bins, targets in decode_blocks(batches):
            yield encode_block(
                bins, targets - sum(tree.predict(bins) for tree in trees)
            )

    return replace(
        dataset,
        blocks=checkpoint(
            dataset.blocks.mapInArrow(subtract_predictions, BLOCK_SCHEMA)
        ),
    )


def _to_raw_thresholds(tree: Tree, edges: Sequence[np.ndarray]) -> Tree:
    """Convert thresholds from bin indices to raw feature values, so that scoring needs no binning."""
    thresholds = (
        np.array(
            [
                edges[feature][int(split_bin)] if np.isfinite(split_bin) else split_bin
                for feature, split_bin in zip(features, split_bins)
            ]
        )
        for features, split_bins in zip(tree.features, tree.thresholds)
    )
    return replace(tree, thresholds=tuple(thresholds))


def _grow_trees(
    dataset: TrainingSet, base_score: float, params: BoostingParams
) -> Iterator[Tree]:
    """Lazily yield finished trees in order, with bin indices as thresholds."""
    trees_since_checkpoint: list[Tree] = []
    growing_trees: list[Tree] = []
    with ExitStack() as cache_cleanup:
        for iteration in range(params.max_trees + params.max_tree_depth - 1):
            if len(trees_since_checkpoint) == _TREES_PER_CHECKPOINT:
                dataset, trees_since_checkpoint = (
                    _update_residuals(dataset, trees_since_checkpoint),
                    [],
                )
                cache_cleanup.close()
                cache_cleanup.callback(dataset.blocks.persist().unpersist)
            if iteration < params.max_trees:
                growing_trees.append(Tree.seedling())
            levels = _compute_next_levels(
                dataset, base_score, trees_since_checkpoint, growing_trees, params
            )
            growing_trees = [
                _add_tree_level(tree, level, params)
                for tree, level in zip(growing_trees, levels, strict=True)
            ]
            if growing_trees[0].depth == params.max_tree_depth:
                trees_since_checkpoint.append(growing_trees.pop(0))
                yield trees_since_checkpoint[-1]


def fit_boosted_trees(dataset: TrainingSet, params: BoostingParams) -> Ensemble:
    """Fit boosted trees to all of ``dataset`` with squared error loss, using the label mean as the base score."""
    base_score = round(dataset.mean, 9)
    squared_error = dataset.variance * dataset.size
    trees = []
    with closing(_grow_trees(dataset, base_score, params)) as tree_iter:
        for tree in tree_iter:
            trees.append(_to_raw_thresholds(tree, dataset.edges))
            if (
                params.min_progress is not None
                and tree.error_removed() <= params.min_progress * squared_error
            ):
                break
            squared_error -= tree.error_removed()
    return Ensemble(dataset.features, base_score, tuple(trees))
