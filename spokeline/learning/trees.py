"""Array-backed regression trees for vectorized batch scoring."""

from dataclasses import dataclass

import numpy as np

# The top levels have so few nodes that evaluating every split on all rows is faster than a per-row node lookup.
_TOP_LEVELS = 4


@dataclass(frozen=True)
class Tree:
    """A complete binary tree, stored as one array per level.

    A row goes right if its feature value exceeds the threshold. Unsplit nodes have an infinite
    threshold, so their rows always go left and all leaves are on the last level. ``rows``,
    ``residual_sums`` and ``values`` hold one entry per leaf.
    """

    features: tuple[np.ndarray, ...]
    thresholds: tuple[np.ndarray, ...]
    rows: np.ndarray
    residual_sums: np.ndarray
    values: np.ndarray

    @classmethod
    def seedling(cls) -> "Tree":
        """Create a single-leaf tree that predicts zero."""
        return cls((), (), np.zeros(1), np.zeros(1), np.zeros(1))

    @property
    def depth(self) -> int:
        return len(self.features)

    def leaves_of(self, matrix: np.ndarray) -> np.ndarray:
        """Return the leaf index of each input row. ``matrix`` has shape (features, rows)."""
        flat_matrix = matrix.ravel()
        num_rows = matrix.shape[1]
        level_thresholds = self.thresholds
        if matrix.dtype.kind == "u":
            # Cast the thresholds so that binned features are compared in their own narrow dtype.
            level_thresholds = [
                np.minimum(level, np.iinfo(matrix.dtype).max).astype(matrix.dtype)
                for level in level_thresholds
            ]
        levels = list(zip(self.features, level_thresholds))
        nodes = np.zeros(num_rows, np.uint8)
        for features, thresholds in levels[:_TOP_LEVELS]:
            goes_right = np.zeros(num_rows, bool)
            for node, (feature, threshold) in enumerate(zip(features, thresholds)):
                goes_right |= (nodes == node) & (matrix[feature] > threshold)
            nodes += nodes + goes_right.view(np.uint8)
        row_indices = np.arange(num_rows)
        nodes = nodes.astype(np.intp)
        for features, thresholds in levels[_TOP_LEVELS:]:
            nodes += nodes + (
                flat_matrix.take((features * num_rows).take(nodes) + row_indices)
                > thresholds.take(nodes)
            )
        return nodes

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """Return the leaf value for each input row."""
        return self.values.take(self.leaves_of(matrix))

    def error_removed(self) -> float:
        """Return the reduction in the training sum of squared errors from adding this tree."""
        return float(
            np.sum(self.values * (2 * self.residual_sums - self.rows * self.values))
        )

    def to_nodes(self) -> list[dict]:
        """Serialize to one record per split and non-empty leaf. Node ``n`` has children ``2n`` and ``2n + 1``."""
        nodes = [
            {
                "node_id": len(self.values) + leaf,
                "node_rows": int(counts),
                "residual_sum": total,
                "leaf_value": value,
            }
            for leaf, (counts, total, value) in enumerate(
                zip(self.rows, self.residual_sums, self.values)
            )
            if counts
        ]
        for features, thresholds in zip(self.features, self.thresholds):
            child_shape = (len(features), 2, -1)
            counts, sums = self.rows.reshape(child_shape).sum(
                axis=2
            ), self.residual_sums.reshape(child_shape).sum(axis=2)
            for node in np.flatnonzero(np.isfinite(thresholds)):
                left_mean, right_mean = sums[node] / counts[node]
                nodes.append(
                    {
                        "node_id": len(features) + node,
                        "node_rows": int(counts[node].sum()),
                        "residual_sum": sums[node].sum(),
                        "feature_no": features[node],
                        "threshold": thresholds[node],
                        "gain": (left_mean - right_mean) ** 2
                        * counts[node].prod()
                        / counts[node].sum(),
                    }
                )
        return nodes

    @classmethod
    def from_nodes(cls, nodes: list[dict]) -> "Tree":
        """Rebuild a tree from the output of :meth:`to_nodes`."""
        depth = max(node["node_id"] for node in nodes).bit_length() - 1

        def to_level_arrays(field: str, default: float) -> list[np.ndarray]:
            values = np.full(2 << depth, default)
            for node in nodes:
                if node[field] is not None:
                    values[node["node_id"]] = node[field]
            return [values[1 << level : 2 << level] for level in range(depth + 1)]

        leaf_arrays = (
            to_level_arrays(field, 0.0)[depth]
            for field in ("node_rows", "residual_sum", "leaf_value")
        )
        return cls(
            tuple(to_level_arrays("feature_no", 0)[:depth]),
            tuple(to_level_arrays("threshold", np.inf)[:depth]),
            *leaf_arrays
        )
