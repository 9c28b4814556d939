"""A generalised additive model with pairwise interactions for binary classification (Lou et al., KDD 2013).

The log-odds are a sum of lookup tables, one per feature and one per selected pair. Cyclic boosting updates each table
with a shallow tree fitted on that table's bins only, so each table is interpretable as the effect of its features.
"""

import itertools
from dataclasses import dataclass

import numpy as np

BINS = 256
PAIR_BINS = 32
LEARNING_RATE = 0.05
L2_PENALTY = 3.0

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """Holds the bin ``edges`` of each feature and a lookup table for each term (a tuple of one or two features)."""

    edges: np.ndarray
    intercept: float
    tables: dict[Term, np.ndarray]

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, cycles: int = 40, pairs: int = 8
    ) -> "AdditiveModel":
        """Fit main effects, then the top ``pairs`` interactions by residual gain. With no rows, the model predicts 0.5."""
        num_features = features.shape[1]
        if not len(labels):
            return cls(np.zeros((num_features, BINS - 1)), 0.0, {})
        edges = np.quantile(features, np.arange(1, BINS) / BINS, axis=0).T
        model = cls(
            edges,
            float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))),
            {},
        )
        bins = model._bins(features)
        model._boost(
            bins, labels, [(feature,) for feature in range(num_features)], cycles
        )

        probs = model.probabilities(features)

        def compute_gain(pair: Term) -> float:
            return _fit_quadrant_tree(
                *_build_histograms(
                    _cells(bins, pair), labels, probs, (PAIR_BINS, PAIR_BINS)
                )
            )[1]

        top_pairs = sorted(
            itertools.combinations(range(num_features), 2),
            key=compute_gain,
            reverse=True,
        )[:pairs]
        model._boost(bins, labels, top_pairs, cycles // 2)
        return model

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of ``features``."""
        return _sigmoid(self._log_odds(self._bins(features)))

    def _bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(self.edges, features.T)
            ]
        )

    def _log_odds(self, bins: np.ndarray) -> np.ndarray:
        contributions = (
            table.take(_cells(bins, term)) for term, table in self.tables.items()
        )
        return sum(contributions, np.full(bins.shape[1], self.intercept))

    def _boost(
        self, bins: np.ndarray, labels: np.ndarray, terms: list[Term], cycles: int
    ) -> None:
        log_odds = self._log_odds(bins)
        cell_indices = {term: _cells(bins, term) for term in terms}
        for term in terms * cycles:
            shape = (BINS,) if len(term) == 1 else (PAIR_BINS, PAIR_BINS)
            hists = _build_histograms(
                cell_indices[term], labels, _sigmoid(log_odds), shape
            )
            step = LEARNING_RATE * (
                _fit_interval_tree(*hists, depth=2)
                if len(term) == 1
                else _fit_quadrant_tree(*hists)[0]
            )
            self.tables[term] = self.tables.get(term, 0) + step
            log_odds += step.take(cell_indices[term])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds.clip(-30, 30)))


def _cells(bins: np.ndarray, term: Term) -> np.ndarray:
    """Return each row's index into the flattened lookup table for ``term``."""
    if len(term) == 1:
        return bins[term[0]]
    first, second = bins[list(term)] // (BINS // PAIR_BINS)
    return first * PAIR_BINS + second


def _build_histograms(
    cell_indices: np.ndarray, labels: np.ndarray, probs: np.ndarray, shape: tuple
) -> list[np.ndarray]:
    """Sum the residuals and log-loss Hessians in each cell."""
    weights = labels - probs, probs * (1 - probs)
    return [
        np.bincount(cell_indices, values, np.prod(shape)).reshape(shape)
        for values in weights
    ]


def _fit_interval_tree(
    residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> np.ndarray:
    """Fit a greedy tree on one feature and return the Newton step of each bin's leaf."""
    if depth == 0 or len(residuals) == 1:
        return np.full(len(residuals), residuals.sum() / (hessians.sum() + L2_PENALTY))
    sums, weights = (
        np.stack([values.cumsum(), values.sum() - values.cumsum()])
        for values in (residuals, hessians)
    )
    gains = (sums**2 / (weights + L2_PENALTY)).sum(axis=0)[:-1]
    best_splits = np.flatnonzero(gains == gains.max())
    split = best_splits[len(best_splits) // 2] + 1
    children = slice(split), slice(split, None)
    return np.concatenate(
        [
            _fit_interval_tree(residuals[child], hessians[child], depth - 1)
            for child in children
        ]
    )


def _fit_quadrant_tree(
    residuals: np.ndarray, hessians: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the best tree with one split per feature. Return the Newton step of each cell's leaf and the tree's gain."""

    def sum_quadrants(values: np.ndarray) -> np.ndarray:
        top_left = values.cumsum(axis=0).cumsum(axis=1)
        top, left = top_left[:, -1:], top_left[-1:, :]
        return np.stack(
            [
                top_left,
                top - top_left,
                left - top_left,
                top_left[-1, -1] - top - left + top_left,
            ]
        )

    sums = sum_quadrants(residuals)
    weights = sum_quadrants(hessians) + L2_PENALTY
    gains = (sums**2 / weights).sum(axis=0)
    split_row, split_col = np.unravel_index(gains.argmax(), gains.shape)
    rows, cols = np.indices(gains.shape)
    return (sums / weights)[
        2 * (rows > split_row) + (cols > split_col), split_row, split_col
    ], float(gains.max())
