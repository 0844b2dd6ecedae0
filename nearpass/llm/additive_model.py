"""A generalised additive model with pairwise interactions (GA2M) for binary classification.

See Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions", 2013. Shallow
trees are boosted round-robin, one feature at a time, and summed into a lookup table per feature. The feature
pairs that best explain the residuals are then boosted the same way, each into a two-dimensional table.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import SparkSession

from nearpass.llm.model_files import load_arrays, save_arrays

Term = tuple[int, ...]

_MIN_LEAF_ROWS = 2
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. Each of the ``cycles`` rounds fits one tree of ``depth`` levels per term."""

    n_bins: int = 32
    cycles: int = 40
    learning_rate: float = 0.04
    depth: int = 2
    n_pairs: int = 6


@dataclass(frozen=True)
class AdditiveModel:
    """A classifier whose log-odds are ``intercept`` plus one entry per lookup table, indexed by feature bins."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[Term, np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig = BoostingConfig(),
    ) -> AdditiveModel:
        """Fit the model to a feature matrix and 0/1 labels. With no training rows, it always predicts 0.5."""
        edges = [_bin_edges(values, config.n_bins) for values in features.T]
        model = cls(
            float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
            edges,
            {},
        )
        bins = model._bins(features)
        non_constant = [
            feature for feature, feature_edges in enumerate(edges) if len(feature_edges)
        ]
        model._boost([(feature,) for feature in non_constant], bins, labels, config)

        grad_hess = _gradients_and_hessians(model._log_odds(bins), labels)
        gains = {
            pair: _quadrant_split_gains(model._histogram(pair, bins, grad_hess)).max()
            for pair in combinations(non_constant, 2)
        }
        model._boost(
            sorted(gains, key=gains.get, reverse=True)[: config.n_pairs],
            bins,
            labels,
            config,
        )
        return model

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return _logistic(self._log_odds(self._bins(features)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new file."""
        edges = {
            f"edges {feature}": feature_edges
            for feature, feature_edges in enumerate(self.edges)
        }
        tables = {
            " ".join(["table", *map(str, term)]): table
            for term, table in self.tables.items()
        }
        save_arrays(spark, path, {"intercept": self.intercept} | edges | tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AdditiveModel:
        """Load a model written by ``save``."""
        arrays = load_arrays(spark, path)
        edges = [array for name, array in arrays.items() if name.startswith("edges")]
        tables = {
            tuple(map(int, name.split()[1:])): array
            for name, array in arrays.items()
            if name.startswith("table")
        }
        return cls(float(arrays["intercept"]), edges, tables)

    def _bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(self.edges, features.T)
            ]
        )

    def _log_odds(self, bins: np.ndarray) -> np.ndarray:
        contributions = (
            table[tuple(bins[list(term)])] for term, table in self.tables.items()
        )
        return sum(contributions, np.full(bins.shape[1], self.intercept))

    def _histogram(
        self, term: Term, bins: np.ndarray, grad_hess: tuple[np.ndarray, ...]
    ) -> np.ndarray:
        """Return the gradient sum, Hessian sum and row count for each cell of a term's table."""
        shape = tuple(len(self.edges[feature]) + 1 for feature in term)
        cells = np.ravel_multi_index(bins[list(term)], shape)
        return np.stack(
            [
                np.bincount(cells, weights, np.prod(shape)).reshape(shape)
                for weights in (*grad_hess, None)
            ]
        )

    def _boost(
        self,
        terms: list[Term],
        bins: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig,
    ) -> None:
        log_odds = self._log_odds(bins)
        for term in terms * config.cycles:
            histogram = self._histogram(
                term, bins, _gradients_and_hessians(log_odds, labels)
            )
            step = config.learning_rate * (_grow_pair_tree if term[1:] else _grow_tree)(
                histogram, config.depth
            )
            self.tables[term] = self.tables.get(term, 0) + step
            log_odds += step[tuple(bins[list(term)])]


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _gradients_and_hessians(
    log_odds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and negative Hessian of each row's log-likelihood."""
    probs = _logistic(log_odds)
    return labels - probs, probs * (1 - probs)


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Place bin edges midway between adjacent values: at quantiles, and in the widest gaps to isolate rare values."""
    distinct, counts = np.unique(values.astype(float), return_counts=True)
    quantile_idx = np.searchsorted(
        np.cumsum(counts), np.linspace(0, len(values), n_bins * 3 // 4 + 1)[1:-1]
    )
    edge_idx = np.union1d(
        quantile_idx, np.argsort(-np.diff(distinct), kind="stable")[: n_bins // 4]
    )
    edge_idx = edge_idx[edge_idx < len(distinct) - 1]
    return (distinct[edge_idx] + distinct[edge_idx + 1]) / 2


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _LEAF_PENALTY)


def _grow_tree(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Grow a greedy tree on a histogram and return its Newton step as a table with one entry per bin."""
    axes = range(1, histogram.ndim)
    totals = histogram.sum(axis=tuple(axes))
    best_gain, best_split = _leaf_gain(totals), None
    for axis in axes if depth else ():
        left = np.cumsum(
            histogram.sum(axis=tuple(other for other in axes if other != axis)), axis=1
        )
        right = totals[:, None] - left
        gains = (_leaf_gain(left) + _leaf_gain(right)) * (
            np.minimum(left[2], right[2]) >= _MIN_LEAF_ROWS
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (gains.argmax() + 1, axis)
    if best_split is None:
        return np.full(histogram.shape[1:], totals[0] / (totals[1] + _LEAF_PENALTY))
    split_idx, axis = best_split
    return np.concatenate(
        [
            _grow_tree(child, depth - 1)
            for child in np.split(histogram, [split_idx], axis)
        ],
        axis - 1,
    )


def _grow_pair_tree(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Grow a tree rooted on one axis of the best quadrant split, as a single split has no gain on a pure interaction."""
    split_idx = min(
        _quadrant_split_gains(histogram).max(axis=1).argmax() + 1,
        histogram.shape[1] - 1,
    )
    return np.concatenate(
        [_grow_tree(child, depth - 1) for child in np.split(histogram, [split_idx], 1)]
    )


def _quadrant_split_gains(histogram: np.ndarray) -> np.ndarray:
    """Return the gain of every four-quadrant split of a feature pair's histogram."""
    top_left = histogram.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    totals = top_left[:, -1:, -1:]
    return sum(
        map(
            _leaf_gain,
            (top_left, top - top_left, left - top_left, totals - top - left + top_left),
        )
    )
