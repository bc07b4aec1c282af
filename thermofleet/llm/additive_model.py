"""A generalised additive classifier with pairwise interactions (Lou et al., 2013)."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

# L2 regularisation added to each leaf's Hessian sum to shrink updates for leaves with few rows.
_DAMPING = 2.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds over the bins of one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def over(cls, features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, samples: np.ndarray) -> np.ndarray:
        bin_indices = list(
            map(np.searchsorted, self.edges, samples.T[list(self.features)])
        )
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A model that predicts log-odds as an intercept plus one table lookup per term."""

    intercept: float
    terms: list[Term]

    def contributions(self, samples: np.ndarray) -> np.ndarray:
        """Return each term's contribution to the log-odds of each sample."""
        return np.column_stack(
            [term.table.ravel()[term.cells(samples)] for term in self.terms]
        )

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        max_bins: int = 128,
        max_interaction_bins: int = 16,
        pairs: int = 8,
        n_rounds: int = 100,
        rate: float = 0.02,
    ) -> AdditiveModel:
        """Fit main effects by cyclic boosting, then the pairs that best explain the residuals."""
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        log_odds = np.full(len(samples), intercept)
        features = range(samples.shape[1])
        main_edges, interaction_edges = (
            [_bin_edges(column, n) for column in samples.T]
            for n in (max_bins, max_interaction_bins)
        )

        main_effects = [Term.over((feature,), main_edges) for feature in features]
        _boost(
            main_effects,
            _fit_three_leaf_tree,
            samples,
            labels,
            log_odds,
            n_rounds,
            rate,
        )

        def score_interaction(term: Term) -> float:
            return _fit_interaction_tree(
                _histogram(term, term.cells(samples), labels, log_odds)
            )[1]

        candidates = (
            Term.over(pair, interaction_edges) for pair in combinations(features, 2)
        )
        interactions = sorted(candidates, key=score_interaction, reverse=True)[:pairs]
        _boost(
            interactions,
            lambda sums: _fit_interaction_tree(sums)[0],
            samples,
            labels,
            log_odds,
            n_rounds,
            rate,
        )
        return cls(intercept, main_effects + interactions)


def _bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return quantile bin edges, each moved to the midpoint of the widest gap in nearby values."""
    values = np.sort(values)
    gaps = np.diff(values)
    quantile_indices = np.unique(np.linspace(0, len(gaps), max_bins, dtype=int))
    widest_indices = np.array(
        [
            start + gaps[start:stop].argmax()
            for start, stop in pairwise(quantile_indices)
        ],
        int,
    )
    return (values[widest_indices] + gaps[widest_indices] / 2)[gaps[widest_indices] > 0]


def _boost(
    terms: list[Term],
    fit_tree: Callable[[np.ndarray], list[tuple]],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    n_rounds: int,
    rate: float,
) -> None:
    """Add one shallow tree per round to each term's table, updating `log_odds` in place."""
    cells_by_term = [term.cells(samples) for term in terms]
    for _ in range(n_rounds):
        for term, cell_indices in zip(terms, cells_by_term):
            sums = _histogram(term, cell_indices, labels, log_odds)
            step = np.zeros(term.table.shape)
            for leaf in fit_tree(sums):
                step[leaf] = (
                    rate * sums[0][leaf].sum() / (sums[1][leaf].sum() + _DAMPING)
                )
            term.table[...] += step
            log_odds += step.ravel()[cell_indices]


def _histogram(
    term: Term, cell_indices: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Sum the negative gradient and the Hessian of the log loss in each cell of a term."""
    probability = 1 / (1 + np.exp(-log_odds))
    neg_gradient = labels - probability
    hessian = probability * (1 - probability)
    sums = [
        np.bincount(cell_indices, weights, term.table.size)
        for weights in (neg_gradient, hessian)
    ]
    return np.reshape(sums, (2, *term.table.shape))


def _leaf_score(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _DAMPING)


def _fit_three_leaf_tree(sums: np.ndarray) -> list[tuple]:
    """Fit a tree with two greedy splits over one feature's bins and return its leaves."""
    prefix_sums = np.pad(sums.cumsum(axis=1), ((0, 0), (1, 0)))

    def find_best_split(start: int, stop: int) -> tuple[float, int]:
        segment = prefix_sums[:, start : stop + 1]
        scores = _leaf_score(segment - segment[:, :1]) + _leaf_score(
            segment[:, -1:] - segment
        )
        return scores.max() - scores[0], start + scores.argmax()

    first_split = find_best_split(0, sums.shape[1])[1]
    second_split = max(
        find_best_split(0, first_split), find_best_split(first_split, sums.shape[1])
    )[1]
    return [
        (slice(*bounds),)
        for bounds in pairwise(sorted([0, first_split, second_split, sums.shape[1]]))
    ]


def _fit_interaction_tree(sums: np.ndarray) -> tuple[list[tuple], float]:
    """Find the best joint split on two features and return its four leaves and its score."""
    prefix_sums = sums.cumsum(axis=1).cumsum(axis=2)
    top = prefix_sums[:, :, -1:]
    left = prefix_sums[:, -1:]
    total = prefix_sums[:, -1:, -1:]
    scores = sum(
        map(
            _leaf_score,
            (
                prefix_sums,
                top - prefix_sums,
                left - prefix_sums,
                total - top - left + prefix_sums,
            ),
        )
    )
    row_split, column_split = np.add(np.unravel_index(scores.argmax(), scores.shape), 1)
    axis_slices = [
        (slice(split), slice(split, None)) for split in (row_split, column_split)
    ]
    return [(a, b) for a in axis_slices[0] for b in axis_slices[1]], scores.max()
