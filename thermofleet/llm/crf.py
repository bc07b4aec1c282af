"""Linear-chain conditional random field (CRF) with two tags: inside and outside a span.

A tag sequence's score is the sum of the feature weights of its inside tokens, plus `stay` for each
inside-to-inside transition. With two tags, any transition matrix reduces to that single weight.
All sequences in a batch are concatenated and processed together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF model parameters. Each token is a row of feature indices, where 0 means no feature."""

    bias: float
    stay: float
    weights: np.ndarray

    def marginals(
        self, features: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute P(token is inside) and P(token and next token are inside) by forward-backward.

        `is_start` marks the first token of each sequence.
        """
        emission = np.exp(
            np.clip(self.bias + self.weights[features].sum(axis=1), -40, 40)
        )
        transition = np.where(is_start, 1.0, np.exp(self.stay))
        forward = _forward_odds(emission, transition)
        backward = _forward_odds(emission[::-1], np.roll(transition, -1)[::-1])[::-1]
        odds = forward * backward / emission
        pair_score = transition[1:] * forward[:-1] * backward[1:]
        return odds / (1 + odds), ~is_start[1:] * pair_score / (
            1 + forward[:-1] + backward[1:] + pair_score
        )

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        is_start: np.ndarray,
        copies: np.ndarray,
        n_features: int,
        l2_penalty: float,
        steps: int = 200,
    ) -> LinearChainCRF:
        """Maximise the L2-regularised log-likelihood with resilient propagation (Rprop).

        `copies` is each token's sample weight: the number of sequences its sequence represents.
        """
        theta, prev_direction = np.zeros((2, n_features + 3))
        step_size = np.full(len(theta), 0.1)
        pair_labels = labels[:-1] & labels[1:] & ~is_start[1:]
        for _ in range(steps):
            token_probs, pair_probs = cls(theta[0], theta[1], theta[2:]).marginals(
                features, is_start
            )
            residuals = copies * (labels - token_probs)
            feature_gradient = np.bincount(
                features.ravel(),
                np.repeat(residuals, features.shape[1]),
                n_features + 1,
            )
            gradient = np.r_[
                residuals.sum(),
                copies[1:] @ (pair_labels - pair_probs),
                0,
                feature_gradient[1:],
            ]
            direction = np.sign(gradient - l2_penalty * theta)
            sign_product = direction * prev_direction
            step_size = np.minimum(
                step_size
                * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1.0),
                1.0,
            )
            prev_direction = direction * (sign_product >= 0)
            theta += step_size * prev_direction
        return cls(theta[0], theta[1], theta[2:])


def _forward_odds(emission: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Return the odds that each token is inside, given the tokens up to and including it."""
    return _scan_recurrence(emission * transition, emission, np.ones(len(emission)))


def _scan_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Evaluate the recurrence x = (a x + b) / (c x + 1) from x = 0 with a pairwise prefix scan."""
    if len(a) < 2:
        return b.copy()
    (a1, b1, c1), (a2, b2, c2) = (x[:-1:2] for x in (a, b, c)), (
        x[1::2] for x in (a, b, c)
    )
    scale, x = 1 / (c2 * b1 + 1), b.copy()
    x[1::2] = _scan_recurrence(
        (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
    )
    x[2::2] = (a[2::2] * x[1:-1:2] + b[2::2]) / (c[2::2] * x[1:-1:2] + 1)
    return x
