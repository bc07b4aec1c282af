"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions. A decision's id (1 to 255) is its bit prefix
with a leading 1. Each decision has its own context tree over the preceding bytes, most recent
first. Every node counts zeros and ones for a Krichevsky-Trofimov (KT) estimate. Its weighted
probability is the mean of its KT probability and the product of its children's weighted probabilities.

An n-gram is packed into an integer: the predicted byte lowest, then the context, most recent first.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from thermofleet.llm import arrays


class Level(NamedTuple):
    """Tree nodes at one depth. A `path` is the decision id, then the context, most recent first."""

    path: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    own_share: (
        np.ndarray
    )  # Posterior weight of the node's KT estimate versus its children's
    parent_of: (
        np.ndarray
    )  # Index of the parent node in this level for each row of the level below


def iter_bit_levels(
    ngrams: np.ndarray, counts: np.ndarray, depth: int, min_depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, list[Level]]]:
    """Yield the n-gram sort order, bit values and levels (`depth` to `min_depth`) for each bit."""
    contexts = (ngrams >> 8).byteswap() >> 8 * (8 - depth)
    for shift in range(7, -1, -1):
        paths = (ngrams & 0xFF | 0x100) >> shift + 1 << 8 * depth | contexts
        order = np.argsort(paths)
        bit = (ngrams[order] >> shift & 1).astype(bool)
        levels = [fold(paths[order], counts[order] * ~bit, counts[order] * bit)]
        for _ in range(depth - min_depth):
            levels.append(parents(levels[-1]))
        yield order, bit, levels


def fold(
    paths: np.ndarray,
    zeros: np.ndarray,
    ones: np.ndarray,
    log_children: np.ndarray | None = None,
) -> Level:
    """Aggregate rows sorted by `paths` into nodes. Without `log_children`, the nodes are leaves."""
    is_start = arrays.changes(paths)
    starts = np.flatnonzero(is_start)
    zeros = np.add.reduceat(zeros, starts)
    ones = np.add.reduceat(ones, starts)
    log_kt = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
    )
    log_kt -= math.log(math.pi)
    log_weighted = log_kt
    kt_weight = np.ones(len(starts))
    if log_children is not None:
        log_total = np.logaddexp(log_kt, np.add.reduceat(log_children, starts))
        log_weighted = log_total - math.log(2)
        kt_weight = np.exp(log_kt - log_total)
    return Level(
        paths[starts], zeros, ones, log_weighted, kt_weight, np.cumsum(is_start) - 1
    )


def parents(level: Level) -> Level:
    """Build the parent level, whose contexts are one byte shorter."""
    return fold(level.path >> 8, level.zeros, level.ones, level.log_weighted)


def mix_estimates(levels: Sequence[Level]) -> tuple[np.ndarray, np.ndarray]:
    """Mix the KT estimates of P(bit = 1) over the ancestors of each row below the first level.

    Returns the weighted sum and the residual weight for estimates from deeper levels.
    """
    node = np.arange(len(levels[0].parent_of))
    mixture = np.zeros(len(node))
    residual = np.ones(len(node))
    for level in levels:
        node = level.parent_of[node]
        estimate = (level.ones + 0.5) / (level.zeros + level.ones + 1)
        weight = level.own_share[node]
        mixture = weight * estimate[node] + (1 - weight) * mixture
        residual = (1 - weight) * residual
    return mixture, residual


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct = arrays.distinct_counts(values)[0]
    table = np.fromiter(map(math.lgamma, distinct.tolist()), float, len(distinct))
    return table[np.searchsorted(distinct, values)]
