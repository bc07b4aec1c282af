"""Signature trees over the token sets of one tile, with a dual-tree similarity join."""

from typing import NamedTuple

import numpy as np

from thermofleet.llm import arrays

FAN_OUT = 4

_WORDS_AT_ONCE = 1 << 17


class Level(NamedTuple):
    """One tree level: the union of the tokens under each node, and the range of set sizes."""

    bitmap: np.ndarray
    min_size: np.ndarray
    max_size: np.ndarray
    max_bits: np.ndarray  # maximum bitmap popcount of any set under the node


def bitmaps(count: int, set_ids: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Build a bitmap for each of `count` sets, with one bit per token found in two or more sets.

    Each token has its own bit, so the bits common to two rows give the exact intersection size.
    """
    _, token_idx, token_counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    set_ids = set_ids[is_shared[token_idx]]
    bit = (np.cumsum(is_shared) - 1)[token_idx[is_shared[token_idx]]]
    rows = np.zeros((count, np.count_nonzero(is_shared) // 64 + 1), np.uint64)
    bit_masks = np.uint64(1) << (bit % 64).view(np.uint64)
    np.add.at(rows.ravel(), set_ids * rows.shape[1] + bit // 64, bit_masks)
    return rows


def common_bits(
    left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Count the bits set in both `left[a]` and `right[b]`, for each pair of row indices."""
    counts = np.empty(len(a), np.int64)
    batch_size = _WORDS_AT_ONCE // left.shape[1] + 1
    for offset in range(0, len(a), batch_size):
        batch = slice(offset, offset + batch_size)
        counts[batch] = np.bitwise_count(left[a[batch]] & right[b[batch]]).sum(axis=1)
    return counts


def build(bitmap: np.ndarray, sizes: np.ndarray, height: int) -> list[Level]:
    """Build a tree over the sets in the given order and return its levels from top to leaves."""
    levels = [
        Level(
            bitmap, sizes, sizes, np.bitwise_count(bitmap).sum(axis=1, dtype=np.int64)
        )
    ]
    for _ in range(height):
        children = levels[-1]
        offsets = np.arange(0, len(children.bitmap), FAN_OUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
        levels.append(
            Level(
                *(
                    reducer.reduceat(values, offsets)
                    for reducer, values in zip(reducers, children)
                )
            )
        )
    return levels[::-1]


def join(
    left: list[Level], right: list[Level], threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of sets with a Jaccard similarity of at least `threshold_pct` percent.

    Pass the same tree twice for a self-join. Both trees must have a single root and the same
    height, and are traversed together. A node pair is pruned when the upper bound on its overlap
    is too low even for its smallest sets. At the leaves, that bound is the exact overlap.
    """
    a = b = np.zeros(1, np.int64)
    child_offsets = np.indices((FAN_OUT, FAN_OUT)).reshape(2, -1)
    for level_a, level_b in zip(left, right):
        a = (FAN_OUT * a[:, None] + child_offsets[0]).ravel()
        b = (FAN_OUT * b[:, None] + child_offsets[1]).ravel()
        valid = (
            (a < len(level_a.bitmap))
            & (b < len(level_b.bitmap))
            & ((a <= b) | (left is not right))
        )
        a, b = a[valid], b[valid]
        overlap = common_bits(level_a.bitmap, level_b.bitmap, a, b)
        overlap = np.minimum(
            overlap, np.minimum(level_a.max_bits[a], level_b.max_bits[b])
        )
        # Length filter: sets can only meet the threshold if their sizes are close enough.
        min_size_a = np.maximum(
            level_a.min_size[a], -(-threshold_pct * level_b.min_size[b] // 100)
        )
        min_size_b = np.maximum(
            level_b.min_size[b], -(-threshold_pct * level_a.min_size[a] // 100)
        )
        is_candidate = (min_size_a <= level_a.max_size[a]) & (
            min_size_b <= level_b.max_size[b]
        )
        is_candidate &= 100 * overlap >= threshold_pct * (
            min_size_a + min_size_b - overlap
        )
        a, b = a[is_candidate], b[is_candidate]
    return (a[a < b], b[a < b]) if left is right else (a, b)
