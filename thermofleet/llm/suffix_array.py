"""Two-stage suffix sorting (Itoh and Tanaka, 1999) for the bytes of one shard."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from thermofleet.llm import arrays
from thermofleet.llm.texts import uint64_windows

_PAIRS_AT_ONCE = 1 << 12


def sort_suffixes(data: bytes, mask: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions selected by `mask`, sorted by the first `depth` bytes of each suffix.

    Only S-type suffixes (those smaller than their successor) are sorted by comparison. The order
    of the rest is induced from their successors in a single scan over the first-byte buckets.
    """
    codes = np.frombuffer(data, np.uint8)
    is_s_type = _s_type_mask(codes)
    required = _with_successors(mask, is_s_type)
    sorted_s_type = _sort_directly(data, np.flatnonzero(required & is_s_type), depth)
    order = _induced_sort(codes, sorted_s_type, required & ~is_s_type)
    return order[mask[order]]


def common_prefix_lengths(data: bytes, order: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with the previous one in `order`.

    Lengths are in bytes and capped at `depth`.
    """
    prefixes = _prefixes(data, depth + 1)
    lcp = np.zeros(len(order), np.int64)
    for offset in range(1, len(order), _PAIRS_AT_ONCE):
        rows = prefixes[order[offset - 1 : offset + _PAIRS_AT_ONCE]]
        mismatches = rows[1:] != rows[:-1]
        mismatches[:, depth] = True
        lcp[offset : offset + _PAIRS_AT_ONCE] = mismatches.argmax(axis=1)
    return np.minimum(lcp, len(data) - np.maximum(order, np.roll(order, 1)))


def _prefixes(data: bytes, depth: int) -> np.ndarray:
    return sliding_window_view(np.frombuffer(data + bytes(depth), np.uint8), depth)


def _s_type_mask(codes: np.ndarray) -> np.ndarray:
    is_s_type = np.zeros(len(codes), bool)
    is_s_type[:-1] = codes[:-1] < codes[1:]
    # In a run of identical bytes, every suffix has the same type as the last one.
    start, stop = arrays.true_runs(codes[:-1] == codes[1:])
    is_s_run = is_s_type[stop]
    is_s_type[arrays.concat_ranges(start[is_s_run], (stop - start)[is_s_run])] = True
    return is_s_type


def _with_successors(mask: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Extend `mask` with the successors that induced sorting needs, up to the next S-type one."""
    required = np.append(mask, True)
    frontier = arrays.true_runs(mask)[1] - 1
    while len(frontier):
        frontier = frontier[~is_s_type[frontier] & ~required[frontier + 1]] + 1
        required[frontier] = True
    return required[:-1]


def _sort_directly(data: bytes, starts: np.ndarray, depth: int) -> np.ndarray:
    # Presort by the first eight bytes as an integer, so the string sort gets nearly sorted input.
    starts = starts[np.argsort(uint64_windows(data, ">")[starts].astype(np.uint64))]
    strings = _prefixes(data, depth)[starts].view(f"S{depth}").ravel()
    return starts[np.argsort(strings, kind="stable")]


def _induced_sort(
    codes: np.ndarray, sorted_s_type: np.ndarray, l_type_mask: np.ndarray
) -> np.ndarray:
    """Place sorted S-type suffixes at each bucket's tail and induce L-type suffixes at its head."""
    tail_sizes = np.bincount(codes[sorted_s_type], minlength=256)
    bounds = arrays.lengths_to_offsets(
        tail_sizes + np.bincount(codes[l_type_mask], minlength=256)
    )
    order = np.empty(bounds[-1], np.int64)
    next_free = bounds[:-1].copy()
    order[arrays.concat_ranges(bounds[1:] - tail_sizes, tail_sizes)] = sorted_s_type

    def insert_predecessors(suffixes: np.ndarray) -> None:
        predecessors = suffixes[suffixes > 0] - 1
        predecessors = predecessors[l_type_mask[predecessors]]
        buckets = codes[predecessors]
        counts = np.bincount(buckets, minlength=256)
        order[arrays.concat_ranges(next_free, counts)] = predecessors[
            np.argsort(buckets, kind="stable")
        ]
        next_free[:] += counts

    insert_predecessors(np.array([len(codes)]))
    for bucket in np.flatnonzero(np.diff(bounds)):
        read_pos, end = bounds[bucket], bounds[bucket + 1]
        while read_pos < (write_pos := next_free[bucket]):
            insert_predecessors(order[read_pos:write_pos])
            read_pos = write_pos
        insert_predecessors(order[end - tail_sizes[bucket] : end])
    return order
