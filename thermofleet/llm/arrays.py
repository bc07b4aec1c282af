"""Small vectorised steps on runs, spans and hashes, for use inside tasks."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def rolling_hash(hashes: np.ndarray, size: int, stride: int = 1) -> np.ndarray:
    """One hash for every `size` hashes that follow each other `stride` apart."""
    count = max(len(hashes) - (size - 1) * stride, 0)
    rolled = hashes[:count].copy()
    for step in range(stride, size * stride, stride):
        rolled *= GOLDEN_RATIO_64
        rolled += hashes[step : step + count]
    return rolled


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where parts of the given lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of parts laid end to end, the number of its part."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges from each start, of the given lengths, laid end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Marks the first row, and each row that differs from the one before it."""
    marks = np.zeros(len(columns[0]), bool)
    marks[:1] = True
    for column in columns:
        marks[1:] |= column[1:] != column[:-1]
    return marks


def distinct_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    values = np.sort(values)
    firsts = np.flatnonzero(changes(values))
    return values[firsts], np.diff(firsts, append=len(values))


def segment_sum(values: np.ndarray, bounds: np.ndarray, dtype=np.int64) -> np.ndarray:
    """The sum of each of the parts that `values` consists of; an empty part gives zero."""
    sums = np.zeros(len(bounds) - 1, dtype)
    filled = np.diff(bounds) > 0
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=dtype)
    return sums


def look_up(keys: np.ndarray, known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each key in the ascending `known`, or zero if it is not there."""
    if not len(known):
        return np.zeros(keys.shape, values.dtype)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, values[at], values.dtype.type(0))


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and stops of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def merge_spans(
    start: np.ndarray, stop: np.ndarray, barriers: np.ndarray = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Join half-open spans that overlap, or touch anywhere but at a barrier; drop empty ones."""
    filled = stop > start
    start = np.sort(start[filled])
    stop = np.sort(stop[filled])
    opens = np.ones(len(start), bool)
    opens[1:] = (start[1:] > stop[:-1]) | (start[1:] == stop[:-1]) & np.isin(
        start[1:], barriers
    )
    return start[opens], stop[np.roll(opens, -1)]


def span_mask(size: int, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Marks those of `size` positions that lie in any of the half-open spans."""
    edges = np.column_stack(merge_spans(start, stop)).ravel()
    lengths = np.diff(edges, prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def to_lists(bounds: np.ndarray, values) -> pa.Array:
    """An Arrow list for each part of `values`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_lists(lists: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The lengths of Arrow lists, zero for null, and their elements end to end."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy(
        zero_copy_only=False
    )


def to_binary_array(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    """An Arrow binary value for each part of `values`, holding its raw bytes."""
    offsets = np.asarray(bounds, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def from_binary_array(
    blobs: pa.ChunkedArray | pa.Array, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of `to_blobs`: the bounds of the parts, and the values end to end."""
    blobs = blobs.cast(pa.large_binary())
    blobs = blobs.combine_chunks() if isinstance(blobs, pa.ChunkedArray) else blobs
    if not len(blobs):
        return np.zeros(1, np.int64), np.empty(0, dtype)
    _, offsets, data = blobs.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(blobs) + 1, 8 * blobs.offset)
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return (offsets - offsets[0]) // values.itemsize, values
