"""Co-locate identical windows of a corpus in small shards, without shuffling every window.

A window is a fixed number of consecutive units (bytes or words) in one document. Its anchor is its
minimizer: the short substring with the smallest hash. Identical windows have the same anchor, and
adjacent windows usually share one. A window whose anchor is unique in the corpus cannot be a
duplicate. The remaining windows are grouped into segments, one per run of adjacent windows with
the same anchor, and partitioned by anchor. Hashes are only used for partitioning; each shard
compares the actual text.

To handle skew, anchors that are too frequent for one shard are split into individual windows,
partitioned by their full content. Duplicates of these windows within a chunk are detected locally,
so their content is never shuffled.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.llm import arrays, frames
from thermofleet.llm.chunks import Chunks, read_lookup_results

_WINDOW_BATCH_SIZE = 1 << 16
_SPAN_SCHEMA = "place bigint, start int, stop int"
_SEGMENT_SCHEMA = f"{_SPAN_SCHEMA}, anchor bigint, content binary, twins array<int>"

# Maps a shard's segments (earliest first) to repeated spans: segment index, relative start and stop.
Matcher = Callable[[pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]]


class Runs(NamedTuple):
    """Sorted runs of windows, as ranges of window start offsets, with the anchor of each run."""

    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray

    def where(self, mask: np.ndarray) -> "Runs":
        return Runs(*(column[mask] for column in self))


class Units(Protocol):
    """The texts of a chunk, concatenated into one sequence of units."""

    window: int
    repeats_itself: bool  # whether matches within the same document count as duplicates
    bounds: np.ndarray  # offset of the first unit of each text
    runs: Runs

    def contents(self, start: np.ndarray, stop: np.ndarray) -> list[bytes]:
        """Serialize the given spans to bytes that are equal if and only if the units are equal."""

    def known_repeats(self, doc_keys: np.ndarray) -> np.ndarray:
        """Return a mask of window starts that are known duplicates and can skip shard matching."""


def anchor_runs(
    hash_range: Callable[[int, int], np.ndarray],
    num_candidates: int,
    is_window_start: np.ndarray,
) -> Runs:
    """Anchor each window at the leftmost minimum of its first `num_candidates` hashes.

    `hash_range(a, b)` returns the hashes of the substrings starting at units `a` to `b - 1`.
    """
    end = (
        len(is_window_start) - np.argmax(is_window_start[::-1])
        if is_window_start.any()
        else 0
    )
    parts = [Runs(np.empty(0, int), np.empty(0, int), np.empty(0, np.uint64))]
    for offset in range(0, end, _WINDOW_BATCH_SIZE):
        valid = is_window_start[offset : min(offset + _WINDOW_BATCH_SIZE, end)]
        hashes = hash_range(offset, offset + len(valid) + num_candidates - 1)
        minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while step := min(width, num_candidates - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        start = np.flatnonzero(arrays.changes(minima, valid))
        stop = np.append(start[1:], len(valid))
        runs = Runs(
            offset + start, offset + stop, hashes[minima[start].astype(np.uint32)]
        )
        parts.append(_merge_adjacent_runs(runs.where(valid[start]), num_candidates))
    start, stop, anchor = map(np.concatenate, zip(*parts))
    return Runs(start, stop, arrays.mix(anchor))


def find_repeated_spans(
    chunks: Chunks,
    make_units: Callable[[pa.ChunkedArray], Units],
    matcher: Matcher,
    skew_threshold: int,
) -> DataFrame:
    """Return unit spans (`chunk`, `start`, `stop`) covering exactly the windows that occur earlier.

    `skew_threshold` is the maximum number of segments per anchor compared in a single shard.
    """
    frequencies = chunks.frequencies(
        lambda column: arrays.distinct_counts(make_units(column).runs.anchor)
    )
    make_segments = frames.make_table_builder(_SEGMENT_SCHEMA)
    make_spans = frames.make_table_builder(_SPAN_SCHEMA)

    def segment_chunk(
        chunk: pa.Table, lookup_results: pa.Table
    ) -> list[pa.ChunkedArray]:
        units = make_units(chunk["text"])
        doc_keys = chunk["place"].to_numpy()
        anchor_idx = np.unique(units.runs.anchor, return_inverse=True)[1]
        tables = []
        for start, *rest in _extract_segments(
            units,
            doc_keys,
            read_lookup_results(lookup_results, np.uint32)[anchor_idx],
            skew_threshold,
        ):
            rest = [
                pa.nulls(len(start)) if column is None else column for column in rest
            ]
            tables.append(
                make_segments(_document_key_at(units, doc_keys, start), start, *rest)
            )
        return pa.concat_tables(tables).columns

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for spans in _match_shards(batches, matcher):
            yield from make_spans(*spans).to_batches()

    partition_key = F.coalesce(
        "anchor", F.nvl2("content", F.xxhash64("content"), F.col("place"))
    )
    segments = chunks.visit(frequencies, segment_chunk, _SEGMENT_SCHEMA).repartition(
        chunks.tasks, partition_key
    )
    segments = segments.withColumn("route", partition_key).sortWithinPartitions(
        "route", "place", "start"
    )
    # Spark's Arrow writer takes quadratic time on a batch of null lists.
    segments = segments.withColumn("twins", F.coalesce("twins", F.array()))
    return chunks.addressed(segments.mapInArrow(match_partition, _SPAN_SCHEMA))


def _document_key_at(
    units: Units, doc_keys: np.ndarray, start: np.ndarray
) -> np.ndarray:
    return doc_keys[np.searchsorted(units.bounds, start, "right") - 1]


def _extract_segments(
    units: Units, doc_keys: np.ndarray, frequency: np.ndarray, skew_threshold: int
) -> Iterator[tuple]:
    """Yield a chunk's segments, individual windows of skewed anchors, and known duplicates.

    Each tuple holds the `start`, `stop`, `anchor`, `content` and `twins` columns.
    """
    is_duplicate = units.known_repeats(doc_keys)
    tail_length = units.window - 1
    run_bounds = np.column_stack(units.runs[:2]).ravel()
    is_candidate = (frequency > 1) & ~np.logical_and.reduceat(is_duplicate, run_bounds)[
        ::2
    ]

    runs = units.runs.where(is_candidate & (frequency <= skew_threshold))
    contents = units.contents(runs.start, runs.stop + tail_length)
    yield runs.start, None, runs.anchor.view(np.int64), contents, None

    skewed_runs = units.runs.where(is_candidate & (frequency > skew_threshold))
    windows = arrays.concat_ranges(
        skewed_runs.start, skewed_runs.stop - skewed_runs.start
    )
    first_occurrences = _find_first_occurrences(
        units, doc_keys, windows[~is_duplicate[windows]]
    )
    start = np.array([starts[0] for starts in first_occurrences.values()], int)
    tied_starts = [starts[1:] or None for starts in first_occurrences.values()]
    yield start, start + units.window, None, list(first_occurrences), tied_starts

    is_duplicate[windows] = True
    is_duplicate[
        [offset for starts in first_occurrences.values() for offset in starts]
    ] = False
    start, stop = arrays.true_runs(is_duplicate)
    yield start, stop + tail_length, None, None, None


def _merge_adjacent_runs(runs: Runs, target_length: int) -> Runs:
    """Merge adjacent runs that share an anchor, as in periodic text, up to about `target_length`.

    The first run is left unmerged so that the anchor is still counted at least twice.
    """
    is_group_start = arrays.changes(runs.anchor)
    is_group_start[1:] |= runs.start[1:] != runs.stop[:-1]
    is_group_start |= np.roll(is_group_start, 1) | arrays.changes(
        runs.start // target_length
    )
    return Runs(
        runs.start[is_group_start],
        runs.stop[np.roll(is_group_start, -1)],
        runs.anchor[is_group_start],
    )


def _find_first_occurrences(
    units: Units, doc_keys: np.ndarray, windows: np.ndarray
) -> dict[bytes, list[int]]:
    """Map each distinct window content to the start offsets of its first occurrences.

    If repeats within a document do not count as duplicates, all occurrences in the first document
    are tied and are kept or removed together. The extra offsets populate the `twins` column.
    """
    first_occurrences, first_ranks = {}, {}
    for offset in range(0, len(windows), _WINDOW_BATCH_SIZE):
        starts = windows[offset : offset + _WINDOW_BATCH_SIZE]
        ranks = (
            starts
            if units.repeats_itself
            else _document_key_at(units, doc_keys, starts)
        )
        contents = units.contents(starts, starts + units.window)
        for start, rank, content in zip(starts.tolist(), ranks.tolist(), contents):
            if first_ranks.setdefault(content, rank) == rank:
                first_occurrences.setdefault(content, []).append(start)
    return first_occurrences


def _match_shards(
    batches: Iterable[pa.RecordBatch], matcher: Matcher
) -> Iterator[tuple]:
    """Split sorted segments into shards at partition key boundaries and yield repeated spans."""
    buffered = []
    for batch in batches:
        segments = pa.concat_tables([*buffered, pa.table(batch)])
        keys = segments["route"].to_numpy()
        is_pending = keys == keys[-1]
        is_duplicate = np.array(segments["content"].is_null())
        # A frequent window can arrive from every chunk; buffer only its first copy across batches.
        pending_idx = np.flatnonzero(
            is_pending & ~is_duplicate & np.array(segments["anchor"].is_null())
        )
        contents = segments["content"].take(pending_idx).to_numpy()
        is_duplicate[
            np.delete(pending_idx, np.unique(contents, return_index=True)[1])
        ] = True
        duplicates = segments.filter(is_duplicate)
        lengths = duplicates["stop"].to_numpy() - duplicates["start"].to_numpy()
        yield from _to_chunk_spans(
            duplicates, np.arange(len(duplicates)), np.zeros_like(lengths), lengths
        )
        if shard := segments.filter(~is_pending & ~is_duplicate):
            yield from _to_chunk_spans(shard, *matcher(shard))
        buffered = [segments.filter(is_pending & ~is_duplicate)]
    for shard in filter(len, buffered):
        yield from _to_chunk_spans(shard, *matcher(shard))


def _to_chunk_spans(
    segments: pa.Table, segment_idx: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> Iterator[tuple]:
    """Convert segment-relative spans to chunk offsets, including tied occurrences (`twins`)."""
    doc_keys = segments["place"].to_numpy()[segment_idx]
    offsets = segments["start"].to_numpy()[segment_idx]
    yield doc_keys, offsets + start, offsets + stop
    counts, offsets = arrays.from_lists(segments["twins"].take(segment_idx))
    span_idx = arrays.segment_ids(counts)
    yield doc_keys[span_idx], offsets + start[span_idx], offsets + stop[span_idx]
