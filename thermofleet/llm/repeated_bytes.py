"""Suffix-array deduplication: keep only the first occurrence of every long byte substring."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.llm import arrays, frames, passages, suffix_array
from thermofleet.llm.chunks import Chunks
from thermofleet.llm.texts import SPANS_TYPE, Texts, uint64_windows

_RESULT_SCHEMA = f"text string, kept_bytes binary, n_bytes bigint, n_removed bigint, spans {SPANS_TYPE}"


def remove_repeats(
    documents: DataFrame, min_bytes: int = 100, crowd: int = 4096
) -> DataFrame:
    """Remove every byte covered by a `min_bytes`-byte substring that has an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller id, or starts at a lower offset
    in the same document. Substrings may overlap, never cross documents, and are matched against
    the original input. Candidate segments are partitioned into shards (see `passages`; `crowd` is
    the skew threshold and only affects partitioning). Within a shard, adjacent suffix array entries
    with a common prefix of `min_bytes` bytes are grouped, and the first occurrence is kept.

    Rows with the same id are ordered by text, so a duplicate row counts as a later occurrence.
    Rows with a null id sort last. A null text has no bytes and stays null.

    Returns:
        The documents with `n_bytes`, `n_removed`, `spans` (the maximal removed ranges, as byte
        offsets) and `kept_bytes` (the exact remaining bytes). `text` is replaced by the remaining
        text, excluding any partial UTF-8 characters at span boundaries.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8.")
    chunks = Chunks.of(documents)
    make_units = partial(_ByteUnits, window=min_bytes)
    matcher = partial(_find_repeats_in_shard, window=min_bytes)
    return chunks.annotate(
        passages.find_repeated_spans(chunks, make_units, matcher, crowd),
        _remove_spans,
        _RESULT_SCHEMA,
    )


def without_repeats(documents: DataFrame, **options) -> DataFrame:
    """Deduplicate `text` with `remove_repeats`, preserving the input rows and columns."""
    passthrough = F.struct(*map(frames.column, documents.drop("text").columns)).alias(
        "others"
    )
    deduplicated = remove_repeats(
        documents.select("doc_id", "text", passthrough), **options
    )
    return deduplicated.select("text", "others.*").select(
        *map(frames.column, documents.columns)
    )


class _ByteUnits:
    """Byte-level implementation of `passages.Units`. An anchor is about a quarter of a window."""

    repeats_itself = True

    def __init__(self, column: pa.ChunkedArray, window: int):
        texts = Texts.of(column)
        self.window = window
        self.data = texts.data
        self.bounds = texts.bounds
        blocks = uint64_windows(texts.data)
        anchor_blocks = max(window // 32, 1)

        def hash_range(start: int, stop: int) -> np.ndarray:
            return arrays.rolling_hash(
                arrays.mix(blocks[start : stop + 8 * anchor_blocks - 8].copy()),
                anchor_blocks,
                8,
            )

        is_window_start = arrays.span_mask(
            len(blocks), self.bounds[:-1], self.bounds[1:] - window
        )
        self.runs = passages.anchor_runs(
            hash_range, window - 8 * anchor_blocks + 1, is_window_start
        )

    def contents(self, start: np.ndarray, stop: np.ndarray) -> list[bytes]:
        return [self.data[a:b] for a, b in zip(start.tolist(), stop.tolist())]

    def known_repeats(self, doc_keys: np.ndarray) -> np.ndarray:
        return np.zeros(len(self.data), bool)


def _find_repeats_in_shard(shard: pa.Table, window: int) -> tuple[np.ndarray, ...]:
    segments = Texts.of(shard["content"], closer=b"\xff")
    is_duplicate = arrays.span_mask(
        len(segments.data), segments.bounds[:-1], segments.bounds[1:] - window
    )
    order = suffix_array.sort_suffixes(segments.data, is_duplicate, window)
    group_starts = np.flatnonzero(
        suffix_array.common_prefix_lengths(segments.data, order, window) < window
    )
    is_duplicate[np.minimum.reduceat(order, group_starts)] = False
    start, stop = arrays.true_runs(is_duplicate)
    segment_idx = np.searchsorted(segments.bounds, start, "right") - 1
    return (
        segment_idx,
        start - segments.bounds[segment_idx],
        stop + window - 1 - segments.bounds[segment_idx],
    )


def _remove_spans(chunk: pa.Table, spans: pa.Table) -> tuple:
    texts = Texts.of(chunk["text"])
    start, stop = arrays.merge_spans(
        spans["start"].to_numpy(), spans["stop"].to_numpy()
    )
    left, right = start.copy(), stop.copy()
    for _ in range(3):
        left -= (texts.codes[left] >> 6 == 0b10) & (texts.codes[left - 1] >= 0x80)
        right += texts.codes[right] >> 6 == 0b10
    text = texts.without(*arrays.merge_spans(left, right)).view(pa.large_string())
    return (
        pc.if_else(chunk["text"].is_valid(), text, None),
        texts.without(start, stop),
        texts.lengths,
        arrays.segment_sum(stop - start, np.searchsorted(start, texts.bounds)),
        texts.spans(start, stop, characters=False),
    )
