"""Batches of texts stored in a contiguous UTF-8 buffer, with word tokenization."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from thermofleet.llm import arrays

SPANS_TYPE = "array<struct<start:bigint,stop:bigint>>"

# Texts are processed in slices of about this size to keep temporary arrays in the CPU cache.
SLICE_BYTES = 256 * 1024
# Per-row overhead added to the text size, which bounds the number of short texts in a slice.
ROW_BYTES = 64

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(predicate) -> bytes:
    """Build a translation table that maps bytes matching `predicate` to 1 and all others to 0."""
    return bytes(bool(predicate(bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(lambda byte: not byte.isspace())
ALPHANUMERIC = byte_class(lambda byte: byte.isalnum() or not byte.isascii())


def iter_slices(
    column: pa.Array | pa.ChunkedArray, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a text column into slices of about `target_bytes` bytes, on row boundaries."""
    lengths = pc.binary_length(column).fill_null(0).to_numpy() + ROW_BYTES
    starts = np.flatnonzero(
        arrays.changes(arrays.lengths_to_offsets(lengths)[:-1] // target_bytes)
    )
    return (slice(*pair) for pair in pairwise([*starts.tolist(), len(column)]))


def uint64_windows(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Return the eight bytes starting at each offset as a uint64, zero-padded past the end."""
    return np.ndarray(len(data), f"{byte_order}u8", data + bytes(8), strides=(1,))


@dataclass(frozen=True)
class Texts:
    """Concatenated texts, each followed by a terminator byte that belongs to no text or word."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray, closer: bytes = b"\n") -> Texts:
        dtype = pa.large_binary()
        empty = pa.scalar(b"", dtype)
        closer = pa.scalar(closer, dtype)
        terminated = pc.binary_join_element_wise(
            column.cast(dtype).fill_null(empty), empty, closer
        )
        bounds, data = arrays.from_binary_array(terminated, np.uint8)
        return cls(data.tobytes(), bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def codes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds) - 1

    def lower(self) -> Texts:
        """Return a copy with ASCII letters lowercased. Byte offsets are unchanged."""
        return Texts(self.data.lower(), self.bounds)

    def marks(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match a `byte_class` table."""
        return np.frombuffer(self.data.translate(table), bool)

    def words(self, table: bytes = NOT_SPACE) -> Words:
        """Tokenize into maximal runs of bytes that match a `byte_class` table."""
        start, stop = arrays.true_runs(self.marks(table))
        return Words(self, start, stop, np.searchsorted(start, self.bounds))

    def without(self, start: np.ndarray, stop: np.ndarray) -> pa.Array:
        """Return the bytes of each text with the given sorted, disjoint spans removed."""
        keep_mask = ~arrays.span_mask(len(self.data), start, stop)
        keep_mask[self.bounds[1:] - 1] = False
        num_removed = arrays.segment_sum(
            stop - start, np.searchsorted(start, self.bounds)
        )
        return arrays.to_binary_array(
            arrays.lengths_to_offsets(self.lengths - num_removed), self.codes[keep_mask]
        )

    def spans(
        self, start: np.ndarray, stop: np.ndarray, characters: bool = True
    ) -> pa.Array:
        """Group sorted byte spans by text, as character or byte offsets from the text's start."""
        list_offsets = np.searchsorted(start, self.bounds)
        positions = np.stack(
            [np.repeat(self.bounds[:-1], np.diff(list_offsets)), start, stop]
        )
        if characters and len(start):
            positions -= np.searchsorted(
                np.flatnonzero(self.codes >> 6 == 0b10), positions
            )
        return arrays.to_lists(
            list_offsets,
            pa.StructArray.from_arrays(
                list(positions[1:] - positions[0]), ["start", "stop"]
            ),
        )


@dataclass(frozen=True)
class Words:
    """The byte spans of all words in a batch; `bounds` holds each text's first word index."""

    texts: Texts
    start: np.ndarray
    stop: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def lengths(self) -> np.ndarray:
        return self.stop - self.start

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a little-endian uint64."""
        return (
            uint64_windows(self.texts.data)[self.start]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.lengths
        hashes = (
            arrays.mix(self.heads()) + lengths.view(np.uint64) * arrays.GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(lengths > 8)
        block_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, block_counts)
        block_offsets = 8 * arrays.concat_ranges(1, block_counts)
        tails = uint64_windows(self.texts.data)[self.start[word_idx] + block_offsets]
        tails &= _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - block_offsets, 8)]
        tails = arrays.mix(arrays.mix(tails) + block_offsets.view(np.uint64))
        hashes[long_words] += arrays.segment_sum(
            tails, arrays.lengths_to_offsets(block_counts), np.uint64
        )
        return arrays.mix(hashes)

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return a buffer of all words, each followed by one space, and their offsets in it."""
        codes = self.texts.codes.copy()
        codes[self.stop] = ord(" ")
        gaps = np.append(0, self.stop + 1), np.append(self.start, len(codes))
        keep_mask = ~arrays.span_mask(len(codes), *gaps)
        return codes[keep_mask].tobytes(), arrays.lengths_to_offsets(self.lengths + 1)

    def runs(self, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
        """Merge word spans within each text; return covered word counts per text and byte spans."""
        start, stop = arrays.merge_spans(start, stop, self.bounds)
        counts = arrays.segment_sum(stop - start, np.searchsorted(start, self.bounds))
        return counts, self.start[start], self.stop[stop - 1]
