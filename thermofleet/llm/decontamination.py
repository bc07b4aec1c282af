"""Benchmark decontamination: detect n-gram overlap with benchmark items using Aho-Corasick."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.llm import arrays, frames
from thermofleet.llm.texts import ALPHANUMERIC, ROW_BYTES, SPANS_TYPE, Texts, Words
from thermofleet.session import materialize


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 13,
    max_percent: int = 5,
    automaton_bytes: int = 4 * 1024 * 1024,
) -> DataFrame:
    """Flag document words covered by an n-gram of `window` words from a benchmark item.

    Both sides are normalised: A-Z is lowercased, and words are runs of ASCII letters, digits and
    non-ASCII characters. An item shorter than `window` is matched in full. `benchmark` has an
    `item_id` and the text columns listed in `fields`, such as a question and its answer, which are
    matched separately. Null texts match nothing, and duplicate items count once. An item with a
    null id still matches words but is omitted from `items`.

    All items are compiled into one broadcast automaton, and each text is scanned once. An
    automaton needs about 75 times the memory of its text, so a benchmark larger than
    `automaton_bytes` is hash-partitioned into shards of about that size, with one scan per shard.

    Returns:
        The documents with `n_words`, `n_hit`, `items` (matched ids, sorted as strings), `spans`
        (runs of matched words, as character offsets into the original text) and `contaminated`
        (at least one word, and at least `max_percent` percent of all words, matched).
    """
    texts = F.array(*(frames.column(field).cast("string") for field in fields))
    items = benchmark.select(
        F.col("item_id").cast("string"), F.explode(texts).alias("text")
    )
    items = items.where(F.col("text").isNotNull()).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 1
    n_shards = math.ceil(total_bytes / automaton_bytes)
    hits_col = frames.temp_column_name()
    schema = f"n_words bigint, n_hit bigint, items array<string>, spans {SPANS_TYPE}, {hits_col} array<int>"

    prev_matches = F.array().cast("array<string>"), F.array().cast("array<int>")
    for shard_id in range(n_shards):
        shard = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard_id
        ).toArrow()
        matcher = documents.sparkSession.sparkContext.broadcast(
            _BenchmarkMatcher(shard, window)
        )
        documents = frames.annotate(
            materialize(documents) if shard_id else documents,
            lambda *columns, matcher=matcher: matcher.value.scan(*columns),
            schema,
            *prev_matches,
        )
        prev_matches = F.col("items"), F.col(hits_col)
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= max_percent * F.col("n_words")
    )
    return documents.drop(hits_col).withColumn("contaminated", is_contaminated)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the rows that `find_contamination` flags, leaving the columns unchanged."""
    return frames.filter_by_annotation(
        documents,
        lambda df: find_contamination(df, benchmark, **options),
        "NOT contaminated",
    )


class _BenchmarkMatcher:
    """Aho-Corasick matcher over benchmark items, split into non-overlapping, space-padded patterns.

    A pattern is half a window long, so every window contains a complete one. The automaton thus
    stores each word once instead of once per window. An item shorter than a window is one pattern.
    """

    def __init__(self, items: pa.Table, window: int):
        self.window = window
        self.piece = (window + 1) // 2
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        words = _tokenize(items["text"])
        ids_by_ngram = defaultdict(list)
        text, offsets = _normalise_words(words)
        for item_id, first_word, n_words in zip(
            items["item_id"].to_pylist(), words.bounds, words.counts
        ):
            item_offsets = offsets[first_word : first_word + n_words + 1].tolist()
            if pattern_size := self.piece if n_words >= window else int(n_words):
                for start, stop in pairwise(item_offsets[::pattern_size]):
                    self.automaton.add_word(text[start : stop + 1], pattern_size)
                for start, stop in zip(
                    item_offsets, item_offsets[min(n_words, window) :]
                ):
                    ids_by_ngram[text[start : stop + 1]].append(item_id)
        self.automaton.make_automaton()
        # Most n-grams belong to a single item, so intern the id sets to save memory.
        interned, self.holders = {}, {}
        for ngram, ids in ids_by_ngram.items():
            ids = frozenset(ids) - {None}
            self.holders[ngram] = interned.setdefault(ids, ids)

    def scan(self, column: pa.Array, items: pa.Array, hits: pa.Array) -> tuple:
        """Merge this shard's matches with the `items` and word indices (`hits`) matched so far."""
        words = _tokenize(column)
        text, offsets = _normalise_words(words)
        doc_indices, start, stop = self._around_pieces(words, text, offsets)
        char_spans = zip(offsets[start].tolist(), offsets[stop].tolist())
        candidate_ids = [
            self.holders.get(text[first : last + 1]) for first, last in char_spans
        ]
        is_match = np.array([ids is not None for ids in candidate_ids], bool)

        items = [set(ids) for ids in items.to_pylist()]
        for row, ids in set(zip(doc_indices.tolist(), candidate_ids)):
            items[row].update(ids or ())
        is_hit = arrays.span_mask(len(words), start[is_match], stop[is_match])
        prev_counts, prev_indices = arrays.from_lists(hits)
        is_hit[np.repeat(words.bounds[:-1], prev_counts) + prev_indices] = True
        hit_indices = np.flatnonzero(is_hit)
        n_hit, *spans = words.runs(hit_indices, hit_indices + 1)
        hits = arrays.to_lists(
            arrays.lengths_to_offsets(n_hit),
            hit_indices - np.repeat(words.bounds[:-1], n_hit),
        )
        return (
            words.counts,
            n_hit,
            list(map(sorted, items)),
            words.texts.spans(*spans),
            hits,
        )

    def _around_pieces(
        self, words: Words, text: str, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find the document index and word span of each match and enclosing window in one scan."""
        matches: Iterable = self.automaton.iter(text) if self.holders else ()
        end_offsets, sizes = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        stop = np.searchsorted(offsets, end_offsets)
        pattern_stops = stop[sizes == self.piece]
        start_ranges = (
            np.maximum(pattern_stops - self.window, 0),
            pattern_stops - self.piece + 1,
        )
        window_starts = np.flatnonzero(arrays.span_mask(len(words), *start_ranges))
        start = np.append(stop - sizes, window_starts)
        stop = np.append(stop, window_starts + self.window)
        doc_indices = np.searchsorted(words.bounds, start, "right") - 1
        in_bounds = stop <= words.bounds[doc_indices + 1]
        return doc_indices[in_bounds], start[in_bounds], stop[in_bounds]


def _tokenize(column: pa.Array) -> Words:
    return Texts.of(column).lower().words(ALPHANUMERIC)


def _normalise_words(words: Words) -> tuple[str, np.ndarray]:
    """Return single-spaced text (one character per byte) and each word's leading-space offset."""
    data, offsets = words.spaced()
    return " " + data.decode("latin-1"), offsets
