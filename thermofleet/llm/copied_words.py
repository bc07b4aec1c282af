"""Substring deduplication: remove long word sequences that also occur in an earlier document."""

from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermofleet.llm import arrays, frames, passages
from thermofleet.llm.chunks import Chunks
from thermofleet.llm.suffix_automaton import SuffixAutomaton
from thermofleet.llm.texts import SPANS_TYPE, Texts, iter_slices

_RESULT_SCHEMA = f"text string, n_words bigint, n_removed bigint, spans {SPANS_TYPE}"


def remove_copies(
    documents: DataFrame,
    min_words: int = 50,
    broadcast_shards: int = 4,
    shard_bytes: int = 256 * 1024,
    crowd: int = 1024,
) -> DataFrame:
    """Remove maximal runs of at least `min_words` words that also occur in a lower-id document.

    Words are split on ASCII whitespace and matched exactly against the original input. The corpus
    is its own reference, indexed as one suffix automaton per shard. Matching statistics are
    computed wherever a document shares an anchor with an automaton (see `passages`).

    The most duplicated documents fill up to `broadcast_shards` shards of about `shard_bytes` of
    text, whose automata are broadcast; a worker needs about 100 times that in memory. Unmatched
    text is shuffled to shards of the remaining reference, whose automata are built in the tasks.
    These two limits and `crowd` only affect how the work is distributed, never the result.

    Rows with the same id are not matched against each other, so duplicate rows get the same result.
    Rows with a null id sort last. A null text has no words and stays null.

    Returns:
        The documents with `n_words`, `n_removed` and `spans` (character offsets of the removed
        runs). `text` holds the deduplicated text, preserving the whitespace around the spans.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2.")
    shards = _broadcast_reference(documents, min_words, broadcast_shards, shard_bytes)
    make_units = partial(_WordUnits, window=min_words, shards=shards)
    chunks = Chunks.of(documents)
    find_matches = partial(_find_copies_in_shard, window=min_words)
    return chunks.annotate(
        passages.find_repeated_spans(chunks, make_units, find_matches, crowd),
        _remove_spans,
        _RESULT_SCHEMA,
    )


class _WordUnits:
    """Word-level implementation of `passages.Units`. Anchors are about a sixth of a window long."""

    repeats_itself = False

    def __init__(
        self, column: pa.ChunkedArray, window: int, shards: list[Broadcast] = ()
    ):
        self.column = column
        self.window = window
        self.shards = shards
        batches = (
            Texts.of(column[row_slice]).words() for row_slice in iter_slices(column)
        )
        hashes, counts = map(
            np.concatenate, zip(*((batch.hashes(), batch.counts) for batch in batches))
        )
        self.bounds = arrays.lengths_to_offsets(counts)
        anchor_size = max(window // 6, 1)
        self.runs = passages.anchor_runs(
            lambda start, stop: arrays.rolling_hash(
                hashes[start : stop + anchor_size - 1], anchor_size
            ),
            window - anchor_size + 1,
            arrays.span_mask(
                len(hashes), self.bounds[:-1], self.bounds[1:] - window + 1
            ),
        )

    @cached_property
    def spaced(self) -> tuple[bytes, np.ndarray]:
        batches = (
            Texts.of(self.column[row_slice]).words().spaced()
            for row_slice in iter_slices(self.column)
        )
        data, lengths = zip(
            *((data, np.diff(offsets).astype(np.int32)) for data, offsets in batches)
        )
        return b"".join(data), arrays.lengths_to_offsets(np.concatenate(lengths))

    def contents(self, start: np.ndarray, stop: np.ndarray) -> list[bytes]:
        data, offsets = self.spaced
        return [
            data[a:b] for a, b in zip(offsets[start].tolist(), offsets[stop].tolist())
        ]

    def known_repeats(self, doc_ids: np.ndarray) -> np.ndarray:
        """Return a mask of window starts that match an earlier document in a broadcast shard."""
        is_duplicate = np.zeros(self.bounds[-1], bool)
        lookahead = self.window - 1
        for automaton, anchors in (shard.value for shard in self.shards):
            runs = self.runs.where(np.isin(self.runs.anchor, anchors))
            start, stop = arrays.merge_spans(runs.start, runs.stop)
            span_doc_ids = doc_ids[
                np.searchsorted(self.bounds, start, "right") - 1
            ].tolist()
            for offset, doc_id, content in zip(
                start, span_doc_ids, self.contents(start, stop + lookahead)
            ):
                for match_start, match_stop in automaton.maximal_matches(
                    content.split(), doc_id, self.window
                ):
                    is_duplicate[
                        offset + match_start : offset + match_stop - lookahead
                    ] = True
        return is_duplicate


def _broadcast_reference(
    documents: DataFrame, window: int, n_shards: int, shard_bytes: int
) -> list[Broadcast]:
    """Shard the most duplicated documents and broadcast each shard's automaton and anchors."""
    if not n_shards:
        return []
    reference = _select_most_copied(documents, window, n_shards * shard_bytes).toArrow()
    shards = []
    for row_slice in iter_slices(reference["text"], shard_bytes):
        shard = reference[row_slice].sort_by("place")
        automaton = SuffixAutomaton()
        for doc_id, text in zip(shard["place"].to_pylist(), shard["text"].to_pylist()):
            automaton.add(text.split(), doc_id)
        anchors = np.unique(_WordUnits(shard["text"], window).runs.anchor)
        shards.append(
            documents.sparkSession.sparkContext.broadcast((automaton, anchors))
        )
    return shards


def _select_most_copied(documents: DataFrame, window: int, max_bytes: int) -> DataFrame:
    """Return `place` and `text` of the top documents by anchor repeats per byte, up to `max_bytes`."""

    def sample_anchors(column: pa.Array) -> list[pa.Array]:
        words = _WordUnits(column, window)
        # A one-in-eight sample of the anchors is enough for ranking.
        runs = words.runs.where(words.runs.anchor % 8 == 0)
        offsets = np.searchsorted(runs.start, words.bounds)
        return [arrays.to_lists(offsets, runs.anchor.view(np.int64))]

    text = F.col("text").cast("string").cast("binary")
    df = documents.select(
        frames.place().alias("place"), text.alias("text"), F.length(text).alias("size")
    )
    anchors_df = frames.annotate(df, sample_anchors, "anchors array<bigint>")
    sort_cols = (F.desc(F.col("copies") / F.col("size")), "place", "size")
    top_documents = (
        anchors_df.select(
            "place", "size", F.explode(F.array_distinct("anchors")).alias("anchor")
        )
        .where(F.col("size") <= max_bytes)
        .groupBy("anchor")
        .agg(
            F.min("place").alias("place"),
            F.min_by("size", "place").alias("size"),
            (F.count("*") - 1).alias("copies"),
        )
        .where("copies > 0")
        .groupBy("place", "size")
        .agg(F.sum("copies").alias("copies"))
        .orderBy(*sort_cols)
        .limit(max_bytes // (2 * window - 1))
        .withColumn("filled", F.sum("size").over(Window.orderBy(*sort_cols)))
        .where(F.col("filled") <= max_bytes)
    )
    texts_df = df.join(F.broadcast(top_documents), ["place", "size"], "left_semi")
    return texts_df.groupBy("place").agg(F.min("text").alias("text"))


def _find_copies_in_shard(shard: pa.Table, window: int) -> np.ndarray:
    """Match each passage against a suffix automaton of earlier passages with the same `route`."""
    columns = (shard[name].to_pylist() for name in ("route", "place", "content"))
    matches = []
    for _, group in groupby(zip(range(len(shard)), *columns), itemgetter(1)):
        rows, automaton = list(group), SuffixAutomaton()
        first_id, last_id = rows[0][2], rows[-1][2]
        for row_index, _, doc_id, content in rows:
            words = content.split()
            spans = (
                [*automaton.maximal_matches(words, doc_id, window)]
                if doc_id > first_id
                else []
            )
            matches += [(row_index, *span) for span in spans]
            if doc_id < last_id and spans != [(0, len(words))]:
                automaton.add(words, doc_id)
    return np.array(matches, int).reshape(-1, 3).T


def _remove_spans(chunk: pa.Table, spans: pa.Table) -> list[pa.ChunkedArray]:
    span_starts, span_stops = (
        np.sort(spans[name].to_numpy()) for name in ("start", "stop")
    )
    offset, tables = 0, []
    for column in (
        chunk["text"][row_slice] for row_slice in iter_slices(chunk["text"])
    ):
        texts = Texts.of(column)
        words = texts.words()
        span_slice = slice(*np.searchsorted(span_starts, [offset, offset + len(words)]))
        n_removed, start, stop = words.runs(
            span_starts[span_slice] - offset, span_stops[span_slice] - offset
        )
        text = pc.if_else(
            column.is_valid(), texts.without(start, stop).view(pa.large_utf8()), None
        )
        results = [text, words.counts, n_removed, texts.spans(start, stop)]
        tables.append(pa.table(results, ["text", "n_words", "n_removed", "spans"]))
        offset += len(words)
    return pa.concat_tables(tables).columns
