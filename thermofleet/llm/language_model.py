"""Language-model scoring with byte-level context-tree weighting and a unigram baseline.

The model consists of two distributed count tables over all training documents and is never
collected. Context trees are split below depth two: each subtree is weighted in a task, and only the
nodes above the split (at most 65,535) are collected to the driver. Documents are then scored by
looking up the code lengths of their n-grams.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from thermofleet.llm import arrays, context_tree, frames
from thermofleet.llm.chunks import Chunks, read_lookup_results
from thermofleet.llm.texts import Texts, Words, iter_slices
from thermofleet.session import task_count

# This byte never occurs in UTF-8. It marks the end of a text and pads the context before its start.
_BOUNDARY = 0xFF
_SPLIT_DEPTH = 2
_NGRAMS_PER_GROUP = 200_000
_SLICE_BYTES = 1024 * 1024
# Keys are n-grams multiplied by an odd constant, which distributes them evenly and is invertible.
_KEY_TO_NGRAM = np.uint64(pow(int(arrays.GOLDEN_RATIO_64), -1, 1 << 64))


@dataclass(frozen=True)
class LanguageModel:
    """Fitted model returned by `fit`.

    Attributes:
        grams, words: The training `count` per `key` (n-gram or word hash), in shared storage.
        crown: The top two tree levels' contribution to the probability of a 1 bit, and the
            remaining weight for deeper levels, indexed by bit decision and last context byte.
    """

    depth: int
    grams: DataFrame
    words: DataFrame
    crown: np.ndarray
    n_grams: int
    n_documents: int
    n_tokens: int
    n_distinct_tokens: int


def fit(documents: DataFrame, depth: int = 4) -> LanguageModel:
    """Fit the model on all `documents`, using contexts of up to `depth` bytes.

    Text is split on ASCII whitespace and A-Z is lowercased. Each word is followed by one space, and
    the text by an end marker. All rows are counted, including duplicates. Empty input gives a
    uniform distribution over bytes.
    """
    if not _SPLIT_DEPTH <= depth <= 5:
        raise ValueError("depth must be between 2 and 5.")
    chunks = Chunks.of(documents)
    ngram_counts = frames.checkpoint_and_cleanup(
        chunks.count_keys(partial(_count_ngrams, depth=depth), _keys_to_ngrams)
    )
    word_counts = frames.checkpoint_and_cleanup(chunks.count_keys(_count_words))
    n_words, n_distinct = word_counts.agg(F.sum("count"), F.count("*")).first()
    n_ngrams = ngram_counts.count()
    n_documents = documents.count()
    return LanguageModel(
        depth=depth,
        grams=ngram_counts,
        words=word_counts,
        crown=_fit_top_levels(_group_by_subtree(ngram_counts, n_ngrams), depth),
        n_grams=n_ngrams,
        n_documents=n_documents,
        n_tokens=(n_words or 0) + n_documents,
        n_distinct_tokens=n_distinct + (n_documents > 0),
    )


def score(
    documents: DataFrame, model: LanguageModel, smoothing: float = 0.1
) -> DataFrame:
    """Score full texts with a fixed model. Null or empty text is scored as just the end marker.

    Returns:
        The documents with `log10_probability`, `n_bytes` (normalised length, including the end
        marker) and `bits_per_byte`. A unigram model over 64-bit word hashes with additive
        `smoothing` also provides `n_tokens` (words plus the end marker), `n_known` (tokens seen in
        training) and `unigram_log10_probability`.
    """
    chunks = Chunks.of(documents)
    depth = model.depth
    n_end_tokens = model.n_documents
    total = model.n_tokens + smoothing * (model.n_distinct_tokens + 1)
    ngrams = chunks.tally(partial(_count_ngrams, depth=depth))
    log_probs = chunks.look_up(
        ngrams, _log_probabilities(chunks.totals(ngrams, _keys_to_ngrams), model)
    )
    counts = chunks.look_up(
        chunks.tally(_count_words), model.words.toDF("key", "value")
    )
    lookup_results = log_probs.withColumn("of_words", F.lit(False)).union(
        counts.select("*", F.lit(True))
    )

    def score_chunk(chunk: pa.Table, lookup_results: pa.Table) -> tuple:
        is_word = lookup_results["of_words"].to_numpy()
        log_probs, counts = (
            read_lookup_results(lookup_results.filter(m), np.float64)
            for m in (~is_word, is_word)
        )
        n_bytes, text_log_prob = _sum_over_ngrams(chunk["text"], depth, log_probs)
        n_words, hashes = _word_hashes(chunk["text"])
        counts = counts[np.unique(hashes, return_inverse=True)[1]]
        offsets = arrays.lengths_to_offsets(n_words)
        unigram_log_prob = arrays.segment_sum(
            np.log10((counts + smoothing) / total), offsets, np.float64
        )
        return (
            chunk["text"],
            text_log_prob / math.log(10),
            n_bytes,
            -text_log_prob / math.log(2) / n_bytes,
            n_words + 1,
            arrays.segment_sum(counts > 0, offsets) + (n_end_tokens > 0),
            unigram_log_prob + math.log10((n_end_tokens + smoothing) / total),
        )

    return chunks.annotate(
        lookup_results,
        score_chunk,
        "text string, log10_probability double, n_bytes bigint, bits_per_byte double, "
        "n_tokens bigint, n_known bigint, unigram_log10_probability double",
    )


def _tokenize(column: pa.ChunkedArray) -> Iterator[Words]:
    return (
        Texts.of(column[row_slice]).lower().words()
        for row_slice in iter_slices(column, _SLICE_BYTES)
    )


def _word_hashes(column: pa.ChunkedArray) -> Iterator[np.ndarray]:
    return map(
        np.concatenate,
        zip(*((words.counts, words.hashes()) for words in _tokenize(column))),
    )


def _count_words(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    _, hashes = _word_hashes(column)
    return arrays.distinct_counts(hashes)


def _extract_ngrams(words: Words, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of bytes to predict per text and a flat array of their n-grams."""
    text_bytes, word_offsets = words.spaced()
    offsets = word_offsets[words.bounds]
    padded = np.insert(
        np.frombuffer(text_bytes, np.uint8), np.repeat(offsets, 7), _BOUNDARY
    )
    windows = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
    starts = offsets[:-1] + 7 * np.arange(len(offsets) - 1)
    lengths = np.diff(offsets) + 1
    ngrams = windows.astype(np.uint64)[
        arrays.span_mask(len(windows), starts, starts + lengths)
    ]
    ngrams &= np.uint64((1 << 8 * (depth + 1)) - 1)
    return lengths, ngrams


def _count_ngrams(column: pa.ChunkedArray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    partial_counts = (
        arrays.distinct_counts(_extract_ngrams(words, depth)[1])
        for words in _tokenize(column)
    )
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    keys, inverse = np.unique(ngrams * arrays.GOLDEN_RATIO_64, return_inverse=True)
    return keys, np.bincount(inverse, counts)


def _sum_over_ngrams(column: pa.ChunkedArray, depth: int, values: np.ndarray) -> tuple:
    """Return each text's n-gram count and sum of `values`, which must be ordered by n-gram key."""
    keys = _count_ngrams(column, depth)[0]
    sizes = []
    sums = []
    for words in _tokenize(column):
        lengths, ngrams = _extract_ngrams(words, depth)
        # Pack each n-gram with its row index and sort, so each distinct n-gram is looked up once.
        packed = np.sort(ngrams << 16 | arrays.segment_ids(lengths).view(np.uint64))
        run_starts = np.flatnonzero(arrays.changes(packed >> 16))
        run_values = arrays.look_up(
            (packed[run_starts] >> 16) * arrays.GOLDEN_RATIO_64, keys, values
        )
        ngram_values = np.repeat(run_values, np.diff(run_starts, append=len(packed)))
        sizes.append(lengths)
        sums.append(np.bincount(packed.astype(np.uint16), ngram_values))
    return np.concatenate(sizes), np.concatenate(sums)


def _keys_to_ngrams(keys: np.ndarray) -> np.ndarray:
    return keys * _KEY_TO_NGRAM


def _group_by_subtree(ngram_counts: DataFrame, n_ngrams: int) -> GroupedData:
    """Group n-gram counts so that each subtree below the split depth stays in one group."""
    n_partitions = task_count(ngram_counts.sparkSession)
    n_groups = max(n_partitions, n_ngrams // _NGRAMS_PER_GROUP)
    context = F.shiftright("key", 8) % (1 << 8 * _SPLIT_DEPTH)
    bucketed = ngram_counts.withColumn(
        "group", F.pmod(F.hash(context), F.lit(n_groups))
    )
    return bucketed.repartitionById(n_partitions, F.col("group")).groupBy("group")


def _subtree_bit_levels(group: pa.Table, depth: int) -> tuple[np.ndarray, Iterator]:
    ngrams, inverse = np.unique(
        group["key"].to_numpy().view(np.uint64), return_inverse=True
    )
    return ngrams, context_tree.iter_bit_levels(
        ngrams, np.bincount(inverse, group["count"]), depth, _SPLIT_DEPTH
    )


def _fit_top_levels(subtrees: GroupedData, depth: int) -> np.ndarray:
    """Weight each subtree, then compute the two levels above the split from the subtree roots."""
    schema = "path bigint, zeros double, ones double, log_children double"
    build_table = frames.make_table_builder(schema)
    sum_columns = ("zeros", "ones", "log_children")

    def compute_roots(group: pa.Table) -> pa.Table:
        roots = (levels[-1] for _, _, levels in _subtree_bit_levels(group, depth)[1])
        return pa.concat_tables(
            build_table(r.path >> 8, r.zeros, r.ones, r.log_weighted) for r in roots
        )

    totals = (
        subtrees.applyInArrow(compute_roots, schema)
        .groupBy("path")
        .sum(*sum_columns)
        .toArrow()
    )
    level = context_tree.fold(
        *(column.to_numpy() for column in totals.sort_by("path").columns)
    )
    root = context_tree.parents(level)
    # Decisions and contexts unseen in training pass all their weight to the other levels.
    top_levels = np.stack([np.zeros((256, 256)), np.ones((256, 256))])
    root_only = root._replace(parent_of=np.arange(len(root.path)))
    top_levels[:, root.path] = np.stack(context_tree.mix_estimates([root_only]))[
        :, :, None
    ]
    top_levels[:, level.path >> 8, level.path & 0xFF] = context_tree.mix_estimates(
        [level, root]
    )
    return top_levels


def _log_probabilities(query_ngrams: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the natural log probability (`value`) of the last byte of each n-gram (`key`)."""
    schema = "key bigint, value double"
    depth = model.depth
    build_table = frames.make_table_builder(schema)
    top_levels = query_ngrams.sparkSession.sparkContext.broadcast(model.crown)

    def predict(group: pa.Table) -> pa.Table:
        ngrams, decisions = _subtree_bit_levels(group, depth)
        log_probs = np.zeros(len(ngrams))
        for order, bit, levels in decisions:
            top_path = levels[0].path[levels[0].parent_of] >> 8 * (depth - 1)
            top_prob, subtree_weight = top_levels.value[
                :, top_path >> 8, top_path & 0xFF
            ]
            prob_one = top_prob + subtree_weight * context_tree.mix_estimates(levels)[0]
            log_probs[order] += np.log(np.where(bit, prob_one, 1 - prob_one))
        return build_table((ngrams * arrays.GOLDEN_RATIO_64).view(np.int64), log_probs)

    ngram_counts = model.grams.union(query_ngrams.withColumn("count", F.lit(0)))
    return _group_by_subtree(ngram_counts, model.n_grams).applyInArrow(predict, schema)
