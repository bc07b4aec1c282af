"""Derive token labels from document labels by selecting words and stems that predict toxicity."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.llm import arrays, frames
from thermofleet.llm.texts import ALPHANUMERIC, SPANS_TYPE, Texts, Words, iter_slices

STEM_BYTES = (4, 5, 6, 7, 8)
N_TEMPLATES = len(STEM_BYTES) + 2

_COUNTED_AT_ONCE = 4 * 1024 * 1024
# Approximate limit on (candidate, document) pairs in memory. Larger inputs need multiple passes.
_PAIRS_AT_ONCE = 2_000_000


def tokenize(column: pa.Array) -> Words:
    """Split texts into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return Texts.of(column).lower().words(ALPHANUMERIC)


def feature_hashes(words: Words) -> np.ndarray:
    """Return a row of hashes per token: the word, its stems, and (shortest stem, word length)."""
    prefixes = words.heads()
    stems = [prefixes << 8 * (8 - size) for size in STEM_BYTES]
    stems.append(stems[0] | np.minimum(words.lengths, 255).view(np.uint64) << 8)
    return np.stack(
        [words.hashes(), *(arrays.mix(stem + i) for i, stem in enumerate(stems))]
    ).T


class Vocabulary:
    """Maps feature hashes to 1-based IDs. Out-of-vocabulary features map to 0."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.sort(hashes.view(np.uint64))
        self.sieve = np.zeros(1 << 18, bool)
        self.sieve[self.hashes >> 46] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def numbers(self, words: Words) -> np.ndarray:
        hashes = feature_hashes(words).T
        ids = np.zeros(hashes.shape, int)
        may_match = self.sieve[(hashes >> 46).view(np.int64)]
        ids[may_match] = arrays.look_up(
            hashes[may_match], self.hashes, np.arange(len(self)) + 1
        )
        return ids.T


def label_tokens(
    sample: DataFrame, min_precision: float = 0.6, min_gain: float = 0.5
) -> DataFrame:
    """Add the `spans` of toxic tokens to a bounded sample with `text` and `label` columns.

    A cue is a token feature that predicts toxic documents with at least `min_precision` and is too
    frequent to be explained by chance. Documents are deduplicated by text and label, so repeating
    a toxic text does not turn its words into cues. Cues are selected greedily by the total weight
    of the toxic documents they cover, and each selection halves the weight of those documents.
    Selection stops when the gain falls below `min_gain`. Tokens that match a cue form the spans of
    a toxic document. Non-toxic documents have no spans.
    """
    text = F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    deduplicated = frames.checkpoint_and_cleanup(
        sample.select(text, "label").distinct()
    )
    cues = _greedy_set_cover(
        deduplicated.where("label = 1"),
        *_find_candidate_cues(deduplicated, min_precision),
        min_gain,
    )

    def find_toxic_spans(column: pa.Array, labels: pa.Array) -> list[pa.Array]:
        words = tokenize(column)
        in_toxic_doc = np.repeat(labels.to_numpy() == 1, words.counts)
        matches = np.flatnonzero(cues.numbers(words).any(axis=1) & in_toxic_doc)
        return [words.texts.spans(*words.runs(matches, matches + 1)[1:])]

    return frames.annotate(
        sample, find_toxic_spans, f"spans {SPANS_TYPE}", F.col("label")
    )


def _find_candidate_cues(
    sample: DataFrame, min_precision: float
) -> tuple[Vocabulary, np.ndarray]:
    """Return the candidate features and the number of toxic documents containing each."""
    schema = "feature bigint, label int, documents bigint, words bigint"
    build_table = frames.make_table_builder(schema)

    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, label in ((batch, label) for batch in batches for label in (0, 1)):
            column = batch["text"].filter(batch["label"].to_numpy() == label)
            for chunk in iter_slices(column, _COUNTED_AT_ONCE):
                for features, *counts in _count_features(tokenize(column[chunk])):
                    labels = np.full(len(features), label)
                    yield from build_table(
                        features.view(np.int64), labels, *counts
                    ).to_batches()

    frames.add_package_to_worker_path(sample.sparkSession)
    toxic_label = F.col("label")
    totals = (
        sample.select("text", "label")
        .mapInArrow(count_partition_features, schema)
        .groupBy("feature")
        .agg(
            F.sum(toxic_label * F.col("documents")).alias("toxic_documents"),
            F.sum(toxic_label * F.col("words")).alias("toxic"),
            F.sum((1 - toxic_label) * F.col("words")).alias("clean"),
        )
    )
    candidates = totals.where("toxic_documents >= 2").where(
        F.col("toxic") >= min_precision * (F.col("toxic") + F.col("clean") + 2)
    )
    candidate_table = candidates.select("feature", "toxic_documents").toArrow()
    hashes = candidate_table["feature"].to_numpy().view(np.uint64)
    return (
        Vocabulary(hashes),
        candidate_table["toxic_documents"].to_numpy()[np.argsort(hashes)],
    )


def _count_features(words: Words) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each template's features, document counts and distinct (document, word) counts."""
    hashes = feature_hashes(words)
    doc_ids = arrays.segment_ids(words.counts).view(np.uint64)
    unique_word_idx = np.unique(hashes[:, 0] + doc_ids, return_index=True)[1]
    for features in hashes[unique_word_idx].T:
        first_idx = np.unique(features + doc_ids[unique_word_idx], return_index=True)[1]
        yield *arrays.distinct_counts(features[first_idx]), arrays.distinct_counts(
            features
        )[1]


def _greedy_set_cover(
    toxic_docs: DataFrame,
    candidates: Vocabulary,
    documents: np.ndarray,
    min_gain: float,
) -> Vocabulary:
    """Select cues from all candidates by greedy set cover, breaking ties by lowest hash.

    Gains never increase, so stale gains are upper bounds. Each pass collects the top candidates
    whose documents fit in memory and selects from them while they beat the last known gain of
    every other candidate. Spark then recomputes all gains.
    """
    gains = documents.astype(float)
    selected = np.zeros(len(candidates), bool)
    while len(remaining := np.flatnonzero((gains >= min_gain) & ~selected)):
        ranked = remaining[np.argsort(-gains[remaining], kind="stable")]
        batch_size = np.searchsorted(
            arrays.lengths_to_offsets(documents[ranked]), _PAIRS_AT_ONCE
        )
        best, shortlist, deferred = np.split(ranked, [1, batch_size])
        selected[best] = True
        for gain, cue in _greedy_order(toxic_docs, candidates, selected, shortlist):
            if gain < min_gain or (
                len(deferred) and (gain, -cue) < (gains[deferred[0]], -deferred[0])
            ):
                break
            selected[cue] = True
        if not len(deferred):
            break
        gains = _compute_gains(toxic_docs, candidates, selected)
    return Vocabulary(candidates.hashes[selected])


def _greedy_order(
    toxic_docs: DataFrame,
    candidates: Vocabulary,
    selected: np.ndarray,
    shortlist: np.ndarray,
) -> Iterator[tuple[float, int]]:
    """Yield (gain, candidate index) in greedy selection order, considering only `shortlist`."""
    in_shortlist = np.isin(np.arange(len(candidates)), shortlist)

    def match_shortlist(column: pa.Array) -> tuple:
        cues_per_doc, weights = _match_candidates(column, candidates, selected)
        return [cues[in_shortlist[cues]] for cues in cues_per_doc], weights

    matches = frames.annotate(
        toxic_docs, match_shortlist, "cues array<bigint>, worth double"
    )
    matches = matches.select("cues", "worth").toArrow()
    counts, cue_ids = arrays.from_lists(matches["cues"])
    doc_ids = arrays.segment_ids(counts)
    weights = matches["worth"].to_numpy().copy()
    while len(cue_ids):
        gains = np.bincount(cue_ids, weights[doc_ids])
        yield gains.max(), gains.argmax()
        covered = cue_ids == gains.argmax()
        weights[doc_ids[covered]] /= 2
        cue_ids = cue_ids[~covered]
        doc_ids = doc_ids[~covered]


def _compute_gains(
    toxic_docs: DataFrame, candidates: Vocabulary, selected: np.ndarray
) -> np.ndarray:
    """Return each candidate's gain: the total weight of the documents that contain it."""
    schema = "cue bigint, gain double"
    build_table = frames.make_table_builder(schema)

    def sum_partition_gains(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gains = np.zeros(len(candidates))
        for column in (batch["text"] for batch in batches):
            for chunk in iter_slices(column):
                for cues, weight in zip(
                    *_match_candidates(column[chunk], candidates, selected)
                ):
                    gains[cues] += weight
        yield from build_table(np.flatnonzero(gains), gains[gains > 0]).to_batches()

    totals = (
        toxic_docs.mapInArrow(sum_partition_gains, schema)
        .groupBy("cue")
        .agg(F.sum("gain"))
        .toArrow()
    )
    return np.bincount(
        *(column.to_numpy() for column in totals.columns), len(candidates)
    )


def _match_candidates(
    column: pa.Array, candidates: Vocabulary, selected: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each document's candidate indices and its weight, halved per `selected` match."""
    words = tokenize(column)
    cues_per_doc = np.split(candidates.numbers(words), words.bounds[1:-1])
    cues_per_doc = [np.unique(ids[ids > 0]) - 1 for ids in cues_per_doc]
    return cues_per_doc, 0.5 ** np.array(
        [selected[cues].sum() for cues in cues_per_doc]
    )
