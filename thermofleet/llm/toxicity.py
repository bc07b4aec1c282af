"""Tag toxic spans with a conditional random field (CRF) and score documents from its marginals."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermofleet.llm import arrays, frames
from thermofleet.llm.crf import LinearChainCRF
from thermofleet.llm.texts import SPANS_TYPE, Words
from thermofleet.llm.toxic_cues import (
    N_TEMPLATES,
    Vocabulary,
    feature_hashes,
    label_tokens,
    tokenize,
)

# Training excerpts: context on each side of an in-vocabulary token, and maximum excerpt length.
_CONTEXT_TOKENS = 2
_EXCERPT_TOKENS = 32


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the weights that aggregate its marginals into document-level log-odds."""

    vocabulary: Vocabulary
    chain: LinearChainCRF
    aggregation: tuple[float, ...]


def fit(
    documents: DataFrame, labels: DataFrame, max_documents: int = 20_000
) -> ToxicityModel:
    """Fit a model on at most `max_documents` documents labelled 0 or 1 in `labels.toxic`.

    Token labels come from `toxic_cues.label_tokens`. Use `fit_spans` if you have span labels.
    """
    sample = frames.labelled_sample(documents, labels, "toxic", max_documents)
    return fit_spans(label_tokens(frames.checkpoint_and_cleanup(sample)))


def fit_spans(
    labelled: DataFrame,
    max_features: int = 50_000,
    max_excerpts: int = 20_000,
    penalty: float = 0.02,
) -> ToxicityModel:
    """Fit a model on `text` and its toxic `spans`, given as (`start`, `stop`) character offsets.

    The CRF has a weight for each of the `max_features` most frequent features of toxic tokens. All
    other tokens are indistinguishable to it, so the texts reduce to excerpts around in-vocabulary
    tokens, plus one featureless sequence for the rest. Spark counts identical excerpts, and the CRF
    is fitted to the `max_excerpts` most frequent. Without toxic examples, the model flags nothing.
    """
    labelled = frames.checkpoint_and_cleanup(labelled.select("text", "spans"))
    vocabulary = _build_toxic_vocabulary(labelled, max_features)
    excerpts = _training_tokens(labelled, vocabulary, max_excerpts)
    crf = LinearChainCRF.fit(*excerpts, len(vocabulary), penalty)
    labelled = labelled.withColumn(
        "label", F.coalesce(F.size("spans") > 0, F.lit(False))
    )
    features = _tag(labelled, vocabulary, crf).select(
        F.col("label").cast("double"), *_marginal_features()
    )
    # Round to bound the number of distinct rows collected to the driver.
    features = features.groupBy(
        *(F.round(name, 1) for name in features.columns)
    ).count()
    return ToxicityModel(
        vocabulary, crf, _fit_logistic_regression(np.array(sorted(features.collect())))
    )


def score(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Tag and score whole documents using only their text. Empty texts get the lowest score.

    Returns:
        The documents with `score` (toxicity probability), `toxic` (`score` >= `threshold`),
        `spans` (character offsets of runs of tokens with a marginal above 0.5), `n_tokens`,
        `toxic_tokens` (expected number of toxic tokens) and `peak` (the highest marginal).
    """
    log_odds = sum(
        weight * feature
        for weight, feature in zip(model.aggregation, _marginal_features())
    )
    tagged = _tag(documents, model.vocabulary, model.chain)
    scored = tagged.withColumn("score", 1 / (1 + F.exp(-log_odds)))
    return scored.withColumn("toxic", F.col("score") >= threshold)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Filter out documents that `score` flags as toxic, leaving the columns unchanged."""
    return frames.filter_by_annotation(
        documents, lambda df: score(df, model, threshold), "NOT toxic"
    )


def _tag(
    documents: DataFrame, vocabulary: Vocabulary, crf: LinearChainCRF
) -> DataFrame:
    def tag_batch(column: pa.Array) -> tuple:
        words = tokenize(column)
        doc_ids = arrays.segment_ids(words.counts)
        peaks = np.zeros(len(column))
        marginals = crf.marginals(vocabulary.numbers(words), arrays.changes(doc_ids))[0]
        np.maximum.at(peaks, doc_ids, marginals)
        toxic_idx = np.flatnonzero(marginals > 0.5)
        spans = words.texts.spans(*words.runs(toxic_idx, toxic_idx + 1)[1:])
        return (
            words.counts,
            arrays.segment_sum(marginals, words.bounds, np.float64),
            peaks,
            spans,
        )

    schema = f"n_tokens bigint, toxic_tokens double, peak double, spans {SPANS_TYPE}"
    return frames.annotate(documents, tag_batch, schema)


def _marginal_features() -> list[Column]:
    """Return document features: intercept, peak marginal, capped sum of the rest, and density."""
    return [
        F.lit(1.0).alias("constant"),
        F.col("peak"),
        F.least(F.col("toxic_tokens") - F.col("peak"), F.lit(2.0)).alias("others"),
        F.log1p(1000 * F.col("toxic_tokens") / (F.col("n_tokens") + 100)).alias(
            "density"
        ),
    ]


def _fit_logistic_regression(
    rows: np.ndarray, penalty: float = 0.3
) -> tuple[float, ...]:
    """Fit a logistic regression by Newton's method on rows of (label, *features, count).

    Weights are regularised towards a prior where one high-confidence token makes a document toxic.
    """
    prior = np.array([-3.0, 3.0, 3.0, 1.0])
    rows = rows.reshape(-1, len(prior) + 2)
    weights = np.zeros(len(prior))
    labels = rows[:, 0]
    features = rows[:, 1:-1]
    counts = rows[:, -1]
    for _ in range(50):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (counts * (labels - probs)) - penalty * (
            weights - prior
        )
        hessian = features.T * (counts * probs * (1 - probs)) @ features
        weights += np.linalg.solve(hessian + penalty * np.eye(len(prior)), gradient) / 2
    return float(weights[0]), *np.maximum(weights[1:], 0).tolist()


def _token_span_mask(words: Words, spans: pa.Array) -> np.ndarray:
    """Return a mask of the tokens that overlap any character span."""
    texts, flat_spans = words.texts, spans.flatten()
    char_starts = np.flatnonzero(texts.codes >> 6 != 0b10)
    doc_ids = arrays.segment_ids(np.diff(spans.offsets.to_numpy()))
    doc_start, doc_end = (
        np.searchsorted(char_starts, texts.bounds[doc_ids + n] - n) for n in (0, 1)
    )
    offsets = np.stack([flat_spans.field("start"), flat_spans.field("stop")])
    start, stop = char_starts[np.minimum(doc_start + offsets, doc_end)]
    token_ranges = np.searchsorted(words.stop, start, "right"), np.searchsorted(
        words.start, stop
    )
    return arrays.span_mask(len(words), *token_ranges)


def _build_toxic_vocabulary(labelled: DataFrame, max_features: int) -> Vocabulary:
    def extract_features(column: pa.Array, spans: pa.Array) -> list[pa.Array]:
        words = tokenize(column)
        in_span = _token_span_mask(words, spans)
        offsets = N_TEMPLATES * arrays.lengths_to_offsets(
            arrays.segment_sum(in_span, words.bounds)
        )
        return [
            arrays.to_lists(
                offsets, feature_hashes(words)[in_span].ravel().view(np.int64)
            )
        ]

    toxic_docs = labelled.where(F.size("spans") > 0)
    toxic_docs = frames.annotate(
        toxic_docs, extract_features, "features array<bigint>", F.col("spans")
    )
    counts = (
        toxic_docs.select(F.explode("features").alias("feature"))
        .groupBy("feature")
        .count()
    )
    top_features = (
        counts.orderBy(F.desc("count"), "feature").limit(max_features).toArrow()
    )
    return Vocabulary(top_features["feature"].to_numpy())


def _training_tokens(
    labelled: DataFrame, vocabulary: Vocabulary, max_excerpts: int
) -> tuple:
    """Return per-token features, tags, sequence-start flags and weights for distinct excerpts."""
    width = N_TEMPLATES + 1

    def extract_excerpts(column: pa.Array, spans: pa.Array) -> tuple:
        words = tokenize(column)
        rows = np.column_stack(
            [vocabulary.numbers(words), _token_span_mask(words, spans)]
        )
        informative_idx = np.flatnonzero(rows.any(axis=1))
        doc_ids = arrays.segment_ids(words.counts)[informative_idx]
        start, stop = arrays.merge_spans(
            np.maximum(informative_idx - _CONTEXT_TOKENS, words.bounds[doc_ids]),
            np.minimum(
                informative_idx + _CONTEXT_TOKENS + 1, words.bounds[doc_ids + 1]
            ),
            words.bounds,
        )
        token_idx = arrays.concat_ranges(start, stop - start)
        offsets = np.flatnonzero(
            arrays.concat_ranges(0, stop - start) % _EXCERPT_TOKENS == 0
        )
        excerpts = arrays.to_lists(
            width * np.append(offsets, len(token_idx)), rows[token_idx].ravel()
        )
        n_background = words.counts - np.diff(np.searchsorted(token_idx, words.bounds))
        return (
            arrays.to_lists(
                np.searchsorted(token_idx[offsets], words.bounds), excerpts
            ),
            n_background,
        )

    schema = "excerpts array<array<int>>, blanks bigint"
    annotated = frames.checkpoint_and_cleanup(
        frames.annotate(labelled, extract_excerpts, schema, F.col("spans")).drop("text")
    )
    counts = (
        annotated.select(F.explode("excerpts").alias("excerpt"))
        .groupBy("excerpt")
        .count()
    )
    top_excerpts = (
        counts.orderBy(F.desc("count"), F.xxhash64("excerpt"))
        .limit(max_excerpts)
        .toArrow()
    )
    n_background = max(annotated.agg(F.sum("blanks")).first()[0] or 0, 1000)

    lengths, rows = arrays.from_lists(top_excerpts["excerpt"])
    rows = np.append(rows, np.zeros(width * _EXCERPT_TOKENS, int)).reshape(-1, width)
    sequence_ids = arrays.segment_ids(np.append(lengths // width, _EXCERPT_TOKENS))
    weights = np.append(
        top_excerpts["count"].to_numpy(), n_background / _EXCERPT_TOKENS
    )[sequence_ids]
    return rows[:, :-1], rows[:, -1] > 0, arrays.changes(sequence_ids), weights
