"""Nearest-centroid language identification, using several TF-IDF centroids per language."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermofleet.llm import arrays, frames
from thermofleet.llm.texts import iter_slices

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_BITS = 16
_DIMENSIONS = 1 << _BITS
_MAX_NGRAM_SIZE = 3
_MULTIPLIER = np.uint32(arrays.GOLDEN_RATIO_64 >> 32)
_SLICE_BYTES = 64 * 1024


@dataclass(frozen=True)
class LanguageCentroids:
    """Fitted model: IDF weights and each centroid's language, unit vector and radius."""

    idf: np.ndarray
    languages: np.ndarray
    centroids: np.ndarray
    radius: np.ndarray  # the cosine distance beyond which a text is rejected


class _SparseVectors(NamedTuple):
    """Vectors in compressed sparse row (CSR) format."""

    bounds: np.ndarray
    index: np.ndarray
    value: np.ndarray

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        products = (centroid[self.index] * self.value for centroid in centroids)
        return np.column_stack(
            [arrays.segment_sum(p, self.bounds, np.float64) for p in products]
        )


def fit(
    documents: DataFrame,
    centroids: int = 4,
    sample_per_language: int = 1000,
    coverage: float = 0.99,
) -> LanguageCentroids:
    """Fit centroids on documents with a non-null `lang` and at least one letter in `text`.

    Features are hashed character 1- to 3-grams of lowercase letters and word boundaries. Document
    frequencies are computed over all rows, including duplicates. Up to `sample_per_language` texts
    per language are clustered with spherical k-means, and each centroid's radius is set to include
    the fraction `coverage` of its cluster.
    """
    frames.add_package_to_worker_path(documents.sparkSession)
    text = F.make_valid_utf8(F.col("text").cast("string"))
    labelled = documents.select(
        F.col("lang").cast("string"), text.alias("text"), "doc_id"
    )
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    lang_counts = dict(labelled.groupBy("lang").count().head(MAX_LANGUAGES + 1))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} values of lang.")
    idf = (
        np.log((1 + sum(lang_counts.values())) / (1 + _document_frequencies(labelled)))
        + 1
    )
    idf = idf.astype(np.float32)
    schema = "lang string, number int, centroid array<float>, radius double"
    build_table = frames.make_table_builder(schema)

    def fit_language(sample: pa.Table) -> pa.Table:
        centres, radii = _spherical_kmeans(
            sample.sort_by("turn")["text"], idf, centroids, coverage
        )
        return build_table(
            sample["lang"][: len(centres)],
            np.arange(len(centres)),
            list(centres),
            radii,
        )

    sample_rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    count_map = F.map_from_arrays(
        F.lit(list(lang_counts)), F.lit(list(lang_counts.values()))
    )
    sample = (
        labelled.withColumn(
            "draw", frames.deterministic_uniform(0, F.struct("doc_id", "text"))
        )
        .where(
            F.col("draw") * count_map.cast("map<string,long>")[F.col("lang")]
            < sample_per_language
        )
        .withColumn("turn", sample_rank)
        .where(F.col("turn") <= sample_per_language)
    )
    clusters = sample.groupBy("lang").applyInArrow(fit_language, schema).toArrow()
    clusters = clusters.sort_by([("lang", "ascending"), ("number", "ascending")])
    vectors = arrays.from_lists(clusters["centroid"])[1].reshape(-1, _DIMENSIONS)
    return LanguageCentroids(
        idf, clusters["lang"].to_numpy(), vectors, clusters["radius"].to_numpy()
    )


def identify(documents: DataFrame, model: LanguageCentroids) -> DataFrame:
    """Classify each full text by its nearest centroid, breaking ties by ascending language name.

    Returns:
        The documents with `nearest_language`, `cosine` (similarity to that centroid, 0 to 1) and
        `language` (the nearest language, or "und" if the text is outside the centroid's radius).
        If the text has no letters or the model is empty, both languages are "und" and `cosine` is 0.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def classify(column: pa.Array) -> tuple:
        model = broadcast_model.value
        if not len(model.centroids):
            return *[[UNDETERMINED] * len(column)] * 2, np.zeros(len(column))
        vectors = _tf_idf(column, model.idf)
        cosines = vectors.cosines(model.centroids)
        best = cosines.argmax(axis=1)
        cosine = cosines.max(axis=1).clip(0, 1)
        nearest = np.where(
            np.diff(vectors.bounds) > 0, model.languages[best], UNDETERMINED
        )
        return (
            np.where(1 - cosine <= model.radius[best], nearest, UNDETERMINED),
            nearest,
            cosine,
        )

    schema = "language string, nearest_language string, cosine double"
    return frames.annotate(documents, classify, schema)


@cache
def _letter_lookup_table() -> np.ndarray:
    """Return a table mapping letter code points to themselves and all others to zero."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return code_points * np.strings.isalpha(code_points.view("U1"))


def _term_counts(column: pa.Array) -> _SparseVectors:
    """Count hashed n-grams per text, including only those that start or end with a letter."""
    texts = [f" {(text or '').lower()}  " for text in column.to_pylist()]
    code_points = _letter_lookup_table()[
        np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    ]
    row_prefixes = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _BITS, list(map(len, texts))
    )
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    is_letter = code_points > 0
    terms = []
    for shift in range(_MAX_NGRAM_SIZE):
        hashes = (hashes[:-1] ^ hashes[:-1] >> 15) + code_points[shift:] + 1
        hashes *= _MULTIPLIER
        is_valid = is_letter[: len(hashes)] | is_letter[shift:]
        terms.append((row_prefixes[shift:] | hashes >> 32 - _BITS)[is_valid])
    terms, counts = arrays.distinct_counts(np.concatenate(terms))
    offsets = np.searchsorted(terms >> _BITS, np.arange(len(texts) + 1))
    return _SparseVectors(
        offsets, (terms % _DIMENSIONS).astype(np.intp), counts.astype(np.float32)
    )


def _tf_idf(column: pa.Array, idf: np.ndarray) -> _SparseVectors:
    offsets, indices, counts = _term_counts(column)
    values = np.sqrt(counts) * idf[indices]
    norms = np.sqrt(arrays.segment_sum(values * values, offsets, np.float32))
    return _SparseVectors(offsets, indices, values / np.repeat(norms, np.diff(offsets)))


def _document_frequencies(documents: DataFrame) -> np.ndarray:
    schema = "term int, documents bigint"
    build_table = frames.make_table_builder(schema)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_DIMENSIONS, np.int64)
        for column in (batch["text"] for batch in batches):
            for row_slice in iter_slices(column, _SLICE_BYTES):
                np.add.at(counts, _term_counts(column[row_slice]).index, 1)
        yield from build_table(np.flatnonzero(counts), counts[counts > 0]).to_batches()

    counts = (
        documents.select("text")
        .mapInArrow(count_partition, schema)
        .groupBy("term")
        .sum("documents")
    )
    return np.bincount(
        *(column.to_numpy() for column in counts.toArrow().columns), _DIMENSIONS
    )


def _spherical_kmeans(
    column: pa.ChunkedArray, idf: np.ndarray, k: int, coverage: float
) -> tuple:
    """Run spherical k-means from a round-robin split; return non-empty centroids and their radii."""
    batches = [
        _tf_idf(column[row_slice], idf)
        for row_slice in iter_slices(column, _SLICE_BYTES)
    ]
    sizes, indices, values = map(
        np.concatenate, zip(*((np.diff(b), i, v) for b, i, v in batches))
    )
    vectors = _SparseVectors(arrays.lengths_to_offsets(sizes), indices, values)
    labels = np.arange(len(sizes)) % k
    for _ in range(10):
        flat_indices = np.repeat(labels, sizes) * _DIMENSIONS + indices
        sums = (
            np.bincount(flat_indices, values, k * _DIMENSIONS)
            .reshape(k, -1)
            .astype(np.float32)
        )
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1e-9)
        cosines = vectors.cosines(centroids)
        prev_labels, labels = labels, cosines.argmax(axis=1)
        if np.array_equal(prev_labels, labels):
            break
    # Use leave-one-out similarity so that each training text is scored as if it were unseen.
    norms = np.linalg.norm(sums, axis=1)[prev_labels]
    cosine = cosines[np.arange(len(sizes)), prev_labels]
    loo_cosine = (norms * cosine - 1) / np.sqrt(
        np.maximum(norms**2 - 2 * norms * cosine + 1, 1e-3)
    )
    cluster_ids = np.unique(prev_labels)
    radii = [
        np.quantile(1 - loo_cosine[prev_labels == i], coverage) + 1e-3
        for i in cluster_ids
    ]
    return centroids[cluster_ids], radii
