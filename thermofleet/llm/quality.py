"""Document quality scoring with an interpretable additive model over text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from thermofleet.llm import arrays, frames, text_statistics
from thermofleet.llm.additive_model import AdditiveModel
from thermofleet.llm.text_statistics import FEATURE_NAMES


def fit(
    documents: DataFrame, labels: DataFrame, max_documents: int = 50_000, **options
) -> AdditiveModel:
    """Train on at most `max_documents` documents labelled 0 or 1 in `labels.quality`.

    Features are computed on the executors, so the texts are never collected to the driver. With no
    labels, every score is 0.5. `options` are passed to `AdditiveModel.fit`.
    """

    def extract_features(column: pa.Array) -> list[pa.Array]:
        features = text_statistics.compute_statistics(column)
        return [
            arrays.to_lists(
                len(FEATURE_NAMES) * np.arange(len(features) + 1), features.ravel()
            )
        ]

    sample = frames.labelled_sample(documents, labels, "quality", max_documents)
    training_data = frames.annotate(
        sample, extract_features, "statistics array<double>"
    )
    training_data = training_data.drop("text").toArrow().sort_by("doc_id")
    features = arrays.from_lists(training_data["statistics"])[1].reshape(
        -1, len(FEATURE_NAMES)
    )
    return AdditiveModel.fit(features, training_data["label"].to_numpy(), **options)


def score(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Score each full text by summing term contributions. Empty texts are scored like any other.

    Returns:
        The documents with `score` (the probability of good quality) and `weakest_term` (the feature
        or feature pair with the lowest contribution to the score).
    """
    term_names = np.array(
        [" & ".join(FEATURE_NAMES[i] for i in term.features) for term in model.terms]
    )

    def score_batch(column: pa.Array) -> tuple:
        contributions = model.contributions(text_statistics.compute_statistics(column))
        log_odds = model.intercept + contributions.sum(axis=1)
        return 1 / (1 + np.exp(-log_odds)), term_names[contributions.argmin(axis=1)]

    return frames.annotate(documents, score_batch, "score double, weakest_term string")
