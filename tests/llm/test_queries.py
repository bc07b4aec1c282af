"""Test the built-in reports on sample data against SQL, plain Python counts and held-out labels."""

import math
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_tables_equal, run_sql
from tests.llm.corpora import collect_by_id
from thermofleet.llm import queries, queries_sql
from thermofleet.llm.__main__ import main


def get_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.copied_word_removal, queries_sql.COPIED_WORD_REMOVAL),
    ],
    ids=["contamination", "groups", "copies"],
)
def test_report_matches_sql(spark, sample, query, sql):
    assert_tables_equal(query(spark, sample), run_sql(sql, sample))


@pytest.mark.parametrize(
    ("query", "answer", "source", "truth", "folds", "fold", "accuracy"),
    [
        (queries.toxicity_scores, "predicted", "labels", "toxic", 4, 2, 0.95),
        (queries.languages, "lang_pred", "documents", "lang", 4, 2, 0.99),
        (queries.quality_scores, "predicted", "labels", "quality", 5, 0, 0.97),
    ],
    ids=["toxicity", "language", "quality"],
)
def test_held_out_accuracy(
    spark, sample, query, answer, source, truth, folds, fold, accuracy
):
    predictions = collect_by_id(query(spark, sample), "held_out", "score", answer)
    for doc_id, (held_out, score, _) in predictions.items():
        assert held_out == (get_fold(doc_id, folds) == fold) and 0 <= score <= 1
    labels = pq.read_table(f"{sample}/{source}.parquet").to_pylist()
    is_correct = [
        predictions[row["doc_id"]][2] == row[truth]
        for row in labels
        if predictions[row["doc_id"]][0]
    ]
    assert sum(is_correct) >= accuracy * len(is_correct) > 0


def test_unigram_baseline_counts_all_training_tokens(spark, sample, sample_documents):
    tokens = {
        doc_id: [*(text or "").encode().lower().split(), None]
        for doc_id, text in sample_documents
    }
    counts = Counter(
        token for doc_id in tokens if get_fold(doc_id, 10) for token in tokens[doc_id]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    scores = queries.language_model_scores(spark, sample)
    actual = collect_by_id(scores, "n_tokens", "n_known", "train_tokens", "base_score")
    assert actual.keys() == tokens.keys()
    for doc_id, doc_tokens in tokens.items():
        score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in doc_tokens
        )
        num_known = sum(token in counts for token in doc_tokens)
        assert actual[doc_id] == (
            len(doc_tokens),
            num_known,
            counts.total(),
            pytest.approx(score, abs=1e-8),
        )


def test_cli_writes_report(spark, sample, sample_documents, tmp_path):
    main(["source_mix", "--data", sample, "--output", str(tmp_path / "mix")])
    rows = pq.read_table(tmp_path / "mix").to_pylist()
    word_counts = {
        doc_id: len((text or "").encode().split()) for doc_id, text in sample_documents
    }
    assert {row["doc_id"]: row["size"] for row in rows} == word_counts
    assert all(row["taken"] <= 2 * row["size"] for row in rows)
    assert sum(row["taken"] for row in rows) == pytest.approx(
        1.5 * sum(word_counts.values()), rel=0.03
    )
