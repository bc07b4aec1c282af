"""Test Hilbert curve ordering, and vector search recall against brute force."""

import math
from unittest.mock import Mock

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import table
from thermofleet.llm import queries, vector_search
from thermofleet.llm.hilbert import hilbert_index

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def recall(rows: list, points: np.ndarray, query_ids: range) -> float:
    """Validate neighbour order and distances, and return recall@10 against an exact search."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        distances[query_id] = math.inf
        _, ranks, ids, actual_distances = zip(
            *sorted(row for row in rows if row[0] == query_id)
        )
        assert ranks == tuple(range(1, 11))
        assert list(zip(actual_distances, ids)) == sorted(
            set(zip(actual_distances, ids))
        )
        assert actual_distances == pytest.approx(distances[list(ids)], abs=1e-12)
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    return hits / (10 * len(query_ids))


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.indices([2**bits] * dimensions).reshape(dimensions, -1)
    keys = hilbert_index(cells, bits)
    assert sorted(keys) == list(range(cells.shape[1]))
    assert set(np.abs(np.diff(cells[:, np.argsort(keys)])).sum(axis=0)) == {1}


def test_clustered_vectors_use_narrow_windows_despite_many_duplicates(
    spark, small_batches, monkeypatch
):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(100, 24))[rng.integers(100, size=4500)]
    points += 0.05 * rng.normal(size=points.shape)
    points[::3] = points[0]
    search_spy = Mock(wraps=vector_search._search_windows)
    monkeypatch.setattr(vector_search, "_search_windows", search_spy)
    vectors = table(spark, list(enumerate(points.tolist())), VECTOR_SCHEMA)
    config = vector_search.SearchConfig(trial_queries=40)
    rows = vector_search.nearest(
        vectors, vectors.where("vec_id % 50 = 0"), config
    ).collect()
    assert recall(rows, points, range(0, 4500, 50)) >= 0.9
    *_, window_radius, _ = search_spy.call_args.args
    assert window_radius < 50


def test_recall_on_sample_data(spark, sample_root):
    folder = sample_root / "sf0.1"
    embeddings = pq.read_table(folder / "embeddings.parquet").sort_by("vec_id")
    points = np.array(embeddings["embedding"].to_pylist())
    rows = queries.nearest_embeddings(spark, str(folder)).collect()
    assert recall(rows, points, range(0, len(points), 100)) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (0, [1.0, 0.0]),
        (7, [1.0, 2.0]),
        (3, [1.0, -2.0]),
        (3, [1.0, -2.0]),
        (5, [4.0, 4.0]),
    ]
    rows += [
        (10, None),
        (20, [0.0, -0.0]),
        (30, [1.0, None]),
        (40, [math.nan, 1.0]),
        (60, []),
    ]
    rows += [(50, [-math.inf, 1.0]), (70, [1.0]), (None, [1.0, 0.0])]
    vectors = table(spark, rows, VECTOR_SCHEMA).selectExpr(
        "*", "'mine' AS position", "1 AS curve"
    )
    actual = vector_search.nearest(vectors, vectors.where("vec_id % 10 = 0")).collect()
    assert sorted(actual) == [(0, 1, 3, 2.0), (0, 2, 7, 2.0), (0, 3, 5, 5.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_rows_without_vectors_candidates_or_queries(spark, rows):
    vectors = table(spark, rows, VECTOR_SCHEMA)
    assert vector_search.nearest(vectors, vectors.where("vec_id = 0")).collect() == []
