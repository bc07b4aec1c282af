"""Test source targets against hand-computed values, and the resampling that meets them."""

import re
from collections import Counter

import pytest

from tests.helpers import get_physical_plan
from tests.llm.corpora import table
from thermofleet.llm import mixing, queries

SCHEMA = "doc_id bigint, text string, source string"


def make_corpus(spark, word_counts: dict):
    sources = [source for source, size in word_counts.items() for _ in range(size // 2)]
    rows = [(doc_id, "two\twords ", source) for doc_id, source in enumerate(sources)]
    return table(spark, [*rows, (-1, None, "é"), (None, " ", "é")], SCHEMA)


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # With a 6,000-word budget, "B" is capped immediately; "b" only after the first redistribution.
    documents = make_corpus(spark, {"a": 2000, "B": 100, "b": 900, None: 1000})
    targets = mixing.source_targets(documents, (3, 1, 2), budget=1.5, max_rate=2)
    assert {
        row.source: (row.weight, row.target, row.rate) for row in targets.collect()
    } == {
        "B": (3, 200, 2),
        "a": (1, 2000, 1),
        "b": (2, 1800, 2),
        "é": (3, 0, 0),
        None: (1, 2000, 2),
    }


def test_copy_counts_are_floor_or_ceiling_of_rate_and_approximate_target(spark):
    documents = make_corpus(spark, {"thin": 8000, "thick": 2000, "unnamed": 2000})
    targets = mixing.source_targets(
        documents, {"thin": 1, "thick": 1}, budget=0.8, max_rate=5
    )
    mixed_df = mixing.mix(documents, targets)
    rows = mixed_df.collect()
    copy_counts = Counter((row["source"], row["doc_id"]) for row in rows)
    assert {(source, count) for (source, _), count in copy_counts.items()} == {
        ("thin", 1),
        ("thick", 2),
        ("thick", 3),
    }
    rows_per_source = Counter(row["source"] for row in rows)
    assert rows_per_source == pytest.approx({"thin": 2400, "thick": 2400}, rel=0.05)
    assert len({(row["doc_id"], row["copy"]) for row in rows}) == len(rows)
    assert sorted(mixing.mix(documents.repartition(5), targets).collect()) == sorted(
        rows
    )
    assert sorted(mixing.mix(documents, targets, seed=1).collect()) != sorted(rows)


def test_oversized_budget_caps_every_source(spark):
    targets = mixing.source_targets(
        make_corpus(spark, {"a": 10, "b": 30}), [1], budget=9, max_rate=2
    )
    assert sorted(row["target"] for row in targets.collect()) == [0, 20, 60]


def test_source_mix_plan_has_no_python_udfs_or_cross_joins(spark, sample):
    plan = get_physical_plan(queries.source_mix(spark, sample))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
