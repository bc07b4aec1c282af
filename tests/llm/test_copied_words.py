"""Test substring deduplication against a brute-force index of all word n-grams."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_by_id,
    generate_text,
    generate_duplicate_corpus,
    table,
)
from thermofleet.llm import copied_words
from thermofleet.llm.copied_words import remove_copies
from thermofleet.llm.suffix_automaton import SuffixAutomaton


def brute_force(rows: list[tuple], window: int) -> dict:
    first_doc_by_ngram, expected = {}, {}
    for doc_id, text in sorted(rows):
        words, removed_indices = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed_indices.update(range(start, start + window))
        remaining_words = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        expected[doc_id] = (len(words), len(removed_indices), remaining_words)
    return expected


def outcome(result_df) -> dict:
    values_by_id = collect_by_id(result_df, "n_words", "n_removed", "text")
    return {
        doc_id: (*counts, (text or "").encode().split())
        for doc_id, (*counts, text) in values_by_id.items()
    }


@given(
    st.lists(st.text("abc", max_size=12), max_size=5),
    st.text("abcd"),
    st.integers(0, 5),
)
@settings(deadline=None, database=None, max_examples=300)
def test_matching_statistics_use_only_earlier_documents(references, text, before):
    automaton = SuffixAutomaton()
    for doc_id, reference in enumerate(references):
        automaton.add(reference, doc_id)
    earlier_text = "|".join(references[:before])
    expected = [
        max(
            size for size in range(stop + 1) if text[stop - size : stop] in earlier_text
        )
        for stop in range(1, len(text) + 1)
    ]
    assert automaton.matching_statistics(text, before) == expected


@pytest.mark.parametrize(
    ("window", "options"),
    [
        (50, {}),
        (50, {"broadcast_shards": 0}),
        (50, {"broadcast_shards": 0, "crowd": 2}),
        (12, {"shard_bytes": 900, "crowd": 9}),
        (2, {"shard_bytes": 500, "crowd": 30}),
    ],
)
def test_removal_matches_brute_force_across_shard_and_broadcast_options(
    spark, small_batches, window, options
):
    rows = generate_duplicate_corpus(seed=window + len(options))
    result_df = remove_copies(table(spark, rows), window, **options)
    assert outcome(result_df) == brute_force(rows, window)


def test_spans_use_character_offsets_and_intra_document_repeats_are_kept(spark):
    rows = [(1, "é b c | é b c"), *[(2, "漢 é\n\nb  c x b c")] * 2, (None, "é b c")]
    result_df = remove_copies(table(spark, rows), min_words=3).orderBy("doc_id")
    assert [
        tuple(row) for row in result_df.select("doc_id", "text", "spans").collect()
    ] == [
        (None, "", [(0, 5)]),
        (1, "é b c | é b c", []),
        *[(2, "漢  x b c", [(2, 9)])] * 2,
    ]


def test_selects_most_duplicated_documents_within_broadcast_limit(spark):
    rng = random.Random(4)
    frequent_text, *other_texts = (generate_text(rng, 900) for _ in range(6))
    rows = list(enumerate([*other_texts * 2, *[frequent_text] * 30]))
    max_bytes = len(frequent_text.encode()) + 1000
    selected_rows = copied_words._select_most_copied(
        table(spark, rows), 50, max_bytes
    ).collect()
    assert [(row["place"], row["text"].decode()) for row in selected_rows] == [
        (10, frequent_text)
    ]
