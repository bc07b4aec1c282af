"""Test context-tree weighting against its recursive definition."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpora import collect_by_id, generate_text, table, vocabulary
from thermofleet.llm import language_model


def iter_bit_contexts(text: str | None, depth: int):
    """Yield (bit prefix within the byte, preceding bytes in reverse order, bit) for each bit."""
    data = b"".join(word + b" " for word in (text or "").encode().lower().split())
    data = b"\xff" * depth + data + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[offset - depth : offset][::-1], int(
                bits[bit_index]
            )


def log_weighted(seen: list[tuple[bytes, int]]) -> float:
    kt_log_prob = 0.0
    counts = [0, 0]
    children = defaultdict(list)
    for context, bit in seen:
        kt_log_prob += math.log((counts[bit] + 0.5) / (sum(counts) + 1))
        counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    if not children:
        return kt_log_prob
    return np.logaddexp(
        kt_log_prob, sum(map(log_weighted, children.values()))
    ) - math.log(2)


@pytest.mark.parametrize("depth", [2, 4, 5])
def test_log_probability_matches_recursive_definition(spark, depth):
    train_texts = ["abab abba BAAB", "abab abab", None, "é a", "abab abab"]
    texts = [*train_texts, "", "ab\tab  zq\x00", "漢 baab"]
    trees = defaultdict(list)
    for bit_prefix, *event in (
        entry for text in train_texts for entry in iter_bit_contexts(text, depth)
    ):
        trees[bit_prefix].append(event)
    expected = [
        sum(
            log_weighted([*trees[bit_prefix], event]) - log_weighted(trees[bit_prefix])
            for bit_prefix, *event in iter_bit_contexts(text, depth)
        )
        / math.log(10)
        for text in texts
    ]
    model = language_model.fit(table(spark, list(enumerate(train_texts))), depth)
    scored_df = language_model.score(table(spark, list(enumerate(texts))), model)
    actual = collect_by_id(scored_df, "log10_probability")
    assert [actual[doc_id][0] for doc_id in range(len(texts))] == pytest.approx(
        expected, abs=1e-9
    )


def test_held_out_text_has_fewer_bits_per_byte_than_foreign_text(spark):
    rng = random.Random(1)
    model = language_model.fit(
        table(spark, [(n, generate_text(rng, 300)) for n in range(40)])
    )
    rows = [
        (1, generate_text(rng, 200)),
        (2, generate_text(rng, 200, vocabulary("zu chy bel og wa"))),
    ]
    actual = collect_by_id(
        language_model.score(table(spark, rows), model), "bits_per_byte"
    )
    assert actual[1][0] < 2 and actual[2][0] > 6


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    scored_df = language_model.score(
        table(spark, [(1, "a b")]), language_model.fit(table(spark, []))
    )
    actual = collect_by_id(scored_df, "bits_per_byte", "n_bytes", "n_tokens", "n_known")
    assert actual == {1: (pytest.approx(8), 5, 3, 0)}
