"""Test benchmark decontamination against hand-computed results and brute-force n-gram matching."""

import random

import pytest

from tests.llm.corpora import collect_by_id, generate_text, table
from thermofleet.llm.decontamination import drop_contaminated, find_contamination

BENCHMARK_SCHEMA = "item_id bigint, text string"


def test_matching_ignores_ascii_case_and_punctuation_and_returns_original_offsets(
    spark,
):
    # The question and answer are synthetic.
    items = [
        (10, "Which river flows through Größenau today?", "The Velm"),
        (9, "the velm", None),
    ]
    benchmark_df = table(spark, items, "item_id int, question string, answer string")
    texts = {
        1: "漢字: WHICH river,  flows—or not. river flows\tthrough... Größenau! (the VELM)",
        2: "which river flows",
        3: "through the",
        4: "velm; bathe velm, the velms, river flows through GRÖßENAU",
    }
    documents_df = table(spark, list(texts.items()))
    result_df = find_contamination(
        documents_df, benchmark_df, ("question", "answer"), window=4
    )
    actual = collect_by_id(result_df, "n_words", "n_hit", "items", "spans")
    assert actual.pop(1)[:3] == (11, 6, ["10", "9"])
    assert actual == {2: (3, 0, [], []), 3: (2, 0, [], []), 4: (9, 0, [], [])}
    (spans,) = collect_by_id(result_df, "spans")[1]
    assert [texts[1][start:stop] for start, stop in spans] == [
        "river flows\tthrough... Größenau! (the VELM"
    ]


@pytest.mark.parametrize("window", [1, 2, 6, 13])
def test_excerpts_match_only_on_full_windows(spark, window):
    lengths = [
        max(window - 1, 1),
        (window + 1) // 2,
        window,
        window + 1,
        3 * window + 2,
    ]
    items = [
        [f"i{item_id}w{n}" for n in range(length)]
        for item_id, length in enumerate(lengths)
    ]
    items += [items[-1][window:] + ["other"], items[-1][: (window + 1) // 2]]
    texts = [
        [*padding, *words[start : start + length], *padding]
        for words in items
        for start in range(len(words))
        for length in range(1, window + 3)
        for padding in ([], ["hay"] * window)
    ]
    expected = {}
    for doc_id, text in enumerate(texts):
        matches = {
            (str(item_id), position + offset)
            for item_id, words in enumerate(items)
            for size in [min(len(words), window)]
            for start in range(len(words) - size + 1)
            for position in range(len(text))
            if text[position : position + size] == words[start : start + size]
            for offset in range(size)
        }
        expected[doc_id] = len({word_index for _, word_index in matches}), sorted(
            {item_id for item_id, _ in matches}
        )
    documents_df = table(spark, list(enumerate(map(" ".join, texts))))
    benchmark_df = table(spark, list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA)
    result_df = find_contamination(documents_df, benchmark_df, window=window)
    assert collect_by_id(result_df, "n_hit", "items") == expected


def test_drops_documents_at_five_percent_overlap(spark):
    benchmark_df = table(
        spark, [(1, "needle"), (1, "needle"), (2, None), (3, "?!")], BENCHMARK_SCHEMA
    )
    rows = [
        (1, "needle" + " hay" * 19),
        (2, "needle" + " hay" * 20),
        (3, None),
        (4, ""),
    ]
    assert collect_by_id(
        drop_contaminated(table(spark, rows), benchmark_df)
    ).keys() == {2, 3, 4}


@pytest.mark.parametrize("items", [[], [(None, "hay")]])
def test_handles_empty_benchmark_and_null_item_ids(spark, items):
    result_df = find_contamination(
        table(spark, [(1, "hay hay")]), table(spark, items, BENCHMARK_SCHEMA)
    )
    assert collect_by_id(result_df, "n_hit", "items") == {1: (2 * len(items), [])}


def test_sharded_benchmark_matches_single_automaton(spark):
    rng = random.Random(1)
    items = [(item_id, generate_text(rng, rng.randint(3, 30))) for item_id in range(12)]
    rows = [
        (
            doc_id,
            " ".join(
                [
                    generate_text(rng, 20),
                    *(text for _, text in rng.sample(items, doc_id % 4)),
                ]
            ),
        )
        for doc_id in range(20)
    ]
    documents_df = table(spark, rows)
    benchmark_df = table(spark, items, BENCHMARK_SCHEMA)
    unsharded, sharded = (
        collect_by_id(
            find_contamination(documents_df, benchmark_df, automaton_bytes=max_bytes),
            *("n_words", "n_hit", "items", "spans", "contaminated"),
        )
        for max_bytes in (10**6, 800)
    )
    assert sharded == unsharded and [
        len(unsharded[doc_id][2]) for doc_id in range(4)
    ] == [0, 1, 2, 3]
