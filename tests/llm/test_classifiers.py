"""Test the toxicity, language and quality classifiers' calculations and training on synthetic text."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import collect_by_id, generate_text, table, vocabulary
from thermofleet.llm import language_id, quality, text_statistics, toxic_cues, toxicity
from thermofleet.llm.additive_model import AdditiveModel
from thermofleet.llm.crf import LinearChainCRF

# Made-up insults.
INSULTS = ["grobnik", "grobnikish", "zzyxer", "blorthead"]


def test_crf_marginals_match_brute_force():
    crf = LinearChainCRF(bias=-1.0, stay=1.7, weights=np.array([0, 2.5, -0.5]))
    features = np.random.default_rng(1).integers(3, size=(11, 2))
    is_start = np.isin(np.arange(11), [0, 4, 5])
    tag_sequences = np.array(list(itertools.product([0, 1], repeat=11)))
    stay_transitions = tag_sequences[:, 1:] * tag_sequences[:, :-1] * ~is_start[1:]
    unary_scores = crf.bias + crf.weights[features].sum(axis=1)
    weights = np.exp(
        tag_sequences @ unary_scores + crf.stay * stay_transitions.sum(axis=1)
    )
    unary_marginals, pairwise_marginals = crf.marginals(features, is_start)
    assert unary_marginals == pytest.approx(np.average(tag_sequences, 0, weights))
    assert pairwise_marginals == pytest.approx(np.average(stay_transitions, 0, weights))


def test_learns_toxic_spans_from_document_labels(spark):
    rng = random.Random(1)

    def make_text(is_toxic: bool) -> str:
        return " ".join(
            [
                generate_text(rng, 30),
                *rng.sample(INSULTS, 2 * is_toxic),
                generate_text(rng, 30),
            ]
        )

    rows = [(n, make_text(n % 5 == 0)) for n in range(200)]
    rows += [(n, f"{rows[0][1]} innocent bystander words") for n in range(200, 300, 5)]
    labels_df = table(
        spark, [(n, int(n % 5 == 0)) for n, _ in rows], "doc_id bigint, toxic int"
    )
    model = toxicity.fit(table(spark, rows), labels_df)

    long_text = generate_text(rng, 30_000)
    held_out = {
        1: "Vé, GROBNIK zzyxer! lo mi blorthead",
        2: make_text(False),
        3: None,
        4: long_text,
    }
    held_out[5] = f"{long_text} zzyxer lo grobnik mi blorthead"
    actual = collect_by_id(
        toxicity.score(table(spark, [*held_out.items()]), model), "toxic", "spans"
    )
    assert [n for n in held_out if actual[n][0]] == [1, 5]
    assert [held_out[1][start:stop] for start, stop in actual[1][1]] == [
        "GROBNIK zzyxer",
        "blorthead",
    ]


@pytest.mark.parametrize("ending", ["", " page{}"], ids=["exact copies", "near copies"])
def test_long_duplicated_toxic_text_does_not_mask_other_insults(spark, ending):
    # A synthetic text of 1,500 nonsense words and one insult makes up a third of the labelled rows.
    rng = random.Random(6)
    long_text = " ".join("".join(rng.choices("cfhjqw", k=9)) for _ in range(1500))
    rows = [
        (n, f"{generate_text(rng, 30)} {INSULTS[n % 4] * (n < 60)}") for n in range(200)
    ]
    rows += [
        (n, f"{INSULTS[0]} {long_text}{ending.format(n)}") for n in range(200, 300)
    ]
    labels = [(n, int(not 60 <= n < 200)) for n, _ in rows]
    model = toxicity.fit(
        table(spark, rows), table(spark, labels, "doc_id bigint, toxic int")
    )

    held_out = [
        f"{generate_text(rng, 20)} {word} {generate_text(rng, 10)}"
        for word in [*INSULTS, ""]
    ]
    actual = collect_by_id(
        toxicity.score(table(spark, [*enumerate(held_out)]), model), "toxic", "spans"
    )
    assert [actual[n][0] for n in range(5)] == [True] * 4 + [False]
    assert [
        held_out[n][start:stop] for n in range(5) for start, stop in actual[n][1]
    ] == INSULTS


def test_benign_words_in_duplicated_toxic_text_are_not_cues(spark):
    # Synthetic test data.
    rows = [(f"grobnik {word}", 1) for word in ("ka", "lo", "mi")]
    rows += [("grobnik and innocent bystanders", 1)] * 500
    labelled_df = toxic_cues.label_tokens(table(spark, rows, "text string, label int"))
    assert [row["spans"] for row in labelled_df.collect()] == [[(0, 7)]] * len(rows)


def test_cues_are_independent_of_candidate_batch_size(spark, monkeypatch):
    rng = random.Random(7)
    rows = [(n, generate_text(rng, 25), int(n < 20)) for n in range(30)]
    sample_df = table(spark, rows, "doc_id bigint, text string, label int")
    expected = collect_by_id(toxic_cues.label_tokens(sample_df), "spans")
    monkeypatch.setattr(toxic_cues, "_PAIRS_AT_ONCE", 60)
    assert collect_by_id(toxic_cues.label_tokens(sample_df), "spans") == expected
    assert all(expected[n][0] for n in range(20))


def test_crf_learns_context_dependent_toxicity_from_span_labels(spark):
    rng, phrase = random.Random(2), "grobnik face"
    rows = [
        (f"é {phrase} {generate_text(rng, 20)}", [(2, 2 + len(phrase))])
        for _ in range(40)
    ]
    rows += [
        (f"{generate_text(rng, 20)} face {generate_text(rng, 5)}", [])
        for _ in range(80)
    ] + [(None, None)]
    labelled_df = table(
        spark, rows, "text string, spans array<struct<start: int, stop: int>>"
    )
    held_out_df = table(spark, [(1, "lo face mi grobnik face ka")])
    scored_df = toxicity.score(held_out_df, toxicity.fit_spans(labelled_df))
    assert collect_by_id(scored_df, "spans") == {1: ([(11, 23)],)}


def test_identifies_multi_style_languages_and_rejects_unknown_ones(spark):
    rng = random.Random(3)
    styles = {
        "ka lo mi tun": "aa",
        "да но ми тул": "aa",
        "zu chy bel og": "bb",
        "qw xx vv": None,
    }
    styles = [(lang, vocabulary(syllables)) for syllables, lang in styles.items()]
    rows = [
        (n, generate_text(rng, 40, styles[n % 4][1]), styles[n % 4][0])
        for n in range(240)
    ]
    model = language_id.fit(
        table(spark, rows, "doc_id bigint, text string, lang string")
    )
    texts = [generate_text(rng, 80, words).upper() for _, words in styles] + [
        None,
        "12 — 34 ½ 🙂",
    ]
    predictions_df = language_id.identify(table(spark, list(enumerate(texts))), model)
    actual = collect_by_id(predictions_df, "language", "nearest_language")
    assert [actual[n][0] for n in range(6)] == ["aa", "aa", "bb", "und", "und", "und"]
    assert [actual[n][1] == "und" for n in range(6)] == [False] * 4 + [True] * 2


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(4).uniform(-1, 1, (3000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)

    def compute_accuracy(model: AdditiveModel) -> float:
        log_odds = model.intercept + model.contributions(features[2000:]).sum(axis=1)
        return np.mean((log_odds > 0) == labels[2000:])

    main_effects_model, pairwise_model = (
        AdditiveModel.fit(features[:2000], labels[:2000], pairs=n) for n in (0, 1)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert (
        compute_accuracy(main_effects_model) < 0.6
        and compute_accuracy(pairwise_model) > 0.9
    )


def test_statistics_do_not_leak_across_documents():
    features = text_statistics.compute_statistics(
        pa.array(["A a", None, "a a a 12,\na a a 12,\n#."])
    )
    stats = dict(zip(text_statistics.FEATURE_NAMES, features[2]))
    assert not features[1].any()
    assert {
        name: stats[name] for name in ("n_words", "digits", "symbols", "doubled_words")
    } == {
        "n_words": 9,
        "digits": 4 / 22,
        "symbols": 1 / 22,
        "doubled_words": 4 / 9,
    }
    assert (stats["distinct_lines"], stats["finished_lines"]) == (2 / 3, 1 / 3)


def test_low_quality_text_scores_low_despite_clean_prefix(spark):
    rng = random.Random(5)

    def make_text(variant: int) -> str:
        clean_text = generate_text(rng, rng.randint(40, 200))
        return [
            clean_text.replace(" ", "### "),
            "spam " * len(clean_text),
            clean_text,
            clean_text,
        ][variant]

    labels_df = table(
        spark, [(n, n % 4 // 2) for n in range(120)], "doc_id bigint, quality int"
    )
    model = quality.fit(
        table(spark, [(n, make_text(n % 4)) for n in range(120)]), labels_df
    )
    held_out_df = table(
        spark,
        [
            (variant, f"{generate_text(rng, 12)} {make_text(variant)}")
            for variant in range(4)
        ],
    )
    actual = collect_by_id(quality.score(held_out_df, model), "score")
    assert [actual[variant][0] > 0.5 for variant in range(4)] == [
        False,
        False,
        True,
        True,
    ]
