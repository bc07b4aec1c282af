"""Test that text operators handle nulls, duplicates, conflicting column names and empty input."""

from collections import Counter

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, table
from thermofleet.llm import (
    copied_words,
    decontamination,
    jaccard,
    language_id,
    language_model,
    mixing,
    quality,
    repeated_bytes,
    toxicity,
)

# Names of output and intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "score Spans size n_words toxic label row place chunk copies target language a.b".split()
SCHEMA = "doc_id bigint, text string, lang string, source string, " + ", ".join(
    f"`{name}` string" for name in CONFLICTING_COLUMNS
)
ROWS = [
    (n, text, ["aa", None][n % 2], ["web", None][n % 2])
    for n, text in enumerate(EDGE_CASE_TEXTS)
]
ROWS += [*ROWS[5:8], (6, "the same id", "aa", "web")]
ROWS += [(None, None, None, None), (None, "no id " * 90_000, "bb", "")]
ROWS = [(*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in ROWS]


def labels(docs):
    rows = [
        (3, 1, 1),
        (3, 0, 0),
        (6, 0, 1),
        (7, None, None),
        (None, 1, 0),
        (0, 1, 0),
        (99, 1, 1),
    ]
    return table(docs.sparkSession, rows, "doc_id bigint, quality int, toxic int")


def items(docs):
    return table(
        docs.sparkSession, [(1, "la la"), (None, None)], "item_id bigint, text string"
    )


OPERATORS = {
    "toxicity": lambda docs: toxicity.score(docs, toxicity.fit(docs, labels(docs))),
    "language": lambda docs: language_id.identify(docs, language_id.fit(docs)),
    "quality": lambda docs: quality.score(docs, quality.fit(docs, labels(docs))),
    "repeats": repeated_bytes.remove_repeats,
    "contamination": lambda docs: decontamination.find_contamination(docs, items(docs)),
    "groups": jaccard.similar_groups,
    "mix": lambda docs: mixing.plan_copies(docs, mixing.source_targets(docs, [1, 2])),
    "code length": lambda docs: language_model.score(docs, language_model.fit(docs)),
    "copies": copied_words.remove_copies,
}


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_complete_row_per_input_row(spark, name, rows):
    result = OPERATORS[name](table(spark, rows, SCHEMA))
    actual = result.toArrow().to_pydict()
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    assert Counter(actual["doc_id"]) == Counter(row[0] for row in rows)
    for column in actual.keys() & {"row", "place", "chunk", "label", "a.b"}:
        assert set(actual[column]) <= {"mine"}
    for column in actual.keys() - {"doc_id", "text", "lang", "source", "component_id"}:
        assert all(
            value is not None and value == value for value in actual[column]
        ), column
