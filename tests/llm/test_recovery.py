"""Test that results are unchanged when shuffle files are lost, as happens on executor failure.

Results are matched to chunks by position, so a recomputed shuffle must align with surviving ones.
"""

import pytest

from tests.llm.corpora import generate_duplicate_corpus, table
from thermofleet.llm import copied_words, language_model, repeated_bytes

OPERATORS = {
    "repeats": repeated_bytes.remove_repeats,
    "copies": copied_words.remove_copies,
    "code length": lambda docs: language_model.score(docs, language_model.fit(docs)),
}


def shuffle_ids(tracker) -> set[int]:
    return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))


@pytest.mark.parametrize("name", OPERATORS)
def test_recomputing_lost_shuffle_returns_same_rows(spark, name):
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    result = OPERATORS[name](table(spark, generate_duplicate_corpus(seed=3)))
    existing_ids = shuffle_ids(tracker)
    expected = sorted(result.collect())
    num_recomputed = 0

    for shuffle_id in sorted(shuffle_ids(tracker) - existing_ids):
        tracker.unregisterAllMapAndMergeOutput(shuffle_id)
        assert sorted(result.collect()) == expected
        num_recomputed += tracker.getNumAvailableOutputs(shuffle_id) > 0
    assert (
        num_recomputed >= 2
    ), "both the texts and their answers must have been lost and rebuilt"
