"""Test suffix-array deduplication against a brute-force sliding-window reference."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_by_id,
    generate_text,
    generate_duplicate_corpus,
    table,
)
from thermofleet.llm import queries, suffix_array
from thermofleet.llm.repeated_bytes import remove_repeats


def brute_force(rows: list[tuple], window: int) -> dict:
    seen, expected = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (substring := data[start : start + window]) in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(substring)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        expected[doc_id] = (len(data), sum(removal_mask), spans, kept_bytes)
    return expected


@given(
    st.lists(
        st.tuples(st.sampled_from(b"\0abc\xff"), st.booleans()), min_size=1, max_size=60
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_two_stage_sort_orders_any_subset_of_suffixes(flagged_bytes):
    data = bytes(byte for byte, _ in flagged_bytes)
    mask = np.array([flag for _, flag in flagged_bytes])
    order = suffix_array.sort_suffixes(data, mask, depth=64)
    assert order.tolist() == sorted(
        np.flatnonzero(mask), key=lambda start: data[start:]
    )
    prefix_lengths = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip(order, order[1:])
    ]
    assert (
        suffix_array.common_prefix_lengths(data, order, 64)[1:].tolist()
        == prefix_lengths
    )
    prefixes = [
        data[start : start + 3]
        for start in suffix_array.sort_suffixes(data, mask, depth=3)
    ]
    assert [prefix.ljust(3, b"\0") for prefix in prefixes] == sorted(
        p.ljust(3, b"\0") for p in prefixes
    )


@pytest.mark.parametrize(("window", "crowd"), [(100, 4096), (100, 3), (33, 10), (8, 2)])
def test_removal_is_exact_regardless_of_partitioning(
    spark, small_batches, window, crowd
):
    rows = generate_duplicate_corpus(seed=window + crowd)
    result = remove_repeats(table(spark, rows), window, crowd)
    assert collect_by_id(
        result, "n_bytes", "n_removed", "spans", "kept_bytes"
    ) == brute_force(rows, window)


def test_repeat_must_reach_min_length_within_one_document(spark):
    text = generate_text(random.Random(1), 80).replace("é", "e")
    rows = [(1, text[:150]), (2, text[150:300]), (3, f"<{text[100:200]}>")]
    rows += [(4, f"<{text[:99]}>"), (5, f"[{text[20:120]}]")]
    assert collect_by_id(remove_repeats(table(spark, rows)), "text") == {
        **{doc_id: (text,) for doc_id, text in rows},
        5: ("[]",),
    }


def test_removes_self_overlapping_repeats(spark):
    rows = [(1, "a" * 100), (2, "b" * 101), (3, "cd" * 50 + "c"), (4, "ef" * 51)]
    actual = collect_by_id(remove_repeats(table(spark, rows)), "text")
    assert actual == {1: ("a" * 100,), 2: ("b",), 3: ("cd" * 50 + "c",), 4: ("ef",)}


def test_drops_partially_removed_utf8_characters_from_text(spark):
    # The repeat includes the first character's last byte and the last character's first two bytes.
    rows = [(1, "ä12345678漢"), (2, "xĤ12345678漣y")]
    actual = collect_by_id(
        remove_repeats(table(spark, rows), min_bytes=8), "text", "kept_bytes"
    )
    assert actual[2] == ("xy", b"x\xc4\xa3y")


def test_duplicate_rows_and_null_ids_count_as_later_occurrences(spark):
    text = generate_text(random.Random(2), 40)
    result = remove_repeats(table(spark, [(None, text), (7, text), (7, text)]))
    assert {tuple(row) for row in result.select("doc_id", "text").collect()} == {
        (7, text),
        (7, ""),
        (None, ""),
    }


def test_removes_distant_repeat_within_long_document(spark):
    text = generate_text(random.Random(3), 60_000)
    rows = [(1, f"{text}|{text[65_500:65_700]}|")]
    result = remove_repeats(table(spark, rows))
    assert collect_by_id(
        result, "n_bytes", "n_removed", "spans", "kept_bytes"
    ) == brute_force(rows, 100)


def test_report_matches_brute_force_on_sample_data(spark, sample, sample_documents):
    expected = {
        doc_id: (
            num_bytes,
            num_removed,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (num_bytes, num_removed, spans, kept_bytes) in brute_force(
            sample_documents, 100
        ).items()
    }
    result = queries.repeated_byte_removal(spark, sample)
    assert (
        collect_by_id(result, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
