"""Test batch tokenization, hashing and span masks against plain Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from thermofleet.llm import arrays
from thermofleet.llm.texts import Texts, iter_slices

BATCHES = st.lists(st.none() | st.text("ab\x00é漢 \n\t", max_size=40), max_size=8)
SPANS = st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)))


@given(BATCHES)
@settings(deadline=None, database=None)
def test_words_match_split_and_hash_without_collisions(texts):
    words = Texts.of(pa.array(["cut off", *texts], pa.string())[1:]).words()
    expected = [(text or "").encode().split() for text in texts]
    all_words = [word for text in expected for word in text]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.spaced()[0] == b"".join(word + b" " for word in all_words)
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(all_words)) == len(set(zip(hashes, all_words)))


@given(SPANS)
@settings(deadline=None, database=None)
def test_span_mask_marks_union_of_spans(spans):
    start, stop = np.array(spans, int).reshape(-1, 2).T
    expected = [any(a <= position < b for a, b in spans) for position in range(30)]
    assert arrays.span_mask(30, start, stop).tolist() == expected


@given(BATCHES)
@settings(deadline=None, database=None)
def test_slices_cover_each_text_exactly_once(texts):
    slices = iter_slices(pa.array(texts, pa.string()), 150)
    assert [text for batch_slice in slices for text in texts[batch_slice]] == texts
