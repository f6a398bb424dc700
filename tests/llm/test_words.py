"""Tests for vectorized word splitting and hashing."""

import re

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tablekit.llm.arrays import SpanHasher, slice_by_size, get_bytes_and_offsets
from tablekit.llm.frames import HashFilter
from tablekit.llm.words import is_letter, split_on_whitespace, split_runs

TEXTS = st.lists(
    st.text("ab \t\n\x0b\x1c\x85\x00é東—1\N{COMBINING ACUTE ACCENT}", max_size=40)
)


def decode_words(words):
    distinct, index = words.distinct()
    decoded = [word.decode() for word in distinct.take(index).to_pylist()]
    return [decoded[start:end] for start, end in zip(words.offsets, words.offsets[1:])]


@given(TEXTS)
@settings(deadline=None)
def test_word_splitting_matches_regex(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    assert decode_words(split_on_whitespace(sliced)) == [
        re.findall(r"[^ \t-\r]+", text) for text in texts
    ]
    data, offsets = get_bytes_and_offsets(sliced)
    letter_runs = [regex.findall(r"[\p{L}\p{M}]+", text) for text in texts]
    assert decode_words(split_runs(data, offsets, is_letter(data))) == letter_runs


@given(st.lists(st.text("a\x00", min_size=1, max_size=20), min_size=3))
@settings(deadline=None)
def test_word_and_span_hashes_match_iff_values_are_equal(words):
    word_hashes = split_on_whitespace(pa.array([" ".join(words)])).hashes()
    span_hashes = SpanHasher(word_hashes).of(np.arange(len(words) - 1), 2)
    for values, hashes in (
        (words, word_hashes),
        (list(zip(words, words[1:])), span_hashes),
    ):
        assert len(set(values)) == len(set(hashes)) == len(set(zip(values, hashes)))


def test_slices_cover_all_items_including_oversized_ones():
    sizes = np.array([0, 4, 4, 50, 1, 0])
    assert [list(sizes[part]) for part in slice_by_size(sizes, 8)] == [
        [0, 4, 4],
        [50],
        [1, 0],
    ]


def test_hash_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(4000).selectExpr("id", "xxhash64(id) AS hash")
    hash_filter = HashFilter.of(hashes_df.filter("id < 2000").select("hash"))
    is_match = hash_filter.may_hold(hashes_df.toArrow()["hash"].to_numpy())
    assert is_match[:2000].all() and is_match[2000:].mean() < 0.02
