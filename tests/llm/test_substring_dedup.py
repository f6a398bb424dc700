"""Tests for repeated span removal, using brute-force n-gram counts as the reference."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablekit.llm import substring_dedup
from tablekit.llm.arrays import lengths_to_offsets
from tablekit.llm.substring_dedup import remove_repeated_spans
from tablekit.llm.suffix_automaton import RepeatAutomaton
from tests.llm.support import (
    make_corpus,
    empty_corpus,
    edge_case_corpus,
    edge_case_rows,
    random_words,
    text,
)
from tests.support import to_multiset, listed

ROWS = st.lists(
    st.lists(st.integers(0, 2), min_size=1, max_size=12), min_size=1, max_size=5
)


def to_ragged_array(rows):
    return np.concatenate(rows), lengths_to_offsets(
        np.array([len(row) for row in rows])
    )


def reference_dedup(rows, window):
    tokenized = [(doc_id, re.findall(r"[^ \t-\r]+", doc or "")) for doc_id, doc in rows]
    doc_ngrams = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for _, w in tokenized
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for (doc_id, words), ngrams in zip(tokenized, doc_ngrams):
        repeat_starts = (i for i, ngram in enumerate(ngrams) if counts[ngram] > 1)
        removed_positions = {
            i for start in repeat_starts for i in range(start, start + window)
        }
        yield doc_id, len(words), len(removed_positions), [
            w for i, w in enumerate(words) if i not in removed_positions
        ]


def outcome(result_df):
    rows = listed(result_df.select("doc_id", "n_words", "n_removed", "kept_text"))
    return to_multiset(
        (*fields, re.findall(r"[^ \t-\r]+", kept_text)) for *fields, kept_text in rows
    )


@pytest.fixture(params=["broadcast", "routed"])
def route(request):
    if request.param == "routed":
        request.getfixturevalue("no_broadcast")


@given(ROWS, ROWS, st.booleans())
@settings(deadline=None)
def test_matching_statistics_equal_longest_repeated_suffix_lengths(
    reference_rows, query_rows, duplicate_first
):
    copies = np.array([1 + duplicate_first] + [1] * (len(reference_rows) - 1))
    counts = Counter()
    for row, n in zip(reference_rows, copies):
        counts.update(
            [
                tuple(row[start:end])
                for end in range(len(row) + 1)
                for start in range(end)
            ]
            * n
        )
    expected = [
        max(
            (end - start for start in range(end) if counts[tuple(row[start:end])] > 1),
            default=0,
        )
        for row in query_rows
        for end in range(1, len(row) + 1)
    ]
    automaton = RepeatAutomaton.of(*to_ragged_array(reference_rows), copies)
    assert list(automaton.matching_statistics(*to_ragged_array(query_rows))) == expected


def test_removes_spans_at_threshold_and_within_one_document(spark, route):
    at_threshold = random_words("exact", 35)
    too_short = random_words("short", 34)
    internal_repeat = random_words("inner", 50)
    texts = [
        text(random_words(1, 9), at_threshold, random_words(2, 40), too_short),
        text(too_short, ["other"], at_threshold),
        text(internal_repeat, random_words(3, 5), internal_repeat),
        text(["la"] * 35),
        text(["lu", "li"] * 19),
        text(random_words(4, 200)),
    ]
    result_df = remove_repeated_spans(make_corpus(spark, texts), shard_words=100)
    assert outcome(result_df) == to_multiset(reference_dedup(enumerate(texts), 35))
    spans = dict(listed(result_df.select("doc_id", "removed_spans")))
    assert (spans[0], spans[2], spans[3]) == (((9, 44),), ((0, 50), (55, 105)), ())


@pytest.mark.parametrize("window", [1, 7])
def test_random_texts_with_high_frequency_anchors_match_reference(
    spark, route, monkeypatch, window
):
    monkeypatch.setattr(substring_dedup, "_CROWDED_BITS", 2)
    rng = random.Random(window)
    texts = [
        text(random_words(n, rng.randrange(60), 3 if window > 1 else 9000))
        for n in range(120)
    ]
    result_df = remove_repeated_spans(
        make_corpus(spark, texts), window, shard_words=500
    )
    assert outcome(result_df) == to_multiset(reference_dedup(enumerate(texts), window))


def test_handles_edge_cases_and_empty_input(spark, route):
    result_df = remove_repeated_spans(edge_case_corpus(spark))
    assert outcome(result_df) == to_multiset(reference_dedup(edge_case_rows(), 35))
    assert to_multiset(result_df.select("spans", "`a.b`")) == {
        ("theirs", "theirs"): len(edge_case_rows())
    }
    assert listed(remove_repeated_spans(empty_corpus(spark))) == []


def test_preserves_whitespace_in_remaining_text(spark):
    texts = [" Title\n\na b\tc \nEnd.\n", "a  b c", "  untouched\r\n"]
    result_df = remove_repeated_spans(make_corpus(spark, texts), window=3).select(
        "doc_id", "kept_text"
    )
    assert sorted(listed(result_df)) == [
        (0, " Title\n\nEnd.\n"),
        (1, ""),
        (2, "  untouched\r\n"),
    ]
