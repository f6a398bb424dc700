"""Tests for benchmark decontamination. All questions and names are synthetic."""

import pytest

from tablekit.llm import decontamination
from tablekit.llm.decontamination import (
    drop_contaminated,
    find_benchmark_matches,
    flag_contamination,
)
from tests.llm.support import (
    make_corpus,
    empty_corpus,
    edge_case_corpus,
    edge_case_rows,
    random_words,
    text,
)
from tests.support import to_multiset, make_df, listed

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION = (
    "{0} walks {4} to the market with {1} and buys {5} apples there. If {2} then gives half of the "
    "apples to {3}, how many are left in the basket?"
)
ORIGINAL = QUESTION.format("Tom", "Ann", "Tom", "Ann", "3 miles", "12")
PASSAGE = random_words("passage", 40)
BENCHMARK = [
    (1, ORIGINAL),
    (2, text(PASSAGE)),
    (3, "17 + 25 - 3 * 8 / 2 + 9"),
    (4, "too short"),
    (5, None),
    (6, ORIGINAL),
    (1, ORIGINAL),
    (7, "Look. Stones sink in the water. Wait. Corks float on it. Explain."),
]
# (document text, expected benchmark item ID, whether template slot values were substituted)
CASES = [
    (f"Homework.\n{ORIGINAL}\nGood luck!", 1, False),
    (ORIGINAL.lower().replace(" ", "  "), 1, False),
    (ORIGINAL.upper(), 1, False),
    (
        QUESTION.format("Mary Lou", "Raj", "Mary Lou", "Raj", "1.5km", "twenty-four"),
        1,
        True,
    ),
    (QUESTION.format("Raj", "Kim", "Lee", "Bo", "3 miles", "12"), None, False),
    (QUESTION.format("Raj", "Raj", "Lee", "Raj", "3 miles", "12"), None, False),
    ("Tom walks 3 miles to the lake with Ann and catches 12 fish there.", None, False),
    (text(random_words(1, 30_000), PASSAGE), 2, False),
    (text(PASSAGE[:10], ["inserted"], PASSAGE[10:20]), 2, False),
    (text(random_words(2, 9), PASSAGE[5:18]), 2, False),
    (text(random_words(3, 9), PASSAGE[5:17]), None, False),
    ("So 17 + 25 - 3 * 8 / 2 + 9 is odd.", 3, False),
    ("So 1 + 2 - 3 * 4 / 5 + 6 is not.", None, False),
    ("Look Stones sink in the water Wait Corks float on it Explain", 7, False),
    ("This is too short to tell.", None, False),
]


@pytest.mark.parametrize("broadcast", [True, False])
def test_flags_only_copies_and_consistent_variants(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("no_broadcast")
    docs_df = make_corpus(spark, [doc_text for doc_text, *_ in CASES])
    flags_df = flag_contamination(docs_df, make_df(spark, BENCHMARK, ITEM_SCHEMA))
    assert sorted(listed(flags_df.drop("coverage"))) == [
        (
            doc_id,
            item_id is not None,
            {None: 0, 1: 2}.get(item_id, 1),
            item_id,
            is_variant,
        )
        for doc_id, (_, item_id, is_variant) in enumerate(CASES)
    ]


def test_repeated_phrase_in_item_counts_once(spark):
    phrase = random_words("phrase", 9)
    item = text(phrase, random_words("between", 10), phrase, random_words("after", 10))
    docs_df = make_corpus(
        spark, [text(random_words(1, 20), phrase), text(random_words(2, 20), [item])]
    )
    matches_df = find_benchmark_matches(
        docs_df, make_df(spark, [(1, item)], ITEM_SCHEMA)
    )
    assert listed(matches_df.select("doc_id", "item_id", "matched_tokens")) == [
        (1, 1, 38)
    ]


def test_common_phrases_do_not_cause_join_explosion(spark, monkeypatch):
    long_phrase = random_words("long phrase", 14)
    short_phrase = random_words("short phrase", 9)
    items = [
        (n, text(long_phrase, random_words(f"item {n}", 30), short_phrase, ["7"]))
        for n in range(50)
    ]
    texts = [
        text(["filler"] * n, long_phrase if n % 2 else [*short_phrase, str(n)], ["end"])
        for n in range(200)
    ]
    candidate_counts = []
    original_align = decontamination._consistent_alignments

    def count_and_align(candidates_df, rule):
        candidate_counts.append(candidates_df.count())
        return original_align(candidates_df, rule)

    monkeypatch.setattr(decontamination, "_consistent_alignments", count_and_align)
    flags_df = flag_contamination(
        make_corpus(spark, texts), make_df(spark, items, ITEM_SCHEMA)
    )
    assert to_multiset(flags_df.select("doc_id", "n_items")) == to_multiset(
        (n, n % 2 * 50) for n in range(200)
    )
    n_long_phrase_ngrams = len(long_phrase) - 7
    assert candidate_counts == [n_long_phrase_ngrams * len(items)]


def test_handles_edge_cases_in_corpus_and_benchmark(spark):
    leaked_items = [
        text(random_words(seed, 20))
        for seed in ("anonymous", "repeated", "first of an id")
    ]
    benchmark_df = make_df(spark, zip([None, 1, 1], leaked_items), ITEM_SCHEMA)
    expected = [
        (i, t, any(item in (t or "") for item in leaked_items))
        for i, t in edge_case_rows()
    ]
    flags_df = flag_contamination(edge_case_corpus(spark), benchmark_df)
    assert to_multiset(flags_df.select("doc_id", "contaminated")) == to_multiset(
        (i, hit) for i, _, hit in expected
    )
    clean_df = drop_contaminated(edge_case_corpus(spark), benchmark_df)
    assert clean_df.columns == edge_case_corpus(spark).columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        (i, t) for i, t, hit in expected if not hit
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        listed(
            flag_contamination(
                empty_corpus(spark), make_df(spark, BENCHMARK, ITEM_SCHEMA)
            )
        )
        == []
    )
    flags_df = flag_contamination(
        make_corpus(spark, [ORIGINAL]), make_df(spark, [], ITEM_SCHEMA)
    )
    assert listed(flags_df) == [(0, False, 0, None, 0.0, False)]
