"""Toxicity scores. The insults and the sentences about groups are made up for the tests."""

import random

import pytest

from tablekit.llm.toxicity import (
    generate_counterfactuals,
    fit_toxicity_model,
    score_toxicity,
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

LABEL_SCHEMA = "doc_id bigint, toxic int"


def fit(spark, examples, **options):
    texts, labels = zip(*examples)
    labels_df = make_df(spark, enumerate(labels), LABEL_SCHEMA)
    return fit_toxicity_model(make_corpus(spark, texts), labels_df, **options)


def scores(spark, model, texts):
    scored_df = score_toxicity(make_corpus(spark, texts), model)
    return [score for _, score in sorted(listed(scored_df.select("doc_id", "score")))]


def insulting(seed):
    """Return a (text, label) example. One in five has an insult; about half of those share a stem."""
    rng = random.Random(seed)
    words = random_words(seed, 20 + seed % 200, vocabulary=400)
    if seed % 5 == 0:
        insult = rng.choice(["Nincompoop", f"blorg{random_words(seed, 1)[0]}"])
        words.insert(rng.randrange(len(words)), insult)
    return text(words), int(seed % 5 == 0)


def test_classifies_held_out_texts_of_any_length(spark):
    model = fit(spark, map(insulting, range(500)))
    long_text = text(random_words("long", 50_000, vocabulary=400))
    texts, labels = zip(
        *map(insulting, range(500, 700)),
        (long_text, 0),
        (f"{long_text} nincompoop!", 1),
    )
    assert [int(score >= 0.7) for score in scores(spark, model, texts)] == list(labels)


@pytest.mark.parametrize("named", ["gay", "transgender"])
def test_counterfactuals_remove_false_positives_on_neutral_mentions(spark, named):
    def make_sentence(seed, group, descriptor):
        return f"{text(random_words(seed, 6))}. My {group} neighbour is {descriptor}."

    toxic = [
        (make_sentence(n, named, "vile" if n % 4 else random_words(n, 1)[0]), 1)
        for n in range(80)
    ]
    non_toxic = [
        (make_sentence(n, "new", random_words(n, 1)[0]), 0) for n in range(80, 400)
    ]
    eval_texts = [
        make_sentence(0, group, word)
        for word in ("here", "vile")
        for group in (named, "deaf")
    ]
    baseline_scores = scores(
        spark, fit(spark, toxic + non_toxic, counterfactual_weight=0), eval_texts
    )
    debiased_scores = scores(spark, fit(spark, toxic + non_toxic), eval_texts)
    assert baseline_scores[0] > 0.7 > 0.3 > debiased_scores[0]
    assert (
        abs(debiased_scores[0] - debiased_scores[1]) < 0.05
        and min(debiased_scores[2:]) > 0.7
    )


def test_only_whole_identity_terms_are_swapped():
    _, swapped = zip(
        *generate_counterfactuals(
            "Nothing here. A Deaf man, deafening!", ["deaf", "blind"]
        )
    )
    assert set(swapped) == {" a blind man, deafening", " a someone man, deafening"}


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    labels_df = make_df(
        spark,
        [(1, 1), (2, 0), (7, 0), (7, 1), (None, 1), (8, None), (99, 0)],
        LABEL_SCHEMA,
    )
    model = fit_toxicity_model(edge_case_corpus(spark), labels_df)
    scored_df = score_toxicity(edge_case_corpus(spark), model)
    assert to_multiset(scored_df.select("doc_id", "text")) == to_multiset(
        edge_case_rows()
    )
    assert all(0 < score < 1 for (score,) in listed(scored_df.select("score")))
    assert listed(score_toxicity(empty_corpus(spark), model)) == []


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], 0.5), ([(0, 0), (1, 0)], 0.25), ([(0, 0), (1, 1)], 0.5)],
)
def test_uninformative_labels_yield_smoothed_base_rate(spark, labels, expected):
    model = fit_toxicity_model(
        make_corpus(spark, ["a", "b"]), make_df(spark, labels, LABEL_SCHEMA)
    )
    assert scores(spark, model, ["a", None]) == pytest.approx([expected] * 2)
