"""Tests for language identification: the forward algorithm, training and held-out accuracy."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tablekit.llm.inputs import (
    SENTENCEPIECE_MODEL_FILE,
    read_corpus_table,
    tokenizer_path,
)
from tablekit.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tablekit.llm.queries import document_languages
from tests.llm.support import (
    make_corpus,
    empty_corpus,
    edge_case_corpus,
    edge_case_rows,
    with_clashing_columns,
)
from tests.support import to_multiset, make_df, listed

LABELLED_SCHEMA = "lang string, text string"
PIECES = [" a", "ab", "aba", " ab", "ba", "é", "bé"]
WORDS = ["a", "abab", "ababa", "bébé", "zab"]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            "en",
            "The children ran through the quiet forest and they were happy with the weather.",
        ),
        (
            "de",
            "Die Kinder gingen durch den ruhigen Wald und waren glücklich über das Wetter.",
        ),
        (None, "nobody labelled this"),
        ("fr", None),
        ("fr", "12345"),
    ]
    return fit_language_model(
        make_df(spark, rows * 200, LABELLED_SCHEMA),
        tokenizer_path(SENTENCEPIECE_MODEL_FILE),
    )


def segmentations(model, data):
    """Yield the trie nodes for each possible segmentation of ``data`` into pieces."""
    if not data:
        yield []
    node = 0
    for size, byte in enumerate(data, 1):
        if not (node := model.trie[node, byte]):
            return
        yield from ([node, *rest] for rest in segmentations(model, data[size:]))


def test_likelihoods_and_expected_counts_match_sum_over_all_segmentations():
    model = LanguageModel.uniform(["xx"], PIECES)
    model.probabilities[:] *= np.random.default_rng(1).uniform(
        0.1, 50, model.probabilities.shape
    )
    counts = np.arange(1, 6)
    log_likelihoods = []
    expected_counts = np.zeros(len(model.trie))
    for word, count in zip(WORDS, counts):
        paths = list(segmentations(model, f" {word}".encode()))
        weights = [model.probabilities[path, 0].prod() for path in paths]
        log_likelihoods.append(math.log(sum(weights)))
        for path, weight in zip(paths, weights):
            np.add.at(expected_counts, path, count * weight / sum(weights))
    assert model.log_likelihoods(pa.array(WORDS))[:, 0] == pytest.approx(
        log_likelihoods
    )
    assert model.expected_counts(pa.array(WORDS), counts, 0) == pytest.approx(
        expected_counts
    )


def test_predicts_language_of_held_out_documents(spark, data_dir):
    documents_df = read_corpus_table(spark, data_dir, "documents")
    predictions = (
        document_languages(spark, data_dir).join(documents_df, "doc_id").collect()
    )
    is_correct = [row.lang_pred == row.lang for row in predictions if row.held_out]
    assert (
        len(predictions) == documents_df.count()
        and 0.15 < len(is_correct) / len(predictions) < 0.35
    )
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_uses_full_text_and_rejects_unknown_scripts(spark, model):
    mostly_german = "the quiet weather " * 300 + "durch den Wald " * 900
    texts = [
        mostly_german,
        "THEY WERE HAPPY",
        "東京の天気は明日も晴れるでしょう。",
        "1 2",
    ]
    documents_df = with_clashing_columns(make_corpus(spark, texts))
    predictions = {
        row.doc_id: row for row in identify_languages(documents_df, model).collect()
    }
    assert [predictions[doc_id].lang_pred for doc_id in (0, 1, 3)] == [
        "de",
        "en",
        "und",
    ]
    assert predictions[2].score < 0.01 < 0.99 < predictions[1].score
    assert to_multiset(filter_by_language(documents_df, model)) == to_multiset(
        documents_df.filter("doc_id < 2")
    )
    assert listed(
        filter_by_language(documents_df, model, languages=["en"]).select("doc_id")
    ) == [(1,)]


def test_handles_edge_cases_and_empty_input(spark, model):
    assert model.languages == ("de", "en")
    result_df = identify_languages(edge_case_corpus(spark), model)
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(
        edge_case_rows()
    )
    for text, language, score in listed(result_df.select("text", "lang_pred", "score")):
        has_letter = any(map(str.isalpha, text or ""))
        assert (language != "und") == has_letter and 0 <= score <= has_letter
    assert listed(identify_languages(empty_corpus(spark), model)) == []


def test_ties_resolve_to_first_language(spark):
    result_df = identify_languages(
        make_corpus(spark, ["ab"]), LanguageModel.uniform(["aa", "bb"], PIECES)
    )
    assert listed(result_df.select("lang_pred")) == [("aa",)]


def test_model_without_labels_predicts_undetermined_and_keeps_texts(spark):
    model = fit_language_model(
        make_df(spark, [], LABELLED_SCHEMA), tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    documents_df = make_corpus(spark, ["words", None])
    assert to_multiset(
        identify_languages(documents_df, model).drop("doc_id", "text")
    ) == {("und", 0.0): 2}
    assert listed(filter_by_language(documents_df, model)) == [(0, "words")]
