"""Tests for token counting, using SentencePiece as the reference."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tablekit.llm.inputs import SENTENCEPIECE_MODEL_FILE, SPACE_MARKER, tokenizer_path
from tablekit.llm.token_counts import MergeTable, count_tokens
from tests.llm.support import empty_corpus, edge_case_corpus, edge_case_rows
from tests.support import to_multiset, listed

FRAGMENTS = [
    *"aetn-=.; \n\r\x00é東\U0001f9ea",
    SPACE_MARKER,
    " " * 7,
    "the",
    "ing",
    "<s>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def table():
    return MergeTable.load(tokenizer_path(SENTENCEPIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(tokenizer_path(SENTENCEPIECE_MODEL_FILE))


@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
    )
)
@settings(deadline=None, max_examples=300)
def test_counts_match_sentencepiece(table, library, texts):
    assert list(table.count(pa.array(texts))) == [
        len(ids) for ids in library.encode(texts)
    ]


@pytest.mark.parametrize("size", [255, 256, 5000])
def test_round_and_heap_merging_match_sentencepiece_on_long_pre_tokens(
    table, library, size
):
    rng = random.Random(size)
    alphabets = ["a", " ", "=-", "etaoinshr", "東京\U0001f9eaé"]
    texts = ["".join(rng.choices(alphabet, k=size)) for alphabet in alphabets]
    assert list(table.count(pa.array(texts))) == [
        len(ids) for ids in library.encode(texts)
    ]


def test_handles_edge_cases_and_empty_input(spark, library):
    counts_df = count_tokens(
        edge_case_corpus(spark), tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    expected = (
        (doc_id, len(library.encode(text or ""))) for doc_id, text in edge_case_rows()
    )
    assert to_multiset(counts_df.select("doc_id", "n_tokens")) == to_multiset(expected)
    assert (
        listed(
            count_tokens(empty_corpus(spark), tokenizer_path(SENTENCEPIECE_MODEL_FILE))
        )
        == []
    )
