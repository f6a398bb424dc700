"""Tests for sequence packing: exact token ID round trips and retrieval against reference BM25."""

import struct
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablekit.llm.arrays import lengths_to_offsets
from tablekit.llm.inputs import WORD_TOKENIZER_FILE, tokenizer_path
from tablekit.llm.packing import (
    CorpusStatistics,
    ShardIndex,
    assemble_sequences,
    pack_documents,
)
from tablekit.llm.tokenizing import ChunkTokenizer
from tests.llm.support import (
    make_corpus,
    empty_corpus,
    edge_case_corpus,
    edge_case_rows,
    random_words,
    text,
)
from tests.support import to_multiset, listed

FRAGMENTS = [
    *"aZΣİ1.,!'* \n\x1c\xa0\u0301\u0338=",
    "'s",
    "'S",
    "J\u030c",
    "東",
    "\U0001f9ea",
]
FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def tokenizers(request):
    path = tokenizer_path(request.param)
    return ChunkTokenizer(path), Tokenizer.from_file(path)


def unpack_ids(ids):
    return list(struct.unpack(f"<{len(ids) // 4}I", ids))


def pack(documents_df, **options):
    return pack_documents(
        documents_df, tokenizer_path(WORD_TOKENIZER_FILE), end_id=1, **options
    )


@given(texts=st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
@settings(deadline=None)
def test_token_ids_match_reference_tokenizer(tokenizers, texts):
    tokenizer, reference = tokenizers
    ids, offsets = tokenizer.encode(pa.array(texts))
    expected = [reference.encode(doc, add_special_tokens=False).ids for doc in texts]
    assert [list(row) for row in np.split(ids, offsets[1:-1])] == expected


def test_encoding_short_text_uses_little_memory_with_large_word_cache():
    tokenizer = ChunkTokenizer(tokenizer_path(WORD_TOKENIZER_FILE))
    words = random_words("many", 40_000, vocabulary=10**7)
    tokenizer.encode(pa.array([text(words)]))
    tracemalloc.start()
    tokenizer.encode(pa.array([text(words[:10])]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 100_000


def test_hash_collisions_do_not_affect_token_ids(monkeypatch):
    monkeypatch.setattr(
        "tablekit.llm.tokenizing.hash_slices", lambda data, starts, sizes: sizes
    )
    path = tokenizer_path(WORD_TOKENIZER_FILE)
    tokenizer = ChunkTokenizer(path)
    reference = Tokenizer.from_file(path)
    for doc in ("cat dog horse", "dog cow cat mouse", "cow horse"):
        expected = reference.encode(doc, add_special_tokens=False).ids
        assert list(tokenizer.encode(pa.array([doc]))[0]) == expected


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def check_batch_size(batches):
        for batch in batches:
            if batch.nbytes > 5 << 20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield batch

    documents_df = spark.range(0, 80, 1, 1).selectExpr(
        "id AS doc_id", "repeat('word ', 20000) text"
    )
    pieces_df = pack(documents_df.mapInArrow(check_batch_size, documents_df.schema))
    assert listed(pieces_df.selectExpr("sum(length)")) == [(80 * 20_001,)]


def test_index_scores_match_bm25_formula():
    rows = [[0, 1, 1, 2], [1, 3], [2, 2, 2, 3, 0, 4], [4]]
    idf = np.array([0.5, 1.0, 1.5, 2.0, 2.5])
    offsets = lengths_to_offsets(np.array([len(row) for row in rows]))
    index = ShardIndex(
        np.concatenate(rows).astype(np.uint16), offsets, CorpusStatistics(idf, 3.0)
    )

    def bm25_score(row, term):
        tf = row.count(term)
        return idf[term] * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(row) / 3))

    expected = [sum(bm25_score(row, term) for term in set(rows[0])) for row in rows]
    assert index.scores(0) == pytest.approx(expected)


def test_edge_cases_round_trip_through_contiguous_sequences(spark):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER_FILE))
    pieces_df = pack(edge_case_corpus(spark), sequence_tokens=64, shard_tokens=20_000)
    sequence_lengths, documents = Counter(), []
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        assert (
            piece.offset == sequence_lengths[piece.sequence_id]
            and 4 * piece.length == len(piece.ids) > 0
        )
        sequence_lengths[piece.sequence_id] += piece.length
        if piece.start == 0:
            documents.append((piece.doc_id, piece.doc_tokens, []))
        assert piece.start == len(documents[-1][2])
        documents[-1][2].extend(unpack_ids(piece.ids))
    encoded = [
        (i, tokenizer.encode(t or "", add_special_tokens=False).ids)
        for i, t in edge_case_rows()
    ]
    assert to_multiset(documents) == to_multiset(
        (doc_id, len(ids) + 1, [*ids, 1]) for doc_id, ids in encoded
    )
    shards = {sequence_id >> 32 for sequence_id in sequence_lengths}
    assert max(sequence_lengths.values()) == 64 and sum(
        size < 64 for size in sequence_lengths.values()
    ) <= len(shards)
    assert listed(pack(empty_corpus(spark))) == []


def test_packs_documents_by_topic_regardless_of_partitioning(spark):
    topics = ["cat dog horse", "red green blue", "rain snow wind", "bread milk soup"]
    documents_df = make_corpus(
        spark, [f"the {topics[n % 4]} and the {n % 10}" for n in range(64)]
    )
    pieces_df = pack(documents_df, sequence_tokens=32)
    topics_by_sequence = defaultdict(set)
    for doc_id, sequence_id in listed(pieces_df.select("doc_id", "sequence_id")):
        topics_by_sequence[sequence_id].add(doc_id % 4)
    assert [len(topic_ids) for topic_ids in topics_by_sequence.values()] == [1] * 16
    assert to_multiset(
        pack(documents_df.repartition(1), sequence_tokens=32)
    ) == to_multiset(pieces_df)


@pytest.mark.parametrize(("words", "padding"), [(10, 5), (11, 0)])
def test_sequences_are_padded_unless_length_is_power_of_two(spark, words, padding):
    pieces_df = pack(make_corpus(spark, ["a " * words]), sequence_tokens=8)
    full, last = assemble_sequences(pieces_df, 9, 8).orderBy("sequence_id").collect()
    assert (
        unpack_ids(last.ids) == unpack_ids(full.ids)[: words - 8] + [1] + [9] * padding
    )
