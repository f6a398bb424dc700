"""Tests for the corpus queries, run against the provided test tables."""

import os
import zlib

import duckdb
import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablekit.llm import queries
from tablekit.llm.__main__ import main
from tablekit.llm.inputs import (
    SENTENCEPIECE_MODEL_FILE,
    WORD_TOKENIZER_FILE,
    read_corpus_table,
    tokenizer_path,
)
from tests.llm.test_jaccard_join import reference_clusters as classes_by_hand
from tests.support import to_multiset, listed


def read_texts(spark, data_dir, table="documents"):
    return dict(
        sorted(row[:2] for row in listed(read_corpus_table(spark, data_dir, table)))
    )


def test_repeated_spans_match_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        cursor = conn.execute(queries.REPEATED_SPANS_SQL)
        columns = [column[0] for column in cursor.description]
        expected = cursor.fetchall()
    result_df = queries.repeated_spans(spark, data_dir)
    assert result_df.columns == columns and to_multiset(result_df) == to_multiset(
        expected
    )


def test_near_duplicate_classes_match_all_pairs_reference(spark, data_dir):
    expected = classes_by_hand(list(read_texts(spark, data_dir).values()))
    assert to_multiset(queries.near_duplicate_classes(spark, data_dir)) == to_multiset(
        expected
    )


def test_contamination_flags_match_documents_containing_benchmark_items(
    spark, data_dir
):
    items = [
        " ".join(item.split())
        for item in read_texts(spark, data_dir, "benchmark").values()
    ]
    expected = {
        doc_id: any(item in " ".join(text.split()) for item in items)
        for doc_id, text in read_texts(spark, data_dir).items()
    }
    flags_df = queries.benchmark_contamination(spark, data_dir).select(
        "doc_id", "contaminated"
    )
    assert any(expected.values()) and dict(listed(flags_df)) == expected


def test_predicts_held_out_toxicity_labels(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored_df = queries.document_toxicity(spark, data_dir).filter("held_out")
    labelled_df = scored_df.join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
    confusion_matrix = to_multiset(labelled_df.select("toxic", "predicted"))
    assert (
        confusion_matrix[1, 1] > confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    )


def test_packed_piece_checksums_match_token_ids(spark, data_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER_FILE))
    token_ids = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for doc_id, text in read_texts(spark, data_dir).items()
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )


def test_license_notices_map_to_spdx_ids(spark, data_dir):
    spdx_ids = {
        "the MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC-4.0",
    }
    licenses = dict(
        listed(queries.document_licenses(spark, data_dir).select("doc_id", "license"))
    )
    for doc_id, text in read_texts(spark, data_dir).items():
        for notice, spdx_id in spdx_ids.items():
            assert (notice in text) == (spdx_id in (licenses[doc_id] or ""))


def test_token_counts_match_sentencepiece(spark, data_dir):
    tokenizer = SentencePieceProcessor(tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    texts = read_texts(spark, data_dir)
    counts = (
        (i, len(text.encode()), len(tokenizer.encode(text)))
        for i, text in texts.items()
    )
    expected = ((*row, row[2] > 4096) for row in counts)
    assert to_multiset(queries.document_token_counts(spark, data_dir)) == to_multiset(
        expected
    )


def test_cli_writes_query_result(spark, data_dir, tmp_path):
    output_path = str(tmp_path / "licenses")
    main(["document_licenses", "--data-dir", data_dir, "--output", output_path])
    assert spark.read.parquet(output_path).count() == len(read_texts(spark, data_dir))
