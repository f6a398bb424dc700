"""End-to-end and per-stage tests for the corpus pipeline. All texts are synthetic."""

import struct
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tablekit.llm.inputs import SCHEMAS, WORD_TOKENIZER_FILE, tokenizer_path
from tests.llm.support import edge_case_corpus, edge_case_rows, random_words, text
from tests.support import arrow_table, to_multiset, listed

LEAKED_WORDS = random_words("leak", 20)
# IDs of the edge-case rows that each stage drops.
DROPPED = {
    "language_id": [1, 2, 3, None, -(2**63)],
    "jaccard_join": [7],
    "substring_dedup": [7, 7],
    "decontamination": [],
    "packing": [],
}


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = arrow_table([(1, text(LEAKED_WORDS))], SCHEMAS["benchmark"])
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")
    return tmp_path


def test_applies_every_stage_and_preserves_clean_documents(spark, folder):
    original = random_words("original", 200)
    passage = random_words("passage", 60)
    texts = [
        text(original),
        text(original),
        text(original, ["appended"]),
        "12345 !!!",
        text(random_words(4, 80), passage),
        text(passage, random_words(5, 80)),
        text(passage),
        text(random_words(7, 50), LEAKED_WORDS),
        text(random_words(8, 3000)),
    ]
    rows = [(doc_id, doc, "xx", "test", len(doc)) for doc_id, doc in enumerate(texts)]
    pq.write_table(
        arrow_table(rows, SCHEMAS["documents"]), folder / "documents.parquet"
    )
    packed_ids = defaultdict(list)
    for piece in corpus_pipeline.run(spark, str(folder)).orderBy("start").collect():
        packed_ids[piece.doc_id] += struct.unpack(f"<{piece.length}I", piece.ids)
    expected_texts = {
        0: texts[0],
        4: text(random_words(4, 80)),
        5: text(random_words(5, 80)),
        8: texts[8],
    }
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER_FILE))
    assert packed_ids == {
        doc_id: [*tokenizer.encode(doc).ids, 1]
        for doc_id, doc in expected_texts.items()
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    column_types = {"lang": "string", "source": "string", "n_chars": "bigint"}
    null_columns = {
        column: F.lit(None).cast(dtype) for column, dtype in column_types.items()
    }
    documents_df = edge_case_corpus(spark).withColumns(null_columns)
    result_df = stage(spark, documents_df, str(folder))
    if name == "packing":
        result_df = result_df.filter("start = 0")
    else:
        assert result_df.dtypes == documents_df.dtypes
    expected = to_multiset((doc_id,) for doc_id, _ in edge_case_rows()) - to_multiset(
        zip(DROPPED[name])
    )
    assert to_multiset(result_df.select("doc_id")) == expected
    assert listed(stage(spark, documents_df.limit(0), str(folder))) == []
