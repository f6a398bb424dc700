"""Helpers for reading corpus tables and public tokenizer vocabularies."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
# SentencePiece encodes spaces as this character.
SPACE_MARKER = "▁"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver opens these files; executors receive their contents by broadcast.
    """
    return str(Path(folder or os.environ["TOKENIZER_DIR"], filename))


def get_piece_scores(model: SentencePieceProcessor) -> dict[str, float]:
    """Map each non-reserved piece to its score, replacing space markers with spaces."""
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    return {
        model.id_to_piece(piece_id).replace(SPACE_MARKER, " "): model.get_score(
            piece_id
        )
        for piece_id in range(model.get_piece_size())
        if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
    }
