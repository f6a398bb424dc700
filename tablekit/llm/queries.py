"""Named queries that each apply a corpus operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.decontamination import flag_contamination
from tablekit.llm.frames import sanitize_text
from tablekit.llm.inputs import (
    SENTENCEPIECE_MODEL_FILE,
    WORD_TOKENIZER_FILE,
    read_corpus_table,
    tokenizer_path,
)
from tablekit.llm.jaccard_join import similarity_classes
from tablekit.llm.language_id import fit_language_model, identify_languages
from tablekit.llm.licenses import scan_licenses
from tablekit.llm.packing import pack_documents
from tablekit.llm.substring_dedup import remove_repeated_spans
from tablekit.llm.token_counts import count_tokens
from tablekit.llm.toxicity import fit_toxicity_model, score_toxicity

TOXICITY_THRESHOLD = 0.7
TOKEN_LIMIT = 4096
END_OF_DOCUMENT_ID = 1

REPEATED_SPANS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM split
), windows AS (
    SELECT *, CASE WHEN place + 34 <= n THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (
    SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeated FROM windows
), marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS cut
    FROM counted
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (cut) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = fit_language_model(
        documents.filter(~held_out), tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from training."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(1, of=3)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(
        documents, fit_toxicity_model(documents, train_labels)
    ).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word spans and return each document's word counts and output text hash."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    normalised_text = F.trim(F.regexp_replace("kept_text", r"\s{2,}|[^\S ]", " "))
    return remove_repeated_spans(documents).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similarity links."""
    return similarity_classes(read_corpus_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, and identify the match."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return flag_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's metadata and checksum."""
    return pack_for_training(read_corpus_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences as an SPDX expression, with the matched sentence ids."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licenses(documents).select(
        "doc_id",
        F.nullif(F.array_join("licenses", " AND "), F.lit("")).alias("license"),
        "license_category",
        F.array_join("license_sentences", " ").alias("license_sentences"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens of every document, and flag those over the context limit."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(documents, tokenizer_path(SENTENCEPIECE_MODEL_FILE)).select(
        "doc_id",
        F.octet_length(sanitize_text()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def pack_for_training(documents: DataFrame) -> DataFrame:
    """Pack documents with the production tokenizer and add a checksum of each piece's ``ids``."""
    pieces = pack_documents(
        documents, tokenizer_path(WORD_TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
