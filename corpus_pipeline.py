"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written as Parquet to the
session's shared directory and read back as the next stage's ``docs``, so losing an executor
recomputes at most part of one stage. All stages but the last preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.decontamination import drop_contaminated
from tablekit.llm.frames import unnest_row, working_tables
from tablekit.llm.inputs import (
    SENTENCEPIECE_MODEL_FILE,
    read_corpus_table,
    tokenizer_path,
)
from tablekit.llm.jaccard_join import deduplicate_by_class
from tablekit.llm.language_id import fit_language_model, filter_by_language
from tablekit.llm.queries import pack_for_training
from tablekit.llm.substring_dedup import remove_repeated_spans
from tablekit.storage import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the ``lang`` column.

    Filtering uses the language detected from the text, not the row's label. Null texts and texts
    with no letters are dropped; if no row has a label, only those are dropped.
    """
    return filter_by_language(
        docs, fit_language_model(docs, tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Duplicate rows are reduced to one. Texts with no words are not clustered.
    """
    return deduplicate_by_class(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 35-word spans and drop documents whose words are all removed.

    Documents with nothing removed, including null and empty ones, pass through unchanged. For the
    rest, ``n_chars`` is recomputed from the new text.
    """
    row_without_text = F.struct("*").withField("text", F.lit("")).alias("row")
    deduplicated = remove_repeated_spans(
        docs.select("doc_id", "text", row_without_text)
    )
    updated_row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("kept_text").cast("bigint")
        )
    original_row = F.col("row").withField("text", F.col("text"))
    row = F.when(F.col("n_removed") > 0, updated_row).otherwise(original_row)
    return unnest_row(
        deduplicated.filter("n_removed = 0 or n_removed < n_words").select(
            row.alias("row")
        )
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table; null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequence segments with token ``ids``; null text is treated as empty."""
    return pack_for_training(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, retaining only the final output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, pack_stage) = STAGES
    with working_tables(docs, "corpus-pipeline") as materialize_stage:
        for _, stage in filter_stages:
            docs = materialize_stage(stage(spark, docs, sf_dir))
        return materialize(pack_stage(spark, docs, sf_dir))
