"""Word count, ranking and indexing jobs for files and messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.text import nonempty_words, split_fields
from tablekit.operators.joins import lookup_join, cross_join, salted_join
from tablekit.operators.keyed import count_by_key
from tablekit.operators.ordering import top_n_rows
from tablekit.operators.words import count_words, explode_lines, explode_words
from tablekit.sources.snapshots import SnapshotTable
from tablekit.sources.text import read_lines
from tablekit.storage import materialize

WORD_COUNT_SCHEMA = "word string, n_before bigint, n bigint, outcome string"
WORD_INDEX_SCHEMA = (
    "word string, file_id bigint, n bigint, line_nos array<bigint>, n_files bigint"
)


def file_lines(files: DataFrame) -> DataFrame:
    """Explode each file's ``content`` into rows of ``file_id``, ``line_no`` and ``line``."""
    return explode_lines(files.select("file_id", "content"), "content")


def count_folder_words(spark: SparkSession, folder: str) -> DataFrame:
    """Count words across all files under ``folder``, regardless of file name or format."""
    return count_words(read_lines(spark, folder), "line")


def explode_fields(lines: DataFrame, separator: str = ",") -> DataFrame:
    """Explode ``line`` into ``field`` rows with a 1-based ``field_no``. Quoting is not handled."""
    fields = F.posexplode(split_fields(F.col("line"), separator)).alias(
        "field_no", "field"
    )
    return (
        lines.select("*", fields)
        .drop("line")
        .withColumn("field_no", F.col("field_no") + 1)
    )


def most_frequent_allowed(
    texts: DataFrame, deny_entries: DataFrame, limit: int
) -> DataFrame:
    """Rank the non-empty words in ``text`` by frequency, excluding active deny list entries."""
    denied_words = deny_entries.filter(F.isnull("removed_at")).select("word")
    counts = count_words(texts, "text", nonempty_words)
    return top_n_rows(
        counts.join(denied_words, "word", "left_anti"), limit, highest="n", then="word"
    )


def count_rule_words_by_file(files: DataFrame, rules: DataFrame) -> DataFrame:
    """Count each rule word per file, including zero counts, with the weighted count as ``points``.

    Only non-zero counts are shuffled, into one row per file; the rules are cross-joined last.
    """
    words = explode_words(file_lines(files), "line").select("file_id", "word")
    matched_words = lookup_join(words, rules.select("word"), ["word"], "left_semi")
    with_all_files = matched_words.unionByName(
        files.select("file_id"), allowMissingColumns=True
    )
    counts_by_file = (
        count_by_key(with_all_files, "file_id", "word")
        .groupBy("file_id")
        .agg(F.collect_list(F.struct("word", "n")).alias("found"))
        .select(
            "file_id",
            F.col("found.word").alias("words"),
            F.col("found.n").alias("counts"),
        )
    )
    word_position = (F.array_position("words", F.col("word")) - 1).cast("int")
    word_count = F.coalesce(F.get("counts", word_position), F.lit(0))
    rule_counts = cross_join(counts_by_file, rules).withColumn("n", word_count)
    return rule_counts.select(
        "file_id", "word", "n", (F.col("n") * F.col("weight")).alias("points")
    )


def publish_word_index(files: DataFrame, folder: str) -> DataFrame:
    """Publish and return an inverted index with the count and line numbers per word and file.

    Common words appear in nearly every file, so the index has one row per word and file instead of
    a posting list per word. To avoid the same skew, ``n_files`` is added with a join rather than a
    window partitioned by word.
    """
    words = explode_words(file_lines(files), "line", nonempty_words)
    line_nos = F.sort_array(F.array_distinct(F.collect_list("line_no")))
    # Repartition first: each group is bounded by its file's size, and partially aggregated lists
    # would shuffle more bytes than the raw rows.
    postings = materialize(
        words.repartition("file_id", "word")
        .groupBy("file_id", "word")
        .agg(F.count("*").alias("n"), line_nos.alias("line_nos"))
    )
    doc_frequencies = count_by_key(postings, "word", name="n_files")
    index = SnapshotTable(files.sparkSession, folder, WORD_INDEX_SCHEMA)
    index.publish(salted_join(postings, doc_frequencies, ["word"]), "index")
    return index.read()


def merge_word_counts(counts: DataFrame, folder: str, delivery_id: str) -> DataFrame:
    """Upsert a batch into the table in ``folder``, summing ``n`` by ``word``, and return the table.

    ``n_before`` and ``outcome`` record how the latest batch affected each word. A batch whose
    ``delivery_id`` has already been merged is skipped, so reruns are idempotent.
    """
    table = SnapshotTable(counts.sparkSession, folder, WORD_COUNT_SCHEMA)
    if delivery_id not in table.labels():
        existing = table.read().select("word", F.col("n").alias("n_before"), "n")
        incoming = counts.select("word", F.lit(0).alias("n_before"), "n")
        merged = (
            existing.unionByName(incoming)
            .groupBy("word")
            .agg(F.sum("n_before").alias("n_before"), F.sum("n").alias("n"))
        )
        outcome = (
            F.when(F.col("n_before") == 0, "inserted")
            .when(F.col("n") > F.col("n_before"), "updated")
            .otherwise("kept")
        )
        table.publish(merged.withColumn("outcome", outcome), delivery_id)
    return table.read()
