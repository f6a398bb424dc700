"""Queries over the files in the input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.text import nonempty_words
from tablekit.jobs.words import (
    count_folder_words,
    file_lines,
    explode_fields,
    publish_word_index,
    count_rule_words_by_file,
)
from tablekit.operators.keyed import count_by_key
from tablekit.operators.sketches import frequent_values
from tablekit.operators.words import explode_words
from tablekit.plans.sql_parts import FILE_LINES, FILE_WORDS, pieces
from tablekit.sources.tables import read_table
from tablekit.sources.text import (
    escape_leading_bom,
    compact_folder,
    read_lines,
    read_lines_with_offsets,
    unpack_files,
    write_lines,
)
from tablekit.storage import scratch_folder, new_work_folder


def folder_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word occurrences across all text files in a directory."""
    text_dir = new_work_folder(spark, "text")
    write_lines(file_lines(read_table(spark, data_dir, "text_files")), text_dir)
    return count_folder_words(spark, text_dir)


FOLDER_WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM {FILE_WORDS} GROUP BY word"


def text_line_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read text files as lines keyed by their byte offset in the file."""
    text_dir = new_work_folder(spark, "text")
    unpack_files(read_table(spark, data_dir, "text_files"), text_dir)
    file_id = F.substring_index("file_name", ".", 1).cast("bigint").alias("file_id")
    return read_lines_with_offsets(spark, text_dir).select(
        file_id, "byte_offset", "line"
    )


TEXT_LINE_OFFSETS_SQL = f"""
SELECT file_id,
       (sum(n_bytes) OVER (PARTITION BY file_id ORDER BY line_no) - n_bytes)::BIGINT AS byte_offset,
       line
FROM {FILE_LINES}
"""


def text_files_compacted(
    spark: SparkSession, data_dir: str, max_files: int = 3
) -> DataFrame:
    """Compact small text files and count the occurrences of each line in the output."""
    files = read_table(spark, data_dir, "text_files")
    target_dir = new_work_folder(spark, "compacted")
    with scratch_folder(spark, "text") as temp_dir:
        source_dir = f"{temp_dir}/files"
        unpack_files(
            files.withColumn("content", escape_leading_bom(F.col("content"))),
            source_dir,
        )
        compact_folder(spark, source_dir, target_dir, max_files)
    return count_by_key(read_lines(spark, target_dir), "line", name="copies")


TEXT_FILES_COMPACTED_SQL = (
    f"SELECT line, count(*) AS copies FROM {FILE_LINES} GROUP BY line"
)


def comma_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line of the text files on commas, returning one row per field."""
    return explode_fields(file_lines(read_table(spark, data_dir, "text_files")))


COMMA_FIELDS_SQL = f"""
SELECT file_id, line_no, unnest(range(1, len(fields) + 1))::INTEGER AS field_no,
       unnest(fields) AS field
FROM (SELECT *, {pieces("line", ",")} AS fields FROM {FILE_LINES})
"""


def file_rule_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each rule word per file, including zero counts."""
    files = read_table(spark, data_dir, "text_files")
    return count_rule_words_by_file(files, read_table(spark, data_dir, "word_rules"))


FILE_RULE_GRID_SQL = f"""
SELECT file_id, word, coalesce(found, 0) AS n, coalesce(found, 0) * weight AS points
FROM (SELECT file_id, unnest((SELECT list(word_rules) FROM word_rules), recursive := true)
      FROM text_files)
LEFT JOIN (SELECT file_id, word, count(*) AS found FROM {FILE_WORDS} GROUP BY ALL)
USING (file_id, word)
"""


def word_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish an inverted index mapping each word to its files and line numbers."""
    files = read_table(spark, data_dir, "text_files")
    return publish_word_index(files, new_work_folder(spark, "word-index"))


WORD_FILE_INDEX_SQL = f"""
SELECT word, file_id, count(*) AS n, list_sort(list(DISTINCT line_no)) AS line_nos,
       count(*) OVER (PARTITION BY word) AS n_files
FROM {FILE_WORDS}
WHERE word <> ''
GROUP BY word, file_id
"""


def frequent_words_estimate(
    spark: SparkSession, data_dir: str, inverse_support: int = 1000
) -> DataFrame:
    """Use a sketch to find words with a relative frequency of at least ``1 / inverse_support``."""
    lines = file_lines(read_table(spark, data_dir, "text_files"))
    words = explode_words(lines, "line", nonempty_words)
    return frequent_values(words, "word", inverse_support).withColumnRenamed(
        "total", "total_words"
    )
