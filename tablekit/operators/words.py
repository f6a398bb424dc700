"""Operators for exploding text into lines and words and matching words against a lookup table."""

import json
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from tablekit.functions.text import split_lines, split_words
from tablekit.operators.joins import lookup_join
from tablekit.operators.keyed import count_by_key
from tablekit.storage import materialize

MAX_INLINE_WORDS = 1000
MAX_INLINE_ENTRY_BYTES = 4096

Splitter = Callable[[Column], Column]


def explode_lines(df: DataFrame, text_col: str) -> DataFrame:
    """Explode ``text_col`` into one row per ``line``, with a 1-based ``line_no``.

    Lines end at LF, CRLF or CR. A trailing terminator adds no line, and empty text yields no rows.
    """
    split_df = df.withColumn(text_col, split_lines(F.col(text_col)))
    n_lines = F.size(text_col) - (F.element_at(text_col, -1) == "").cast("int")
    lines = split_df.select(
        "*", F.posexplode(F.slice(text_col, 1, n_lines)).alias("line_no", "line")
    )
    return lines.drop(text_col).withColumn(
        "line_no", F.col("line_no").cast("bigint") + 1
    )


def explode_words(
    df: DataFrame, text_col: str, tokenizer: Splitter = split_words
) -> DataFrame:
    """Explode ``text_col`` into one row per ``word``."""
    return df.select("*", F.explode(tokenizer(F.col(text_col))).alias("word")).drop(
        text_col
    )


def count_words(
    df: DataFrame, text_col: str, tokenizer: Splitter = split_words
) -> DataFrame:
    """Return each ``word`` in ``text_col`` with its occurrence count ``n``."""
    return count_by_key(explode_words(df.select(text_col), text_col, tokenizer), "word")


def with_matches(
    df: DataFrame,
    words_col: str,
    lookup_df: DataFrame,
    max_inline_words: int = MAX_INLINE_WORDS,
) -> DataFrame:
    """Add a ``matches`` array of the ``lookup_df`` rows that match each element of ``words_col``.

    A small lookup table is inlined in the query plan to avoid a shuffle. A larger one is joined
    on ``word``, with the same result. The order of matches is not guaranteed.
    """
    lookup_df = lookup_df.filter(F.isnotnull("word"))
    entry_json = F.to_json(F.struct("*"))
    inline_entry = F.when(
        F.octet_length(entry_json) <= MAX_INLINE_ENTRY_BYTES, entry_json
    )
    entries = [
        entry for (entry,) in lookup_df.select(inline_entry).take(max_inline_words + 1)
    ]
    if len(entries) <= max_inline_words and all(entries):
        matched = _match_inline(df, words_col, entries, lookup_df.schema)
    else:
        matched = _match_by_join(df, words_col, lookup_df)
    return matched.withColumn("matches", F.coalesce("matches", F.array()))


def score_texts(
    df: DataFrame,
    text_col: str,
    rules: DataFrame,
    max_inline_rules: int = MAX_INLINE_WORDS,
) -> DataFrame:
    """Replace ``text_col`` with ``n_words``, ``n_matched`` and ``score`` (sum of word weights).

    ``rules`` maps ``word`` to ``weight``. A word with multiple rules matches all of them.
    Unmatched words and null weights contribute zero to the score.
    """
    tokenized = df.withColumn(
        text_col, F.coalesce(split_words(F.col(text_col)), F.array())
    )
    weights = rules.select("word", F.coalesce("weight", F.lit(0)).alias("weight"))
    matched = with_matches(tokenized, text_col, weights, max_inline_rules)
    zero = F.lit(0).cast("bigint")
    return matched.withColumns(
        {
            "n_words": F.size(text_col).cast("bigint"),
            "n_matched": F.size("matches").cast("bigint"),
            "score": F.aggregate(
                "matches", zero, lambda acc, rule: acc + rule["weight"]
            ),
        }
    ).drop(text_col, "matches")


def _match_inline(
    df: DataFrame, words_col: str, json_entries: Sequence[str], entry_schema: StructType
) -> DataFrame:
    entries_by_word = defaultdict(list)
    for entry in map(json.loads, json_entries):
        entries_by_word[entry["word"]].append(entry)
    map_type = MapType(StringType(), ArrayType(entry_schema))
    lookup_map = F.from_json(F.lit(json.dumps(entries_by_word)), map_type)
    # Map lookups scan keys linearly, so drop unmatched words first with a hash-based ``isin``.
    matched_words = F.filter(words_col, lambda word: word.isin(list(entries_by_word)))
    return df.withColumn(
        "matches", F.flatten(F.transform(matched_words, lambda word: lookup_map[word]))
    )


def _match_by_join(df: DataFrame, words_col: str, lookup_df: DataFrame) -> DataFrame:
    # Materialize row IDs before the shuffle so that task retries cannot assign different ones.
    with_ids = materialize(df.withColumn("_row_id", F.monotonically_increasing_id()))
    occurrences = with_ids.select("_row_id", F.explode(words_col).alias("word"))
    matches = (
        lookup_join(occurrences, lookup_df, ["word"], "inner")
        .groupBy("_row_id")
        .agg(F.collect_list(F.struct(*lookup_df.columns)).alias("matches"))
    )
    return with_ids.join(matches.hint("merge"), "_row_id", "left").drop("_row_id")
