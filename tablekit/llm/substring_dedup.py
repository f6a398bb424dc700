"""Exact substring deduplication using matching statistics on suffix automata.

An automaton of the whole corpus would not fit in memory, so the reference set is first filtered
and sharded:

1. Every window of words has an *anchor* (minimizer): its word n-gram with the lowest hash. Equal
   windows have equal anchors, and consecutive windows that share an anchor form a *passage*.
2. The reference set holds the distinct passages with a repeated anchor, and their occurrence
   counts. It is sharded by anchor, so all occurrences of a window are co-located. Skewed anchors,
   which have very many distinct passages, are split: each window is sharded by its own hash.
3. A suffix automaton is built for each shard, and text is streamed through it. The matching
   statistics give the maximal repeated spans, and those that reach the minimum length are removed.

If the automata fit within the broadcast threshold, they are broadcast and documents are matched
map-side. Otherwise each shard matches its own passages, and the spans are joined back to the
documents. Both strategies give the same result, which is exact up to 64-bit hash collisions.
"""

import math
import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.functions.evaluation import pushdown_barrier
from tablekit.llm.arrays import (
    SpanHasher,
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    run_offsets,
)
from tablekit.llm.frames import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    HashFilter,
    Store,
    nest_row,
    join_on_document,
    key_columns,
    select_key_and_text,
    map_chunks,
    map_groups,
    sanitize_text,
    with_fields,
    with_text_fields,
    working_tables,
)
from tablekit.llm.suffix_automaton import RepeatAutomaton
from tablekit.llm.words import Words, split_on_whitespace, window_starts
from tablekit.operators.joins import get_broadcast_threshold, find_hot_keys, salted_join
from tablekit.storage import materialize

_RESULT_SCHEMA = "kept_text string, n_words bigint, n_removed bigint, removed_spans array<array<int>>"
_PASSAGE_SCHEMA = (
    f"{DOCUMENT_KEY_SCHEMA}, start int, length int, anchor bigint, content bigint, "
    "windows array<bigint>"
)
# Distinct-count sketch: 1 in 16 passages sets one of 64 bits; about 1,000 distinct ones set 40.
_VARIETY_SAMPLING, _CROWDED_BITS = 16, 40


@dataclass(frozen=True)
class _Passages:
    """The document index, first word index, length and anchor hash of each passage in a chunk."""

    texts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray


def remove_repeated_spans(
    documents: DataFrame, window: int = 35, shard_words: int = 100_000
) -> DataFrame:
    """Remove every span of ``window`` consecutive words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    the first, and repeats within a document count. Appends ``kept_text``, the original text minus
    each removed span and its trailing whitespace; ``n_words`` and ``n_removed``; and
    ``removed_spans``, the maximal spans as zero-based ``[start, end)`` word ranges.

    Null text is treated as empty, and text shorter than ``window`` is unchanged. Duplicate rows
    count as repeats of each other. ``doc_id`` may be null or non-unique. Existing columns with
    these four names are overwritten. Each task holds one automaton of about ``shard_words`` words,
    regardless of corpus size.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    spark = documents.sparkSession
    texts = select_key_and_text(documents)
    with working_tables(documents, "repeated-spans") as store:
        occurrences = store(_find_repeat_candidates(texts, window, store))
        reference = store(_deduplicate_passages(occurrences))
        n_words = reference.agg(F.sum("length")).first()[0] or 0
        shards = _with_passage_words(
            reference, texts, max(math.ceil(n_words / shard_words), 1)
        )
        if n_words * RepeatAutomaton.MAX_BYTES_PER_WORD <= get_broadcast_threshold(
            spark
        ):
            serialized = map_groups(
                shards, ["shard"], _serialize_shard_automaton, "shard binary"
            ).collect()
            automata = [pickle.loads(row.shard) for row in serialized]
            return with_text_fields(
                documents, _match_and_remove_spans, _RESULT_SCHEMA, (window, automata)
            )
        spans = materialize(_find_spans_by_document(shards, occurrences, window))
    joined = join_on_document(nest_row(documents), spans, "left")
    inputs = joined.select("row", sanitize_text("row.text").alias("text"), "spans")
    return with_fields(inputs, _remove_listed_spans, _RESULT_SCHEMA)


def _extract_passages(words: Words, hasher: SpanHasher, window: int) -> _Passages:
    """Group windows into passages by anchor position, choosing the leftmost anchor on ties."""
    anchor_length = window // 3 + 1
    starts, doc_indices = window_starts(words.offsets, window)
    positions = np.arange(max(len(words.starts) - anchor_length + 1, 0))
    hashes = hasher.of(positions, anchor_length)
    rolling_min = hashes >> 32 << 32 | positions
    width = 1
    while step := min(width, window - anchor_length + 1 - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    anchor_positions = rolling_min[starts] & 0xFFFFFFFF
    runs = run_offsets(anchor_positions)
    run_starts = runs[:-1]
    lengths = np.diff(runs) + window - 1
    return _Passages(
        doc_indices[run_starts],
        starts[run_starts],
        lengths,
        hashes[anchor_positions[run_starts]],
    )


def _build_anchor_rows(chunk: pa.RecordBatch, window: int) -> dict:
    words = split_on_whitespace(chunk["text"])
    hasher = SpanHasher(words.hashes())
    passages = _extract_passages(words, hasher, window)
    content_hashes = hasher.of(passages.starts, passages.lengths)
    is_sampled = (content_hashes >> 6) % _VARIETY_SAMPLING == 0
    return {
        "anchor": passages.anchors,
        "variety": is_sampled.astype(np.int64) << (content_hashes & 63),
    }


def _build_passage_rows(
    chunk: pa.RecordBatch, setting: tuple[int, HashFilter, HashFilter]
) -> dict:
    """Return candidate duplicate passages, with window hashes where the anchor may be skewed."""
    window, repeated_filter, skewed_filter = setting
    words = split_on_whitespace(chunk["text"])
    hasher = SpanHasher(words.hashes())
    passages = _extract_passages(words, hasher, window)
    is_candidate = repeated_filter.may_hold(passages.anchors)
    doc_indices = passages.texts[is_candidate]
    starts = passages.starts[is_candidate]
    lengths = passages.lengths[is_candidate]
    anchors = passages.anchors[is_candidate]
    window_counts = np.where(skewed_filter.may_hold(anchors), lengths - window + 1, 0)
    window_hashes = hasher.of(concat_ranges(starts, window_counts), window)
    return {
        **key_columns(chunk, doc_indices),
        "start": starts - words.offsets[doc_indices],
        "length": lengths,
        "anchor": anchors,
        "content": hasher.of(starts, lengths),
        "windows": pa.LargeListArray.from_arrays(
            lengths_to_offsets(window_counts), window_hashes
        ),
    }


def _find_repeat_candidates(texts: DataFrame, window: int, store: Store) -> DataFrame:
    """Return every passage with a repeated anchor, along with its shard key, ``route``."""
    repeated_anchors = store(
        map_chunks(
            texts.select("text"),
            _build_anchor_rows,
            "anchor bigint, variety bigint",
            window,
        )
        .groupBy("anchor")
        .agg(
            F.count("*").alias("n"),
            (F.bit_count(F.bit_or("variety")) >= _CROWDED_BITS).alias("crowded"),
        )
        .filter("n > 1")
    )
    anchor_sets = (
        df.select("anchor")
        for df in (repeated_anchors, repeated_anchors.filter("crowded"))
    )
    setting = (window, *map(HashFilter.of, anchor_sets))
    passages = map_chunks(texts, _build_passage_rows, _PASSAGE_SCHEMA, setting)
    hot_keys = find_hot_keys(repeated_anchors, ["anchor"], weight="n")
    is_skewed = F.col("crowded")
    content_hash = F.col("col")
    content_hashes = F.when(is_skewed, F.col("windows")).otherwise(F.array("content"))
    return (
        salted_join(passages, repeated_anchors.drop("n"), ["anchor"], splits=hot_keys)
        .select("*", F.posexplode(content_hashes))
        .select(
            *DOCUMENT_KEY,
            (F.col("start") + F.col("pos")).alias("start"),
            F.when(is_skewed, window).otherwise(F.col("length")).alias("length"),
            "anchor",
            F.when(is_skewed, content_hash).otherwise(F.col("anchor")).alias("route"),
            content_hash.alias("content"),
        )
    )


def _deduplicate_passages(occurrences: DataFrame) -> DataFrame:
    """Return each distinct passage with its occurrence count and one representative location.

    A window sharded by its own hash acts as its own anchor, so it is dropped if it occurs once.
    """
    location = F.min(F.struct(*DOCUMENT_KEY, "start", "length", "anchor")).alias(
        "place"
    )
    return (
        occurrences.groupBy("route", "content")
        .agg(F.count("*").alias("copies"), location)
        .filter("copies > 1 or route != content")
        .select("route", "content", "copies", "place.*")
    )


def _with_passage_words(
    reference: DataFrame, texts: DataFrame, n_shards: int
) -> DataFrame:
    """Add each passage's text and shard, splitting each source document into words only once."""
    passage = F.struct("route", "content", "anchor", "copies", "start", "length")
    passages_by_doc = reference.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(passage).alias("passages")
    )
    words = F.regexp_extract_all("text", F.lit(r"\S+"), 0)
    return (
        join_on_document(texts, passages_by_doc, once=True)
        .select("passages", pushdown_barrier(words).alias("words"))
        .select("words", F.inline("passages"))
        .select(
            F.pmod("route", F.lit(n_shards)).alias("shard"),
            *("route", "content", "anchor", "copies"),
            F.array_join(
                F.slice("words", F.col("start") + 1, F.col("length")), " "
            ).alias("text"),
        )
    )


def _serialize_shard_automaton(shard: pa.RecordBatch) -> dict:
    words = split_on_whitespace(shard["text"])
    automaton = RepeatAutomaton.of(
        words.hashes(), words.offsets, shard["copies"].to_numpy()
    )
    return {
        "shard": [
            pickle.dumps((np.unique(shard["anchor"].to_numpy()), vars(automaton)))
        ]
    }


def _match_and_remove_spans(chunk: pa.RecordBatch, setting: tuple[int, list]) -> dict:
    """Match each passage against the broadcast automata for its anchor and remove the repeats."""
    window, automata = setting
    words = split_on_whitespace(chunk["text"])
    hashes = words.hashes()
    passages = _extract_passages(words, SpanHasher(hashes), window)
    removal_mask = np.zeros(len(hashes), bool)
    for anchors, automaton_fields in automata:
        in_shard = np.isin(passages.anchors, anchors)
        starts = passages.starts[in_shard]
        lengths = passages.lengths[in_shard]
        query_hashes = hashes[concat_ranges(starts, lengths)]
        rows, span_starts, span_lengths = RepeatAutomaton(**automaton_fields).spans(
            query_hashes, lengths_to_offsets(lengths), window
        )
        removal_mask[concat_ranges(starts[rows] + span_starts, span_lengths)] = True
    return _remove_spans(chunk["text"], words, removal_mask)


def _find_spans_by_document(
    shards: DataFrame, occurrences: DataFrame, window: int
) -> DataFrame:
    """Find each shard's repeated spans, join them to all occurrences, and group by document."""

    def match_shard(shard: pa.RecordBatch) -> dict:
        words = split_on_whitespace(shard["text"])
        hashes = words.hashes()
        automaton = RepeatAutomaton.of(
            hashes, words.offsets, shard["copies"].to_numpy()
        )
        rows, span_starts, span_lengths = automaton.spans(hashes, words.offsets, window)
        route = shard["route"].take(rows)
        content = shard["content"].take(rows)
        return {
            "route": route,
            "content": content,
            "first": span_starts,
            "size": span_lengths,
        }

    schema = "route bigint, content bigint, first int, size int"
    spans = map_groups(shards, ["shard"], match_shard, schema)
    span = F.struct((F.col("start") + F.col("first")).alias("first"), "size")
    joined = salted_join(occurrences, spans, ["route", "content"])
    return joined.groupBy(*DOCUMENT_KEY).agg(F.collect_set(span).alias("spans"))


def _remove_listed_spans(chunk: pa.RecordBatch, _: None) -> dict:
    words = split_on_whitespace(chunk["text"])
    span_starts, span_lengths = (
        field.to_numpy() for field in chunk["spans"].flatten().flatten()
    )
    doc_indices = chunk["spans"].value_parent_indices().to_numpy()
    removal_mask = np.zeros(len(words.starts), bool)
    removal_mask[
        concat_ranges(words.offsets[doc_indices] + span_starts, span_lengths)
    ] = True
    return _remove_spans(chunk["text"], words, removal_mask)


def _remove_spans(texts: pa.Array, words: Words, removal_mask: np.ndarray) -> dict:
    """Merge the words flagged for removal into maximal spans and delete them from the texts."""
    data, byte_offsets = get_bytes_and_offsets(texts)
    word_indices = np.flatnonzero(removal_mask)
    doc_indices = offsets_to_row_indices(words.offsets)[word_indices]
    runs = run_offsets(word_indices - np.arange(len(word_indices)) + doc_indices)
    starts = word_indices[runs[:-1]]
    ends = word_indices[runs[1:] - 1] + 1
    doc_indices = doc_indices[runs[:-1]]
    span_offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
    next_word_starts = np.append(words.starts, len(data))[ends]
    byte_lengths = (
        np.minimum(next_word_starts, byte_offsets[doc_indices + 1])
        - words.starts[starts]
    )
    remaining_bytes = np.delete(data, concat_ranges(words.starts[starts], byte_lengths))
    spans = (
        np.column_stack([starts, ends]) - words.offsets[doc_indices, None]
    ).reshape(-1)
    spans = pa.LargeListArray.from_arrays(2 * np.arange(len(starts) + 1), spans)
    return {
        "kept_text": to_binary_array(
            remaining_bytes,
            byte_offsets - lengths_to_offsets(byte_lengths)[span_offsets],
        ),
        "n_words": words.counts,
        "n_removed": row_sums(ends - starts, span_offsets),
        "removed_spans": pa.LargeListArray.from_arrays(span_offsets, spans),
    }
