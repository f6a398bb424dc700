"""Benchmark contamination detection that is robust to changed numbers, names and units.

Texts are normalized to templates: lowercased words, with a typed placeholder (slot) for each
number, name and unit. Sliding windows over the document templates are hash-joined with those of the
benchmark items. Matching windows with the same position offset form an alignment, which is valid if
its slot substitutions are consistent: a name or number repeated in the item must map to the same
value each time, and distinct names must map to distinct names.

A boilerplate phrase can appear in many items and in a large fraction of the corpus. To avoid a join
explosion, documents with identical hits share one ``evidence`` key, which is aligned only once.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.llm.arrays import (
    SpanHasher,
    get_bytes_and_offsets,
    hash_slices,
    mix64,
    lengths_to_offsets,
    row_sums,
)
from tablekit.llm.frames import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    HashFilter,
    nest_row,
    document_key,
    join_on_document,
    key_columns,
    select_key_and_text,
    map_chunks,
    unnest_row,
    working_tables,
)
from tablekit.llm.words import Words, is_digit, is_letter, split_runs, window_starts
from tablekit.operators.joins import lookup_join
from tablekit.storage import materialize

LITERAL, NUMBER, NAME, UNIT = range(4)

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
    """.split()
# Units of length, mass, volume, time, money, etc. Plurals formed with "s" also match.
UNIT_WORDS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot
    feet yard mile milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre
    cup pint quart gallon second minute hour day week month year cent dollar euro yen rupee
    percent degree acre hectare calorie joule watt volt
    """.split()
# Abbreviations, treated as units only directly after a number.
UNIT_SYMBOLS = (
    "mm cm m km ft yd mi mg g kg oz lb lbs ml l gal s sec min h hr hrs mph kph".split()
)
# Common sentence-initial words, never treated as names even when capitalized.
COMMON_WORDS = """
    a about after all an and are as at before both but by calculate can did do does during each
    every find for from given he her his how i if in is it its last let my next no not now of on
    or our she since so some suppose that the their then there these they this those to today was
    we were what when where which while who why will with yesterday you your
    """.split()

_WINDOW_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, n_tokens int, position int, window bigint, slots array<bigint>"
# A slot is encoded as its value's hash, with the token kind in these bits. Literal words use 0.
_KIND_BITS = 3


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Consistent alignments of at least ``window`` tokens must cover ``min_tokens`` of the item's
    tokens, or a ``min_coverage`` fraction of them, and as many document tokens. Shorter items must
    match in full. Items with fewer than ``min_item_tokens`` tokens are indistinguishable from
    ordinary prose and never match.
    """

    window: int = 8
    min_tokens: int = 13
    min_coverage: float = 0.8
    min_consistency: float = 0.8
    min_item_tokens: int = 5


@dataclass(frozen=True)
class _Templates:
    """Per-token word or placeholder hashes (``shapes``) and ``slots``, with per-text offsets."""

    shapes: np.ndarray
    slots: np.ndarray
    offsets: np.ndarray


def find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return one row per matching pair of document and ``benchmark`` item (item_id, text).

    Columns: ``doc_id``, ``version`` (a hash of the text), ``item_id``, ``matched_tokens`` and
    ``coverage`` of the item, and ``reparameterised`` (whether any slot value differs). Also detects
    copies that are uppercased, lowercased, stripped of punctuation or spaced differently. Duplicate
    rows on either side produce a single match.

    The corpus is scanned once and never shuffled: a bitmap filter of item windows passes only
    candidate hits to the join. Items are broadcast only if their measured size is small enough.
    """
    contaminated_df, matches_df = _find_match_evidence(documents, benchmark, rule)
    return lookup_join(contaminated_df, matches_df, ["evidence"], "inner").drop(
        "evidence"
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``contaminated``, ``n_items`` and its best match.

    The best match is the ``item_id``, ``coverage`` and ``reparameterised`` of the item with the
    highest coverage, with ties broken by lowest id. These are null, 0 and false for a clean
    document. Null and empty texts are clean, as are all documents if the benchmark is empty. Texts
    are not truncated, duplicate rows and null ids are preserved, and other columns are ignored.
    """
    ranked_match = F.struct(
        (-F.col("coverage")).alias("rank"), "item_id", "coverage", "reparameterised"
    )
    contaminated_df, matches_df = _find_match_evidence(documents, benchmark, rule)
    aggs = F.count("*").alias("n_items"), F.min(ranked_match).alias("best")
    best_match_df = lookup_join(
        contaminated_df,
        matches_df.groupBy("evidence").agg(*aggs),
        ["evidence"],
        "inner",
    )
    return join_on_document(
        documents.select(*document_key()), best_match_df, "left"
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.item_id",
        F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("best.reparameterised", F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return the documents that contain no benchmark item, with all columns unchanged."""
    contaminated_df, _ = _find_match_evidence(documents, benchmark, rule)
    return unnest_row(
        join_on_document(nest_row(documents), contaminated_df, "left_anti")
    )


def _find_match_evidence(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule
) -> tuple[DataFrame, DataFrame]:
    """Return each contaminated document's ``evidence`` key, and the matched items for each key."""
    items_df = select_key_and_text(
        benchmark.select(F.col("item_id").alias("doc_id"), "text")
    )
    # Index each variant, since lowercasing hides names and removing punctuation merges slots.
    variants = (F.col("text"), F.regexp_replace("text", r"[^\p{L}\p{M}\p{N}]+", " "))
    items_df = items_df.withColumn(
        "text", F.explode(F.array(*variants, *map(F.lower, variants)))
    )
    required_tokens = F.least(
        F.lit(rule.min_tokens), F.floor(F.min("item_tokens") * rule.min_coverage)
    )
    with working_tables(documents, "decontamination") as store:
        item_windows_df = store(
            map_chunks(items_df, _extract_item_windows, _WINDOW_SCHEMA, rule)
            .toDF(
                "item_id",
                "item_version",
                "item_tokens",
                "item_position",
                "window",
                "item_slots",
            )
            .distinct()
        )
        widths = item_windows_df.select(F.size("item_slots")).distinct().collect()
        lookup = (
            [width for (width,) in widths],
            HashFilter.of(item_windows_df.select("window")),
        )
        candidates_df = store(
            map_chunks(
                select_key_and_text(documents),
                _find_candidate_hits,
                _WINDOW_SCHEMA,
                lookup,
            )
        )
        thresholds_df = item_windows_df.groupBy("window").agg(
            required_tokens.alias("needed")
        )
        hits_df = store(
            _hits_to_evidence(
                lookup_join(candidates_df, thresholds_df, ["window"], "inner"), rule
            )
        )
        distinct_hits_df = hits_df.drop(*DOCUMENT_KEY).distinct()
        matched_windows_df = lookup_join(
            distinct_hits_df, item_windows_df, ["window"], "inner"
        )
        matches_df = materialize(
            _find_covered_items(_consistent_alignments(matched_windows_df, rule), rule)
        )
        doc_evidence_df = (
            hits_df.filter("position = 0").select(*DOCUMENT_KEY, "evidence").distinct()
        )
        matched_evidence_df = matches_df.select("evidence").distinct()
        return (
            materialize(
                lookup_join(
                    doc_evidence_df, matched_evidence_df, ["evidence"], "left_semi"
                )
            ),
            matches_df,
        )


def _hits_to_evidence(hits_df: DataFrame, rule: MatchRule) -> DataFrame:
    """Make positions relative to each document's first hit, and hash its hits into ``evidence``.

    Drops documents whose hits span fewer tokens than the minimum ``needed`` across their items.
    """
    doc_window = Window.partitionBy(*DOCUMENT_KEY)
    position = F.col("position")
    distance_to_next = F.lead(position).over(doc_window.orderBy(position)) - position
    relative_hits_df = hits_df.distinct().withColumns(
        {
            "span": F.least(distance_to_next, F.lit(rule.window)),
            "position": position - F.min(position).over(doc_window),
        }
    )
    evidence_df = relative_hits_df.withColumns(
        {
            "evidence": F.bit_xor(F.xxhash64("position", "window", "slots")).over(
                doc_window
            ),
            "enough": F.sum("span").over(doc_window)
            >= F.min("needed").over(doc_window),
        }
    )
    return evidence_df.filter("enough").select(
        *DOCUMENT_KEY, "evidence", "position", "window", "slots"
    )


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into alphabetic and numeric tokens. Numbers may contain periods and commas."""
    data, offsets = get_bytes_and_offsets(texts)
    is_numeric = is_digit(data)
    between_digits = np.flatnonzero(is_numeric[:-2] & is_numeric[2:]) + 1
    separators = between_digits[np.isin(data[between_digits], list(b".,"))]
    is_numeric[
        separators[~np.isin(separators, offsets) & ~np.isin(separators + 1, offsets)]
    ] = True
    boundaries = np.flatnonzero(is_numeric[1:] != is_numeric[:-1]) + 1
    return split_runs(data, offsets, is_numeric | is_letter(data), boundaries)


def _build_templates(texts: pa.Array) -> _Templates:
    tokens = _tokenize(texts)
    vocab, token_ids = tokens.distinct()
    vocab = vocab.cast(pa.large_string())
    lowercase_vocab = pc.utf8_lower(vocab)
    data, offsets = get_bytes_and_offsets(lowercase_vocab)

    def is_in(words: list[str]) -> np.ndarray:
        return pc.is_in(lowercase_vocab, pa.array(words)).to_numpy(zero_copy_only=False)

    is_title_case = pc.utf8_is_title(vocab).to_numpy(zero_copy_only=False)
    # Treat a single capital letter as a literal, so that all-uppercase text has no names.
    is_name = (
        is_title_case & (pc.utf8_length(vocab).to_numpy() > 1) & ~is_in(COMMON_WORDS)
    )
    is_number = is_digit(data[offsets[:-1]]) | is_in(NUMBER_WORDS)
    is_unit = is_in(UNIT_WORDS + [f"{unit}s" for unit in UNIT_WORDS])
    kinds = np.select(
        [is_number, is_unit, is_name], [NUMBER, UNIT, NAME], LITERAL
    ).astype(np.int8)[token_ids]

    is_adjacent = np.ones(len(kinds) + 1, bool)
    is_adjacent[tokens.offsets] = False
    is_adjacent = is_adjacent[1:-1] & (tokens.starts[1:] - tokens.ends[:-1] <= 1)
    kinds[1:][
        is_adjacent & (kinds[:-1] == NUMBER) & is_in(UNIT_SYMBOLS)[token_ids[1:]]
    ] = UNIT

    # Merge multi-token values such as "Mary Ann" or "twenty-five" into a single slot.
    is_group_start = np.ones(len(kinds) + 1, bool)
    is_group_start[1:-1] = ~(
        is_adjacent & (kinds[1:] == kinds[:-1]) & (kinds[1:] != LITERAL)
    )
    group_offsets = np.flatnonzero(is_group_start)
    hashes = row_sums(
        hash_slices(data, offsets[:-1], np.diff(offsets))[token_ids], group_offsets
    )
    kinds = kinds[group_offsets[:-1]]
    slots = np.zeros_like(hashes)
    slot_indices = np.flatnonzero(kinds)
    slots[slot_indices] = hashes[slot_indices] & ~_KIND_BITS | kinds[slot_indices]
    hashes[slot_indices] = mix64(kinds[slot_indices].astype(np.int64))
    return _Templates(hashes, slots, np.searchsorted(group_offsets, tokens.offsets))


def _hash_windows(
    templates: _Templates, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start token index, text index and hash of each window.

    A window that is mostly slots is too generic as a template, so its hash includes their values.
    """
    starts, text_indices = window_starts(templates.offsets, width)
    hashes = SpanHasher(templates.shapes).of(starts, width)
    slots_before = lengths_to_offsets(templates.slots != 0)
    slot_heavy = np.flatnonzero(
        slots_before[starts + width] - slots_before[starts] > width * 2 // 3
    )
    for i in range(width):
        hashes[slot_heavy] = mix64(
            hashes[slot_heavy] + templates.slots[starts[slot_heavy] + i]
        )
    return starts, text_indices, hashes


def _build_window_batch(
    chunk: pa.RecordBatch, widths: list[int], predicate: Callable[..., np.ndarray]
) -> pa.RecordBatch:
    """Return the windows of each width that satisfy ``predicate(width, token_counts, hashes)``."""
    templates = _build_templates(chunk["text"])
    batches = []
    token_counts = np.diff(templates.offsets)
    for width in widths:
        starts, text_indices, hashes = _hash_windows(templates, width)
        selected = np.flatnonzero(predicate(width, token_counts[text_indices], hashes))
        starts = starts[selected]
        text_indices = text_indices[selected]
        slots = templates.slots[starts[:, None] + np.arange(width)].reshape(-1)
        columns = {
            **key_columns(chunk, text_indices),
            "n_tokens": token_counts[text_indices],
            "position": starts - templates.offsets[text_indices],
            "window": hashes[selected],
            "slots": pa.LargeListArray.from_arrays(
                width * np.arange(len(selected) + 1), slots
            ),
        }
        batches.append(pa.record_batch(columns))
    return pa.concat_batches(batches)


def _extract_item_windows(chunk: pa.RecordBatch, rule: MatchRule) -> pa.RecordBatch:
    widths = list(range(min(rule.min_item_tokens, rule.window), rule.window + 1))
    return _build_window_batch(
        chunk,
        widths,
        lambda width, token_counts, _: token_counts.clip(max=rule.window) == width,
    )


def _find_candidate_hits(
    chunk: pa.RecordBatch, lookup: tuple[list[int], HashFilter]
) -> pa.RecordBatch:
    widths, hash_filter = lookup
    return _build_window_batch(
        chunk, widths or [1], lambda _, __, hashes: hash_filter.may_hold(hashes)
    )


def _consistent_alignments(matched: DataFrame, rule: MatchRule) -> DataFrame:
    """Group matched tokens into alignments and keep those with consistent slot substitutions.

    The number of tokens collected per alignment is bounded by the item's length.
    """
    token = F.struct(
        (F.col("item_position") + F.col("pos")).alias("place"),
        F.col("col.item_slots").alias("old"),
        F.col("col.slots").alias("new"),
    )
    shift = (F.col("position") - F.col("item_position")).alias("shift")
    alignments_df = (
        matched.select("*", F.posexplode(F.arrays_zip("item_slots", "slots")))
        .groupBy("evidence", "item_id", "item_version", "item_tokens", shift)
        .agg(F.collect_set(token).alias("tokens"))
    )
    slots = F.filter("tokens", lambda token: token.old != 0)
    name_slots = F.filter(
        "tokens", lambda token: token.old.bitwiseAND(_KIND_BITS) == NAME
    )
    conflicts = _count_slot_conflicts(slots, "old") + _count_slot_conflicts(
        name_slots, "new"
    )
    return alignments_df.filter(
        F.size(slots) - conflicts >= rule.min_consistency * F.size(slots)
    )


def _count_slot_conflicts(slots: Column, side: str) -> Column:
    """Count the distinct mappings beyond the first for each value on ``side``."""
    pairs = F.array_distinct(F.transform(slots, lambda slot: slot.dropFields("place")))
    return F.size(pairs) - F.size(F.array_distinct(slots[side]))


def _find_covered_items(alignments_df: DataFrame, rule: MatchRule) -> DataFrame:
    """Return the items that meet the token or coverage threshold for each ``evidence`` key.

    Coverage is computed over the union of alignments, so an inserted word has little effect.
    """
    item_pos = F.col("place")
    doc_pos = F.col("place") + F.col("shift")
    matched_tokens = F.least(
        F.size(F.collect_set(item_pos)), F.size(F.collect_set(doc_pos))
    )
    matches_df = (
        alignments_df.select("*", F.inline("tokens"))
        .groupBy("evidence", "item_id", "item_version", "item_tokens")
        .agg(
            (matched_tokens / F.col("item_tokens")).alias("coverage"),
            matched_tokens.alias("matched_tokens"),
            F.max(F.col("old") != F.col("new")).alias("reparameterised"),
        )
        .filter(
            f"matched_tokens >= {rule.min_tokens:d} OR coverage >= {rule.min_coverage:f}"
        )
    )
    best_match = F.max(F.struct("coverage", "matched_tokens", "reparameterised")).alias(
        "best"
    )
    group_keys = ("evidence", "item_id")
    return matches_df.groupBy(*group_keys).agg(best_match).select(*group_keys, "best.*")
