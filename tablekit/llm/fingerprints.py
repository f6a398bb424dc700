"""Document fingerprints for set reconciliation, using only built-in Spark functions.

A fingerprint is a sketch of a text's distinct paragraph digests, stored as an invertible Bloom
lookup table (IBLT). Each digest maps to one cell in each of three rows, and a cell stores the count
of its digests, their XOR, and the XOR of their checksums. Subtracting two sketches cancels the
shared paragraphs. A digest can be recovered from a pure cell (one with a single digest left), and
removing it may make other cells pure. If this peeling stalls, both sketches are rebuilt at a larger
size (Eppstein, Goodrich, Uyeda and Varghese, "What's the difference?", 2011).

All operations are row-level expressions, so no shuffle is required.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.functions.evaluation import pushdown_barrier
from tablekit.llm.frames import unnest_row, sanitize_text

# Cells per row of a stored fingerprint, enough to decode about a dozen differing paragraphs.
FINGERPRINT_WIDTH = 8

_ROWS = 3
_GROWTH = 2
# Enough doublings for more paragraphs than the longest string can hold.
_MAX_RETRIES = 24
_SKETCH_SCHEMA = "array<struct<count:int,digest:bigint,check:int>>"
_INDEX_BITS = 32


def paragraph_digests(text: Column) -> Column:
    """Return the distinct 64-bit digests of a text's paragraphs (trimmed, non-blank lines)."""
    lines = F.transform(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\r")))
    return F.array_distinct(
        F.transform(F.array_remove(lines, ""), lambda line: F.xxhash64(line))
    )


def sketch(digests: Column, width: Column | int = FINGERPRINT_WIDTH) -> Column:
    """Build an IBLT from ``digests``, as a flat array of three rows of ``width`` cells."""
    entries = F.transform(
        digests, lambda digest: _cell(F.lit(1), digest, F.hash(digest))
    )
    return _table(entries, width)


def encode_sketch(cells: Column) -> Column:
    """Serialize a sketch as comma-separated hex ``count:digest:check``; empty cells are blank."""

    def encode_cell(cell: Column) -> Column:
        fields = map(
            F.hex, (cell["count"], cell.digest, cell.check.bitwiseAND(0xFFFFFFFF))
        )
        return F.when(cell["count"] == 0, "").otherwise(F.concat_ws(":", *fields))

    return F.array_join(F.transform(cells, encode_cell), ",")


def decode_sketch(fingerprint: Column) -> Column:
    """Deserialize a fingerprint produced by :func:`encode_sketch`."""

    def decode_cell(fields: Column) -> Column:
        count, digest, checksum = (
            F.coalesce(F.conv(F.get(fields, index), 16, -10).cast("bigint"), F.lit(0))
            for index in range(3)
        )
        signed_checksum = F.shiftright(F.shiftleft(checksum, 32), 32)
        return _cell(count.cast("int"), digest, signed_checksum.cast("int"))

    cells = F.transform(F.split(fingerprint, ","), lambda cell: F.split(cell, ":"))
    return F.transform(cells, decode_cell)


def subtract_sketches(old: Column, new: Column) -> Column:
    """Diff two sketches of the same size without their source texts.

    Returns a struct: ``decoded``, whether peeling emptied the difference; ``removed`` and
    ``added``, the sorted digests that it recovered; ``n_cells``; and ``likeness``, the Jaccard
    similarity of the two paragraph sets (1 if both are empty, null if decoding failed).
    """
    return _let(
        old,
        lambda cells: _build_diff_result(
            _peel_pure_cells(_subtract_cells(cells, new)), _count_paragraphs(cells)
        ),
    )


def reconcile(old: Column, new: Column) -> Column:
    """Diff two versions, each a struct of ``digests`` and their ``sketch``.

    Returns the same struct as :func:`subtract_sketches`. If the sketches are too small for the
    difference, they are rebuilt from the digests, doubling in size until decoding succeeds.
    """

    def build_diff(width: Column) -> Column:
        return _subtract_cells(sketch(old.digests, width), sketch(new.digests, width))

    def retry(attempt: Column, _: Column) -> Column:
        resized_diff = _let(
            (F.size(attempt.cells) * _GROWTH / _ROWS).cast("int"), build_diff
        )
        return F.when(attempt.decoded, attempt).otherwise(
            _peel_pure_cells(resized_diff)
        )

    first_attempt = _peel_pure_cells(_subtract_cells(old.sketch, new.sketch))
    last_attempt = F.aggregate(
        F.array_repeat(F.lit(0), _MAX_RETRIES), first_attempt, retry
    )
    return _build_diff_result(last_attempt, F.size(old.digests))


def version_of(text: Column) -> Column:
    """Return a struct of a text's ``digests`` and ``sketch``, as input for :func:`reconcile`."""
    return _let(
        paragraph_digests(text),
        lambda digests: F.struct(
            digests.alias("digests"), sketch(digests).alias("sketch")
        ),
    )


def compare_versions(df: DataFrame, base_col: str, **other_cols: str) -> DataFrame:
    """Fingerprint the text in ``base_col`` and compare it with other text columns in the same row.

    Appends ``fingerprint`` and, for each ``name=column`` in ``other_cols``, ``<name>_fingerprint``
    and ``<name>_difference`` (the struct returned by :func:`reconcile`). Paragraph order and
    duplicates are ignored. Null text is treated as empty and gets the empty-set fingerprint. Rows
    are processed independently, with no length limit. Input columns with the same names as the new
    columns are overwritten.
    """
    texts = (sanitize_text(column) for column in (base_col, *other_cols.values()))
    versions = pushdown_barrier(F.transform(F.array(*texts), version_of)).alias(
        "versions"
    )
    sketched_df = df.select(F.struct("*").alias("row"), versions)
    differences = F.transform(
        F.slice("versions", 2, len(other_cols)),
        lambda other: reconcile(F.col("versions")[0], other),
    )
    compared_df = sketched_df.select(
        "*", pushdown_barrier(differences).alias("differences")
    )
    new_cols = {"fingerprint": encode_sketch(F.col("versions")[0].sketch)}
    for index, name in enumerate(other_cols):
        new_cols[f"{name}_fingerprint"] = encode_sketch(
            F.col("versions")[index + 1].sketch
        )
        new_cols[f"{name}_difference"] = F.col("differences")[index]
    return unnest_row(compared_df.withColumns(new_cols), list(new_cols))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _cell(count: Column, digest: Column, checksum: Column) -> Column:
    return F.struct(
        count.alias("count"), digest.alias("digest"), checksum.alias("check")
    )


def _combine_cells(cell: Column, other: Column, sign: int) -> Column:
    count = (
        cell["count"] + other["count"] if sign > 0 else cell["count"] - other["count"]
    )
    return _cell(
        count, cell.digest.bitwiseXOR(other.digest), cell.check.bitwiseXOR(other.check)
    )


def _subtract_cells(cells: Column, other_cells: Column) -> Column:
    return F.zip_with(
        cells, other_cells, lambda cell, other: _combine_cells(cell, other, -1)
    )


def _table(entries: Column, width: Column | int) -> Column:
    """Aggregate single-digest cells into an IBLT in O(n log n) time for a text of any length.

    Each sort key packs a cell index into the high bits and a 1-based entry index into the low bits.
    Every cell also has a sentinel key with entry index 0. After sorting, a cell's entries lie
    between its sentinel and the next.
    """
    width = F.lit(width)
    empty_cell = _cell(F.lit(0), F.lit(0).cast("bigint"), F.lit(0))

    def build_sort_keys(entry: Column, index: Column) -> Column:
        # Include the width in the hash so each retry assigns digests to cells independently.
        buckets = (
            F.pmod(F.xxhash64(entry.digest, width + row), width) for row in range(_ROWS)
        )
        cell_indices = (bucket + width * row for row, bucket in enumerate(buckets))
        return F.array(
            *(F.shiftleft(cell, _INDEX_BITS) + index + 1 for cell in cell_indices)
        )

    def get_entry_index(key: Column) -> Column:
        return key.bitwiseAND((1 << _INDEX_BITS) - 1)

    def aggregate_cells(
        bound_entries: Column, keys: Column, sentinel_positions: Column
    ) -> Column:
        def add_entry(cell: Column, key: Column) -> Column:
            return _combine_cells(
                cell, F.element_at(bound_entries, get_entry_index(key).cast("int")), 1
            )

        def build_cell(end: Column, cell: Column) -> Column:
            start = F.get(sentinel_positions, cell) + 1
            merged_cell = F.aggregate(
                F.slice(keys, start + 1, end - start), empty_cell, add_entry
            )
            return F.when(start == end, empty_cell).otherwise(merged_cell)

        return F.transform(F.slice(sentinel_positions, 2, width * _ROWS), build_cell)

    def build_table(bound_entries: Column) -> Column:
        step = F.lit(1 << _INDEX_BITS)
        sentinels = F.sequence(F.lit(0).cast("bigint"), step * width * _ROWS, step)
        return _let(
            F.sort_array(
                F.concat(
                    sentinels, F.flatten(F.transform(bound_entries, build_sort_keys))
                )
            ),
            lambda keys: _let(
                F.filter(
                    F.sequence(F.lit(0), F.size(keys) - 1),
                    lambda i: get_entry_index(F.get(keys, i)) == 0,
                ),
                lambda positions: aggregate_cells(bound_entries, keys, positions),
            ),
        )

    return _let(entries, build_table)


def _is_pure(cell: Column) -> Column:
    return (F.abs(cell["count"]) == 1) & (cell.check == F.hash(cell.digest))


def _peel_pure_cells(difference: Column) -> Column:
    """Decode a sketch difference by removing all pure cells each round until none remain."""

    def build_state(cells: Column, recovered: Column) -> Column:
        pure_cells = F.array_distinct(F.filter(cells, _is_pure))
        return F.struct(
            cells.alias("cells"), pure_cells.alias("pure"), recovered.alias("found")
        )

    def peel(state: Column, _: Column) -> Column:
        width = (F.size(state.cells) / _ROWS).cast("int")
        remaining = _let(
            width, lambda size: _subtract_cells(state.cells, _table(state.pure, size))
        )
        next_state = _let(
            remaining,
            lambda cells: build_state(cells, F.concat(state.found, state.pure)),
        )
        return F.when(F.size(state.pure) == 0, state).otherwise(next_state)

    def finish(state: Column) -> Column:
        decoded = F.forall(
            state.cells, lambda cell: (cell["count"] == 0) & (cell.digest == 0)
        )
        cells = state.cells.alias("cells")
        recovered = state.found.alias("found")
        return F.struct(decoded.alias("decoded"), cells, recovered)

    def decode(cells: Column) -> Column:
        # A sketch that needs more rounds than its width is overloaded and treated as undecodable.
        rounds = F.array_repeat(F.lit(0), (F.size(cells) / _ROWS).cast("int"))
        return F.aggregate(
            rounds, build_state(cells, F.array().cast(_SKETCH_SCHEMA)), peel, finish
        )

    return _let(difference, decode)


def _count_paragraphs(cells: Column) -> Column:
    return (
        F.aggregate(cells, F.lit(0), lambda total, cell: total + cell["count"]) / _ROWS
    )


def _build_diff_result(peel_result: Column, old_size: Column) -> Column:
    def build_result(attempt: Column) -> Column:
        removed = F.filter(attempt.found, lambda cell: cell["count"] > 0).digest
        added = F.filter(attempt.found, lambda cell: cell["count"] < 0).digest
        intersection_size = old_size - F.size(removed)
        union_size = old_size + F.size(added)
        similarity = F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))
        return F.struct(
            attempt.decoded.alias("decoded"),
            F.sort_array(removed).alias("removed"),
            F.sort_array(added).alias("added"),
            F.size(attempt.cells).alias("n_cells"),
            F.when(attempt.decoded, similarity).alias("likeness"),
        )

    return _let(peel_result, build_result)
