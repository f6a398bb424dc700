"""Self-join of documents on the Jaccard similarity of their word n-grams.

Documents with identical word sequences are first deduplicated into one shingle set. The chosen-path
join generates candidate clusters of sets, which are verified by exact comparison, so there are no
false positives. For verification, the sets are partitioned into blocks of bounded size, and a task
compares the candidates in a pair of blocks (a *tile*). Each pair of sets belongs to one tile, so
links are counted once. Tasks emit link counts and a spanning forest instead of individual links.

Large groups of near-duplicates skip most of their tiles. Jaccard distance satisfies the triangle
inequality, so all sets within half the maximum distance of a centroid are linked to each other.
Links within this *core* are counted without pairwise comparison.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.arrays import (
    SpanHasher,
    to_binary_array,
    slice_by_size,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
)
from tablekit.llm.chosen_path import (
    NUM_MINHASHES,
    find_candidate_clusters,
    compute_minhash_signatures,
)
from tablekit.llm.frames import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    Store,
    nest_row,
    join_on_document,
    key_columns,
    select_key_and_text,
    map_chunks,
    map_groups,
    unnest_row,
    join_texts,
    working_tables,
)
from tablekit.llm.words import split_on_whitespace
from tablekit.operators.components import (
    connected_components,
    local_connected_components,
)
from tablekit.operators.joins import lookup_join, salted_join
from tablekit.session import shuffle_partitions
from tablekit.storage import materialize

# Minimum weight of a set when sizing blocks, which bounds the number of pairs per tile.
_MIN_SET_WEIGHT = 500
_MIN_BLOCK_SETS = 64
_TILES_PER_TASK = 2
_CENTROID_SAMPLE_SIZE = 64
# Subtracted from the core radius so that rounding errors cannot link a pair below the threshold.
_EPSILON = 1e-9
# Tokens shared by more than 1/_DENSE_RATIO of all pairs are cheaper to count by matrix product.
_DENSE_RATIO = 256
_CELLS_PER_PASS = 1 << 21


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria and per-task size limits for the Jaccard join.

    ``recall`` is the probability of finding a pair exactly at ``threshold``; it is higher for more
    similar pairs. Buckets of up to ``bucket_limit`` sets are brute-forced, larger groups are
    searched for a core, and a block holds about ``block_shingles`` shingles. Neither limit causes
    data to be dropped.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    bucket_limit: int = 256
    block_shingles: int = 600_000

    def __post_init__(self):
        if self.shingle_words < 1 or not (
            0 < self.threshold <= 1 and 0 < self.recall < 1
        ):
            raise ValueError(
                "need shingle_words >= 1, threshold in (0, 1] and recall in (0, 1)"
            )


def similarity_classes(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``class_id``, ``n_links`` and ``class_size``.

    Two documents are linked if the Jaccard similarity of their shingles (n-grams of lowercased,
    whitespace-delimited words) meets the threshold. ``n_links`` is the number of other documents
    linked to a document, including exact duplicates. A class is a connected component of the link
    graph, identified by its lowest ``doc_id``.

    A text shorter than the shingle width forms a single shingle. Texts that are null or contain no
    words have no links. Duplicate rows count as exact duplicates and each produce an output row.
    Rows with a null ``doc_id`` are included, but ``class_id`` is null only if every id in the class
    is null. Other input columns are ignored.
    """
    return _assign_duplicate_classes(documents, settings).select(
        "doc_id", "class_id", "n_links", "class_size"
    )


def deduplicate_by_class(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the document with the lowest id in each similarity class, with its columns unchanged.

    Rows with the same id and text are deduplicated to a single row.
    """
    canonical_keys = (
        _assign_duplicate_classes(documents, settings)
        .filter("is_first")
        .select(*DOCUMENT_KEY)
    )
    return unnest_row(
        join_on_document(nest_row(documents), canonical_keys.distinct(), once=True)
    )


def _assign_duplicate_classes(
    documents: DataFrame, settings: JoinSettings
) -> DataFrame:
    texts = select_key_and_text(documents)
    schema = f"{DOCUMENT_KEY_SCHEMA}, digest binary, n_shingles int, samples binary"
    sort_key = F.struct(F.isnull("doc_id").alias("anonymous"), *DOCUMENT_KEY)
    with working_tables(documents, "jaccard-join") as store:
        signatures = store(
            map_chunks(texts, _compute_signatures, schema, settings.shingle_words)
        )
        sets = store(
            signatures.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles", "samples")
            .agg(F.count("*").alias("copies"), F.min(sort_key).alias("first"))
            .withColumn("set_id", F.monotonically_increasing_id())
        )
        clusters = find_candidate_clusters(
            sets, settings.threshold, settings.recall, settings.bucket_limit, store
        )
        links = store(_find_exact_links(store(clusters), sets, texts, settings, store))
        classes = _assign_set_classes(links, sets, store)
        joined = salted_join(
            signatures.select(*DOCUMENT_KEY, "digest"), classes, ["digest"], "left"
        )
        canonical_key = F.coalesce("first", sort_key)
        return materialize(
            joined.select(
                *DOCUMENT_KEY,
                canonical_key["doc_id"].alias("class_id"),
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                F.coalesce("class_size", F.lit(1)).alias("class_size"),
                (canonical_key == sort_key).alias("is_first"),
            )
        )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingle hashes, in order, as a ragged array of values and offsets."""
    words = split_on_whitespace(pc.utf8_lower(texts))
    widths = np.minimum(words.counts, width)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    return SpanHasher(words.hashes()).of(
        starts, np.repeat(widths, counts)
    ), lengths_to_offsets(counts)


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    shingles, offsets = _hash_shingles(texts, width)
    sorted_shingles = (np.sort(shingles[start:end]) for start, end in pairwise(offsets))
    return [hashes[run_offsets(hashes)[:-1]] for hashes in sorted_shingles]


def _compute_signatures(chunk: pa.RecordBatch, width: int) -> dict:
    shingles, offsets = _hash_shingles(chunk["text"], width)
    minhashes = compute_minhash_signatures(shingles, np.unique(offsets))
    return {
        **key_columns(chunk),
        "digest": [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets)
        ],
        "n_shingles": np.diff(offsets),
        "samples": to_binary_array(
            minhashes, NUM_MINHASHES * lengths_to_offsets(np.diff(offsets) > 0)
        ),
    }


def _find_exact_links(
    clusters: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    settings: JoinSettings,
    store: Store,
) -> DataFrame:
    """Verify the candidates and return one row per linked set in each tile or core.

    Each row has the set's count of linked documents and a representative of its component.
    Overlapping clusters are merged into a group, identified by its ``leader``.
    """
    weight = F.greatest("n_shingles", F.lit(_MIN_SET_WEIGHT)).alias("room")
    metadata = sets.select(
        "set_id", "copies", "first.*", weight, F.xxhash64("first").alias("draw")
    )
    candidates = (
        connected_components(clusters).toDF("set_id", "leader").join(metadata, "set_id")
    )
    members = store(join_texts(store(candidates), texts))
    core = store(_find_core_members(members, settings, store))
    flagged = members.join(
        core.select("set_id", F.lit(True).alias("in_core")), "set_id", "left"
    )
    flagged = flagged.select("set_id", "leader", "room", "draw", "in_core").fillna(
        False
    )
    tiles = _plan_tiles(clusters, store(flagged), settings.block_shingles, store)
    return _compare_tiles(store(tiles), members, settings).unionByName(
        _build_core_links(core)
    )


def _find_core_members(
    members: DataFrame, settings: JoinSettings, store: Store
) -> DataFrame:
    """Return the members of large groups that are within the core radius of their group's centroid.

    The centroid is estimated from a sample. Its quality does not affect the resulting links, only
    the number of tiles skipped.
    """
    sizes = members.groupBy("leader").agg(
        F.count("*").alias("n"), F.sum("room").alias("room")
    )
    sample_modulus = F.greatest(
        F.col("room") / settings.block_shingles, F.col("n") / _CENTROID_SAMPLE_SIZE
    )
    large_groups = sizes.filter(F.col("n") > settings.bucket_limit)
    large_groups = large_groups.select("leader", F.ceil(sample_modulus).alias("one_in"))
    sample = lookup_join(
        members, large_groups, ["leader"], "inner", where=F.pmod("draw", "one_in") == 0
    )
    centroids = map_groups(
        sample.select("leader", "text"),
        ["leader"],
        lambda group: _compute_centroid(group, settings.shingle_words),
        "leader bigint, centre binary",
    )
    rows = members.select("set_id", "leader", "copies", "text")
    rows = lookup_join(rows, store(centroids), ["leader"], "inner")
    return map_chunks(
        rows,
        _filter_near_centroid,
        "set_id bigint, leader bigint, copies bigint",
        settings,
    )


def _compute_centroid(sample: pa.RecordBatch, width: int) -> dict:
    """Return the shingles that occur in more than half of the sampled texts."""
    all_shingles = np.concatenate(_build_shingle_sets(sample["text"], width))
    shingles, counts = np.unique(all_shingles, return_counts=True)
    centroid = shingles[2 * counts > len(sample)]
    return {"leader": sample["leader"][:1], "centre": [centroid.tobytes()]}


def _filter_near_centroid(
    chunk: pa.RecordBatch, settings: JoinSettings
) -> pa.RecordBatch:
    def jaccard_distance(shingles: np.ndarray, centroid: np.ndarray) -> float:
        overlap = len(np.intersect1d(shingles, centroid, assume_unique=True))
        return 1 - overlap / (len(shingles) + len(centroid) - overlap)

    centroids = (
        np.frombuffer(centroid.as_py(), np.int64) for centroid in chunk["centre"]
    )
    distances = map(
        jaccard_distance,
        _build_shingle_sets(chunk["text"], settings.shingle_words),
        centroids,
    )
    return chunk.filter(
        np.fromiter(distances, float) < (1 - settings.threshold) / 2 - _EPSILON
    )


def _build_core_links(core: DataFrame) -> DataFrame:
    """Link each core set to every document in the other sets of the same core."""
    totals = core.groupBy("leader").agg(
        F.sum("copies").alias("n"), F.min("set_id").alias("hub")
    )
    linked = salted_join(core, totals, ["leader"]).filter("n > copies")
    return linked.selectExpr("set_id", "hub AS leader", "n - copies AS n_links")


def _plan_tiles(
    clusters: DataFrame, members: DataFrame, block_shingles: int, store: Store
) -> DataFrame:
    """Assign each candidate set to a ``block`` and list the blocks of the sets in its clusters.

    A group's core and non-core sets are partitioned into blocks separately, so a text is usually
    needed in only one tile. Partitions with a large fraction of all pairs are split into more
    blocks to balance the load across tasks.
    """
    group_keys = ["leader", "in_core"]
    sizes = members.groupBy(*group_keys).agg(
        F.count("*").alias("n"), F.sum("room").alias("room")
    )
    pair_fraction = F.pow("n", 2) / (sizes.agg(F.sum(F.pow("n", 2))).first()[0] or 1)
    target_tiles = (
        pair_fraction * _TILES_PER_TASK * shuffle_partitions(members.sparkSession)
    )
    blocks_for_parallelism = F.least(
        F.sqrt(2 * target_tiles), F.col("n") / _MIN_BLOCK_SETS
    )
    num_blocks = F.ceil(
        F.greatest(F.col("room") / block_shingles, blocks_for_parallelism)
    )
    with_block_counts = salted_join(
        members, sizes.select(*group_keys, num_blocks.alias("blocks")), group_keys
    )
    block = F.xxhash64(*group_keys, F.pmod("draw", "blocks")).alias("block")
    assigned = store(
        clusters.join(with_block_counts.select("set_id", "in_core", block), "set_id")
    )
    # Core blocks are compared only with non-core sets; non-core blocks are compared with all sets.
    core_flags = F.explode(F.array(F.lit(False), ~F.col("in_core"))).alias("in_core")
    candidate_blocks = assigned.select(
        "hub", core_flags, F.col("block").alias("other")
    ).distinct()
    return (
        salted_join(assigned, candidate_blocks, ["hub", "in_core"])
        .groupBy("set_id", "block")
        .agg(F.collect_set("other").alias("others"))
    )


def _compare_tiles(
    tiles: DataFrame, members: DataFrame, settings: JoinSettings
) -> DataFrame:
    rows = (
        members.join(tiles, "set_id")
        .select("set_id", "copies", "block", "text", F.explode("others").alias("other"))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    )
    schema = "set_id bigint, leader bigint, n_links bigint"
    return map_groups(
        rows, ["low", "high"], lambda tile: _compare_tile(tile, settings), schema
    )


def _compare_tile(tile: pa.RecordBatch, settings: JoinSettings) -> dict:
    ids, unique_rows = np.unique(tile["set_id"].to_numpy(), return_index=True)
    copies = tile["copies"].to_numpy()[unique_rows]
    blocks = tile["block"].to_numpy()[unique_rows]
    shingles, offsets = _hash_shingles(
        tile["text"].take(unique_rows), settings.shingle_words
    )
    token_ids = pc.dictionary_encode(shingles).indices.to_numpy().astype(np.int64)
    postings = np.sort(token_ids << 32 | offsets_to_row_indices(offsets))
    postings = postings[run_offsets(postings)[:-1]]
    tokens = postings >> 32
    set_indices = postings & 0xFFFFFFFF
    sizes = np.bincount(set_indices)

    left_mask = blocks == blocks.min()
    right_mask = blocks == blocks.max()
    overlap = _count_shared_tokens(tokens, set_indices, left_mask, right_mask)
    left = np.flatnonzero(left_mask)
    right = np.flatnonzero(right_mask)
    is_similar = (
        overlap / (sizes[left, None] + sizes[right] - overlap) >= settings.threshold
    )
    rows, columns = np.nonzero(
        np.triu(is_similar, 1) if left_mask.all() else is_similar
    )
    links = np.stack([left[rows], right[columns]])
    n_links = np.bincount(links.reshape(-1), copies[links[::-1]].reshape(-1), len(ids))
    roots = ids[local_connected_components(len(ids), links)]
    has_links = n_links > 0
    return {
        "set_id": ids[has_links],
        "leader": roots[has_links],
        "n_links": n_links[has_links],
    }


def _count_shared_tokens(
    tokens: np.ndarray,
    set_indices: np.ndarray,
    left_mask: np.ndarray,
    right_mask: np.ndarray,
) -> np.ndarray:
    """Count the tokens shared by each left/right pair of sets. ``tokens`` must be sorted."""
    inverted_indexes = []
    for set_mask in (left_mask, right_mask):
        token_mask = set_mask[set_indices]
        counts = np.bincount(tokens[token_mask], minlength=tokens[-1] + 1)
        inverted_indexes.append(
            (
                (np.cumsum(set_mask) - 1)[set_indices[token_mask]],
                lengths_to_offsets(counts)[:-1],
                counts,
            )
        )
    (left, left_starts, left_counts), (right, right_starts, right_counts) = (
        inverted_indexes
    )
    overlap = np.zeros((left_mask.sum(), right_mask.sum()))
    pair_counts = left_counts * right_counts
    is_dense = pair_counts * _DENSE_RATIO > overlap.size

    dense_tokens = np.flatnonzero(is_dense)
    for batch in slice_by_size(
        np.full(len(dense_tokens), max(overlap.shape)), _CELLS_PER_PASS
    ):
        token_ids, matrices = dense_tokens[batch], []
        for (postings, starts, counts), num_sets in zip(
            inverted_indexes, overlap.shape
        ):
            matrix = np.zeros((len(token_ids), num_sets), np.float32)
            batch_postings = postings[
                concat_ranges(starts[token_ids], counts[token_ids])
            ]
            matrix[
                offsets_to_row_indices(lengths_to_offsets(counts[token_ids])),
                batch_postings,
            ] = 1
            matrices.append(matrix)
        overlap += matrices[0].T @ matrices[1]

    sparse_tokens = np.flatnonzero(~is_dense & (pair_counts > 0))
    for batch in slice_by_size(pair_counts[sparse_tokens], _CELLS_PER_PASS):
        token_ids = sparse_tokens[batch]
        rows = left[concat_ranges(left_starts[token_ids], left_counts[token_ids])]
        row_tokens = np.repeat(token_ids, left_counts[token_ids])
        columns = right[
            concat_ranges(right_starts[row_tokens], right_counts[row_tokens])
        ]
        flat_indices = (
            np.repeat(rows, right_counts[row_tokens]) * overlap.shape[1] + columns
        )
        overlap += np.bincount(flat_indices, minlength=overlap.size).reshape(
            overlap.shape
        )
    return overlap


def _assign_set_classes(links: DataFrame, sets: DataFrame, store: Store) -> DataFrame:
    """Return the link count and class of each set that has links or duplicates, keyed by digest."""
    components = connected_components(links.select("set_id", "leader")).toDF(
        "set_id", "leader"
    )
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    members = store(
        sets.join(components.join(link_counts, "set_id"), "set_id", "left")
        .filter("copies > 1 or leader is not null")
        .select(
            *("digest", "copies", "first"),
            F.coalesce("leader", "set_id").alias("leader"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    classes = members.groupBy("leader").agg(
        F.min("first").alias("first"), F.sum("copies").alias("class_size")
    )
    return salted_join(
        members.select("digest", "n_links", "leader"), classes, ["leader"]
    )
