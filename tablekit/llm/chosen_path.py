"""Candidate generation for set similarity joins using recursive Chosen Path partitioning.

Each set is represented by a signature of 128 MinHash values. A run starts with all sets in one
bucket. Each bucket samples ``1 / threshold`` signature positions on average and is split by the
value at each, so two sets at the similarity threshold share one child bucket on average, while less
similar sets are quickly separated. Small buckets are compared by brute force. Runs are repeated
until the target recall is met
(Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join", 2018).
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.arrays import (
    slice_by_size,
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from tablekit.llm.frames import Store, map_chunks
from tablekit.operators.components import local_connected_components
from tablekit.operators.joins import find_hot_keys, salted_join

NUM_MINHASHES = 128

_LEVELS_PER_SHUFFLE = 3
_PLANNED_DEPTH = 9
# Allow MinHash to underestimate a similarity by this many standard deviations.
_MARGIN = 4
_PAIRS_PER_PASS = 1 << 12


def compute_minhash_signatures(
    token_hashes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return ``NUM_MINHASHES`` 16-bit MinHash values per non-empty row of 64-bit token hashes."""
    odd_hashes = (token_hashes >> 32 | 1).astype(np.uint32)
    multipliers = (mix64(np.arange(1, NUM_MINHASHES + 1)) | 1).astype(np.uint32)
    minhashes = np.empty((NUM_MINHASHES, len(offsets) - 1), np.uint32)
    permuted = np.empty_like(odd_hashes)
    for multiplier, minima in zip(multipliers, minhashes):
        np.multiply(odd_hashes, multiplier, out=permuted)
        np.minimum.reduceat(permuted, offsets[:-1], out=minima)
    return np.ascontiguousarray((minhashes.T >> 1).astype("<u2"))


def collision_probability(threshold: float, depth: int) -> float:
    """Return the probability that two sets exactly at ``threshold`` share a bucket at ``depth``."""
    extra_child_prob, num_children = math.modf(1 / threshold)
    collision_prob = 1.0
    for _ in range(depth):
        miss_prob = 1 - threshold * collision_prob
        collision_prob = 1 - miss_prob**num_children * (
            1 - extra_child_prob + extra_child_prob * miss_prob
        )
    return collision_prob


def find_candidate_clusters(
    signatures_df: DataFrame,
    threshold: float,
    recall: float,
    max_bucket_size: int,
    store: Store,
) -> DataFrame:
    """Return ``set_id`` and ``hub``; two similar sets share a hub with probability ``recall``.

    ``signatures_df`` has a unique ``set_id`` and its MinHash signature in ``samples``. ``hub`` is
    the minimum id of a cluster found within one bucket, so the output scales with the number of
    sets rather than the number of pairs. Deeper splitting requires more runs.
    """
    all_rounds, first_run, miss_prob, depth = [], 0, 1.0, _PLANNED_DEPTH
    while miss_prob > 1 - recall:
        num_runs = 1
        while (
            miss_prob * (1 - collision_probability(threshold, depth)) ** num_runs
            > 1 - recall
        ):
            num_runs += 1
        paths = F.explode(
            F.sequence(F.lit(first_run), F.lit(first_run + num_runs - 1))
        ).alias("path")
        roots_df = signatures_df.select("set_id", "samples", paths)
        rounds = list(
            _split(roots_df, signatures_df, threshold, max_bucket_size, store)
        )
        all_rounds += rounds
        depth = len(rounds) * _LEVELS_PER_SHUFFLE
        miss_prob *= (1 - collision_probability(threshold, depth)) ** num_runs
        first_run += num_runs
    small_df, dense_df = (reduce(DataFrame.union, dfs) for dfs in zip(*all_rounds))
    buckets_df = small_df.groupBy("path").agg(
        F.collect_list("set_id").alias("ids"), F.listagg("samples").alias("samples")
    )
    schema = "set_id bigint, hub bigint"
    clusters_df = map_chunks(
        buckets_df, _cluster_brute_force, schema, threshold, sized_by="samples"
    )
    return clusters_df.union(dense_df).distinct()


def _split(
    df: DataFrame,
    signatures_df: DataFrame,
    threshold: float,
    max_bucket_size: int,
    store: Store,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the members of the small buckets and of the dense buckets for each splitting round.

    Splitting cannot shrink a bucket of near-duplicates, so a large bucket is marked dense and left
    unsplit if two randomly sampled members are similar. This keeps its expected cost proportional
    to its number of similar pairs.
    """
    while True:
        for _ in range(_LEVELS_PER_SHUFFLE):
            df = _assign_child_buckets(df, threshold)
        df = df.select("set_id", "path")
        sizes_df = store(
            df.groupBy("path").agg(F.count("*").alias("size")).filter("size > 1")
        )
        hot_keys = find_hot_keys(sizes_df, ["path"], weight="size")
        collisions_df = salted_join(df, sizes_df, ["path"], splits=hot_keys)
        members_df = store(
            collisions_df.join(signatures_df.select("set_id", "samples"), "set_id")
        )
        large_df = members_df.filter(F.col("size") > max_bucket_size)
        small_df = members_df.filter(F.col("size") <= max_bucket_size)
        if large_df.isEmpty():
            yield small_df, large_df.select("set_id", F.col("set_id").alias("hub"))
            return
        sampling_key = F.xxhash64("samples", "path")
        match_count = _count_matching_minhashes(
            F.min_by("samples", sampling_key), F.max_by("samples", sampling_key)
        )
        is_dense = (match_count >= _min_matching_minhashes(threshold)).alias("dense")
        density_df = store(
            large_df.groupBy("path").agg(F.min("set_id").alias("hub"), is_dense)
        )
        dense_df = salted_join(
            large_df, density_df.filter("dense"), ["path"], splits=hot_keys
        )
        yield small_df, dense_df.select("set_id", "hub")
        sparse_buckets_df = density_df.filter("not dense")
        if sparse_buckets_df.isEmpty():
            return
        df = salted_join(
            large_df, sparse_buckets_df, ["path"], "left_semi", splits=hot_keys
        )


def _assign_child_buckets(df: DataFrame, threshold: float) -> DataFrame:
    """Assign each set to its child buckets, using the bucket's path as the random seed."""
    random_fraction = F.pmod(F.xxhash64("path"), F.lit(1 << 20)) / (1 << 20)
    children = F.explode(
        F.sequence(F.lit(1), F.floor(random_fraction + 1 / threshold))
    ).alias("child")
    position = F.pmod(F.xxhash64("path", "child"), F.lit(NUM_MINHASHES))
    path = F.xxhash64("path", "child", _minhash_at(F.col("samples"), position)).alias(
        "path"
    )
    return df.select("*", children).select("set_id", "samples", path)


def _minhash_at(signature: Column, position: Column) -> Column:
    return F.substring(signature, (2 * position + 1).cast("int"), 2)


def _count_matching_minhashes(left: Column, right: Column) -> Column:
    positions = F.sequence(F.lit(0), F.lit(NUM_MINHASHES - 1))
    return F.size(
        F.filter(positions, lambda i: _minhash_at(left, i) == _minhash_at(right, i))
    )


def _min_matching_minhashes(threshold: float) -> float:
    """Return a lower confidence bound on the number of matching MinHashes for two similar sets."""
    return NUM_MINHASHES * threshold - _MARGIN * math.sqrt(
        NUM_MINHASHES * threshold * (1 - threshold)
    )


def _cluster_brute_force(buckets: pa.RecordBatch, threshold: float) -> dict:
    """Compare signatures pairwise within each bucket and cluster the similar sets."""
    ids = buckets["ids"].flatten().to_numpy()
    signatures = (
        get_bytes_and_offsets(buckets["samples"])[0]
        .view("<u2")
        .reshape(-1, NUM_MINHASHES)
    )
    offsets = lengths_to_offsets(buckets["ids"].value_lengths().to_numpy())
    indices = np.arange(len(ids))
    pair_counts = offsets[1:][offsets_to_row_indices(offsets)] - indices - 1
    edges = []
    for batch in slice_by_size(pair_counts, _PAIRS_PER_PASS):
        left_indices = indices[batch]
        counts = pair_counts[batch]
        pairs = np.stack(
            [np.repeat(left_indices, counts), concat_ranges(left_indices + 1, counts)]
        )
        is_equal = signatures.take(pairs[0], axis=0) == signatures.take(
            pairs[1], axis=0
        )
        match_counts = is_equal.view(np.uint8).sum(axis=1, dtype=np.uint8)
        edges.append(pairs[:, match_counts >= _min_matching_minhashes(threshold)])
    labels = local_connected_components(len(ids), np.concatenate(edges, axis=1))
    min_ids = ids.copy()
    np.minimum.at(min_ids, labels, ids)
    has_match = np.bincount(labels)[labels] > 1
    return {"set_id": ids[has_match], "hub": min_ids[labels[has_match]]}
