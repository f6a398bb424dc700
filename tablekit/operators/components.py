"""Connected components by randomised contraction.

Each iteration splits the edges into partitions of bounded size and finds the components within each
partition. Every node takes as its leader the lowest-ranked node it is connected to in any
partition, and edge endpoints are replaced by their leaders. Ranks are rehashed on every iteration,
so even a long path shrinks by a constant fraction each time (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020). Partitioning by edge rather than by node avoids
skew from high-degree nodes.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.operators.joins import find_hot_keys, salted_join
from tablekit.storage import materialize

EDGES_PER_TASK = 500_000
_LEADER_SCHEMA = "node bigint, leader bigint"


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``leader`` for every node with an edge to another node.

    ``edges`` has two integer columns. Two nodes share a leader if and only if a path connects
    them. The leader is itself a member of the component.
    """
    edges = _materialize_edges(edges.toDF("a", "b"))
    leader_maps: list[DataFrame] = []
    while True:
        num_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
        leader_maps.append(
            materialize(_choose_leaders(edges, num_partitions, seed=len(leader_maps)))
        )
        if num_partitions == 1:
            break
        a_relabelled = _replace_with_leaders(edges, "a", leader_maps[-1], edges)
        edges = _materialize_edges(
            _replace_with_leaders(a_relabelled, "b", leader_maps[-1], edges)
        )
    leaders = leader_maps.pop()
    for leader_map in reversed(leader_maps):
        leaders = materialize(
            _replace_with_leaders(leader_map, "leader", leaders, leader_map)
        )
    return leaders


def local_connected_components(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node index in its component, in memory.

    Nodes are numbered from 0, and ``edges`` has shape ``(2, num_edges)``.
    """
    parent = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parent


def _materialize_edges(edges: DataFrame) -> DataFrame:
    endpoints = (F.least("a", "b").cast("bigint"), F.greatest("a", "b").cast("bigint"))
    return materialize(
        edges.filter("a != b").select(*endpoints).toDF("a", "b").distinct()
    )


def _choose_leaders(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    ranks = {
        f"{endpoint}_rank": F.xxhash64(endpoint, F.lit(seed)) for endpoint in ("a", "b")
    }
    partitioned = (
        edges.coalesce(1)
        if num_partitions == 1
        else edges.repartitionByRange(num_partitions, "a", "b")
    )
    return (
        partitioned.withColumns(ranks)
        .mapInArrow(_find_partition_leaders, _LEADER_SCHEMA)
        .groupBy("node")
        .agg(F.min_by("leader", F.xxhash64("leader", F.lit(seed))).alias("leader"))
    )


def _replace_with_leaders(
    df: DataFrame, column: str, leaders: DataFrame, materialized: DataFrame
) -> DataFrame:
    """Replace nodes in ``column`` with their leaders, detecting hot keys from ``materialized``."""
    splits = find_hot_keys(materialized, [column])
    joined = salted_join(
        df, leaders.toDF(column, "_leader"), [column], "left", splits=splits
    )
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def _find_partition_leaders(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node it is connected to within the partition."""
    batches = list(batches)
    if not batches:
        return
    a, b, a_rank, b_rank = (
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    )
    nodes, first_indices, endpoint_indices = np.unique(
        np.append(a, b), return_index=True, return_inverse=True
    )
    rank_order = np.argsort(np.append(a_rank, b_rank)[first_indices])
    parent = local_connected_components(
        len(nodes), np.argsort(rank_order)[endpoint_indices].reshape(2, -1)
    )
    yield pa.record_batch(
        {"node": nodes[rank_order], "leader": nodes[rank_order][parent]}
    )
