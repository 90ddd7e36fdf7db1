"""Distributed connected components using the alternating large-star/small-star algorithm (Kiveris et al. 2014)."""

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from railgauge.operators.lookups import build_lookup_table
from railgauge.runtime import checkpoint, checkpoint_and_measure

EDGES_PER_TASK = 100_000


def _local_union_find(edges: pa.Table) -> pa.Table:
    """Reduce a batch of edges to a star forest with the same connectivity, using union-find."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = node = parents.get(parent, parent)
        return node

    endpoints = pa.table(
        {"node": pa.chunked_array([*edges["node"].chunks, *edges["neighbour"].chunks])}
    )
    fields = endpoints.flatten()
    order = pc.sort_indices(
        fields,
        [(name, "ascending") for name in fields.column_names],
        null_placement="at_start",
    )
    ranks, rank_by_key = [0] * len(endpoints), {}
    for rank, (index, key) in enumerate(
        zip(order.to_pylist(), zip(*fields.take(order).to_pydict().values()))
    ):
        ranks[index] = rank_by_key.setdefault(key, rank)
    for edge in zip(ranks, ranks[len(edges) :]):
        min_root, max_root = sorted(map(find_root, edge))
        if min_root != max_root:
            parents[max_root] = min_root
    nodes = endpoints["node"].take(order)
    return pa.table(
        [
            nodes.take(list(parents)),
            nodes.take([find_root(node) for node in list(parents)]),
        ],
        edges.schema,
    )


def _contract_edges(edges: DataFrame, num_edges: int, edges_per_task: int) -> DataFrame:
    """Contract edges within each partition, without a shuffle, in chunks of about ``edges_per_task``."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield from _local_union_find(pa.Table.from_batches(buffer)).to_batches()
                buffer = []
        if buffer:
            yield from _local_union_find(pa.Table.from_batches(buffer)).to_batches()

    return edges.coalesce(math.ceil(num_edges / edges_per_task) or 1).mapInArrow(
        contract_partition, edges.schema.toNullable()
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add each node's minimum neighbour as ``lowest``.

    A high-degree node's edges are aggregated before the shuffle and split in the join, so no task holds all of them.
    """
    min_neighbours = build_lookup_table(
        edges.withColumnRenamed("neighbour", "lowest"), "node", "lowest", ["lowest"]
    )
    return edges.join(min_neighbours, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = _with_min_neighbour(
        edges.union(edges.select("neighbour", "node"))
    ).filter("neighbour > node")
    return edges_with_min.selectExpr(
        "neighbour AS node", "least(node, lowest) AS neighbour"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges_with_min = _with_min_neighbour(edges)
    return edges_with_min.selectExpr(
        "if(neighbour = lowest, node, neighbour) AS node", "lowest AS neighbour"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.selectExpr("stack(2, node, 1, neighbour, 0) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return degrees.filter("points = 1 AND degree > 1").count() == 0


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node of its connected component.

    ``edges_df`` has two node columns. Edge direction, duplicates, self-loops and edges with a null endpoint are
    ignored. The number of iterations is logarithmic in the longest path, and each iteration is checkpointed.
    """
    pairs = edges_df.toDF("a", "b").filter("a != b")
    oriented_edges = pairs.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS neighbour"
    )
    edges = checkpoint(
        _contract_edges(
            *checkpoint_and_measure(oriented_edges, "count(*)"), edges_per_task
        )
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)).distinct())
    return edges.withColumnRenamed("neighbour", "root")
