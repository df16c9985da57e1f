"""Distributed connected components over an edge list of any size."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.operators.joins import salted_join
from fleetrisk.scratch import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to ``parent``, the smallest node in its component, given edges as two integer columns.

    Component roots are omitted. Each task first reduces its edges to star graphs, so dense components are never
    shuffled pairwise. Each iteration then replaces parents with grandparents, repartitions by node and reduces again,
    until convergence. A node has at most one edge from each task, so no component has to fit in a single task. Every
    iteration is checkpointed, and the iteration count is logarithmic in the length of the longest chain.
    """
    forest = materialize(_reduce_to_stars(edges, links_per_task))
    while not _has_converged(forest):
        num_partitions = math.ceil(forest.count() / links_per_task)
        forest = materialize(
            _reduce_to_stars(
                _compress_paths(forest).repartition(num_partitions, "node"), math.inf
            )
        )
    return forest


def _has_converged(forest: DataFrame) -> bool:
    """Return whether every child has exactly one parent and every parent is a root."""
    roles = forest.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, as_child, as_parent)"
    )
    role_counts = roles.groupBy("node").agg(
        (F.sum("as_child") + F.max("as_parent")).alias("roles")
    )
    return role_counts.filter("roles > 1").isEmpty()


def _compress_paths(forest: DataFrame) -> DataFrame:
    grandparents = (
        forest.groupBy("node")
        .agg(F.min("parent").alias("grandparent"))
        .withColumnRenamed("node", "parent")
    )
    joined = salted_join(forest, grandparents, ["parent"], "node")
    return joined.select("node", F.coalesce("grandparent", "parent").alias("parent"))


def _reduce_to_stars(edges: DataFrame, flush_threshold: float) -> DataFrame:
    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, edge_count = [], 0
        for batch in batches:
            buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
            edge_count += len(batch)
            if edge_count >= flush_threshold:
                yield _union_find(np.hstack(buffer))
                buffer, edge_count = [], 0
        if edge_count:
            yield _union_find(np.hstack(buffer))

    return edges.mapInArrow(reduce_partition, "node bigint, parent bigint")


def _union_find(edges: np.ndarray) -> pa.RecordBatch:
    """Union each root with its smallest adjacent root and compress paths until no edge connects two trees."""
    nodes, endpoints = np.unique(edges.astype(np.int64), return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = roots != np.arange(len(nodes))
    return pa.record_batch(
        [nodes[is_child], nodes[roots[is_child]]], ["node", "parent"]
    )
