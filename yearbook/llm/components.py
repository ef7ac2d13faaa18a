"""Distributed connected components over a DataFrame of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, least

from yearbook.functions.aggregates import has_variation
from yearbook.llm.frames import Stage

# Near-duplicate graphs are shallow, so most converge within this many rounds.
ROUNDS_PER_CHECK = 4


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Return each ``node`` that is connected to another, with the smallest node in its component as ``root``.

    ``edges`` has the columns ``node`` and ``root``; either may be the larger. Each round partitions the edges by their
    larger endpoint, and every task contracts its partition into star graphs. One edge per star is also sent to the
    partition of the star's root, and comes back with that root's parent. This halves path lengths and limits skew:
    even the centre of a huge star receives only one edge per task. Iteration stops when only disjoint stars remain.
    """
    oriented_edges = edges.select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    edges = oriented_edges.filter(col("node") != col("root")).withColumn(
        "address", col("node")
    )
    while True:
        for _ in range(ROUNDS_PER_CHECK):
            edges = edges.repartition("address").mapInArrow(
                _contract_edges, "node long, root long, address long"
            )
        edges = stage(edges)
        roots_by_node = edges.select(
            explode(array("node", "root")).alias("node"), "root"
        ).groupBy("node")
        if (
            roots_by_node.agg(has_variation("root").alias("is_torn"))
            .filter("is_torn")
            .isEmpty()
        ):
            return roots_by_node.agg(F.min("root").alias("root"))


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each pair of items. Input and output both label an item with the smallest item in its set."""
    labels = labels.copy()
    while len(left):
        left, right = labels[left], labels[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars. Route each edge to its leaf, and one per star to its root as well."""
    if not (batch_list := list(batches)):
        return
    edges = pa.Table.from_batches(batch_list)
    nodes, endpoints = np.unique(
        np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()]),
        return_inverse=True,
    )
    labels = merge_labels(np.arange(len(nodes)), *np.split(endpoints, 2))
    leaves = np.flatnonzero(labels != np.arange(len(nodes)))
    # The root's parent is routed back to this partition only if the leaf belongs to it.
    local_leaves = leaves[np.isin(nodes[leaves], edges["address"].to_numpy())]
    representatives = local_leaves[
        np.unique(labels[local_leaves], return_index=True)[1]
    ]
    for indices, destinations in (
        (leaves, leaves),
        (representatives, labels[representatives]),
    ):
        yield pa.record_batch(
            {
                "node": nodes[indices],
                "root": nodes[labels[indices]],
                "address": nodes[destinations],
            }
        )
