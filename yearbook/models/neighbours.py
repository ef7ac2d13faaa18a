"""Exact k-nearest-neighbour search for similar economies, without an all-pairs comparison.

A k-d tree built from a small sample partitions the profile space into cells of similar size. The first pass
searches within each profile's own cell for an upper bound on its neighbour distances. The second pass replicates
the profile only to the cells within that radius. Within a task, a local k-d tree narrows the search to small blocks.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    pandas_udf,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from yearbook.operators.groups import salted_join
from yearbook.session import register_pickle_by_value
from yearbook.storage import materialize

register_pickle_by_value(__name__)

ROWS_PER_CELL = 50_000
MAX_CELLS = 65_536
SAMPLE_PER_CELL = 16
ROWS_PER_BLOCK = 256
QUERY_BATCH_SIZE = 4_096

# A leaf is a cell ID. An internal node is (axis, threshold, left, right), with values >= threshold on the right.
KdTree = int | tuple


def find_similar_economies(
    profiles_df: DataFrame, num_peers: int = 5, rows_per_cell: int = ROWS_PER_CELL
) -> DataFrame:
    """Return each country's ``num_peers`` nearest other countries, ranked by Euclidean distance, then country code."""
    k = num_peers + 1
    # Among countries with identical profiles, only the first k by country code can be selected as peers.
    duplicate_rank = row_number().over(
        Window.partitionBy("profile").orderBy("country_code")
    )
    candidates_df = materialize(
        profiles_df.withColumn("copy_no", duplicate_rank).where(col("copy_no") <= k)
    )
    tree = _build_partition_tree(candidates_df, rows_per_cell)

    @pandas_udf("long")
    def assign_cell(profile: pd.Series) -> pd.Series:
        return pd.Series(_assign_cells(tree, np.stack(profile)))

    def route_queries(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        queries_pdf = cell_pdf.loc[cell_pdf["copy_no"] == 1, ["profile"]]
        points = np.stack(queries_pdf["profile"])
        radii = _find_nearest_neighbours(np.stack(cell_pdf["profile"]), points, k)[0][
            :, -1
        ]
        queries_pdf = queries_pdf.assign(reach=radii)
        return pd.concat(
            queries_pdf.iloc[rows].assign(cell=cell_id)
            for cell_id, rows in _find_cells_in_radius(tree, points, radii)
        )

    def search_cell(queries_pdf: pd.DataFrame, cell_pdf: pd.DataFrame) -> pd.DataFrame:
        cell_pdf = cell_pdf.sort_values("country_code")
        radii = queries_pdf["reach"].to_numpy()
        distances, indices = _find_nearest_neighbours(
            np.stack(cell_pdf["profile"]), np.stack(queries_pdf["profile"]), k, radii
        )
        rows, ranks = np.nonzero(np.isfinite(distances) & (distances <= radii[:, None]))
        peer_codes = cell_pdf["country_code"].to_numpy()[indices[rows, ranks]]
        return queries_pdf.iloc[rows][["profile"]].assign(
            distance=distances[rows, ranks], peer_code=peer_codes
        )

    candidates_by_cell = candidates_df.withColumn(
        "cell", assign_cell("profile")
    ).groupBy("cell")
    queries_by_cell = candidates_by_cell.applyInPandas(
        route_queries, "profile array<double>, reach double, cell long"
    ).groupBy("cell")
    nearest_df = (
        queries_by_cell.cogroup(candidates_by_cell)
        .applyInPandas(
            search_cell, "profile array<double>, distance double, peer_code string"
        )
        .groupBy("profile")
        .agg(
            F.slice(
                sort_array(collect_list(struct("distance", "peer_code"))), 1, k
            ).alias("nearest")
        )
    )
    peers = F.slice(
        F.filter("nearest", lambda peer: peer["peer_code"] != col("country_code")),
        1,
        num_peers,
    )
    return (
        salted_join(profiles_df, nearest_df, ["profile"], "country_code")
        .select("country_code", posexplode(peers).alias("position", "peer"))
        .select(
            "country_code",
            (col("position") + 1).alias("peer_no"),
            "peer.peer_code",
            "peer.distance",
        )
    )


def _build_partition_tree(candidates_df: DataFrame, rows_per_cell: int) -> KdTree:
    """Build a k-d tree from a bounded sample. The sample affects only load balancing, never the results."""
    num_rows = candidates_df.count()
    num_cells = min(
        max(
            num_rows // rows_per_cell,
            candidates_df.sparkSession.sparkContext.defaultParallelism,
        ),
        MAX_CELLS,
    )
    fraction = min(num_cells * SAMPLE_PER_CELL / max(num_rows, 1), 0.25)
    sample = (
        candidates_df.select("profile")
        .sample(fraction, seed=0)
        .toArrow()["profile"]
        .to_numpy()
    )
    return _build_kd_tree(np.array(list(sample)), SAMPLE_PER_CELL, itertools.count())


def _build_kd_tree(
    points: np.ndarray, leaf_size: int, cell_ids: Iterator[int]
) -> KdTree:
    """Split at the median of the highest-variance axis until each leaf has at most ``leaf_size`` points or only duplicates."""
    if len(points) <= leaf_size or not np.ptp(points, axis=0).any():
        return next(cell_ids)
    axis = int(np.argmax(np.where(np.ptp(points, axis=0) > 0, points.var(axis=0), -1)))
    values = np.sort(points[:, axis])
    threshold = float(max(values[len(values) // 2], values[values > values[0]][0]))
    is_left = points[:, axis] < threshold
    return (
        axis,
        threshold,
        _build_kd_tree(points[is_left], leaf_size, cell_ids),
        _build_kd_tree(points[~is_left], leaf_size, cell_ids),
    )


def _find_cells_in_radius(
    tree: KdTree, points: np.ndarray, radii: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each cell ID with the row indices of the points that lie in the cell or within their search radius of it."""
    stack = [(tree, np.arange(len(points)), np.zeros_like(points))]
    while stack:
        node, rows, axis_offsets = stack.pop()
        if isinstance(node, int):
            yield node, rows
            continue
        axis, threshold, left, right = node
        offset = points[rows, axis] - threshold
        for child, crosses_split in ((left, offset >= 0), (right, offset < 0)):
            child_offsets = axis_offsets.copy()
            child_offsets[crosses_split, axis] = offset[crosses_split]
            in_range = ~crosses_split | (
                np.linalg.norm(child_offsets, axis=1) <= radii[rows]
            )
            if in_range.any():
                stack.append((child, rows[in_range], child_offsets[in_range]))


def _assign_cells(tree: KdTree, points: np.ndarray) -> np.ndarray:
    cell_ids = np.empty(len(points), dtype=np.int64)
    for cell_id, rows in _find_cells_in_radius(
        tree, points, np.full(len(points), -1.0)
    ):
        cell_ids[rows] = cell_id
    return cell_ids


def _find_nearest_neighbours(
    candidates: np.ndarray, queries: np.ndarray, k: int, radii: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances and indices of each query's ``k`` nearest candidates in the blocks within its search radius.

    If ``radii`` is None, only the query's own block is searched. Missing neighbours have an infinite distance.
    """
    tree = _build_kd_tree(candidates, ROWS_PER_BLOCK, itertools.count())
    blocks = dict(
        _find_cells_in_radius(tree, candidates, np.full(len(candidates), -1.0))
    )
    distances = np.full((len(queries), k), np.inf)
    indices = np.zeros((len(queries), k), dtype=np.int64)
    for block_id, query_rows in _find_cells_in_radius(
        tree, queries, np.full(len(queries), -1.0) if radii is None else radii
    ):
        block = blocks[block_id]
        for rows in np.split(
            query_rows, range(QUERY_BATCH_SIZE, len(query_rows), QUERY_BATCH_SIZE)
        ):
            merged_distances = np.hstack(
                [
                    distances[rows],
                    np.linalg.norm(queries[rows, None] - candidates[block], axis=2),
                ]
            )
            merged_indices = np.hstack(
                [indices[rows], np.broadcast_to(block, (len(rows), len(block)))]
            )
            top_k = np.lexsort((merged_indices, merged_distances))[:, :k]
            distances[rows], indices[rows] = np.take_along_axis(
                merged_distances, top_k, 1
            ), np.take_along_axis(merged_indices, top_k, 1)
    return distances, indices
