"""Partition sets into tiles of bounded size without separating any similar pair.

A cell is a connected component of sets linked by their rarest shingles, so similar sets are always in the same cell.
Small cells are packed into shared tiles. A large cell is split into blocks, and each pair of blocks forms a tile.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from yearbook.llm.columns import index_range
from yearbook.llm.components import connected_components
from yearbook.llm.count_tree import BOTH_SIDES, LEFT, RIGHT, meets_jaccard_threshold
from yearbook.llm.frames import Stage
from yearbook.operators.groups import with_group_stats
from yearbook.session import get_shuffle_partitions

# A set's load is its shingle count, at least MIN_SET_LOAD. Tiles target an even share of the total load, clamped to
# [MIN_TILE_LOAD, DEFAULT_TILE_LOAD], and grow towards MAX_TILE_LOAD once their cell has a tile for every partition.
MIN_SET_LOAD = 500
MIN_TILE_LOAD = 20_000
DEFAULT_TILE_LOAD = 200_000
MAX_TILE_LOAD = 2_000_000

TILE_KEYS = ("cell", "tile_row", "tile_column")

_MEMBER_COLUMNS = ("leader", "is_hub", "copies", "shingles")


@dataclass(frozen=True)
class Cells:
    """Distinct ``sets``, and the cell ``members`` among them: the candidates that may be similar to another set.

    A cell's ``hub`` is its most representative member. A member is *settled* once it is known to be connected to the
    hub, and its ``leader`` is then the smallest settled node. An *open* (unsettled) member is its own leader. Each
    member row includes the total load of its cell's open members and of its settled members.
    """

    sets: DataFrame
    members: DataFrame
    total_load: int
    largest_load: int

    @classmethod
    def of(cls, sets: DataFrame, threshold: Fraction, stage: Stage) -> Cells:
        """Build cells from ``sets``: ``node``, ``copies``, ``shingles`` and the columns from ``find_rarest_shingles``.

        Applies a positional filter: the overlap of two sets is limited to their first shared shingle and those after
        it. A set is not linked through a shingle if that bound misses the threshold even against the smallest set
        containing the shingle.
        """
        size = col("n_shingles")
        min_overlap = col("least_overlap")
        postings = sets.select(
            "*", posexplode("rarest").alias("place", "shingle")
        ).select(
            "node",
            "shingle",
            size,
            (min_overlap + F.size("rarest") - 1 - col("place")).alias("remaining"),
        )
        candidate_edges = with_group_stats(
            postings,
            ["shingle"],
            {"root": (F.min, "node"), "smallest": (F.min, size)},
            "node",
        )
        edges = candidate_edges.filter(
            meets_jaccard_threshold(col("remaining"), size + col("smallest"), threshold)
        )
        cells = (
            connected_components(edges, stage)
            .withColumnRenamed("root", "cell")
            .join(sets, "node")
        )
        num_unique_shingles = size - min_overlap + 1 - F.size("rarest")
        hub_priority = struct(
            (-num_unique_shingles).alias("conformity"),
            col("rarest")[0].alias("rarest"),
            "copies",
            "node",
        )
        with_load = cells.withColumns(
            {"load": greatest(size, lit(MIN_SET_LOAD)), "typicality": hub_priority}
        )
        members = stage(_with_cell_totals(with_load, lit(False)))
        total_load, largest_load = members.agg(
            F.sum("load"), F.max("open_load")
        ).first()
        return cls(sets, members, total_load or 0, largest_load or 0)

    @property
    def tile_load(self) -> int:
        return min(
            max(self.total_load // self._partitions, MIN_TILE_LOAD), DEFAULT_TILE_LOAD
        )

    @property
    def _partitions(self) -> int:
        return get_shuffle_partitions(self.members.sparkSession)

    def settled_by(
        self, join_fn: Callable[[DataFrame], DataFrame], stage: Stage
    ) -> Cells:
        """Split large cells into tiles that each contain the hub, and mark members ``join_fn`` links to it as settled."""
        if self.largest_load <= self.tile_load:
            return self
        is_large = col("open_load") > self.tile_load
        large_cell_sets = self.sets.join(self.members.filter(is_large), "node")
        num_blocks = ceil(col("open_load") / self.tile_load)
        block_ids = when(col("is_hub"), index_range(num_blocks)).otherwise(
            array(pmod(xxhash64("node"), num_blocks))
        )
        tiled_sets = large_cell_sets.withColumn(
            "tile_row", explode(block_ids)
        ).withColumn("tile_column", col("tile_row"))
        matches = join_fn(
            tiled_sets.select(
                *TILE_KEYS, lit(BOTH_SIDES).alias("side"), *_MEMBER_COLUMNS
            )
        )
        flagged_members = self.members.join(
            matches.filter("reaches_hub").select("node", "reaches_hub"), "node", "left"
        )
        is_settled = coalesce("reaches_hub", col("is_hub") & is_large)
        return replace(
            self, members=stage(_with_cell_totals(flagged_members, is_settled))
        )

    def tiles(self) -> DataFrame:
        """Assign sets to tiles so that each pair in a cell is compared exactly once, unless both are settled."""
        num_open_blocks = self._pieces("open_load")
        num_settled_blocks = self._pieces("settled_load")
        is_settled = col("is_settled")
        node_hash = xxhash64("node")
        num_blocks = num_open_blocks + num_settled_blocks
        block_id = when(
            is_settled, num_open_blocks + pmod(node_hash, num_settled_blocks)
        ).otherwise(pmod(node_hash, num_open_blocks))
        assignments = self.sets.join(
            self.members.filter(col("open_load") > 0), "node"
        ).select(
            *_MEMBER_COLUMNS,
            "cell",
            (num_blocks == 1).alias("is_small"),
            block_id.alias("piece"),
            explode(
                index_range(when(is_settled, num_open_blocks).otherwise(num_blocks))
            ).alias("other"),
        )
        is_small = col("is_small")
        block = col("piece")
        other_block = col("other")
        shared_tile = pmod(
            xxhash64("cell"),
            lit(max(self._partitions, self.total_load // self.tile_load)),
        )
        return assignments.select(
            when(is_small, shared_tile).otherwise(col("cell")).alias("cell"),
            when(is_small, -1).otherwise(least(block, other_block)).alias("tile_row"),
            greatest(block, other_block).alias("tile_column"),
            when(block == other_block, BOTH_SIDES)
            .when(block < other_block, LEFT)
            .otherwise(RIGHT)
            .alias("side"),
            *_MEMBER_COLUMNS,
        )

    def _pieces(self, load_col: str) -> Column:
        target_blocks = least(
            ceil(col(load_col) / self.tile_load),
            lit(math.isqrt(2 * self._partitions) + 1),
        )
        return greatest(target_blocks, ceil(2 * col(load_col) / MAX_TILE_LOAD))


def _with_cell_totals(members: DataFrame, is_settled: Column) -> DataFrame:
    flagged_members = members.select(
        "node", "cell", "load", "typicality", is_settled.alias("is_settled")
    )
    load, settled = col("load"), col("is_settled")
    aggregations = {
        "open_load": (F.sum, when(settled, 0).otherwise(load)),
        "settled_load": (F.sum, when(settled, load).otherwise(0)),
        "leader": (F.min, when(settled, col("node"))),
        "hub": (F.max, "typicality"),
    }
    leader = when(settled, col("leader")).otherwise(col("node"))
    is_hub = col("node") == col("hub.node")
    return with_group_stats(
        flagged_members, ["cell"], aggregations, "node"
    ).withColumns({"leader": leader, "is_hub": is_hub})
