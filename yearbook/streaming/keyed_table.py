"""A merge-on-read table that streaming jobs upsert into."""

from __future__ import annotations

import bisect
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from yearbook import storage
from yearbook.session import get_shuffle_partitions, temporary_settings
from yearbook.sinks.folders import DELTA_KIND, VersionStore

# Values of ``cluster_by`` are hashed into this many slots. Each partition of a version holds a range of slots.
NUM_HASH_SLOTS = 65_536

# Micro-batches of a stateful stream run with adaptive query execution disabled, so Spark would ignore rebalance hints.
_REBALANCE_CONF = {"spark.sql.adaptive.enabled": "true"}


class KeyedTable:
    """A table with one row per key, stored as a snapshot plus subsequent deltas.

    An upsert writes only the changed rows, and deltas are compacted into a new snapshot every ``max_changes``
    upserts. Among rows with the same key, the lowest ``precedence`` wins, with ties going to the latest version.
    Upserts are idempotent, so replaying a batch after a restart is safe.

    A row matching the SQL condition ``withdrawn`` is a tombstone that deletes its key. If ``cluster_by`` names one of
    the keys, files are partitioned so that :meth:`read_matching` can prune most of them. A version written by this
    instance is deleted once two newer snapshots exist, which gives active readers time to finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        max_changes: int = 16,
        withdrawn: str = "false",
        cluster_by: str | None = None,
    ) -> None:
        self._spark = spark
        self._versions = VersionStore(spark, folder)
        self._schema = f"{schema}, _version int"
        self._keys = keys
        self._precedence = precedence
        self._max_changes = max_changes
        self._withdrawn = withdrawn
        self._cluster_by = cluster_by
        self._written: list[storage.ManagedFolder] = []

    def upsert(self, changes: DataFrame) -> DataFrame:
        """Upsert ``changes``, which must have at most one row per key, and return the rows as written."""
        current_versions = self._versions.current()
        if len(current_versions) >= self._max_changes:
            self._append(self.read(), "snapshot")
            while self._written[0].name < current_versions[0]:
                self._written.pop(0).remove()
        return self._scan([self._append(changes, DELTA_KIND)]).drop("_version")

    def read(self) -> DataFrame:
        return self._merged(
            self._scan(map(self._versions.path, self._versions.current()))
        )

    def read_matching(self, lookup_keys: DataFrame) -> DataFrame:
        """Read the rows that match ``lookup_keys``, whose columns must be key columns and include ``cluster_by``.

        Partitions that cannot match are pruned, and non-matching rows are dropped before versions are merged.
        """
        slots = sorted(
            slot for (slot,) in lookup_keys.select(self._slot()).distinct().collect()
        )

        def contains_matching_slot(name: str) -> bool:
            start, end = map(int, name.removeprefix("slots=").split("-"))
            return bisect.bisect_left(slots, start) < bisect.bisect_left(slots, end)

        folders = (
            f"{version}/{name}"
            for version in map(self._versions.path, self._versions.current())
            for name in storage.list_names(self._spark, version)
            if name.startswith("slots=") and contains_matching_slot(name)
        )
        return self._merged(
            self._scan(folders).join(lookup_keys, lookup_keys.columns, "left_semi")
        )

    def _slot(self) -> Column:
        return pmod(xxhash64(self._cluster_by), lit(NUM_HASH_SLOTS))

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*self._keys).orderBy(
            *self._precedence, desc("_version")
        )
        deduplicated = df.withColumn("_place", row_number().over(window)).filter(
            col("_place") == 1
        )
        return deduplicated.filter(~expr(self._withdrawn)).drop("_version", "_place")

    def _append(self, df: DataFrame, kind: str) -> str:
        df = df.withColumn("_version", lit(self._versions.next_number()))
        version = (
            self._write_clustered(df, kind)
            if self._cluster_by
            else self._versions.write(df, kind)
        )
        self._versions.release(version.name)
        self._written.append(version)
        return version.location

    def _write_clustered(self, df: DataFrame, kind: str) -> storage.ManagedFolder:
        """Write a version partitioned by slot range, rebalancing first so tasks don't each write to every partition.

        A skewed partition is still split across several tasks.
        """
        range_size = math.ceil(NUM_HASH_SLOTS / get_shuffle_partitions(self._spark))
        range_start = self._slot() - self._slot() % range_size
        with temporary_settings(df.sparkSession, _REBALANCE_CONF):
            rebalanced = df.withColumn(
                "slots", concat_ws("-", range_start, range_start + range_size)
            ).hint("rebalance", "slots")
            return self._versions.write(rebalanced, kind, "slots")
