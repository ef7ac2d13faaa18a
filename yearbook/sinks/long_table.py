"""Versioned long-format observations table, with appends for new downloads and periodic compaction.

Each change is staged as a new version, validated by row count, and then committed atomically, so an interrupted
or invalid run leaves the table unchanged. The table's folder is a valid input for any job that reads ``observations``.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, size, zeroifnull

from yearbook import storage
from yearbook.errors import IntegrityError, UnsafeLocationError
from yearbook.model import REQUEST_KEYS
from yearbook.operators.groups import with_prefix_sums
from yearbook.operators.history import with_retention_flag
from yearbook.operators.responses import (
    decode_observations,
    listed_once,
    parsed_answers,
    filter_undecodable,
)
from yearbook.sinks.folders import DELTA_KIND, VersionStore, save
from yearbook.sources.catalog import IndicatorCatalog
from yearbook.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

_SCHEMA = f"source_id bigint, record_no int, {SCHEMAS['observations']}"
_COMPACTED_KIND = "compacted"

# Response IDs can repeat across downloads, so the deduplication key also includes the request keys and timestamp.
_RESPONSE_KEYS = ["response_id", *REQUEST_KEYS, "requested_at"]
_STORED_COLUMN_NAMES = {"response_id": "source_id", "requested_at": "fetched_at"}


@dataclass(frozen=True)
class LongTable:
    """The long table stored in ``folder``. It is empty until the first write and assumes a single writer."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        if any(
            name.endswith(".parquet")
            for name in storage.list_names(self.spark, self.folder)
        ):
            raise UnsafeLocationError(
                f"{self.folder} holds plain Parquet; start a new long table with its rows"
            )

    @classmethod
    def for_run(cls, spark: SparkSession, observations: DataFrame) -> LongTable:
        """Create a table unique to this run in the shared folder, seeded with ``observations``."""
        table = cls(spark, storage.new_run_folder(spark, "long_table"))
        table.start_with(observations)
        return table

    @property
    def undecodable_folder(self) -> str:
        """Folder listing the responses that failed to decode in the last append."""
        return f"{self.folder}/undecodable"

    @property
    def _versions(self) -> VersionStore:
        return VersionStore(self.spark, self.folder)

    def start_with(self, observations: DataFrame) -> None:
        """Seed the table with existing observations. Does nothing if it already has a committed version."""
        if not self._versions.latest():
            self._versions.release(self._versions.write(observations, "start").name)

    def read(self) -> DataFrame:
        """Return the current rows with lineage columns ``source_id`` and ``record_no``; seeded rows get ``seq`` and 0."""
        return self._rows(map(self._versions.path, self._versions.current()))

    def archive(self) -> DataFrame:
        """Return the rows archived by compaction."""
        return self._rows(
            self._archive_of(version)
            for version in self._versions.newest_first()
            if _COMPACTED_KIND in version
        )

    def append(
        self, responses: DataFrame, countries: DataFrame, catalog: IndicatorCatalog
    ) -> int:
        """Append the records of new responses for the given countries and indicators, and return the row count added.

        Responses already in the table or its archive are skipped. New rows get ``seq`` values after all existing ones,
        in response order, and use the request timestamp as ``fetched_at``.
        """
        parsed_df = listed_once(
            parsed_answers(responses, "requested_at"), countries, catalog
        )
        save(filter_undecodable(parsed_df), self.undecodable_folder)
        history_df = self.read().unionByName(self.archive())
        existing_keys = (
            history_df.filter(col("record_no") == 1)
            .select("source_id", *REQUEST_KEYS, "fetched_at")
            .toDF(*_RESPONSE_KEYS)
        )
        new_df = parsed_df.filter(size("records") > 0).join(
            existing_keys, _RESPONSE_KEYS, "left_anti"
        )
        with_offsets_df = with_prefix_sums(
            new_df,
            [],
            col("response_id"),
            {"before": size("records")},
            spread_by="response_id",
        )
        new_row_count = with_offsets_df.agg(F.sum(size("records"))).first()[0] or 0
        if not new_row_count and self._versions.latest():
            return 0

        seq = (
            zeroifnull(history_df.agg(F.max("seq")).scalar())
            + col("before")
            + col("record_no")
        )
        observations = decode_observations(
            with_offsets_df, "requested_at", "before"
        ).withColumn("seq", seq)
        version = self._versions.write(
            observations.withColumnsRenamed(_STORED_COLUMN_NAMES).select(
                *history_df.columns
            ),
            DELTA_KIND,
        )
        self._release(
            version.name,
            self.read().unionByName(self._rows([version.location])),
            more_rows=new_row_count,
        )
        log.info("Appended %d rows to %s", new_row_count, self.folder)
        return new_row_count

    def compact(self) -> int:
        """Archive the rows not needed for first, latest or point-in-time values, and return their count."""
        flagged_df = storage.materialize(with_retention_flag(self.read()))
        redundant_df = flagged_df.filter(~col("is_needed")).drop("is_needed")
        if redundant_df.isEmpty():
            return 0
        version = self._versions.write(
            flagged_df.filter("is_needed").drop("is_needed"), _COMPACTED_KIND
        )
        archived_df = save(redundant_df, self._archive_of(version.name))
        self._release(
            version.name,
            self._rows([version.location]).unionByName(archived_df),
            more_rows=0,
        )
        return archived_df.count()

    def _release(self, version: str, result_df: DataFrame, more_rows: int) -> None:
        expected_count = self.read().count() + more_rows
        actual_count = result_df.count()
        if actual_count != expected_count:
            raise IntegrityError(
                f"{self.folder} would account for {actual_count} rows instead of {expected_count}"
            )
        self._versions.release(version)

    def _archive_of(self, version: str) -> str:
        return f"{self.folder}/archive/{version}"

    def _rows(self, folders: Iterable[str]) -> DataFrame:
        df = self.spark.read.schema(_SCHEMA).parquet(*folders)
        return df.withColumns(
            {
                "source_id": coalesce("source_id", "seq"),
                "record_no": zeroifnull("record_no"),
            }
        )
