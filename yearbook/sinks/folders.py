"""Output folders: plain folders that jobs overwrite, and versioned folders with atomic commits."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import when

from yearbook import storage
from yearbook.errors import UnsafeLocationError
from yearbook.session import temporary_settings

_SPARK_OUTPUT_PREFIXES = (
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    "outcome=",
)

# A task falls back to sorting by partition once this many files are open, so the limit must exceed the two outcomes.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

# Commit markers are grouped into subfolders, so a long-running stream does not list them all on every micro-batch.
COMMITS_PER_FOLDER = 128

DELTA_KIND = "changes"


def get_overwrite_writer(df: DataFrame, folder: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise if ``folder`` contains anything other than Spark output."""
    for name in storage.list_names(df.sparkSession, folder):
        if not name.startswith(_SPARK_OUTPUT_PREFIXES):
            raise UnsafeLocationError(
                f"Refusing to overwrite {folder}: {name} is not the output of a job"
            )
    return df.write.mode("overwrite")


def save(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with ``df`` as Parquet, and return a DataFrame that reads the written files."""
    get_overwrite_writer(df, folder).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def save_with_quarantine(df: DataFrame, is_valid: Column, folder: str) -> DataFrame:
    """Write ``df`` in a single pass to the Parquet partitions ``outcome=passed`` and ``outcome=quarantined``.

    Each task writes to both partitions concurrently, so its memory use does not grow with the row count.
    Returns both partitions as read back. Filtering on ``outcome`` prunes the other partition.
    """
    labelled_df = df.withColumn(
        "outcome", when(is_valid, "passed").otherwise("quarantined")
    )
    with temporary_settings(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        get_overwrite_writer(labelled_df, folder).partitionBy("outcome").parquet(folder)
    return df.sparkSession.read.schema(labelled_df.schema).parquet(folder)


@dataclass(frozen=True)
class VersionStore:
    """Immutable Parquet versions that become visible only once committed. Assumes a single writer.

    A version is either a full snapshot or, if its kind is ``DELTA_KIND``, a delta on top of earlier versions.
    An interrupted job leaves an uncommitted folder, which readers ignore.
    """

    spark: SparkSession
    folder: str

    def newest_first(self) -> Iterator[str]:
        """Yield the names of committed versions, newest first. Older commit markers are listed lazily."""
        for marker_folder in reversed(
            storage.list_names(self.spark, f"{self.folder}/_released")
        ):
            yield from reversed(
                storage.list_names(
                    self.spark, f"{self.folder}/_released/{marker_folder}"
                )
            )

    def latest(self) -> str | None:
        return next(self.newest_first(), None)

    def current(self) -> list[str]:
        """Return the versions that make up the current table: the latest snapshot and later deltas, oldest first."""
        versions = []
        for version in self.newest_first():
            versions.append(version)
            if version.split("_")[1] != DELTA_KIND:
                break
        return versions[::-1]

    def next_number(self) -> int:
        return _parse_version_number(self.latest() or "0") + 1

    def path(self, version: str) -> str:
        return f"{self.folder}/{version}"

    def write(
        self, df: DataFrame, kind: str, *partition_by: str
    ) -> storage.ManagedFolder:
        """Write the next version, labelled ``kind``, without committing it. The folder name is the version name."""
        version = storage.ManagedFolder(
            self.spark, self.folder, f"{self.next_number():09d}_{kind}"
        )
        df.write.mode("append").partitionBy(*partition_by).parquet(version.location)
        return version

    def release(self, version: str) -> None:
        storage.touch(
            self.spark,
            f"{self.folder}/_released/{_parse_version_number(version) // COMMITS_PER_FOLDER:09d}/{version}",
        )


def _parse_version_number(version: str) -> int:
    return int(version.partition("_")[0])
