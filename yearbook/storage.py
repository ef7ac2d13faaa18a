"""Shared storage utilities: working folders, checkpoints and folder listings on any Hadoop file system."""

from __future__ import annotations

import contextlib
import functools
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from yearbook.errors import UnsafeLocationError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as the cluster names it in ``spark.checkpoint.dir``.

    Only a single-machine session may fall back on a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_single_process(spark):
        raise UnsafeLocationError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return _get_local_temp_folder()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver process. This is false for ``local-cluster``."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@functools.cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="yearbook-")


def generate_unique_name(prefix: str) -> str:
    """Generate a name that is unique across runs and valid for both folders and tables."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def new_run_folder(spark: SparkSession, job: str) -> str:
    """Return a unique output path in the shared folder for one run of ``job``."""
    return f"{get_shared_folder(spark)}/{generate_unique_name(job)}"


class ManagedFolder:
    """A uniquely named folder created by this run. The library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = generate_unique_name(prefix)
        self.location = f"{parent}/{self.name}"
        self._file_system, self._path = _get_fs_and_path(spark, self.location)
        self._file_system.mkdirs(self._path)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)


@contextlib.contextmanager
def scratch_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """Create a temporary folder under the shared folder and delete it when the context exits."""
    folder = ManagedFolder(spark, get_shared_folder(spark), f"{job}_scratch")
    try:
        yield folder.location
    finally:
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a reliable checkpoint, which survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly in ``folder``, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def is_folder(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.isDirectory(path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file and any missing parent folders."""
    fs, path = _get_fs_and_path(spark, location)
    fs.createNewFile(path)


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename a file within the same file system."""
    fs, path = _get_fs_and_path(spark, location)
    if not fs.rename(path, _get_fs_and_path(spark, new_location)[1]):
        raise OSError(f"Could not rename {location} to {new_location}")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI. A catalog would resolve a relative path against its warehouse."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
