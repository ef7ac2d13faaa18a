"""SparkSession setup for the CLI, plus configuration helpers. Library functions work with any session."""

from __future__ import annotations

import contextlib
import math
import sys
from collections.abc import Iterator, Mapping

from pyspark import cloudpickle
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Input feeds compress about 20x, so even a file of a few megabytes is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # One job generates more classes than the default cache size of 100, so loops and later jobs would recompile them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Capturing the call site of every column expression dominates planning time for wide panels.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("yearbook").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextlib.contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply Spark SQL settings within a ``with`` block and restore the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return the task count that splits ``total_size`` into at most ``max_per_task`` each, and uses every core."""
    return max(
        math.ceil(total_size / max_per_task), spark.sparkContext.defaultParallelism
    )


def override_scan_splits(
    spark: SparkSession, num_splits: int
) -> contextlib.AbstractContextManager[None]:
    """Temporarily split file scans into about ``num_splits`` partitions, unless the session already uses more."""
    config_key = "spark.sql.files.minPartitionNum"
    current_splits = int(
        spark.conf.get(config_key, None) or spark.sparkContext.defaultParallelism
    )
    return temporary_settings(
        spark, {config_key: str(num_splits)} if num_splits > current_splits else {}
    )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so that executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
