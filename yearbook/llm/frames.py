"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import contextlib
import math
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    octet_length,
    struct,
    to_json,
)

from yearbook.operators.groups import salted_join
from yearbook.session import get_shuffle_partitions, temporary_settings
from yearbook.storage import scratch_folder, generate_unique_name

Stage = Callable[[DataFrame], DataFrame]

BROADCAST_ROWS = 1_000_000

# Once a DataFrame is staged, its shuffle files are never read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, dropping null ids and keeping the duplicate whose text sorts last.

    The ids are checked for duplicates first, so a corpus with unique ids is not shuffled.
    """
    valid_docs = docs.filter(col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return valid_docs
    nested_docs = valid_docs.select("doc_id", struct("*").alias("row"))
    max_row = max_by("row", struct("row.text", to_json("row")))
    return nested_docs.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that tasks expect, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )


def estimate_num_partitions(
    docs: DataFrame, bytes_per_partition: int, at_least: int | None = None
) -> int:
    """Estimate the number of partitions needed to hold ``bytes_per_partition`` of text each.

    The minimum is ``at_least``, which defaults to the number of shuffle partitions.
    """
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    return max(
        at_least or get_shuffle_partitions(docs.sparkSession),
        math.ceil(total_bytes / bytes_per_partition),
    )


def join_lookup_table(
    df: DataFrame,
    table: DataFrame,
    keys: list[str],
    table_size: int,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table with at most ``table_size`` small entries.

    The table is broadcast if it is small enough. Otherwise skewed keys are salted using the first column of ``df``.
    """
    if table_size <= BROADCAST_ROWS:
        return df.join(broadcast(table), keys, how)
    return salted_join(df, table, keys, df.columns[0], how)


@contextlib.contextmanager
def staging(spark: SparkSession, job: str) -> Iterator[Stage]:
    """Yield a function that writes a DataFrame to the shared scratch folder as Parquet and reads it back.

    Staged data survives executor loss, and downstream steps read only the columns they need. The tables are deleted
    when the context exits, so any result used afterwards must be checkpointed first.
    """
    with scratch_folder(spark, job) as folder:

        def stage(df: DataFrame) -> DataFrame:
            path = f"{folder}/{generate_unique_name('step')}"
            with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
                df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield stage
