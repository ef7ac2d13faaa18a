"""Streaming file sources for the input tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from yearbook.sources.tables import SCHEMAS, TableDirectory, read_table


def read_file_stream(
    spark: SparkSession, table: str, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using the declared schema of ``table``."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_table_as_stream(
    tables: TableDirectory, table: str, feed_folder: str, num_batches: int = 3
) -> DataFrame:
    """Replay a full table as a stream of about ``num_batches`` micro-batches, e.g. to bootstrap a job's state.

    A file source reads whole files, so the table is first split, in order, into evenly sized files in ``feed_folder``.
    """
    spark, df = tables.spark, tables.read(table)
    rows_per_file = math.ceil(
        df.count() / (num_batches * spark.sparkContext.defaultParallelism)
    )
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(feed_folder)
    num_files = len(read_table(spark, table, feed_folder).inputFiles())
    return read_file_stream(
        spark, table, feed_folder, math.ceil(num_files / num_batches)
    )
