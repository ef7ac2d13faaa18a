"""Raw file I/O: CSV catalogs, JSON Lines responses and line-based text exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from yearbook.operators.groups import with_rank
from yearbook.operators.panel import conform_columns
from yearbook.sinks.folders import get_overwrite_writer
from yearbook.sources.tables import SCHEMAS, read_table

_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"}


def read_catalog(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the ``countries`` or ``indicators`` catalog from Parquet or from a ``.csv`` file with a header.

    A CSV file requires only the code and name columns. If ``ordinal`` is missing, it is derived from line order.
    """
    if not path.endswith(".csv"):
        return read_table(spark, name, path)
    df = spark.read.csv(path, header=True, escape='"', multiLine=True, mode="FAILFAST")
    schema = StructType.fromDDL(SCHEMAS[name])
    conform_columns(df, schema.names[:2])
    if "ordinal" not in df.columns:
        df = df.withColumn("ordinal", monotonically_increasing_id())
    return df.select(
        *(
            (col(field.name) if field.name in df.columns else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )


def write_responses_jsonl(responses: DataFrame, folder: str) -> None:
    """Write responses as a folder of JSON Lines files, the format that other tools deliver."""
    get_overwrite_writer(responses, folder).options(**_JSON_OPTIONS).json(folder)


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read JSON Lines responses. A malformed line fails the job; a malformed body within a valid line does not."""
    return (
        spark.read.schema(SCHEMAS["api_responses"])
        .options(mode="FAILFAST", **_JSON_OPTIONS)
        .json(folder)
    )


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read text files of any size as the ``export_lines`` table: each line with its file name and line number."""
    lines = spark.read.text(folder, lineSep="\n").select(
        "_metadata.file_name",
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line"),
    )
    position = struct("split", "read_order")
    numbered = with_rank(
        lines, "line_no", ["file_name"], position, spread_by="read_order", dtype="long"
    )
    return numbered.select("file_name", "line_no", "line")
