"""Read and write the panel and the reporting view as folders of CSV part files, written in parallel."""

from __future__ import annotations

import itertools
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    spark_partition_id,
    when,
)

from yearbook import storage
from yearbook.functions.csv_text import CRLF_RECORD_PATTERN
from yearbook.model import MEASURES
from yearbook.operators.reporting import export_lines, parse_export
from yearbook.sinks.folders import get_overwrite_writer, save_with_quarantine
from yearbook.sources.tables import panel_schema

LINES_PER_FILE = 100_000

_PART_FILE_PATTERN = re.compile(r"part-([0-9]+)-.*[-.]c([0-9]+)\.txt")

# Escape quotes by doubling them (RFC 4180), and preserve leading and trailing whitespace in names.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(panel: DataFrame, folder: str) -> None:
    """Overwrite the panel CSV, with a header in each file, no index column and unrounded numbers."""
    get_overwrite_writer(panel, folder).options(
        maxRecordsPerFile=LINES_PER_FILE, **_CSV_OPTIONS
    ).csv(folder)


def read_csv(
    spark: SparkSession, folder: str, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Read a panel CSV. ``nullValue`` is a sentinel that no file contains, so empty names are not read as null."""
    reader = spark.read.schema(panel_schema(measures))
    return reader.options(
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        nullValue="\0",
        **_CSV_OPTIONS,
    ).csv(folder)


def export_view(
    stored_df: DataFrame, folder: str, lines_per_file: int = LINES_PER_FILE
) -> None:
    """Overwrite the reporting view export: headerless UTF-8 with CRLF line endings, globally sorted across files.

    Each file is named after its zero-padded first line number, so sorting by file name gives line order. Spark's
    default file names do not guarantee this, because their counters can exceed the padding width.
    """
    spark = stored_df.sparkSession
    lines_df = storage.materialize(export_lines(stored_df))
    partition_sizes = dict(lines_df.groupBy(spark_partition_id()).count().collect())
    partition_offsets = dict(
        zip(
            sorted(partition_sizes),
            itertools.accumulate(
                map(partition_sizes.get, sorted(partition_sizes)), initial=1
            ),
        )
    )
    get_overwrite_writer(lines_df, folder).options(
        maxRecordsPerFile=lines_per_file
    ).text(folder, lineSep="\r\n")
    for part_match in filter(
        None, map(_PART_FILE_PATTERN.fullmatch, storage.list_names(spark, folder))
    ):
        # Spark writes a file for the first partition even if it is empty, in which case it has no offset.
        first_line = (
            partition_offsets.get(int(part_match[1]), 0)
            + int(part_match[2]) * lines_per_file
        )
        storage.rename(
            spark, f"{folder}/{part_match[0]}", f"{folder}/part-{first_line:019d}.csv"
        )


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :func:`export_view` without a shuffle, numbering lines across files in ``line_no``.

    Quoted names may contain line breaks, so each file is read whole and immediately exploded into records.
    The export limits the file size.
    """
    first_line = regexp_extract(
        "_metadata.file_name", r"^part-([0-9]{19})\.csv$", 1
    ).cast("long")
    files_df = spark.read.text(folder, wholetext=True).select(
        first_line.alias("first_line"), "value"
    )
    exploded_lines = posexplode(
        regexp_extract_all("value", lit(CRLF_RECORD_PATTERN), 1)
    ).alias("position", "line")
    return files_df.select("first_line", exploded_lines).selectExpr(
        "first_line + position AS line_no", "line"
    )


def import_view(lines_df: DataFrame, folder: str) -> DataFrame:
    """Write valid export lines as a typed table, quarantine invalid ones with their raw text, and return both."""
    is_valid = col("line_status") == "ok"
    parsed_df = parse_export(lines_df).withColumn("line", when(~is_valid, col("line")))
    return save_with_quarantine(parsed_df, is_valid, folder).drop("line", "outcome")
