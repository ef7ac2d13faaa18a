"""Read the tables in a corpus directory with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``corpus_dir``. The table can be a single file or a directory of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{corpus_dir}/{name}.parquet")
