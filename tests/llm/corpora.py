"""Helpers for building small test corpora. All text is synthetic, and low-quality samples are corrupted on purpose."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.building import make_df

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "row count size weight copies quality score predicted shard slot bucket host line start length node root "
    "n_words component_id item_id source_key _salt _key a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï cöde \U0001f600 \x00 ΣΊΣΥΦΟΣ x",
    "y" * 70_000,
]


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random words. Apart from a few short words, different seeds do not overlap."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu pe ra si to vu we xé zy".split()
    return [
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 3, 4, 6])))
        for _ in range(num_words)
    ]


def text(seed: int, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def replace_random_words(words: list[str], seed: int, num_edits: int) -> str:
    """Join ``words`` into a string, replacing ``num_edits`` of them at random positions."""
    edit_positions = set(random.Random(seed).sample(range(len(words)), num_edits))
    return " ".join(
        f"edit{seed}x{pos}" if pos in edit_positions else word
        for pos, word in enumerate(words)
    )


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text[, source])`` rows, adding all ``CONFLICTING_COLUMNS``."""
    docs = make_df(spark, "doc_id long, text string, source string", rows).repartition(
        3
    )
    return docs.select(
        "*",
        *(create_map(lit(1), lit(name)).alias(name) for name in CONFLICTING_COLUMNS),
    )


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row.pop("doc_id"): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def run_sql_on_documents(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir}/documents.parquet')"
        )
        return pa.table(connection.sql(query))
