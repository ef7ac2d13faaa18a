"""Column expressions for text processing. All of them run in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from yearbook.functions.numeric import ColumnLike

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` reads it for every array element."""
    return transform(array(value), lambda x: body(x))[0]


def split_words(text: ColumnLike, pattern: str = WORD_PATTERN) -> Column:
    """Split text into words. Null text gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def word_count(text: ColumnLike) -> Column:
    return size(split_words(text)).cast("long")


def index_range(count: Column) -> Column:
    """Return the integers from 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def shingle_hashes(tokens: Column, width: int) -> Column:
    """Return a 64-bit hash of each shingle of ``width`` consecutive tokens, in order."""

    def hash_shingles(token_array: Column) -> Column:
        starts = index_range(size(token_array) - width + 1)
        return transform(
            starts,
            lambda start: xxhash64(
                *(token_array[start + offset] for offset in range(width))
            ),
        )

    return let(tokens, hash_shingles)


def null_safe_key(value: ColumnLike) -> Column:
    """Return a non-null join key under which nulls match only each other."""
    return coalesce(concat(lit("="), value), lit(""))
