"""Remove boilerplate lines that repeat across a host's documents, and reject documents with too little content left.

Menus, footers and consent banners recur on the pages of one host, while content does not. Only DataFrame functions are
used. Lines are shuffled as hashes; full texts are shuffled only if the caller selects the cleaned ``text`` column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count_distinct,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from yearbook.llm.columns import (
    WORD_PATTERN,
    null_safe_key,
    let,
    shingle_hashes,
    word_count,
    split_words,
)
from yearbook.llm.frames import deduplicate_by_doc_id, staging, select_texts
from yearbook.operators.groups import salted_join
from yearbook.storage import materialize

_SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate detection and document filtering.

    A line is boilerplate if it appears in more than ``line_documents``, and more than ``line_share``, of its host's
    documents. A document is depleted if boilerplate removal leaves fewer than ``min_words`` words, or less than
    ``min_kept_share`` of its words. It fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words fall in a window of ``repeat_window`` words that repeats within the document.
    """

    line_documents: int = 5
    line_share: float = 0.005
    min_words: int = 10
    min_kept_share: float = 0.3
    repeat_window: int = 5
    max_repeat_percent: int = 20


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics, remove boilerplate and flag failing documents. Lines are counted per ``host_col`` value.

    Returns one row per document with ``doc_id``; the metrics ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words`` of the original text; ``base_failed`` (fails the base rules) and ``kept``
    (neither failed nor ``depleted``); ``n_removed_lines``, ``n_removed_words`` and the cleaned ``text``.

    Line comparison ignores case, whitespace, punctuation and numeric values, and each document counts once per line.
    Blank lines and lines exactly at a threshold are kept. Null text is treated as empty and fails. Null is treated as
    a regular host. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    docs = deduplicate_by_doc_id(docs)
    with_metrics = select_texts(docs).select(
        "*", inline(array(_compute_metrics("text", thresholds.repeat_window)))
    )
    with_boilerplate = with_metrics.join(
        _find_boilerplate(docs, host_col, thresholds), "doc_id", "left"
    )

    n_words = col("n_words")
    removed_words = zeroifnull("n_removed_words")
    removed_lines = coalesce("removed_lines", array().cast("array<int>"))
    base_failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    min_remaining_words = greatest(
        n_words * thresholds.min_kept_share, lit(thresholds.min_words)
    )
    depleted = (removed_words > 0) & (n_words - removed_words < min_remaining_words)
    return with_boilerplate.select(
        *(name for name in with_metrics.columns if name != "text"),
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        depleted.alias("depleted"),
        size(removed_lines).cast("long").alias("n_removed_lines"),
        removed_words.alias("n_removed_words"),
        let(
            _split_lines("text"), lambda lines: _remove_lines(lines, removed_lines)
        ).alias("text"),
    )


def _find_boilerplate(
    docs: DataFrame, host_col: str, thresholds: QualityThresholds
) -> DataFrame:
    """Return ``doc_id``, ``removed_lines`` (line indices) and ``n_removed_words`` for documents with boilerplate."""
    with staging(docs.sparkSession, "quality_rules") as stage:
        host_key = xxhash64(null_safe_key(col(host_col).cast("string"))).alias("host")
        indexed_lines = docs.select(
            "doc_id", host_key, posexplode(_split_lines("text")).alias("number", "line")
        )
        line_key = xxhash64(_normalise_line("line")).alias("line")
        hashed_lines = stage(
            indexed_lines.select(
                "doc_id",
                "host",
                "number",
                line_key,
                word_count("line").alias("n_words"),
            )
        )
        lines = hashed_lines.filter(col("n_words") > 0)

        doc_frequencies = lines.groupBy("host", "line").agg(
            count_distinct("doc_id").alias("holders")
        )
        recurring_lines = stage(
            doc_frequencies.filter(col("holders") > thresholds.line_documents)
        )
        host_sizes = docs.groupBy(host_key).agg(F.count("*").alias("host_size"))
        frequent_lines = salted_join(recurring_lines, host_sizes, ["host"], "line")
        frequent_lines = frequent_lines.filter(
            col("holders") > thresholds.line_share * col("host_size")
        )

        removed_by_doc = salted_join(
            lines, frequent_lines, ["host", "line"], "doc_id"
        ).groupBy("doc_id")
        return materialize(
            removed_by_doc.agg(
                collect_list("number").alias("removed_lines"),
                F.sum("n_words").alias("n_removed_words"),
            )
        )


def _split_lines(text_col: str) -> Column:
    return split(text_col, "\n")


def _normalise_line(line_col: str) -> Column:
    return regexp_replace(
        regexp_replace(lower(line_col), r"[\s\p{Z}\p{P}]+", ""), "[0-9]+", "0"
    )


def _remove_lines(lines: Column, indices: Column) -> Column:
    kept_indices = array_except(sequence(lit(0), size(lines) - 1), indices)
    return array_join(transform(kept_indices, lambda index: lines[index]), "\n")


def _compute_metrics(text_col: str, window: int) -> Column:
    non_blank_lines = F.filter(
        _split_lines(text_col), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_metrics(tokens: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": regexp_count(text_col, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(non_blank_lines, _count_duplicates),
            "n_repeat_words": let(
                shingle_hashes(tokens, window),
                lambda hashes: _count_words_in_repeated_windows(hashes, window),
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(split_words(text_col), build_metrics)


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _count_words_in_repeated_windows(hashes: Column, window: int) -> Column:
    """Count the words covered by windows with a duplicate hash. Sorting by hash makes duplicates adjacent."""

    def find_repeated_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return (entry.hash == get(sorted_entries, index - 1).hash) | (
                entry.hash == get(sorted_entries, index + 1).hash
            )

        return sort_array(F.filter(sorted_entries, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, index: least(start - get(starts, index - 1), lit(window)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    entries = transform(
        hashes, lambda value, start: struct(value.alias("hash"), start.alias("start"))
    )
    return when(_count_duplicates(hashes) == 0, 0).otherwise(
        let(let(sort_array(entries), find_repeated_starts), count_covered_words)
    )
