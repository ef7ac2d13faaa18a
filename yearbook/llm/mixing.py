"""Resample the sources of a corpus to match target weights.

A source whose target exceeds its word count is first repeated for as many full epochs as fit. The remainder is a
weighted sample without replacement (Efraimidis and Spirakis): each document gets an exponential key divided by its
quality weight, and documents are selected in key order while the cumulative word count is within budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    exp,
    explode,
    floor,
    isnan,
    least,
    length,
    lit,
    log,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from yearbook.llm.columns import null_safe_key, word_count
from yearbook.llm.frames import deduplicate_by_doc_id
from yearbook.operators.groups import salted_join, with_prefix_sums
from yearbook.storage import materialize

_NON_PROSE_PATTERN = r"[\p{Lu}\p{N}\p{P}\p{S}]"


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``cycle`` round-robin to sources in code point order, null last."""
    sources = with_prefix_sums(
        docs.select("source").distinct(),
        [],
        col("source"),
        {"place": lit(1)},
        None,
        "source",
    )
    weights = lit([float(weight) for weight in cycle])
    return sources.select(
        "source", weights[(col("place") % len(cycle)).cast("int")].alias("weight")
    )


def prose_weight(text_col: str = "text") -> Column:
    """Return a quality weight up to 1 that decays with the fraction of capitals, digits, punctuation and symbols."""
    return exp(
        -5
        * zeroifnull(
            try_divide(
                regexp_count(text_col, lit(_NON_PROSE_PATTERN)), length(text_col)
            )
        )
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in a mix of ``budget_share`` times the corpus word count.

    The budget is split across sources by ``weights`` (columns ``source`` and ``weight``). Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed by weight. ``quality`` is an expression over
    ``docs`` and defaults to ``prose_weight``. The mix is deterministic for a given ``seed``, regardless of partitioning.

    Returns one row per document: ``doc_id``, ``size`` (word count), ``source_size``, ``target``, ``taken`` (words
    contributed to the mix), ``copies`` and ``source``. Each source's total is within half a document of its target.

    Null is treated as a regular source. A source without a positive weight is excluded, and one listed twice uses the
    larger weight. Documents with no words are never selected, and those without a positive quality are sampled last.
    Ties are broken by id. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be at least 1"
        )
    doc_stats = materialize(
        deduplicate_by_doc_id(docs).select(
            col("doc_id").cast("long"),
            "source",
            null_safe_key("source").alias("source_key"),
            word_count("text").alias("size"),
            (prose_weight() if quality is None else quality)
            .cast("double")
            .alias("quality"),
        )
    )
    sort_key = struct(_exponential_key(col("quality"), seed), "doc_id")
    with_offsets = with_prefix_sums(
        doc_stats, ["source_key"], sort_key, {"ahead": "size"}, spread_by="doc_id"
    )
    with_targets = salted_join(
        with_offsets,
        _compute_source_targets(doc_stats, weights, budget_share, max_epochs),
        ["source_key"],
        "doc_id",
    )

    size, target = col("size"), col("target")
    epochs = floor(try_divide(target, "source_size"))
    is_sampled = col("ahead") + size / 2 <= target - epochs * col("source_size")
    copies = when(size > 0, epochs + is_sampled.cast("long")).otherwise(0)
    return with_targets.select(
        "doc_id",
        size,
        "source_size",
        target,
        (copies * size).alias("taken"),
        copies.alias("copies"),
        "source",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document, with all its columns, according to ``copies`` in a plan from ``plan_mix``."""
    sampled_ids = plan.select(
        explode(array_repeat("doc_id", col("copies").cast("int"))).alias("doc_id")
    )
    docs = deduplicate_by_doc_id(docs)
    return docs.join(materialize(sampled_ids), "doc_id").select(docs["*"])


def _exponential_key(quality: Column, seed: int) -> Column:
    uniform = (shiftrightunsigned(xxhash64("doc_id", lit(seed)), 12) + 0.5) / float(
        1 << 52
    )
    return when((quality > 0) & ~isnan(quality), -log(uniform) / quality).otherwise(
        float("inf")
    )


def _compute_source_targets(
    doc_stats: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target by water-filling: its weight times a common scale factor, up to its cap.

    Sources reach their caps in order of size / weight. Assuming that all sources before a given one are capped yields
    a candidate scale factor for the rest, and the true factor is the largest candidate. This avoids iteration,
    regardless of the number of sources.
    """
    valid_weights = weights.filter((col("weight") > 0) & ~isnan("weight"))
    sources = materialize(
        doc_stats.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(
            valid_weights.groupBy(null_safe_key("source").alias("source_key")).agg(
                F.max("weight").cast("double").alias("weight")
            ),
            "source_key",
            "left",
        )
    )
    prefix_sums = with_prefix_sums(
        sources,
        [],
        col("source_size") / col("weight"),
        ahead={"size_ahead": "source_size", "weight_ahead": zeroifnull("weight")},
        totals={"all_sizes": "source_size", "all_weights": zeroifnull("weight")},
        spread_by="source_key",
    )
    remaining_budget = col("all_sizes") * budget_share - col("size_ahead") * max_epochs
    candidate_scale = try_divide(
        remaining_budget, col("all_weights") - col("weight_ahead")
    )
    scale = (
        prefix_sums.filter(col("weight").isNotNull())
        .agg(F.max(candidate_scale))
        .first()[0]
        or 0.0
    )
    target = least(
        zeroifnull("weight") * scale, (col("source_size") * max_epochs).cast("double")
    )
    return sources.select("source_key", "source_size", target.alias("target"))
