"""Train and apply a document quality classifier using gradient-boosted trees over text statistics.

Scores depend only on the text. Scoring is a single pass without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from yearbook.llm.arrays import from_blobs, to_blobs
from yearbook.llm.boosting import BoostingParams, BoostedTrees, fit_boosted_trees
from yearbook.llm.frames import deduplicate_by_doc_id, select_texts
from yearbook.llm.text_statistics import STATISTIC_NAMES, text_statistics


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Train boosted trees on ``labels`` (columns ``doc_id`` and ``quality``, which is 0 or 1).

    Training uses at most ``max_rows`` labelled documents, sampled deterministically by id hash. Only their features,
    about 100 bytes each, are collected to the driver. Labels that are null, not 0 or 1, conflicting or unmatched are
    dropped, and documents are deduplicated by id. With no valid labels, every score is 0.5.
    """
    texts = select_texts(deduplicate_by_doc_id(docs))
    quality = col("quality").cast("double")
    mean_labels = (
        labels.filter(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(quality).alias("quality"))
    )
    valid_labels = mean_labels.filter(quality.isin(0, 1)).join(
        texts.select("doc_id"), "doc_id", "left_semi"
    )
    sample = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    examples = texts.join(broadcast(sample), "doc_id").select(
        "doc_id", "quality", _extract_features("text").alias("row")
    )
    table = examples.toArrow().sort_by("doc_id")
    features = from_blobs(table["row"], np.float32).reshape(-1, len(STATISTIC_NAMES))
    return fit_boosted_trees(features, table["quality"].to_numpy(), params)


def quality_score(model: BoostedTrees, text_col: str = "text") -> Column:
    """Return the probability of label 1 for a text column. Null text is scored as empty, so the result is never null."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(text_statistics(texts)))

    return score(col(text_col).cast("string"))


def classify_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the score is at least ``threshold``), overwriting them if present."""
    scored = docs.withColumn("score", quality_score(model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float = 0.7
) -> DataFrame:
    """Filter to rows that score at least ``threshold``. Each row is scored independently, regardless of its id."""
    return docs.filter(quality_score(model) >= threshold)


def _extract_features(text_col: str) -> Column:
    @arrow_udf("binary")
    def compute_features(texts: pa.Array) -> pa.Array:
        return to_blobs(
            text_statistics(texts).ravel(),
            np.arange(len(texts) + 1) * len(STATISTIC_NAMES),
        )

    return compute_features(text_col)
