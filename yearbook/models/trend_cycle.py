"""Trend-cycle decomposition of GDP with the Hodrick-Prescott (1997) filter, allowing for missing years."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    inline,
    map_from_entries,
    pandas_udf,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
)

from yearbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

ANNUAL_HP_LAMBDA = 100.0


def decompose_gdp_trend_cycle(
    panel_df: DataFrame, smoothing: float = ANNUAL_HP_LAMBDA, min_points: int = 5
) -> DataFrame:
    """Compute trend GDP and the GDP-to-trend ratio for each year from a country's first to last positive GDP.

    Each country's series is collected into one short array, so the UDF can process a whole Arrow batch at once.
    """

    @pandas_udf("array<double>")
    def hp_trend_udf(gdp_arrays: pd.Series) -> pd.Series:
        trends = np.empty(len(gdp_arrays), dtype=object)
        for row_indices in gdp_arrays.groupby(gdp_arrays.map(len)).indices.values():
            for row_index, smoothed in zip(
                row_indices,
                np.exp(
                    _apply_hp_filter(
                        np.log(np.stack(gdp_arrays.iloc[row_indices])), smoothing
                    )
                ),
            ):
                trends[row_index] = smoothed
        return pd.Series(trends)

    series_df = (
        panel_df.where(col("gdp_usd") > 0)
        .groupBy("country_code")
        .agg(
            sequence(F.min("year"), F.max("year")).alias("year"),
            map_from_entries(collect_list(struct("year", "gdp_usd"))).alias("known"),
        )
        .where(size("known") >= max(min_points, 2))
        .withColumn(
            "gdp_usd", transform("year", lambda year: try_element_at("known", year))
        )
        .withColumn("trend_usd", hp_trend_udf("gdp_usd"))
    )
    yearly_df = series_df.select(
        "country_code", inline(arrays_zip("year", "gdp_usd", "trend_usd"))
    )
    return yearly_df.withColumn("cycle_ratio", try_divide("gdp_usd", "trend_usd"))


def _apply_hp_filter(log_values: np.ndarray, smoothing: float) -> np.ndarray:
    """Solve the HP filter's normal equations for equal-length series, one per row. NaNs get zero weight."""
    length = log_values.shape[1]
    is_observed = ~np.isnan(log_values)
    second_diff = np.diff(np.eye(length), n=2, axis=0)
    normal_matrices = smoothing * second_diff.T @ second_diff + is_observed[
        :, :, None
    ] * np.eye(length)
    row_means = np.nanmean(log_values, axis=1, keepdims=True)
    return (
        row_means
        + np.linalg.solve(
            normal_matrices,
            np.where(is_observed, log_values - row_means, 0.0)[:, :, None],
        )[:, :, 0]
    )
