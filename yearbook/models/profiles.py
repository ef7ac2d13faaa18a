"""Standardised feature vectors for comparing countries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, collect_list, sort_array, stddev_pop, when

from yearbook.functions.aggregates import has_variation
from yearbook.functions.numeric import median_of_sorted, standardised
from yearbook.storage import materialize

PROFILE_MEASURES = (
    "gdp_growth_pct",
    "life_expectancy",
    "unemployment_pct",
    "trade_pct_gdp",
    "internet_users_pct",
)


def build_country_profiles(
    panel_df: DataFrame, measures: Sequence[str] = PROFILE_MEASURES
) -> DataFrame:
    """Build a ``profile`` array of each country's median per measure, standardised across all countries.

    Medians are robust to isolated outliers in a series. Countries with no data for a measure are dropped.
    """
    series_df = panel_df.groupBy("country_code").agg(
        *(sort_array(collect_list(name)).alias(name) for name in measures)
    )
    medians_df = materialize(
        series_df.withColumns(
            {name: median_of_sorted(name) for name in measures}
        ).dropna()
    )
    scaling_stats = medians_df.agg(*map(_mean_and_stddev, measures)).first()
    profile = array(
        *(standardised(name, *stats) for name, stats in zip(measures, scaling_stats))
    )
    return medians_df.select("country_code", profile.alias("profile"))


def _mean_and_stddev(name: str) -> Column:
    """Aggregate a column into its mean and population standard deviation (exactly 0 for a constant column)."""
    return array(avg(name), when(has_variation(name), stddev_pop(name)).otherwise(0.0))
