"""Deduplicate repeated and revised records into the long-format figures and panels used for analysis.

Each deduplication is a single aggregation with fixed-size state per key. Partial aggregation removes duplicates
before the shuffle, so a country with a large share of the rows does not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    max_by,
    min_by,
    posexplode,
)

from yearbook.functions.numeric import is_finite, nonzero_or_null
from yearbook.model import (
    COUNTRY_YEAR_KEYS,
    MEASURES,
    NO_BLOC,
    REPORTING_PERIOD,
    SERIES_KEYS,
    Period,
)


def filter_finite_observations(
    observations_df: DataFrame,
    indicators: Sequence[str] | None = None,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Return the observations in ``period`` that have a finite value, optionally limited to ``indicators``."""
    valid_df = observations_df.filter(period.covers() & is_finite("value"))
    return (
        valid_df
        if indicators is None
        else valid_df.filter(col("indicator_name").isin(list(indicators)))
    )


def first_figures(
    observations_df: DataFrame,
    indicators: Sequence[str] | None = None,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Return the first finite value by arrival order for each country, indicator and year, in long format."""
    valid_df = filter_finite_observations(observations_df, indicators, period)
    return valid_df.groupBy(*SERIES_KEYS, "year").agg(
        min_by("value", "seq").alias("value")
    )


def first_series(
    observations_df: DataFrame,
    indicators: Sequence[str] | None = None,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Return the same values as :func:`first_figures`, with one row per country and indicator.

    ``values`` has one element per year from ``start_year``, with null for missing years. Building whole series
    takes one shuffle instead of the long format's two, which justifies the wider aggregation when most rows are read.
    """
    first_values_sql = ", ".join(
        f"min_by(value, if(year = {year}, seq, null))" for year in period.years
    )
    grouped = filter_finite_observations(observations_df, indicators, period).groupBy(
        *SERIES_KEYS
    )
    return grouped.agg(
        lit(period.start).alias("start_year"),
        expr(f"array({first_values_sql}) AS values"),
    )


def explode_series(series_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each series into one row per non-null value, keeping ``passthrough_cols``."""
    exploded_df = series_df.select(
        "*", posexplode("values").alias("offset", "value")
    ).filter(isnotnull("value"))
    return exploded_df.select(
        *SERIES_KEYS,
        (col("start_year") + col("offset")).alias("year"),
        "value",
        *passthrough_cols,
    )


def figure_panel(
    observations_df: DataFrame,
    measures: Sequence[str],
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Return the same values as :func:`first_figures`, pivoted into a panel with one column per measure."""
    return pivot_first(
        filter_finite_observations(observations_df, measures, period),
        COUNTRY_YEAR_KEYS,
        measures,
    )


def pivot_first(
    observations_df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Pivot to one row per key and one column per measure, keeping the value with the lowest ``seq``."""
    return _pivot(observations_df, keys, measures, "min_by", col("seq"))


def pivot_last(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    order_by: Column,
    *extra_aggs: Column,
) -> DataFrame:
    """Pivot like :func:`pivot_first`, but keep the value with the highest ``order_by`` and also compute ``extra_aggs``."""
    return _pivot(df, keys, measures, "max_by", order_by, *extra_aggs)


def _pivot(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    agg_name: str,
    order_by: Column,
    *extra_aggs: Column,
) -> DataFrame:
    """Pivot with conditional aggregates, which take one shuffle where ``GroupedData.pivot`` takes two.

    Each row's indicator is mapped to an index once, so that the aggregates compare integers instead of strings.
    """
    indexed_df = df.withColumns(
        {
            "_measure": array_position(lit(list(measures)), col("indicator_name")),
            "_order": order_by,
        }
    )
    measure_aggs = (
        expr(f"{agg_name}(value, if(_measure = {index}, _order, null)) AS `{measure}`")
        for index, measure in enumerate(measures, start=1)
    )
    return indexed_df.groupBy(*keys).agg(*measure_aggs, *extra_aggs)


def recency_key() -> Column:
    """Return a sort key that orders observations from oldest to newest. Late arrivals are ordered by fetch time.

    Fetch time and ``seq`` are packed into one number, because a struct would force a sort-based aggregation.
    """
    return expr(f"cast(unix_micros(fetched_at) AS decimal(18, 0)) * {2**64} + seq")


def get_latest_per_key(
    observations_df: DataFrame, keys: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Return ``value``, the numeric ``passthrough_cols`` and ``recency`` from the latest observation for each key.

    ``observations_df`` may be a streaming DataFrame.
    """
    latest_aggs = (
        max_by(name, "recency").alias(name) for name in ("value", *passthrough_cols)
    )
    return (
        observations_df.withColumn("recency", recency_key())
        .groupBy(*keys)
        .agg(*latest_aggs, F.max("recency").alias("recency"))
    )


def deduplicate_country_years(stored_df: DataFrame) -> DataFrame:
    """Deduplicate the stored table by country and year. Rows with the same key are exact duplicates."""
    return stored_df.dropDuplicates(list(COUNTRY_YEAR_KEYS))


def stored_figures(
    stored_df: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return the stored table as a deduplicated panel, with zero-filled values replaced by null.

    Measures that are not used downstream are pruned from the scan.
    """
    return deduplicate_country_years(
        stored_df.select(
            *COUNTRY_YEAR_KEYS,
            *(nonzero_or_null(name).alias(name) for name in measures),
        )
    )


def unpivot_panel(panel_df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Unpivot a panel to long format, dropping null values."""
    return panel_df.unpivot(
        list(COUNTRY_YEAR_KEYS), list(measures), "indicator_name", "value"
    ).filter(isnotnull("value"))


def with_bloc(df: DataFrame, countries_df: DataFrame | None) -> DataFrame:
    """Add each country's ``bloc``. Without a country catalog, all countries are treated as one bloc."""
    if countries_df is None:
        return df.withColumn("bloc", lit(NO_BLOC))
    joined_df = df.join(
        countries_df.select("country_code", "bloc"), "country_code", "left"
    )
    return joined_df.withColumn("bloc", coalesce("bloc", lit(NO_BLOC)))
