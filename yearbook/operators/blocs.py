"""Bloc-level aggregates and each country's contribution to its bloc.

Yearly totals include only the members that report in that year; missing values are not filled from other years.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    regr_slope,
    struct,
    try_divide,
    when,
)

from yearbook.functions.aggregates import safe_correlation, has_variation
from yearbook.functions.numeric import (
    sum_columns,
    annual_growth,
    split_by_magnitude,
    percent_of,
    round_for_comparison,
    total_growth,
)
from yearbook.functions.years import year_window, previous_year_value
from yearbook.model import REPORTING_PERIOD, SERIES_KEYS
from yearbook.operators.figures import with_bloc
from yearbook.operators.groups import with_group_stats, with_rank
from yearbook.storage import materialize


def compute_bloc_totals(
    panel_df: DataFrame, countries_df: DataFrame | None, measures: Sequence[str]
) -> DataFrame:
    """Sum each additive measure by bloc and year, and count the countries reporting it."""
    total_structs = (
        struct(
            lit(name).alias("indicator_name"),
            F.sum(name).alias("total"),
            count(name).alias("reporting"),
        )
        for name in measures
    )
    return (
        with_bloc(panel_df, countries_df)
        .groupBy("bloc", "year")
        .agg(array(*total_structs).alias("totals"))
        .select("bloc", "year", inline("totals"))
        .filter(col("reporting") > 0)
        .select("bloc", "indicator_name", "year", "total", "reporting")
    )


def compute_bloc_growth(
    panel_df: DataFrame, countries_df: DataFrame | None = None
) -> DataFrame:
    """Compute the growth of each bloc's total GDP between its first and last year with data."""
    endpoints_df = (
        compute_bloc_totals(panel_df, countries_df, ["gdp_usd"])
        .groupBy("bloc")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            min_by("total", "year").alias("first_gdp_usd"),
            max_by("total", "year").alias("last_gdp_usd"),
            min_by("reporting", "year").alias("first_reporting"),
            max_by("reporting", "year").alias("last_reporting"),
        )
    )
    elapsed_years = col("last_year") - col("first_year")
    return endpoints_df.select(
        "*",
        total_growth("first_gdp_usd", "last_gdp_usd").alias("growth_pct"),
        annual_growth("first_gdp_usd", "last_gdp_usd", elapsed_years).alias(
            "annual_pct"
        ),
    )


def compute_world_share(panel_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Compute each bloc's yearly share of world GDP and population, and the GDP concentration among its members.

    ``effective_members`` is the inverse Herfindahl index: the number of equal-sized economies with the same concentration.
    Only countries with positive GDP and population are included.
    """
    gdp = col("gdp_usd")
    population = col("population")
    bloc_totals_df = (
        with_bloc(panel_df.filter((gdp > 0) & (population > 0)), countries_df)
        .groupBy("bloc", "year")
        .agg(
            count("*").alias("members"),
            try_divide(F.sum(gdp) * F.sum(gdp), F.sum(gdp * gdp)).alias(
                "effective_members"
            ),
            percent_of(F.max(gdp), F.sum(gdp)).alias("largest_member_pct"),
            F.sum(gdp).alias("gdp_usd"),
            F.sum(population).alias("population"),
        )
    )
    world_aggs = {"world_gdp": (F.sum, gdp), "world_population": (F.sum, population)}
    return with_group_stats(
        materialize(bloc_totals_df), ["year"], world_aggs, spread_by="bloc"
    ).select(
        "bloc",
        "year",
        "members",
        "effective_members",
        "largest_member_pct",
        percent_of(gdp, "world_gdp").alias("world_gdp_pct"),
        percent_of(population, "world_population").alias("world_population_pct"),
    )


def bloc_share(
    panel_df: DataFrame, countries_df: DataFrame | None = None, measure: str = "gdp_usd"
) -> DataFrame:
    """Compute each country's share of its bloc's yearly total and its rank within the bloc."""
    members_df = with_bloc(panel_df.filter(isnotnull(measure)), countries_df).select(
        "country_code", "year", "bloc", measure
    )
    ranked_df = with_rank(
        members_df, "rank", ["bloc", "year"], -col(measure), {"bloc_total": measure}
    )
    return ranked_df.select(
        *members_df.columns,
        "bloc_total",
        percent_of(measure, "bloc_total").alias("share_pct"),
        "rank",
    )


def compare_with_peers(
    figures_df: DataFrame,
    countries_df: DataFrame | None = None,
    year: int = REPORTING_PERIOD.end,
) -> DataFrame:
    """Compare each value in the given year with the unweighted bloc mean, and rank it in descending order."""
    members_df = with_bloc(figures_df.filter(col("year") == year), countries_df).select(
        *SERIES_KEYS, "bloc", "value"
    )
    totals = {"peers": lit(1), "bloc_total": "value"}
    ranked_df = with_rank(
        members_df, "value_rank", ["bloc", "indicator_name"], -col("value"), totals
    )
    bloc_mean = col("bloc_total") / col("peers")
    gap = round_for_comparison(col("value") - bloc_mean)
    return ranked_df.select(
        *members_df.columns,
        "peers",
        bloc_mean.alias("bloc_mean"),
        gap.alias("gap"),
        "value_rank",
    )


def growth_contributions(
    panel_df: DataFrame, countries_df: DataFrame | None = None
) -> DataFrame:
    """Attribute each bloc's year-over-year GDP change to the members that report both years."""
    changes_df = (
        panel_df.filter(col("gdp_usd") > 0)
        .select(
            "country_code",
            "year",
            "gdp_usd",
            previous_year_value("gdp_usd", year_window("country_code")).alias(
                "previous"
            ),
        )
        .filter(isnotnull("previous"))
        .withColumn("change_usd", col("gdp_usd") - col("previous"))
    )
    bloc_aggs = {
        "bloc_previous": (F.sum, "previous"),
        "bloc_change": (F.sum, "change_usd"),
    }
    return with_group_stats(
        with_bloc(changes_df, countries_df), ["bloc", "year"], bloc_aggs
    ).select(
        "country_code",
        "year",
        "bloc",
        "change_usd",
        percent_of("change_usd", "bloc_previous").alias("contribution_pct"),
        percent_of("bloc_change", "bloc_previous").alias("bloc_change_pct"),
    )


def with_peer_growth(members_df: DataFrame) -> DataFrame:
    """Add ``peer_growth``, the bloc's leave-one-out mean growth, keeping only rows with both own and peer growth.

    Subtracting a country's value from its bloc total is equivalent to a self-join with the other members. The total
    is split by magnitude to preserve precision when the country's own value is much larger than the others.
    """
    growth = col("gdp_growth_pct")
    magnitude_parts = {
        f"bloc_part_{index}": part
        for index, part in enumerate(split_by_magnitude(growth))
    }
    bloc_aggs = {
        name: (F.sum, column)
        for name, column in {
            **magnitude_parts,
            "bloc_size": growth.isNotNull().cast("long"),
        }.items()
    }
    peer_total = sum_columns(
        col(name) - own_part for name, own_part in magnitude_parts.items()
    )
    return (
        with_group_stats(
            members_df.filter(growth.isNotNull()), ["bloc", "year"], bloc_aggs
        )
        .filter(col("bloc_size") > 1)
        .withColumn(
            "peer_growth",
            round_for_comparison(try_divide(peer_total, col("bloc_size") - 1)),
        )
        .drop(*bloc_aggs)
    )


def compute_growth_synchrony(
    panel_df: DataFrame, countries_df: DataFrame, min_points: int = 5
) -> DataFrame:
    """Compute the correlation and regression slope of each country's growth against its peers' growth."""
    membership_df = countries_df.filter(isnotnull("bloc")).select(
        "country_code", "bloc"
    )
    growth_col = "gdp_growth_pct"
    peer_growth_col = "peer_growth"
    has_min_points = count("*") >= min_points
    return (
        with_peer_growth(panel_df.join(membership_df, "country_code"))
        .groupBy("country_code", "bloc")
        .agg(
            count("*").alias("points"),
            when(has_min_points, safe_correlation(growth_col, peer_growth_col)).alias(
                "correlation"
            ),
            when(
                has_min_points
                & has_variation(growth_col)
                & has_variation(peer_growth_col),
                regr_slope(growth_col, peer_growth_col),
            ).alias("sensitivity"),
        )
    )
