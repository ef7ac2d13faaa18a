"""KPI aggregations for the dashboard.

Rates are not additive, so a bloc's rate is a ratio of sums or a weighted mean. Each rate includes only
the countries that have all of its inputs, and country and bloc rows use the same formula.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    grouping,
    inline,
    lit,
    struct,
    when,
)

from yearbook.functions.aggregates import ratio_of_sums, weighted_mean
from yearbook.functions.numeric import trade_balance
from yearbook.model import Period
from yearbook.operators.figures import with_bloc
from yearbook.operators.groups import aggregate_with_median
from yearbook.operators.panel import filter_by_scope

# The filter dimensions to group by at each grain of the cube.
CUBE_GRAINS = {
    "both": ("world_region", "income_group"),
    "region": ("world_region",),
    "income": ("income_group",),
    "world": (),
}


def overview_kpis(
    panel: DataFrame,
    countries: DataFrame | None = None,
    country_codes: Collection[str] | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Compute GDP, FDI inflows, GDP per capita, and GDP-weighted growth and inflation."""
    kpis = {
        "gdp_usd": F.sum("gdp_usd"),
        "fdi_inflows_usd": F.sum("fdi_inflows_usd"),
        "gdp_per_head": ratio_of_sums("gdp_usd", "population"),
        "growth_pct": weighted_mean("gdp_growth_pct", "gdp_usd"),
        "inflation_pct": weighted_mean("inflation_pct", "gdp_usd"),
    }
    return _aggregate_page_kpis(
        filter_by_scope(panel, country_codes, period=period), countries, kpis
    )


def trade_kpis(
    panel: DataFrame,
    countries: DataFrame | None = None,
    country_codes: Collection[str] | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Compute exports, imports, trade balance and trade openness (exports plus imports as a percentage of GDP)."""
    kpis = {
        "exports_usd": F.sum("exports_usd"),
        "imports_usd": F.sum("imports_usd"),
        "balance_usd": F.sum(trade_balance()),
        "openness_pct": 100
        * ratio_of_sums(col("exports_usd") + col("imports_usd"), "gdp_usd"),
    }
    return _aggregate_page_kpis(
        filter_by_scope(panel, country_codes, period=period), countries, kpis
    )


def people_kpis(
    panel: DataFrame,
    countries: DataFrame | None = None,
    country_codes: Collection[str] | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Compute population and population-weighted rates. Population is a proxy for the labour force, which has no series."""
    rates = ("life_expectancy", "internet_users_pct", "unemployment_pct")
    kpis = {
        "population": F.sum("population"),
        **{rate: weighted_mean(rate, "population") for rate in rates},
    }
    return _aggregate_page_kpis(
        filter_by_scope(panel, country_codes, period=period), countries, kpis
    )


def _aggregate_page_kpis(
    panel: DataFrame, countries: DataFrame | None, kpis: Mapping[str, Column]
) -> DataFrame:
    """Compute the KPIs at country-year and bloc-year grain in a single aggregation, using grouping sets."""
    bloc_keys = ["bloc", "year"]
    country_keys = [*bloc_keys, "country_code"]
    return (
        with_bloc(panel, countries)
        .groupingSets([country_keys, bloc_keys], *country_keys)
        .agg(
            when(grouping("country_code") == 0, "country")
            .otherwise("bloc")
            .alias("row_level"),
            count("*").alias("countries"),
            *(kpi.alias(name) for name, kpi in kpis.items()),
        )
        .select(
            "row_level",
            coalesce("country_code", "bloc").alias("entity"),
            "year",
            "bloc",
            "countries",
            *kpis,
        )
    )


def kpi_cube(panel: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute yearly totals and exact median growth for every combination of the region and income filters."""
    dimensions = CUBE_GRAINS["both"]

    def build_grouping_key(grain: str) -> Column:
        dimension_cols = (
            (
                coalesce(name, lit("unknown"))
                if name in CUBE_GRAINS[grain]
                else lit("all")
            ).alias(name)
            for name in dimensions
        )
        return struct(lit(grain).alias("grain"), *dimension_cols)

    exploded_df = panel.join(
        countries.select("country_code", *dimensions), "country_code", "left"
    ).select(
        "year",
        inline(array(*map(build_grouping_key, CUBE_GRAINS))),
        "gdp_usd",
        "population",
        "gdp_growth_pct",
    )
    total_aggs = {
        "countries": (F.sum, lit(1)),
        "gdp_usd": (F.sum, "gdp_usd"),
        "population": (F.sum, "population"),
    }
    return aggregate_with_median(
        exploded_df,
        ["year", "grain", *dimensions],
        "gdp_growth_pct",
        "median_growth_pct",
        total_aggs,
    )
