"""Jobs for bloc-level aggregates and member contributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearbook.operators import blocs
from yearbook.plans.inputs import InputTables


def bloc_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the additive indicators per bloc and year, and count the reporting countries."""
    tables = InputTables(spark, data_dir)
    additive_measures = [
        "gdp_usd",
        "population",
        "exports_usd",
        "imports_usd",
        "fdi_inflows_usd",
    ]
    return blocs.compute_bloc_totals(
        tables.figure_panel(additive_measures), tables.countries, additive_measures
    )


def bloc_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the growth of each bloc's total GDP from the start to the end of the stored period."""
    tables = InputTables(spark, data_dir)
    return blocs.compute_bloc_growth(tables.stored_figures, tables.countries)


def bloc_world_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bloc's yearly share of world GDP and population, and the concentration among its members."""
    tables = InputTables(spark, data_dir)
    return blocs.compute_world_share(tables.stored_figures, tables.countries)


def bloc_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's yearly share of its bloc's GDP and its rank within the bloc."""
    tables = InputTables(spark, data_dir)
    shares_df = blocs.bloc_share(tables.figure_panel(["gdp_usd"]), tables.countries)
    return shares_df.withColumnsRenamed(
        {"bloc_total": "bloc_gdp_usd", "rank": "gdp_rank"}
    )


def peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country with its bloc on every indicator for the last year of the reporting period."""
    tables = InputTables(spark, data_dir)
    return blocs.compare_with_peers(
        tables.first_figures(), tables.countries, tables.period.end
    )


def growth_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each bloc's yearly GDP change into member contributions."""
    tables = InputTables(spark, data_dir)
    return blocs.growth_contributions(tables.stored_figures, tables.countries)


def bloc_growth_synchrony(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the correlation and sensitivity of each country's growth to that of the rest of its bloc."""
    tables = InputTables(spark, data_dir)
    return blocs.compute_growth_synchrony(
        tables.figure_panel(["gdp_growth_pct"]), tables.countries
    )
