"""Jobs that rank and score countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearbook.operators import rankings, scores
from yearbook.plans.inputs import InputTables


def growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries within each bloc by total GDP growth, mean growth rate and latest growth rate."""
    tables = InputTables(spark, data_dir)
    return rankings.growth_ranking(
        tables.figure_panel(["gdp_usd", "gdp_growth_pct"]), tables.countries
    )


def period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by their gains in life expectancy and internet use."""
    tables = InputTables(spark, data_dir)
    long_df = tables.first_figures(["life_expectancy", "internet_users_pct"])
    return rankings.rank_by_period_change(long_df, tables.countries)


def latest_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank catalog countries, ascending and descending, by their latest unemployment and government debt values."""
    tables = InputTables(spark, data_dir)
    measures = ["unemployment_pct", "debt_pct_gdp"]
    return rankings.rank_by_latest_value(
        tables.figure_panel(measures), tables.countries, measures
    )


def cumulative_fdi_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bloc's top three countries by total foreign direct investment (FDI) inflows over the period."""
    tables = InputTables(spark, data_dir)
    panel_df = tables.figure_panel(["fdi_inflows_usd"])
    top_countries_df = rankings.rank_by_cumulative_total(
        panel_df, tables.countries, "fdi_inflows_usd", top=3
    )
    return top_countries_df.withColumnsRenamed(
        {"total": "total_fdi_usd", "rank": "fdi_rank"}
    )


def trade_balance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by trade balance in the latest year with data."""
    tables = InputTables(spark, data_dir)
    panel_df = tables.figure_panel(["exports_usd", "imports_usd"])
    return rankings.rank_by_trade_balance(panel_df, tables.countries)


def fiscal_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by fiscal health: lowest government debt first, then by change in debt."""
    tables = InputTables(spark, data_dir)
    panel_df = tables.figure_panel(["debt_pct_gdp", "govt_expenditure_pct_gdp"])
    return rankings.rank_by_fiscal_health(panel_df, tables.countries)


def investor_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each country's investor appeal from growth, investment, inflation, unemployment and debt."""
    tables = InputTables(spark, data_dir)
    panel_df = tables.figure_panel(
        scores.get_required_measures(scores.INVESTOR_SCORE_COMPONENTS)
    )
    return scores.investor_score(panel_df, tables.countries)


def growth_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each country's growth potential from the last ten years of growth, population growth and investment."""
    tables = InputTables(spark, data_dir)
    panel_df = tables.figure_panel(
        scores.get_required_measures(scores.GROWTH_POTENTIAL_COMPONENTS)
    )
    return scores.growth_potential(panel_df, tables.countries, tables.period.last(10))


def world_rank_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all economies by GDP for each year, and compute their rank changes."""
    return rankings.world_rank_movements(InputTables(spark, data_dir).stored_figures)
