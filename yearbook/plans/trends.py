"""Per-country trend analyses over the reporting period, based on first-release values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearbook.model import CURRENT_ACCOUNT
from yearbook.operators import trends
from yearbook.plans.inputs import InputTables


def period_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and compound annual growth of each country's GDP, GDP per capita, population and trade."""
    measures = ["gdp_usd", "gdp_per_capita", "population", "exports_usd", "imports_usd"]
    return trends.compute_period_growth(
        InputTables(spark, data_dir).first_figures(measures)
    )


def trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the long-run trend slope for each country and indicator."""
    return trends.trend_slope(InputTables(spark, data_dir).first_series())


def macro_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stability statistics for each country's GDP growth and inflation."""
    return trends.compute_stability_stats(
        InputTables(spark, data_dir).first_figures(["gdp_growth_pct", "inflation_pct"])
    )


def rolling_five_year_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-year rolling mean and volatility of growth, inflation and unemployment."""
    rate_measures = ["gdp_growth_pct", "inflation_pct", "unemployment_pct"]
    return trends.compute_rolling_stats(
        InputTables(spark, data_dir).first_figures(rate_measures), years=5
    )


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's year-over-year GDP change and an index relative to its first year."""
    trend_df = trends.compute_yearly_trend(
        InputTables(spark, data_dir).figure_panel(["gdp_usd"])
    )
    return trend_df.withColumnsRenamed(
        {"previous": "previous_usd", "index": "gdp_index"}
    )


def shock_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact of the 2020 shock on each country and the year its GDP recovered."""
    return trends.compute_shock_impact(
        InputTables(spark, data_dir).figure_panel(["gdp_usd", "gdp_growth_pct"])
    )


def deficit_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each country's trade deficit years and find its longest consecutive streak."""
    return trends.deficit_streaks(
        InputTables(spark, data_dir).figure_panel(["exports_usd", "imports_usd"])
    )


def current_account_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify countries as net lenders or borrowers by their current account balance."""
    panel = InputTables(spark, data_dir).figure_panel([CURRENT_ACCOUNT, "gdp_usd"])
    return trends.classify_current_accounts(panel)


def internet_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the years from which each country's internet adoption stayed at or above 10%, 50% and 75%."""
    measure = "internet_users_pct"
    return trends.find_adoption_milestones(
        InputTables(spark, data_dir).figure_panel([measure]), measure
    )


def peak_decline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the decline of each country's foreign direct investment from its peak."""
    return trends.compute_peak_decline(
        InputTables(spark, data_dir).figure_panel(["fdi_inflows_usd"])
    )


def real_gdp_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a real GDP index that excludes price and exchange rate effects."""
    return trends.compute_real_gdp_index(
        InputTables(spark, data_dir).figure_panel(["gdp_growth_pct"])
    )


def recession_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each recession with its duration, depth and rebound."""
    return trends.find_recession_episodes(
        InputTables(spark, data_dir).figure_panel(["gdp_growth_pct"])
    )


def gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing values of the sparse indicators from neighbouring years."""
    sparse_measures = [
        "debt_pct_gdp",
        "govt_expenditure_pct_gdp",
        "literacy_rate",
        "health_expenditure_pct_gdp",
    ]
    tables = InputTables(spark, data_dir)
    return trends.interpolate_gaps(
        tables.first_figures(sparse_measures), tables.period.end
    )


def outlier_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each country's time series, which may be real crises or reporting errors."""
    return trends.find_outlier_years(InputTables(spark, data_dir).first_series())
