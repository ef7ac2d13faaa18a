"""Jobs that build the dashboard pages, KPI cards and findings from the stored panel."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from yearbook.model import Period
from yearbook.operators import briefs, dashboard, findings, scopes
from yearbook.plans.inputs import InputTables


def overview_page_kpis(
    spark: SparkSession,
    data_dir: str,
    country_codes: Collection[str] | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Compute the overview page KPIs by country and bloc: GDP, investment, GDP per capita, growth and inflation."""
    tables = InputTables(spark, data_dir)
    return dashboard.overview_kpis(
        tables.stored_figures, tables.countries, country_codes, period
    )


def trade_page_kpis(
    spark: SparkSession,
    data_dir: str,
    country_codes: Collection[str] | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Compute the trade page KPIs by country and bloc: exports, imports, trade balance and openness."""
    tables = InputTables(spark, data_dir)
    return dashboard.trade_kpis(
        tables.stored_figures, tables.countries, country_codes, period
    )


def people_page_kpis(
    spark: SparkSession,
    data_dir: str,
    country_codes: Collection[str] | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Compute the people page KPIs by country and bloc: population, life expectancy, internet use and unemployment."""
    tables = InputTables(spark, data_dir)
    return dashboard.people_kpis(
        tables.stored_figures, tables.countries, country_codes, period
    )


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate yearly totals for every combination of the region and income filters."""
    tables = InputTables(spark, data_dir)
    return dashboard.kpi_cube(tables.stored_figures, tables.countries)


def selection_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the headline KPI cards for each saved scope of countries and years."""
    tables = InputTables(spark, data_dir)
    return scopes.build_kpi_cards(tables.scopes, tables.stored_figures, tables.period)


def investor_shortlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three countries by investor score for each saved scope, using that user's weights."""
    tables = InputTables(spark, data_dir)
    return scopes.build_investor_shortlists(
        tables.scopes, tables.stored_figures, period=tables.period
    )


def business_question_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each bloc's leader in size, growth, investment, trade, unemployment, debt, life expectancy and shock impact."""
    tables = InputTables(spark, data_dir)
    return findings.find_question_leaders(
        tables.stored_figures, tables.countries, tables.period.end
    )


def economic_problem_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag countries for high unemployment, investment collapse, persistent deficit, rising debt and shock impact."""
    return findings.flag_economic_problems(InputTables(spark, data_dir).stored_figures)


def country_insight_briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an executive brief per country: notable strengths and weaknesses within its bloc, and turning points."""
    tables = InputTables(spark, data_dir)
    return briefs.build_insight_briefs(tables.stored_figures, tables.countries)
