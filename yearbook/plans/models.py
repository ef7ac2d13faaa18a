"""Jobs that fit models across all countries."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from yearbook.models import (
    clusters,
    development,
    effects,
    imputation,
    mobility,
    neighbours,
    outlook,
    trend_cycle,
)
from yearbook.models.profiles import build_country_profiles
from yearbook.plans.inputs import InputTables
from yearbook.sinks.folders import save
from yearbook.storage import new_run_folder

log = logging.getLogger(__name__)


def approx_similar_economies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's five most similar economies across all blocs."""
    return neighbours.find_similar_economies(
        build_country_profiles(InputTables(spark, data_dir).stored_figures)
    )


def economy_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all countries into five clusters by economic profile."""
    return clusters.cluster_economies(
        build_country_profiles(InputTables(spark, data_dir).stored_figures)
    )


def country_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's effect on GDP growth, controlling for global year effects."""
    tables = InputTables(spark, data_dir)
    return effects.fit_country_year_effects(
        tables.figure_panel(["gdp_growth_pct"]), period=tables.period
    )


def gdp_trend_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each country's GDP into a smooth long-term trend and a cyclical component."""
    return trend_cycle.decompose_gdp_trend_cycle(
        InputTables(spark, data_dir).figure_panel(["gdp_usd"])
    )


def income_mobility_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the share of countries in each income band over the next 25 years from historical transition rates."""
    return mobility.forecast_income_mobility(
        InputTables(spark, data_dir).stored_figures
    )


def development_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a development index per country and year from income, life expectancy, internet use and health."""
    return development.compute_development_index(
        InputTables(spark, data_dir).stored_figures
    )


def life_expectancy_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress life expectancy on income, health spending and internet use across countries for each year."""
    return development.fit_life_expectancy(InputTables(spark, data_dir).stored_figures)


def income_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for income convergence, and show which countries grew faster than their initial income predicts."""
    return development.fit_income_convergence(
        InputTables(spark, data_dir).figure_panel(["gdp_per_capita"])
    )


def growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's real growth one year ahead, using a saved model evaluated on recent holdout years."""
    return _run_outlook_model(
        outlook.forecast_growth,
        InputTables(spark, data_dir),
        new_run_folder(spark, "growth_forecast"),
    )


def recession_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each country's recession probability for next year, using a saved model evaluated on recent holdout years."""
    return _run_outlook_model(
        outlook.recession_risk,
        InputTables(spark, data_dir),
        new_run_folder(spark, "recession_risk"),
    )


def literacy_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the literacy rate for every country and year, holding out every fifth year as a test set."""
    panel_df = InputTables(spark, data_dir).figure_panel(imputation.IMPUTATION_MEASURES)
    return imputation.impute_literacy(panel_df)


def _run_outlook_model(
    fit_fn: Callable[[DataFrame, str, int], outlook.OutlookResult],
    tables: InputTables,
    run_dir: str,
) -> DataFrame:
    """Fit a model with the period's last years held out, save its report alongside it, and return the predictions."""
    panel_df = tables.figure_panel(outlook.OUTLOOK_MEASURES)
    result = fit_fn(
        panel_df, f"{run_dir}/model", tables.period.end - outlook.HOLDOUT_YEARS
    )
    log.info(
        "Model in %s: %s",
        run_dir,
        save(result.report, f"{run_dir}/report").first().asDict(),
    )
    return result.predictions
