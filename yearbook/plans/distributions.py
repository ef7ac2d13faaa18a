"""Jobs for cross-country statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearbook.operators import distributions
from yearbook.plans.inputs import InputTables
from yearbook.sinks.folders import save
from yearbook.storage import new_run_folder


def approx_indicator_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate lower, middle and upper quantiles per indicator and year."""
    return distributions.compute_indicator_quantiles(
        InputTables(spark, data_dir).first_figures()
    )


def approx_reporting_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a mergeable sketch per indicator and month, and use them to estimate the number of reporting countries."""
    sketches_df = distributions.build_monthly_sketches(
        InputTables(spark, data_dir).observations
    )
    return distributions.estimate_reporting_countries(
        save(sketches_df, new_run_folder(spark, "country_sketches"))
    )


def income_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population-weighted Gini coefficient of income across countries for each year."""
    return distributions.compute_income_gini(
        InputTables(spark, data_dir).stored_figures
    )


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between indicators across all countries and years."""
    return distributions.compute_indicator_correlations(
        InputTables(spark, data_dir).stored_figures
    )
