"""Cross-country models of the relationship between income, health and technology.

Each model computes a fixed number of moments in a single aggregation and is solved from those moments.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    get,
    lit,
    log,
    max_by,
    min_by,
    pandas_udf,
    regr_slope,
    struct,
    try_divide,
    when,
)

from yearbook.functions.aggregates import has_variation
from yearbook.functions.numeric import sum_columns, standardised
from yearbook.model import COUNTRY_YEAR_KEYS
from yearbook.session import register_pickle_by_value
from yearbook.storage import materialize

register_pickle_by_value(__name__)

DEVELOPMENT_FEATURES = (
    "log_income",
    "life_expectancy",
    "internet_users_pct",
    "health_expenditure_pct_gdp",
)
LIFE_EXPECTANCY_COEFFICIENTS = {
    "income_coef": "log_income",
    "health_coef": "health_expenditure_pct_gdp",
    "internet_coef": "internet_users_pct",
}

# Correlation matrix eigenvalues and unit vector weights below this threshold are treated as rounding error.
EPSILON = 1e-12


def compute_development_index(panel_df: DataFrame) -> DataFrame:
    """Score each country-year on the first principal component of the development features.

    The component's sign is chosen so that its first non-zero weight is positive. Constant features get zero weight.
    """
    features_df = materialize(_select_development_features(panel_df))
    means, covariances = features_df.agg(*_moment_aggs(DEVELOPMENT_FEATURES)).first()
    stddevs, correlations = _covariance_to_correlation(covariances)
    score = explained_variance_ratio = lit(None).cast("double")
    if stddevs.any():
        variances, components = np.linalg.eigh(correlations)
        weights = components[:, -1]
        weights = weights * np.sign(weights[np.abs(weights) > EPSILON][0])
        z_scores = map(standardised, DEVELOPMENT_FEATURES, means, stddevs.tolist())
        score = sum_columns(
            weight * value for weight, value in zip(weights.tolist(), z_scores)
        )
        explained_variance_ratio = lit(float(variances[-1] / np.trace(correlations)))
    return features_df.select(
        *COUNTRY_YEAR_KEYS,
        score.alias("score"),
        explained_variance_ratio.alias("explained_share"),
    )


def fit_life_expectancy(panel_df: DataFrame, min_countries: int = 10) -> DataFrame:
    """For each year, regress life expectancy on log income, health spending and internet use.

    The fit is null for years with too few countries, a constant variable or collinear features.
    """
    output_cols = ["intercept", *LIFE_EXPECTANCY_COEFFICIENTS, "r_squared"]

    @pandas_udf("array<double>")
    def solve(means: pd.Series, covariances: pd.Series) -> pd.Series:
        return pd.Series(map(_solve_least_squares, means, covariances), dtype=object)

    moments = _moment_aggs([*LIFE_EXPECTANCY_COEFFICIENTS.values(), "life_expectancy"])
    yearly_df = (
        _select_development_features(panel_df)
        .groupBy("year")
        .agg(count("*").alias("countries"), *moments)
    )
    fitted_df = yearly_df.withColumn(
        "fit", when(col("countries") >= min_countries, solve("means", "covariances"))
    )
    return fitted_df.select(
        "year",
        "countries",
        *(get("fit", index).alias(name) for index, name in enumerate(output_cols)),
    )


def fit_income_convergence(
    panel_df: DataFrame, min_years: int = 10, min_countries: int = 3
) -> DataFrame:
    """Regress income growth on log starting income; a negative slope means that poorer countries catch up."""
    income = col("gdp_per_capita")
    first_income = min_by(income, "year")
    last_income = max_by(income, "year")
    year_span = F.max("year") - F.min("year")
    yearly_growth = when(
        year_span >= min_years,
        try_divide(100 * log(last_income / first_income), year_span),
    )
    growth_df = materialize(
        panel_df.where(income > 0)
        .groupBy("country_code")
        .agg(first_income.alias("start_income"), yearly_growth.alias("growth_rate"))
        .dropna()
    )
    rate = col("growth_rate")
    log_start = log("start_income")
    regression = struct(
        regr_slope(rate, log_start).alias("slope"),
        avg(log_start).alias("start"),
        avg(rate).alias("rate"),
    )
    fit = growth_df.agg(
        when((count("*") >= min_countries) & has_variation("start_income"), regression)
    ).scalar()
    expected_rate = col("line.rate") + col("line.slope") * (
        log_start - col("line.start")
    )
    return growth_df.withColumn("line", fit).select(
        *growth_df.columns,
        "line.slope",
        expected_rate.alias("expected_rate"),
        (rate - expected_rate).alias("excess_rate"),
    )


def _select_development_features(panel_df: DataFrame) -> DataFrame:
    """Return the country-years with all development features. Non-positive incomes have a null log and are dropped."""
    return (
        panel_df.withColumn("log_income", log("gdp_per_capita"))
        .select(*COUNTRY_YEAR_KEYS, *DEVELOPMENT_FEATURES)
        .dropna()
    )


def _moment_aggs(columns: Sequence[str]) -> tuple[Column, Column]:
    """Return aggregates for the columns' ``means`` and row-major ``covariances`` (exactly 0 for constant columns)."""
    covariances = ", ".join(
        f"if(min({a}) < max({a}) AND min({b}) < max({b}), covar_pop({min(a, b)}, {max(a, b)}), 0d)"
        for a in columns
        for b in columns
    )
    return array(*map(avg, columns)).alias("means"), expr(
        f"array({covariances}) AS covariances"
    )


def _covariance_to_correlation(
    covariances: Sequence[float],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the standard deviations and correlation matrix. A constant variable has an all-zero row and column."""
    matrix = np.reshape(covariances, (round(len(covariances) ** 0.5), -1))
    stddevs = np.sqrt(np.diag(matrix))
    divisors = np.where(stddevs > 0, stddevs, 1)
    return stddevs, matrix / np.outer(divisors, divisors)


def _solve_least_squares(
    means: np.ndarray, covariances: np.ndarray
) -> list[float] | None:
    """Regress the last variable on the others. Return the intercept, slopes and R-squared, or None if no unique fit exists."""
    stddevs, correlations = _covariance_to_correlation(covariances)
    feature_corr = correlations[:-1, :-1]
    target_corr = correlations[:-1, -1]
    if not (
        np.isfinite(correlations).all()
        and stddevs.all()
        and np.linalg.eigvalsh(feature_corr)[0] > EPSILON
    ):
        return None
    weights = np.linalg.solve(feature_corr, target_corr)
    slopes = weights * stddevs[-1] / stddevs[:-1]
    return [means[-1] - slopes @ means[:-1], *slopes, weights @ target_corr]
