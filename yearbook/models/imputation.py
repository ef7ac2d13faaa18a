"""Impute the literacy rate, which is measured only every few years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    log,
    when,
)

from yearbook.model import COUNTRY_YEAR_KEYS, REPORTING_PERIOD
from yearbook.models import linear
from yearbook.models.linear import PREDICTION_DECIMALS, clip
from yearbook.storage import materialize

# Covariates of literacy, each with its (plausible minimum, typical value, plausible maximum).
COVARIATE_RANGES = {
    "life_expectancy": (30, 70, 90),
    "internet_users_pct": (0, 35, 100),
    "population_growth_pct": (-5, 1, 5),
}
IMPUTATION_MEASURES = ("literacy_rate", "gdp_per_capita", *COVARIATE_RANGES)


def impute_literacy(panel_df: DataFrame, holdout_interval: int = 5) -> DataFrame:
    """Estimate the literacy rate for each country-year with positive GDP per capita.

    A pooled regression predicts the log odds of literacy from income and the other covariates.
    Predictions are then adjusted by a per-country offset estimated from the residuals. Years divisible by
    ``holdout_interval`` are held out from both steps, so they can be used for out-of-sample evaluation.
    """
    rate = col("literacy_rate")
    country_window = Window.partitionBy("country_code")
    proportion = clip(rate, 0.5, 99.5) / 100
    log_income = clip(log("gdp_per_capita"), 4, 12) - 8

    features = [
        log_income,
        avg(log_income).over(country_window),
        (col("year") - REPORTING_PERIOD.end) / 10,
    ]
    for name, (low, typical, high) in COVARIATE_RANGES.items():
        scaled = (clip(name, low, high) - typical) / ((high - low) / 10)
        features.append(coalesce(scaled, avg(scaled).over(country_window), lit(0.0)))

    features_df = materialize(
        panel_df.filter(col("gdp_per_capita") > 0)
        .select(
            *COUNTRY_YEAR_KEYS,
            when(rate.between(0, 100), rate).alias("literacy_rate"),
            (col("year") % holdout_interval == 0).alias("held_out"),
            array(*features).alias("inputs"),
        )
        .withColumn("label", when(~col("held_out"), log(proportion / (1 - proportion))))
    )
    pooled_logit = linear.prediction_expr(
        linear.fit(features_df.filter(isnotnull("label")), len(features), "gaussian")
    )
    # The 0.5 shrinks the offset towards zero to avoid overfitting to a single measurement.
    country_offset = F.sum(col("label") - pooled_logit).over(country_window) / (
        count("label").over(country_window) + 0.5
    )
    estimate = 100 * linear.logistic(pooled_logit + coalesce(country_offset, lit(0.0)))
    return features_df.select(
        *COUNTRY_YEAR_KEYS,
        rate,
        "held_out",
        F.round(estimate, PREDICTION_DECIMALS).alias("estimate"),
    )
