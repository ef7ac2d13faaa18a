"""Next-year GDP growth and recession risk models, trained on the history of all countries.

Features for a year are computed on the previous year's row, using windows that end at that row, which
prevents leakage from the target year or later. Growth features use the deviation from that year's world
mean, so that a global recession and recovery are not mistaken for a country-specific trend.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    last,
    lit,
    stddev_pop,
    try_divide,
)

from yearbook.functions.evaluation import typed_literal
from yearbook.functions.numeric import round_for_comparison
from yearbook.functions.years import year_window, next_year_value
from yearbook.model import COUNTRY_YEAR_KEYS, REPORTING_PERIOD
from yearbook.models import linear
from yearbook.models.linear import PREDICTION_DECIMALS, clip
from yearbook.operators.groups import with_prefix_sums
from yearbook.storage import materialize

HOLDOUT_YEARS = 3
LAST_TRAINING_YEAR = REPORTING_PERIOD.end - HOLDOUT_YEARS
GROWTH_CLIP_PCT = 25

# Macroeconomic features, each as (lowest plausible, typical, highest plausible) value.
MACRO_FEATURE_RANGES = {
    "debt_pct_gdp": (0, 50, 200),
    "inflation_pct": (-10, 4, 50),
    "unemployment_pct": (0, 7, 40),
    "population_growth_pct": (-5, 1, 5),
}
OUTLOOK_MEASURES = ("gdp_growth_pct", *MACRO_FEATURE_RANGES)

# Lookback windows, in years, for averaging the deviation from world growth; None means the full history.
GAP_SPANS = (1, 2, 3, 6, None)
NUM_FEATURES = len(GAP_SPANS) + 1 + len(MACRO_FEATURE_RANGES)


@dataclass(frozen=True)
class OutlookResult:
    """Predictions for the years after the training period, and a single-row evaluation report."""

    predictions: DataFrame
    report: DataFrame


def build_examples(panel: DataFrame) -> DataFrame:
    """Build features (``inputs``) and target (``actual_pct``) for each country-year with known prior-year growth."""
    country_window = year_window("country_code")
    growth = col("gdp_growth_pct")
    cumulative_window = country_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def macro_feature(name: str) -> Column:
        low, typical, high = MACRO_FEATURE_RANGES[name]
        forward_filled = last(clip(name, low, high), ignorenulls=True).over(
            cumulative_window
        )
        return coalesce((forward_filled - typical) / ((high - low) / 10), lit(0.0))

    def mean_gap(lookback_years: int | None) -> Column:
        window = (
            cumulative_window
            if lookback_years is None
            else country_window.rangeBetween(1 - lookback_years, Window.currentRow)
        )
        # Adding 1 to the count shrinks short histories towards the world mean.
        return F.sum("gap").over(window) / (count("gap").over(window) + 1)

    panel_df = materialize(panel)
    clipped_growth = clip(growth, -GROWTH_CLIP_PCT, GROWTH_CLIP_PCT)
    world_means = typed_literal(
        dict(
            panel_df.groupBy("year")
            .agg(round_for_comparison(avg(clipped_growth)))
            .collect()
        ),
        "map<string, double>",
    )
    features = [
        *map(mean_gap, GAP_SPANS),
        stddev_pop("gap").over(cumulative_window),
        *map(macro_feature, MACRO_FEATURE_RANGES),
    ]
    return (
        panel_df.withColumn(
            "gap", clipped_growth - world_means[col("year").cast("string")]
        )
        .withColumns(
            {
                "inputs": array(*features),
                "actual_pct": next_year_value(growth, country_window),
            }
        )
        .filter(growth.isNotNull())
        .select(
            "country_code",
            (col("year") + 1).alias("year"),
            growth.alias("previous_pct"),
            "inputs",
            "actual_pct",
        )
    )


def _train_and_predict(
    examples_df: DataFrame,
    label: Column,
    family: str,
    model_folder: str,
    last_training_year: int,
) -> DataFrame:
    """Train on years through ``last_training_year``, save and reload the model, and score the later years."""
    is_training_year = col("year") <= last_training_year
    train_df = examples_df.filter(
        is_training_year & isnotnull("actual_pct")
    ).withColumn("label", label)
    model = linear.save_and_reload(
        linear.fit(train_df, NUM_FEATURES, family), model_folder
    )
    return examples_df.filter(~is_training_year).withColumn(
        "prediction", F.round(linear.prediction_expr(model), PREDICTION_DECIMALS)
    )


def forecast_growth(
    panel: DataFrame, model_folder: str, last_training_year: int = LAST_TRAINING_YEAR
) -> OutlookResult:
    """Forecast real GDP growth and report the mean absolute error of the model and two naive baselines."""
    examples_df = materialize(build_examples(panel))
    actual = col("actual_pct")
    label = clip(actual, -GROWTH_CLIP_PCT, GROWTH_CLIP_PCT)
    predictions_df = _train_and_predict(
        examples_df, label, "gaussian", model_folder, last_training_year
    )
    historical_mean = (
        examples_df.filter(col("year") - 1 <= last_training_year)
        .agg(avg("previous_pct"))
        .scalar()
    )
    report_df = predictions_df.withColumn("past_mean", historical_mean).agg(
        count(actual).alias("tested_rows"),
        avg(F.abs(actual - col("prediction"))).alias("model_error"),
        avg(F.abs(actual - col("past_mean"))).alias("past_mean_error"),
        avg(F.abs(actual - col("previous_pct"))).alias("last_year_error"),
    )
    return OutlookResult(
        predictions_df.select(
            *COUNTRY_YEAR_KEYS, col("prediction").alias("forecast_pct"), actual
        ),
        report_df,
    )


def recession_risk(
    panel: DataFrame, model_folder: str, last_training_year: int = LAST_TRAINING_YEAR
) -> OutlookResult:
    """Estimate the probability of negative GDP growth and report the ROC AUC."""
    is_recession = col("actual_pct") < 0
    predictions_df = _train_and_predict(
        materialize(build_examples(panel)),
        is_recession,
        "binomial",
        model_folder,
        last_training_year,
    )
    risks_df = predictions_df.select(
        *COUNTRY_YEAR_KEYS,
        col("prediction").alias("risk"),
        is_recession.alias("shrank"),
    )
    return OutlookResult(risks_df, compute_auc(risks_df))


def compute_auc(risks_df: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC: the probability that a recession year outscores a non-recession year. Ties count half."""
    class_counts_df = risks_df.groupBy("risk").agg(
        count_if("shrank").alias("shrank"), count_if(~col("shrank")).alias("grew")
    )
    cumulative_df = with_prefix_sums(
        class_counts_df, [], col("risk"), {"grew_below": "grew"}, spread_by="risk"
    )
    u_statistic = F.sum(col("shrank") * (col("grew_below") + col("grew") / 2))
    return cumulative_df.agg(
        F.sum("shrank").alias("shrinking_rows"),
        F.sum("grew").alias("other_rows"),
        try_divide(try_divide(u_statistic, F.sum("shrank")), F.sum("grew")).alias(
            "area_under_roc"
        ),
    )
