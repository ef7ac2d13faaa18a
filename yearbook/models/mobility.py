"""Forecast the distribution of countries across income bands with a Markov chain fitted to past transitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    expr,
    isnotnull,
    lit,
    max_by,
    posexplode,
)

from yearbook.functions.numeric import sum_columns, count_true
from yearbook.functions.years import year_window, next_year_value

# Lower bounds of the second, third and fourth income bands, in dollars per capita.
INCOME_BAND_THRESHOLDS = (1_000, 4_000, 12_000)


def forecast_income_mobility(
    panel_df: DataFrame,
    horizon: int = 25,
    thresholds: Sequence[float] = INCOME_BAND_THRESHOLDS,
) -> DataFrame:
    """Forecast the share of countries in each income band, from the latest year to ``horizon`` years ahead."""
    bands = range(len(thresholds) + 1)

    def apply_transition(acc: Column, _: Column) -> Column:
        shares = element_at(acc, -1)
        next_shares = (
            sum_columns(
                shares[from_band] * col(f"chance_{from_band}_{to_band}")
                for from_band in bands
            )
            for to_band in bands
        )
        return array_append(acc, array(*next_shares))

    initial_shares = array("shares").cast("array<array<double>>")
    forecast = aggregate(
        array_repeat(lit(0), horizon), initial_shares, apply_transition
    )
    return (
        _estimate_markov_chain(panel_df, thresholds)
        .select(posexplode(forecast).alias("years_ahead", "shares"))
        .select("years_ahead", posexplode("shares").alias("band", "country_share"))
        .select("years_ahead", (col("band") + 1).alias("income_band"), "country_share")
    )


def _estimate_markov_chain(
    panel_df: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Return one row with the latest band ``shares`` and the transition probabilities, or no rows if there is no data.

    A band with no observed transitions out of it, including self-transitions, is treated as an absorbing state.
    """
    income = col("gdp_per_capita")
    bands = range(len(thresholds) + 1)
    transitions = [(from_band, to_band) for from_band in bands for to_band in bands]
    yearly_df = (
        panel_df.filter(income > 0)
        .withColumn("band", count_true(income >= threshold for threshold in thresholds))
        .withColumn("next_band", next_year_value("band", year_window("country_code")))
        .groupBy("year")
        .agg(
            array(
                *(count_if(col("band") == band) / count("*") for band in bands)
            ).alias("shares"),
            *(
                expr(f"count_if(band = {a} AND next_band = {b}) AS moves_{a}_{b}")
                for a, b in transitions
            ),
        )
    )

    def estimate_probability(from_band: int, to_band: int) -> Column:
        row_total_expr = " + ".join(f"moves_{from_band}_{band}" for band in bands)
        observed = expr(
            f"try_divide(sum(moves_{from_band}_{to_band}), sum({row_total_expr}))"
        )
        return coalesce(observed, lit(float(from_band == to_band))).alias(
            f"chance_{from_band}_{to_band}"
        )

    chain_df = yearly_df.agg(
        max_by("shares", "year").alias("shares"),
        *(estimate_probability(*transition) for transition in transitions),
    )
    return chain_df.filter(isnotnull("shares"))
