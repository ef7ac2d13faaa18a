"""Distribution statistics for indicators across all countries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from yearbook.functions.aggregates import safe_correlation
from yearbook.functions.numeric import is_finite, round_for_comparison
from yearbook.functions.years import utc_date
from yearbook.model import MEASURES
from yearbook.operators.groups import with_prefix_sums

BENCHMARK_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# A theta sketch is exact up to 2**14 countries. Beyond that it has a 0.8% standard error and takes 128 KiB.
SKETCH_LOG_SIZE = 14


def compute_indicator_quantiles(
    figures_df: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Compute the approximate p10, p50 and p90 per indicator and year, using mergeable quantile summaries."""
    quantiles = percentile_approx(
        "value", list(BENCHMARK_QUANTILES.values()), round(1 / rank_error)
    )
    return figures_df.groupBy("indicator_name", "year").agg(
        count("*").alias("countries"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(BENCHMARK_QUANTILES)
        ),
    )


def build_monthly_sketches(observations_df: DataFrame) -> DataFrame:
    """Count finite-valued records and build a theta sketch of their countries, per indicator and UTC fetch month.

    A theta sketch depends only on the set of its inputs, so duplicates and row order do not affect its estimate.
    """
    return (
        observations_df.filter(is_finite("value"))
        .groupBy(
            "indicator_code",
            trunc(utc_date("fetched_at"), "month").alias("month_start"),
            "country_code",
        )
        .agg(count("*").alias("records"))
        .groupBy("indicator_code", "month_start")
        .agg(
            F.sum("records").alias("records"),
            theta_sketch_agg(xxhash64("country_code"), SKETCH_LOG_SIZE).alias("sketch"),
        )
    )


def estimate_reporting_countries(sketches_df: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct country counts from the output of :func:`build_monthly_sketches`."""
    cumulative_window = Window.partitionBy("indicator_code").orderBy("month_start")
    return sketches_df.select(
        "indicator_code",
        "month_start",
        "records",
        theta_sketch_estimate("sketch").alias("countries"),
        theta_sketch_estimate(
            theta_union_agg("sketch", SKETCH_LOG_SIZE).over(cumulative_window)
        ).alias("countries_to_date"),
    )


def compute_income_gini(panel_df: DataFrame) -> DataFrame:
    """Compute the exact, population-weighted Gini coefficient of between-country income for each year.

    A country's income gaps to all poorer countries can be derived from their total population and income,
    so prefix sums replace the pairwise sum.
    """
    income = col("gdp_per_capita")
    population = col("population")
    valid_df = panel_df.filter((income > 0) & (population > 0)).select(
        "country_code", "year", income, population
    )
    cumulative_df = with_prefix_sums(
        valid_df,
        ["year"],
        income,
        {"poorer_people": population, "poorer_income": population * income},
    )
    weighted_gaps = population * greatest(
        income * col("poorer_people") - col("poorer_income"), lit(0.0)
    )
    return cumulative_df.groupBy("year").agg(
        count("*").alias("countries"),
        F.sum(population).alias("population"),
        (F.sum(population * income) / F.sum(population)).alias("mean_income"),
        try_divide(
            F.sum(weighted_gaps), F.sum(population) * F.sum(population * income)
        ).alias("gini"),
    )


def compute_indicator_correlations(
    panel_df: DataFrame, measures: Sequence[str] = MEASURES, min_points: int = 3
) -> DataFrame:
    """Compute the Pearson correlation of each pair of measures, over the rows where both are non-null.

    Rows are exploded into column pairs and partially aggregated within the same task,
    so each task shuffles only one row per column pair.
    """
    sorted_measures = sorted(measures)

    def explode_column_pairs(df: DataFrame) -> DataFrame:
        exploded_df = df.select("values", posexplode("values").alias("a", "x")).filter(
            isnotnull("x")
        )
        pairs_df = exploded_df.select("a", "x", posexplode("values").alias("b", "y"))
        return pairs_df.filter(isnotnull("y") & (col("a") < col("b")))

    correlations_df = (
        explode_column_pairs(panel_df.select(array(*sorted_measures).alias("values")))
        .groupBy("a", "b")
        .agg(
            count("*").alias("points"),
            round_for_comparison(safe_correlation("x", "y")).alias("correlation"),
        )
    )
    pair_names_df = explode_column_pairs(
        panel_df.sparkSession.range(1, numPartitions=1).select(
            lit(sorted_measures).alias("values")
        )
    )
    return pair_names_df.join(correlations_df, ["a", "b"], "left").select(
        col("x").alias("indicator_a"),
        col("y").alias("indicator_b"),
        coalesce("points", lit(0)).alias("points"),
        when(col("points") >= min_points, col("correlation")).alias("correlation"),
    )
