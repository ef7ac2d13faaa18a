"""Time series metrics per country.

The operators take long-format values or a panel, so each series has at most one row per year. Years
may be missing: gaps are skipped, never treated as 0, and rows are never assumed to be consecutive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    avg,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    first,
    get,
    greatest,
    isnotnull,
    lead,
    lit,
    max_by,
    min_by,
    product,
    row_number,
    sequence,
    signum,
    size,
    sort_array,
    stddev_samp,
    struct,
    transform,
    try_divide,
    when,
)

from yearbook.functions.aggregates import value_for_year
from yearbook.functions.evaluation import with_pushdown_barrier
from yearbook.functions.numeric import (
    annual_growth,
    median_of_sorted,
    percent_change,
    percent_of,
    round_for_comparison,
    total_growth,
)
from yearbook.functions.years import (
    year_window,
    consecutive_run_id,
    next_year_value,
    previous_year_value,
)
from yearbook.model import CURRENT_ACCOUNT, REPORTING_PERIOD, SERIES_KEYS, SHOCK_YEAR
from yearbook.operators.figures import explode_series

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_Z = 0.6745


def get_series_endpoints(long_df: DataFrame) -> DataFrame:
    """Return the first and last value of each series, with their years."""
    return long_df.groupBy(*SERIES_KEYS).agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        min_by("value", "year").alias("first_value"),
        max_by("value", "year").alias("last_value"),
    )


def compute_period_growth(long_df: DataFrame) -> DataFrame:
    """Compute total growth and compound annual growth rate (CAGR) between the endpoints of each series."""
    elapsed_years = col("last_year") - col("first_year")
    return get_series_endpoints(long_df).select(
        "*",
        total_growth("first_value", "last_value").alias("growth_pct"),
        annual_growth("first_value", "last_value", elapsed_years).alias("annual_pct"),
    )


def trend_slope(series_df: DataFrame) -> DataFrame:
    """Compute the least-squares slope per year of each series and label it rising, falling or flat.

    Years and values are offset by the first non-null point of their series. This keeps the sums small, and
    exact for integer values, so a series in the trillions with no trend has a slope of exactly 0.
    """
    first_value = get(array_compact("values"), 0)
    with_origin_df = series_df.withColumn(
        "origin", with_pushdown_barrier(first_value)
    ).withColumn(
        "origin_year", col("start_year") + array_position("values", col("origin")) - 1
    )
    offsets_df = explode_series(with_origin_df, "origin", "origin_year").select(
        *SERIES_KEYS,
        (col("year") - col("origin_year")).cast("double").alias("x"),
        (col("value") - col("origin")).alias("y"),
    )
    n, x, y = count("*"), col("x"), col("y")
    slope = try_divide(
        n * F.sum(x * y) - F.sum(x) * F.sum(y), n * F.sum(x * x) - F.sum(x) * F.sum(x)
    )
    slopes_df = offsets_df.groupBy(*SERIES_KEYS).agg(
        n.alias("points"), round_for_comparison(slope).alias("slope")
    )
    sign = signum("slope")
    return slopes_df.withColumn(
        "direction",
        when(sign > 0, "rising").when(sign < 0, "falling").when(sign == 0, "flat"),
    )


def compute_stability_stats(long_df: DataFrame) -> DataFrame:
    """Compute the mean, sample standard deviation, minimum and maximum of each series."""
    return long_df.groupBy(*SERIES_KEYS).agg(
        count("*").alias("points"),
        round_for_comparison(avg("value")).alias("mean_value"),
        round_for_comparison(stddev_samp("value")).alias("stddev_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def compute_rolling_stats(
    long_df: DataFrame, years: int = 5, min_points: int = 3
) -> DataFrame:
    """Compute the rolling mean and standard deviation over a trailing window of ``years`` calendar years."""
    window = year_window(*SERIES_KEYS).rangeBetween(1 - years, Window.currentRow)
    num_points = count("*").over(window)
    return long_df.select(
        *SERIES_KEYS,
        "year",
        num_points.alias("points"),
        when(
            num_points >= min_points, round_for_comparison(avg("value").over(window))
        ).alias("mean_value"),
        when(
            num_points >= min_points,
            round_for_comparison(stddev_samp("value").over(window)),
        ).alias("stddev_value"),
    )


def compute_yearly_trend(panel_df: DataFrame, measure: str = "gdp_usd") -> DataFrame:
    """Compute the year-over-year change of a measure, and an index with each country's first value as 100."""
    country_window = year_window("country_code")
    previous_value = previous_year_value(measure, country_window)
    return panel_df.filter(isnotnull(measure)).select(
        "country_code",
        "year",
        measure,
        previous_value.alias("previous"),
        percent_change(previous_value, measure).alias("change_pct"),
        percent_of(measure, first(measure).over(country_window)).alias("index"),
    )


def compute_shock_impact(
    panel_df: DataFrame, shock_year: int = SHOCK_YEAR
) -> DataFrame:
    """Compute the change in growth and GDP in the shock year, and the year GDP regained its pre-shock level.

    GDP is in current dollars while the growth rate is real, so neither is derived from the other.
    """
    pre_shock_gdp = value_for_year("gdp_usd", shock_year - 1)
    with_baseline_df = panel_df.withColumn(
        "level_before", pre_shock_gdp.over(Window.partitionBy("country_code"))
    )
    is_recovered = (col("year") >= shock_year) & (col("gdp_usd") >= col("level_before"))
    return with_baseline_df.groupBy("country_code").agg(
        (
            value_for_year("gdp_growth_pct", shock_year)
            - value_for_year("gdp_growth_pct", shock_year - 1)
        ).alias("growth_change"),
        when(
            pre_shock_gdp > 0,
            percent_change(pre_shock_gdp, value_for_year("gdp_usd", shock_year)),
        ).alias("gdp_change_pct"),
        F.min(when(is_recovered, col("year"))).alias("recovery_year"),
    )


def deficit_streaks(panel_df: DataFrame) -> DataFrame:
    """Count trade deficit years and find the longest streak. A year missing exports or imports ends a streak."""
    deficit_flags_df = panel_df.filter(
        isnotnull("exports_usd") & isnotnull("imports_usd")
    ).select(
        "country_code",
        "year",
        (col("imports_usd") > col("exports_usd")).alias("deficit"),
    )
    streaks_df = (
        deficit_flags_df.withColumn(
            "run", consecutive_run_id(year_window("country_code"))
        )
        .withColumn(
            "spell", consecutive_run_id(year_window("country_code", "run", "deficit"))
        )
        .groupBy("country_code", "run", "deficit", "spell")
        .agg(count("*").alias("years"), F.min("year").alias("start"))
    )
    deficit_years = when(col("deficit"), col("years")).otherwise(0)
    longest_then_earliest = when(col("deficit"), struct("years", -col("start")))
    return streaks_df.groupBy("country_code").agg(
        F.sum("years").alias("observed_years"),
        F.sum(deficit_years).alias("deficit_years"),
        F.max(deficit_years).alias("longest_run"),
        max_by("start", longest_then_earliest).alias("run_start"),
        bool_and("deficit").alias("always_deficit"),
    )


def classify_current_accounts(
    panel_df: DataFrame, balanced_pct: float = 1.0
) -> DataFrame:
    """Classify each country as a net lender or borrower by its mean current account, and sum the balance in USD.

    A mean current account within ``balanced_pct`` percent of GDP of zero counts as balanced.
    """
    balance_pct_gdp = col(CURRENT_ACCOUNT)
    gdp = col("gdp_usd")
    stats_df = (
        panel_df.filter(balance_pct_gdp.isNotNull())
        .groupBy("country_code")
        .agg(
            count("*").alias("points"),
            count_if(balance_pct_gdp < 0).alias("deficit_years"),
            round_for_comparison(avg(balance_pct_gdp)).alias("mean_pct_gdp"),
            max_by(balance_pct_gdp, "year").alias("last_pct_gdp"),
            F.sum(when(gdp > 0, balance_pct_gdp * gdp / 100)).alias("cumulative_usd"),
        )
    )
    mean = col("mean_pct_gdp")
    position = (
        when(mean > balanced_pct, "lender")
        .when(mean < -balanced_pct, "borrower")
        .otherwise("balanced")
    )
    return stats_df.withColumn("position", position)


def find_adoption_milestones(
    panel_df: DataFrame, measure: str, milestones: Sequence[int] = (10, 50, 75)
) -> DataFrame:
    """Find the first year from which an adoption rate stayed at or above each milestone, or null if there is none.

    At least one later value must exist and all must meet the milestone, so a single data entry error cannot reach it.
    """
    rate = col(measure)
    latest_first_window = Window.partitionBy("country_code").orderBy(desc("year"))
    milestone_cols = (
        F.min(when(col("floor") >= pct, col("year"))).alias(f"year_of_{pct}_pct")
        for pct in milestones
    )
    return (
        panel_df.filter(rate.between(0, 100))
        .withColumn(
            "floor",
            when(
                row_number().over(latest_first_window) > 1,
                F.min(rate).over(latest_first_window),
            ),
        )
        .groupBy("country_code")
        .agg(
            F.min("year").alias("first_year"),
            max_by(rate, "year").alias("last_pct"),
            *milestone_cols,
        )
    )


def compute_peak_decline(
    panel_df: DataFrame, measure: str = "fdi_inflows_usd"
) -> DataFrame:
    """Compute the decline of a USD measure from its peak to its latest value. Ties go to the earliest peak."""
    peaks_df = (
        panel_df.filter(isnotnull(measure))
        .groupBy("country_code")
        .agg(
            max_by("year", struct(measure, -col("year"))).alias("peak_year"),
            F.max(measure).alias("peak_usd"),
            F.max("year").alias("last_year"),
            max_by(measure, "year").alias("last_usd"),
        )
    )
    peak = col("peak_usd")
    decline = peak - col("last_usd")
    return peaks_df.select(
        "*",
        decline.alias("fall_usd"),
        when(peak > 0, percent_of(decline, peak)).alias("fall_pct"),
    )


def compute_real_gdp_index(panel_df: DataFrame) -> DataFrame:
    """Chain real growth rates into a volume index, rebased to 100 after each missing year."""
    growth = col("gdp_growth_pct")
    chained_df = panel_df.filter(growth > -100).withColumn(
        "chain", consecutive_run_id(year_window("country_code"))
    )
    chain_window = year_window("country_code", "chain")
    return chained_df.select(
        "country_code",
        "year",
        (F.min("year").over(chain_window) - 1).alias("base_year"),
        (100 * product(1 + growth / 100).over(chain_window)).alias("real_index"),
    )


def find_recession_episodes(panel_df: DataFrame) -> DataFrame:
    """Find each run of consecutive years of negative growth, with its depth and the following year's growth."""
    country_window = year_window("country_code")
    growth = col("gdp_growth_pct")
    return (
        panel_df.withColumn("next_growth", next_year_value(growth, country_window))
        .filter(growth < 0)
        .withColumn("episode", consecutive_run_id(country_window))
        .groupBy("country_code", "episode")
        .agg(
            F.min("year").alias("start_year"),
            F.max("year").alias("end_year"),
            F.min(growth).alias("worst_growth_pct"),
            (100 * (1 - product(1 + growth / 100))).alias("output_loss_pct"),
            max_by("next_growth", "year").alias("rebound_pct"),
        )
        .drop("episode")
    )


def interpolate_gaps(
    long_df: DataFrame, end_year: int = REPORTING_PERIOD.end
) -> DataFrame:
    """Linearly interpolate missing years, and forward-fill the last value through ``end_year``.

    Each row is exploded into the years up to the next observation, which avoids joining a calendar table.
    """
    series_window = year_window(*SERIES_KEYS)
    intervals_df = long_df.select(
        *SERIES_KEYS,
        col("year").alias("from_year"),
        col("value").alias("from_value"),
        lead("year").over(series_window).alias("to_year"),
        lead("value").over(series_window).alias("to_value"),
    )
    year, from_year, to_year, from_value = map(
        col, ("year", "from_year", "to_year", "from_value")
    )
    fill_end_year = coalesce(to_year - 1, greatest(from_year, lit(end_year)))
    interpolated_value = from_value + (col("to_value") - from_value) * (
        year - from_year
    ) / (to_year - from_year)
    is_observed = year == from_year
    is_last_interval = to_year.isNull()
    return intervals_df.withColumn(
        "year", explode(sequence(from_year, fill_end_year))
    ).select(
        *SERIES_KEYS,
        "year",
        when(is_observed | is_last_interval, from_value)
        .otherwise(interpolated_value)
        .alias("value"),
        when(is_observed, "observed")
        .when(is_last_interval, "carried")
        .otherwise("interpolated")
        .alias("fill_kind"),
    )


def find_outlier_years(
    series_df: DataFrame, threshold: float = 3.5, min_points: int = 8
) -> DataFrame:
    """Return values whose absolute modified z-score (Iglewicz and Hoaglin, 1993) exceeds ``threshold``.

    ``series_df`` has one array of values per row, so each of the two medians only needs a small array sort.
    """
    abs_deviations = transform("levels", lambda x: F.abs(x - col("median_value")))
    stats_df = (
        series_df.withColumn(
            "levels", with_pushdown_barrier(sort_array(array_compact("values")))
        )
        .filter(size("levels") >= min_points)
        .withColumn("median_value", median_of_sorted("levels"))
        .withColumn("deviations", with_pushdown_barrier(sort_array(abs_deviations)))
        .withColumn("mad", median_of_sorted("deviations"))
    )
    robust_z = try_divide(MAD_TO_Z * (col("value") - col("median_value")), col("mad"))
    scored_df = explode_series(stats_df, "median_value", "mad").withColumn(
        "robust_z", robust_z
    )
    return scored_df.filter(F.abs("robust_z") > threshold)
