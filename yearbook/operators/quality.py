"""Data quality checks for the long table and the stored panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    grouping,
    inline,
    isnan,
    isnull,
    lead,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from yearbook.functions.numeric import is_finite, is_present, percent_of
from yearbook.functions.years import YearBitset, year_window
from yearbook.model import (
    COUNTRY_YEAR_KEYS,
    MEASURES,
    REPORTING_PERIOD,
    REQUEST_KEYS,
    SERIES_KEYS,
    Period,
)
from yearbook.operators.figures import filter_finite_observations
from yearbook.operators.groups import salted_join
from yearbook.operators.panel import drop_missing, fits_column_widths
from yearbook.operators.requests import build_request_grid
from yearbook.sources.catalog import IndicatorCatalog

POSITIVE_MEASURES = ("gdp_usd", "gdp_per_capita", "population", "life_expectancy")
POPULATION_SHARE_MEASURES = ("unemployment_pct", "literacy_rate", "internet_users_pct")

# Data entry error types, and the factor by which each one scales the true value.
ENTRY_ERROR_FACTORS = {
    "wrong_sign": -1.0,
    "ten_times_too_large": 10.0,
    "ten_times_too_small": 0.1,
}

# Cap on the year distance that scales the entry error tolerance; any wider would flag correct values.
MAX_DRIFT_YEARS = 2


def audit_nulls(observations: DataFrame) -> DataFrame:
    """Count each indicator's rows before and after dropping missing values, and its null, NaN and zero rows."""
    return observations.groupBy("indicator_name").agg(
        count("*").alias("rows_before"),
        count_if(isnull("value")).alias("null_rows"),
        count_if(isnan("value")).alias("nan_rows"),
        count_if(is_present("value")).alias("rows_after"),
        count_if(col("value") == 0).alias("zero_rows"),
    )


def find_missing_indicators(
    observations: DataFrame, indicators: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return catalog indicators with no values in the period, with the number of empty rows received."""
    received_df = (
        observations.filter(period.covers())
        .groupBy("indicator_code")
        .agg(count("*").alias("rows"), bool_or(is_present("value")).alias("has_data"))
    )
    return (
        indicators.join(received_df, "indicator_code", "left")
        .filter(~col("has_data").eqNullSafe(True))
        .select(
            "indicator_code",
            "indicator_name",
            "ordinal",
            coalesce("rows", lit(0)).alias("empty_rows"),
        )
    )


def profile_panel(
    observations: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return one row with the year range and exact counts of countries, indicators, country-years and values."""
    year_bitset = YearBitset(period)
    by_series = filter_finite_observations(observations, period=period).groupBy(
        *SERIES_KEYS
    )
    series_years_df = by_series.agg(
        year_bitset.collect().alias("years"),
        F.min("year").alias("first"),
        F.max("year").alias("last"),
    )
    subtotals_df = series_years_df.groupingSets(
        [["country_code"], ["indicator_name"]], *SERIES_KEYS
    ).agg(
        (grouping("country_code") == 0).alias("is_country"),
        year_bitset.union("years").alias("years"),
        F.sum(year_bitset.size("years")).alias("figures"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    is_country = col("is_country")

    def sum_over_countries(amount: Column) -> Column:
        return coalesce(F.sum(when(is_country, amount)), lit(0))

    return subtotals_df.agg(
        count_if(is_country).alias("countries"),
        count_if(~is_country).alias("indicators"),
        F.min("first").alias("first_year"),
        F.max("last").alias("last_year"),
        sum_over_countries(year_bitset.size("years")).alias("records"),
        sum_over_countries(col("figures")).alias("figures"),
    )


def find_coverage_gaps(
    observations: DataFrame,
    countries: DataFrame,
    catalog: IndicatorCatalog,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Return each contiguous range of missing years for every catalog country and indicator."""
    year_bitset = YearBitset(period)
    coverage_df = (
        filter_finite_observations(observations, period=period)
        .groupBy(*REQUEST_KEYS)
        .agg(year_bitset.collect().alias("years"))
    )
    grid_df = build_request_grid(countries, catalog).join(
        coverage_df, list(REQUEST_KEYS), "left"
    )
    # A gap lies between two successive covered years; the years just outside the period act as sentinels.
    year_pairs = arrays_zip(
        array_prepend("covered", period.start - 1).alias("before"),
        array_append("covered", period.end + 1).alias("after"),
    )
    gap_start = col("before") + 1
    gap_end = col("after") - 1
    is_leading = gap_start == period.start
    is_trailing = gap_end == period.end
    gap_kind = (
        when(is_leading & is_trailing, "whole")
        .when(is_leading, "leading")
        .when(is_trailing, "trailing")
        .otherwise("inner")
    )
    return (
        grid_df.withColumn("covered", year_bitset.members("years"))
        .select(*REQUEST_KEYS, inline(year_pairs))
        .filter(gap_start <= gap_end)
        .select(
            *REQUEST_KEYS,
            gap_start.alias("gap_start"),
            gap_end.alias("gap_end"),
            (gap_end - gap_start + 1).alias("gap_years"),
            gap_kind.alias("gap_kind"),
        )
    )


def reconcile_load(
    observations: DataFrame,
    stored_panel: DataFrame,
    measures: Sequence[str] = MEASURES,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Compare the panel rows expected from the long table with the stored rows, per country."""
    expected_df = drop_missing(observations).filter(
        period.covers() & col("indicator_name").isin(list(measures))
    )
    all_keys_df = expected_df.select(
        *COUNTRY_YEAR_KEYS, lit(False).alias("is_stored")
    ).unionByName(stored_panel.select(*COUNTRY_YEAR_KEYS, lit(True).alias("is_stored")))
    per_year_df = all_keys_df.groupBy(*COUNTRY_YEAR_KEYS).agg(
        bool_or(~col("is_stored")).alias("is_expected"),
        count_if("is_stored").alias("copies"),
    )
    is_expected = col("is_expected")
    stored_count = col("copies")
    per_country_df = per_year_df.groupBy("country_code").agg(
        count_if(is_expected).alias("expected"),
        F.sum(stored_count).alias("actual"),
        count_if(stored_count == 0).alias("missing_years"),
        count_if(~is_expected).alias("extra_years"),
        (F.sum(stored_count) - count_if(stored_count > 0)).alias("repeated_rows"),
    )
    return per_country_df.withColumn("matches", col("expected") == col("actual"))


def with_broken_rules(
    observations: DataFrame,
    countries: DataFrame,
    catalog: IndicatorCatalog,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Add ``broken_rules``, the names of the validation rules a row violates. A missing value is not a violation."""
    value = col("value")
    indicator = col("indicator_name")
    out_of_bounds = (indicator.isin(*POSITIVE_MEASURES) & (value <= 0)) | (
        indicator.isin(*POPULATION_SHARE_MEASURES) & ~value.between(0, 100)
    )
    rules = {
        "unknown_country": isnull("is_listed"),
        "unknown_indicator": ~catalog.lists(),
        "year_out_of_range": ~period.covers(),
        "too_long": ~fits_column_widths(),
        "impossible_value": is_present(value) & (~is_finite(value) | out_of_bounds),
    }
    violations = concat(
        *(
            when(is_violated, array(lit(rule))).otherwise(array())
            for rule, is_violated in rules.items()
        )
    )
    country_lookup_df = countries.select("country_code", lit(True).alias("is_listed"))
    joined_df = salted_join(
        observations, country_lookup_df, ["country_code"], "seq", "left"
    )
    return joined_df.select(*observations.columns, violations.alias("broken_rules"))


def find_identity_violations(panel: DataFrame, tolerance_pct: float = 5.0) -> DataFrame:
    """Return reported values that differ by more than ``tolerance_pct`` from what other columns in the row imply."""
    identities = {
        "per_capita": ("gdp_per_capita", try_divide("gdp_usd", "population")),
        "trade_share": (
            "trade_pct_gdp",
            percent_of(col("exports_usd") + col("imports_usd"), "gdp_usd"),
        ),
    }
    checks = (
        struct(
            lit(name).alias("check_name"),
            col(reported).alias("reported"),
            implied.alias("implied"),
        )
        for name, (reported, implied) in identities.items()
    )
    return (
        panel.select(*COUNTRY_YEAR_KEYS, inline(array(*checks)))
        .withColumn(
            "deviation_pct",
            percent_of(col("implied") - col("reported"), F.abs("reported")),
        )
        .filter(F.abs("deviation_pct") > tolerance_pct)
    )


def suggest_entry_error_fixes(df: DataFrame, tolerance: float = 0.25) -> DataFrame:
    """Return values with a likely sign or decimal point error, along with a suggested correction.

    Each value is compared with two neighbours: the nearest known value on each side, or the nearest two at either
    end of its series. They must agree with each other, and the corrected value with their mean, within the relative
    ``tolerance`` per year to the farther neighbour. A real crisis rarely passes this test, as it would have to last
    exactly one year and change a level by a factor of ten. A negative value with positive neighbours is always
    flagged as a sign error. This suits levels, not rates that fluctuate around 0.
    """
    series_window = year_window(*SERIES_KEYS)
    data_point = struct("year", "value")

    def get_neighbour(offset: int) -> Column:
        return coalesce(
            lead(data_point, offset).over(series_window),
            lead(data_point, -2 * offset).over(series_window),
        )

    value, neighbour_a, neighbour_b, expected = map(
        col, ("value", "one.value", "other.value", "expected_value")
    )
    year_distance = greatest(
        *(F.abs(col(f"{name}.year") - col("year")) for name in ("one", "other"))
    )
    abs_tolerance = (
        tolerance * least(year_distance, lit(MAX_DRIFT_YEARS)) * F.abs(expected)
    )
    is_plausible_fix = (F.abs(neighbour_a - neighbour_b) < abs_tolerance) & (
        F.abs(col("repaired_value") - expected) < abs_tolerance
    )
    is_isolated_negative = (
        (col("slip") == "wrong_sign")
        & (value < 0)
        & (neighbour_a > 0)
        & (neighbour_b > 0)
    )
    candidate_fixes = (
        struct(lit(error_type).alias("slip"), (value / factor).alias("repaired_value"))
        for error_type, factor in ENTRY_ERROR_FACTORS.items()
    )
    return (
        df.withColumns({"one": get_neighbour(-1), "other": get_neighbour(1)})
        .select(
            "*",
            ((neighbour_a + neighbour_b) / 2).alias("expected_value"),
            inline(array(*candidate_fixes)),
        )
        .filter(is_plausible_fix | is_isolated_negative)
        .select(
            *SERIES_KEYS, "year", "value", "expected_value", "slip", "repaired_value"
        )
    )


def find_name_conflicts(observations: DataFrame, countries: DataFrame) -> DataFrame:
    """Return received country names that differ from the catalog name for the same country code.

    The name is part of the panel's key, so each conflict can split a country-year into two rows.
    """
    received_names_df = observations.groupBy(
        "country_code", col("country_name").alias("received_name")
    ).agg(
        count("*").alias("records"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    catalog_names_df = countries.select(
        "country_code", col("country_name").alias("catalog_name")
    )
    return catalog_names_df.join(received_names_df, "country_code").filter(
        col("received_name") != col("catalog_name")
    )
