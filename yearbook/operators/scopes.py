"""Build reports for all scopes in a single batch.

A scope is a saved filter on countries, indicators and years. Popular countries skew the join keys, and
each match fans out by year, which shuffle statistics do not reveal. The joins are therefore salted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    rank,
    try_divide,
)

from yearbook.functions.aggregates import (
    earliest_non_null,
    last_known,
    year_if_not_null,
)
from yearbook.functions.numeric import round_for_comparison, total_growth
from yearbook.functions.years import year_window
from yearbook.model import CELL_KEYS, REPORTING_PERIOD, REQUEST_KEYS, Period
from yearbook.operators import scores
from yearbook.operators.groups import salted_join
from yearbook.operators.panel import drop_missing


def join_scopes(
    scopes: DataFrame, df: DataFrame, keys: Sequence[str], period: Period
) -> DataFrame:
    """Join each scope to the rows of ``df`` that match on ``keys`` and fall within its year range.

    A key such as ``country_code`` is matched against the array column ``country_codes``. Duplicate and null
    elements are ignored, and a null start or end year defaults to the corresponding bound of ``period``.
    """
    scope_filters = scopes.fillna({"start_year": period.start, "end_year": period.end})
    for key in keys:
        scope_filters = scope_filters.withColumn(
            key, explode(array_distinct(f"{key}s"))
        )
    scope_filters = scope_filters.select("scope_id", *keys, "start_year", "end_year")
    in_range = col("year").between(col("start_year"), col("end_year"))
    return salted_join(scope_filters, df, keys, "scope_id").filter(in_range)


def scope_extracts(
    scopes: DataFrame, observations: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return the first value received for every country, indicator and year in each scope."""
    first_values = (
        drop_missing(observations)
        .groupBy(*CELL_KEYS)
        .agg(min_by("value", "seq").alias("value"))
    )
    return join_scopes(scopes, first_values, REQUEST_KEYS, period).select(
        "scope_id", *CELL_KEYS, "value"
    )


def build_kpi_cards(
    scopes: DataFrame, panel: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute the dashboard KPIs for each scope, including scopes that match no rows."""
    # The lagged year identifies each country's first row in a scope, which avoids a distinct count.
    lagged = panel.withColumn(
        "previous_year", lag("year").over(year_window("country_code"))
    )
    is_first_in_scope = isnull("previous_year") | (
        col("previous_year") < col("start_year")
    )
    yearly_totals = (
        join_scopes(scopes, lagged, ["country_code"], period)
        .groupBy("scope_id", "year")
        .agg(
            count_if(is_first_in_scope).alias("countries"),
            count("*").alias("records"),
            F.sum("gdp_usd").alias("gdp_usd"),
            F.sum("fdi_inflows_usd").alias("fdi_inflows_usd"),
            F.sum("inflation_pct").alias("inflation_sum"),
            count("inflation_pct").alias("inflation_points"),
        )
    )
    kpis = yearly_totals.groupBy("scope_id").agg(
        F.sum("countries").alias("countries"),
        F.sum("records").alias("records"),
        F.min(year_if_not_null("gdp_usd")).alias("first_year"),
        F.max(year_if_not_null("gdp_usd")).alias("last_year"),
        earliest_non_null("gdp_usd").alias("first_gdp_usd"),
        last_known("gdp_usd").alias("last_gdp_usd"),
        total_growth(earliest_non_null("gdp_usd"), last_known("gdp_usd")).alias(
            "growth_pct"
        ),
        F.sum("fdi_inflows_usd").alias("fdi_inflows_usd"),
        try_divide(F.sum("inflation_sum"), F.sum("inflation_points")).alias(
            "mean_inflation_pct"
        ),
    )
    return (
        scopes.select("scope_id")
        .join(kpis, "scope_id", "left")
        .fillna(0, ["countries", "records"])
    )


def build_investor_shortlists(
    scopes: DataFrame,
    panel: DataFrame,
    top_n: int = 3,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Return each scope's ``top_n`` countries by investor score, using its own ``weights`` and including ties.

    A scope's countries all come from one array in a single row, so each window partition is bounded in size.
    """
    components = scores.INVESTOR_SCORE_COMPONENTS
    means = (
        join_scopes(scopes, panel, ["country_code"], period)
        .groupBy("scope_id", "country_code")
        .agg(*(component.mean() for component in components))
    )
    scope_window = Window.partitionBy("scope_id")
    bounds = {
        name: agg_func(mean_col).over(scope_window)
        for name, (agg_func, mean_col) in scores.peer_range_stats(components).items()
    }
    weights = [
        coalesce(f"weights.{component.name}", lit(1.0)) for component in components
    ]
    return (
        means.withColumns(bounds)
        .join(scopes.select("scope_id", "weights"), "scope_id")
        .select(
            "scope_id",
            "country_code",
            scores.weighted_score(components, weights).alias("score"),
        )
        .withColumn(
            "score_rank",
            rank().over(
                scope_window.orderBy(round_for_comparison("score").desc_nulls_last())
            ),
        )
        .filter((col("score_rank") <= top_n) & isnotnull("score"))
    )
