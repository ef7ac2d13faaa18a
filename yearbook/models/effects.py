"""Two-way fixed effects: model each value as a country effect plus a year effect.

Demeaning by country leaves one linear equation per year, even for an unbalanced panel. A single
aggregation builds these equations, so the fit is exact and needs no iteration.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
)

from yearbook.functions.evaluation import typed_literal
from yearbook.model import REPORTING_PERIOD, Period
from yearbook.storage import materialize


def fit_country_year_effects(
    panel_df: DataFrame,
    measure: str = "gdp_growth_pct",
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Return the least-squares effect and the number of data points for each country and each year.

    Year effects sum to 0, both overall and within each connected component of years linked by shared countries.
    """
    year_values = collect_list(struct("year", col(measure).alias("value")))
    series_df = materialize(
        panel_df.filter(period.covers() & isnotnull(measure))
        .groupBy("country_code")
        .agg(
            year_values.alias("figures"),
            avg(measure).alias("mean"),
            count("*").alias("points"),
        )
        .withColumn("years", col("figures.year"))
    )
    year_effects = typed_literal(
        _solve_year_effects(series_df, period).tolist(), "array<double>"
    )
    year_effect_sum = aggregate(
        "years", lit(0.0), lambda acc, year: acc + year_effects[year - period.start]
    )
    country_effects_df = series_df.select(
        lit("country").alias("effect_kind"),
        col("country_code").alias("entity"),
        "points",
        (col("mean") - year_effect_sum / col("points")).alias("effect"),
    )
    year = col("year")
    year_counts_df = (
        series_df.select(explode("years").alias("year")).groupBy(year).count()
    )
    return country_effects_df.union(
        year_counts_df.select(
            lit("year"), year.cast("string"), "count", year_effects[year - period.start]
        )
    )


def _solve_year_effects(series_df: DataFrame, period: Period) -> np.ndarray:
    """Solve for the effect of each year in the period. Years without data get 0."""
    overlap_exprs = ", ".join(
        f"sum(if(array_contains(years, {year}), 1 / points, 0d))"
        for year in period.years
    )
    equations_df = (
        series_df.select("years", "points", "mean", inline("figures"))
        .groupBy("year")
        .agg(F.sum(col("value") - col("mean")), expr(f"array({overlap_exprs})"))
    )
    num_years = len(period.years)
    demeaned_sums = np.zeros(num_years)
    overlap = np.zeros((num_years, num_years))
    for year, demeaned_sum, year_overlaps in equations_df.collect():
        demeaned_sums[year - period.start], overlap[year - period.start] = (
            demeaned_sum,
            year_overlaps,
        )
    # Effects are identified only up to a constant per connected component, so add a sum-to-zero constraint for each.
    connected = np.linalg.matrix_power(
        (overlap > 0) | np.eye(num_years, dtype=bool), num_years
    )
    return np.linalg.solve(
        np.diag(overlap.sum(axis=1)) - overlap + connected * (1 + overlap.mean()),
        demeaned_sums,
    )
