"""Composite scores: weighted averages of period means that are min-max scaled within a peer group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, isnotnull, lit, try_divide, when

from yearbook.functions.numeric import (
    sum_columns,
    count_true,
    is_finite,
    percent_of_gdp,
    round_for_comparison,
)
from yearbook.model import REPORTING_PERIOD, Period
from yearbook.operators.figures import with_bloc
from yearbook.operators.groups import GroupStat, with_group_stats, with_rank


@dataclass(frozen=True)
class ScoreComponent:
    """One component of a score: the mean of ``measure``, optionally as a percentage of GDP."""

    name: str
    measure: str
    higher_is_better: bool = True
    relative_to_gdp: bool = False

    def mean(self) -> Column:
        yearly_value = (
            percent_of_gdp(self.measure) if self.relative_to_gdp else col(self.measure)
        )
        return round_for_comparison(avg(yearly_value)).alias(self.name)

    def scaled(self) -> Column:
        """Min-max scale the mean: 1 for the best peer, 0 for the worst, and 0.5 when all peers are equal."""
        mean = col(self.name)
        low = col(f"{self.name}_low")
        high = col(f"{self.name}_high")
        scaled_mean = when(high > low, (mean - low) / (high - low)).when(
            mean.isNotNull(), 0.5
        )
        return scaled_mean if self.higher_is_better else 1 - scaled_mean


GROWTH_COMPONENT = ScoreComponent("growth", "gdp_growth_pct")
INVESTMENT_COMPONENT = ScoreComponent("fdi", "fdi_inflows_usd", relative_to_gdp=True)

INVESTOR_SCORE_COMPONENTS = (
    GROWTH_COMPONENT,
    INVESTMENT_COMPONENT,
    ScoreComponent("inflation", "inflation_pct", higher_is_better=False),
    ScoreComponent("unemployment", "unemployment_pct", higher_is_better=False),
    ScoreComponent("debt", "debt_pct_gdp", higher_is_better=False),
)
GROWTH_POTENTIAL_COMPONENTS = (
    GROWTH_COMPONENT,
    ScoreComponent("population_growth", "population_growth_pct"),
    INVESTMENT_COMPONENT,
)
RECENT_DECADE = REPORTING_PERIOD.last(10)


def get_required_measures(components: Sequence[ScoreComponent]) -> list[str]:
    """Return the panel columns that the components require."""
    gdp_cols = (
        ["gdp_usd"]
        if any(component.relative_to_gdp for component in components)
        else []
    )
    return list(
        dict.fromkeys([component.measure for component in components] + gdp_cols)
    )


def peer_range_stats(components: Sequence[ScoreComponent]) -> dict[str, GroupStat]:
    """Return the peer group min and max aggregates that :meth:`ScoreComponent.scaled` requires."""
    return {
        f"{component.name}_{suffix}": (agg_func, component.name)
        for component in components
        for suffix, agg_func in (("low", F.min), ("high", F.max))
    }


def weighted_score(
    components: Sequence[ScoreComponent], weights: Sequence[Column]
) -> Column:
    """Return the weighted mean of a row's non-null scaled components. Only positive, finite weights are used."""
    valid_weights = [
        when(isnotnull(component.name) & (weight > 0) & is_finite(weight), weight)
        for component, weight in zip(components, weights)
    ]
    zero = lit(0.0)
    weighted_sum = sum_columns(
        coalesce(weight * component.scaled(), zero)
        for component, weight in zip(components, valid_weights)
    )
    return try_divide(
        weighted_sum, sum_columns(coalesce(weight, zero) for weight in valid_weights)
    )


def score_within_bloc(
    panel: DataFrame,
    countries: DataFrame | None,
    components: Sequence[ScoreComponent],
    weights: Mapping[str, float] | None = None,
) -> DataFrame:
    """Score and rank each country within its bloc. Component weights default to 1."""
    weights = weights or {}
    if unknown_names := sorted(
        set(weights) - {component.name for component in components}
    ):
        raise ValueError(f"The score has no component named {', '.join(unknown_names)}")
    means = panel.groupBy("country_code").agg(
        *(component.mean() for component in components)
    )
    means_with_bounds = with_group_stats(
        with_bloc(means, countries), ["bloc"], peer_range_stats(components)
    )
    score = weighted_score(
        components,
        [lit(float(weights.get(component.name, 1))) for component in components],
    )
    scored = means_with_bounds.select(
        "country_code",
        "bloc",
        count_true(isnotnull(component.name) for component in components).alias(
            "components"
        ),
        score.alias("score"),
    )
    return with_rank(
        scored.filter(col("components") > 0),
        "score_rank",
        ["bloc"],
        -round_for_comparison("score"),
    )


def investor_score(
    panel: DataFrame,
    countries: DataFrame | None = None,
    weights: Mapping[str, float] | None = None,
) -> DataFrame:
    """Score investor appeal. Growth and FDI raise the score; inflation, unemployment and debt lower it."""
    return score_within_bloc(panel, countries, INVESTOR_SCORE_COMPONENTS, weights)


def growth_potential(
    panel: DataFrame, countries: DataFrame | None = None, period: Period = RECENT_DECADE
) -> DataFrame:
    """Score countries on recent GDP growth, population growth and FDI. The score is descriptive, not a forecast."""
    return score_within_bloc(
        panel.filter(period.covers()), countries, GROWTH_POTENTIAL_COMPONENTS
    )
