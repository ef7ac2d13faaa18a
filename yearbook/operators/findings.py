"""Metrics for the recurring business questions, and flags for known economic problems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_and, col, expr, inline, isnotnull

from yearbook.functions.aggregates import earliest_non_null, last_known, value_for_year
from yearbook.functions.numeric import (
    count_true,
    round_for_comparison,
    total_growth,
    trade_balance,
)
from yearbook.model import REPORTING_PERIOD, SHOCK_YEAR
from yearbook.operators.figures import with_bloc
from yearbook.operators.groups import GroupStat, with_group_stats

HIGH_UNEMPLOYMENT_PCT = 20


def build_question_metrics(year: int, shock_year: int) -> dict[str, GroupStat]:
    """Map each question to the function that selects its leader (max or min) and its per-country aggregate metric."""
    return {
        "size": (F.max, value_for_year("gdp_usd", year)),
        "growth": (
            F.max,
            total_growth(earliest_non_null("gdp_usd"), last_known("gdp_usd")),
        ),
        "fdi": (F.max, F.sum("fdi_inflows_usd")),
        "trade_balance": (F.max, value_for_year(trade_balance(), year)),
        "unemployment": (F.max, last_known("unemployment_pct")),
        "life_gain": (
            F.max,
            last_known("life_expectancy") - earliest_non_null("life_expectancy"),
        ),
        "debt": (F.min, last_known("debt_pct_gdp")),
        "shock": (F.min, value_for_year("gdp_growth_pct", shock_year)),
    }


def find_question_leaders(
    panel_df: DataFrame,
    countries_df: DataFrame | None = None,
    year: int = REPORTING_PERIOD.end,
    shock_year: int = SHOCK_YEAR,
) -> DataFrame:
    """Return each bloc's top-ranked countries per business question, including ties, with the number of countries compared."""
    questions = build_question_metrics(year, shock_year)
    metrics_df = panel_df.groupBy("country_code").agg(
        *(metric.alias(name) for name, (_, metric) in questions.items())
    )
    bloc_aggs = {}
    for name, (agg_func, _) in questions.items():
        bloc_aggs[f"best_{name}"] = (agg_func, name)
        bloc_aggs[f"contenders_{name}"] = (F.sum, isnotnull(name).cast("long"))

    def build_question_struct(name: str) -> Column:
        fields = f"'{name}' AS question, `{name}` AS metric, contenders_{name} AS contenders, best_{name} AS best"
        return expr(f"struct({fields})")

    return (
        with_group_stats(with_bloc(metrics_df, countries_df), ["bloc"], bloc_aggs)
        .select(
            "bloc",
            "country_code",
            inline(array(*map(build_question_struct, questions))),
        )
        .filter(round_for_comparison("metric") == round_for_comparison("best"))
        .select("bloc", "question", "country_code", "metric", "contenders")
    )


def flag_economic_problems(
    panel_df: DataFrame, shock_year: int = SHOCK_YEAR
) -> DataFrame:
    """Flag known economic problems for each country. A flag is null, not false, when its inputs are missing."""
    peak_fdi = F.max("fdi_inflows_usd")
    flags = {
        "high_unemployment": last_known("unemployment_pct") >= HIGH_UNEMPLOYMENT_PCT,
        "fdi_collapse": (peak_fdi > 0) & (last_known("fdi_inflows_usd") < peak_fdi / 2),
        "persistent_deficit": bool_and(col("imports_usd") > col("exports_usd")),
        "rising_debt": last_known("debt_pct_gdp") > earliest_non_null("debt_pct_gdp"),
        "shock_contraction": value_for_year("gdp_growth_pct", shock_year) < 0,
    }
    flagged_df = panel_df.groupBy("country_code").agg(
        *(flag.alias(name) for name, flag in flags.items())
    )
    return flagged_df.withColumn("problems", count_true(map(col, flags)))
