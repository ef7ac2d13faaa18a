"""Country rankings, within each bloc or worldwide.

Ties share a rank (1, 1, 3), and a country with a null value gets no rank. ``countries`` is the
catalog that maps countries to blocs; without it, all countries are ranked together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)

from yearbook.functions.aggregates import (
    earliest_non_null,
    last_known,
    year_if_not_null,
)
from yearbook.functions.numeric import round_for_comparison, total_growth, trade_balance
from yearbook.functions.years import year_window, previous_year_value
from yearbook.model import NO_BLOC, REPORTING_PERIOD, SERIES_KEYS
from yearbook.operators.figures import with_bloc
from yearbook.operators.groups import with_rank, with_ranks
from yearbook.operators.trends import get_series_endpoints


def growth_ranking(panel: DataFrame, countries: DataFrame | None = None) -> DataFrame:
    """Rank countries by total GDP growth, mean growth rate and latest growth rate. The three ranks can differ."""
    growth = panel.groupBy("country_code").agg(
        total_growth(earliest_non_null("gdp_usd"), last_known("gdp_usd")).alias(
            "total_growth_pct"
        ),
        avg("gdp_growth_pct").alias("mean_growth_pct"),
        last_known("gdp_growth_pct").alias("last_growth_pct"),
    )
    growth_with_bloc = with_bloc(growth, countries).select(
        "country_code", "bloc", *growth.columns[1:]
    )
    sort_keys = {
        f"{metric}_rank": -round_for_comparison(f"{metric}_growth_pct")
        for metric in ("total", "mean", "last")
    }
    return with_ranks(growth_with_bloc, ["bloc"], sort_keys)


def rank_by_period_change(
    series: DataFrame, countries: DataFrame | None = None
) -> DataFrame:
    """Rank countries by last value minus first value, for level indicators such as life expectancy."""
    changes = with_bloc(get_series_endpoints(series), countries).select(
        *SERIES_KEYS,
        "bloc",
        "first_year",
        "last_year",
        "first_value",
        "last_value",
        (col("last_value") - col("first_value")).alias("gain"),
    )
    return with_rank(
        changes, "gain_rank", ["bloc", "indicator_name"], -round_for_comparison("gain")
    )


def rank_by_latest_value(
    panel: DataFrame,
    countries: DataFrame,
    measures: Sequence[str],
    as_of: int = REPORTING_PERIOD.end,
) -> DataFrame:
    """Rank each catalog country, ascending and descending, by its latest non-null value as of year ``as_of``."""
    latest = (
        panel.filter(col("year") <= as_of)
        .groupBy("country_code")
        .agg(
            array(*map(last_known, measures)).alias("values"),
            array(*(F.max(year_if_not_null(measure)) for measure in measures)).alias(
                "years"
            ),
        )
    )
    unpivoted = (
        countries.join(latest, "country_code", "left")
        .select(
            "*", posexplode(lit(list(measures))).alias("position", "indicator_name")
        )
        .select(
            *SERIES_KEYS,
            coalesce("bloc", lit(NO_BLOC)).alias("bloc"),
            get("values", "position").alias("value"),
            get("years", "position").alias("value_year"),
        )
    )
    value = col("value")
    return with_ranks(
        unpivoted, ["bloc", "indicator_name"], {"low_rank": value, "high_rank": -value}
    )


def rank_by_cumulative_total(
    panel: DataFrame, countries: DataFrame | None, measure: str, top: int | None = None
) -> DataFrame:
    """Rank countries by a measure's sum over all years, compared in whole units. The ``top`` limit keeps ties."""
    totals = (
        panel.filter(isnotnull(measure))
        .groupBy("country_code")
        .agg(F.sum(measure).alias("total"), count("*").alias("points"))
    )
    totals_with_bloc = with_bloc(totals, countries).select(
        "country_code", "bloc", "total", "points"
    )
    if top is None:
        return with_rank(totals_with_bloc, "rank", ["bloc"], -F.round("total"))
    # With a rank limit, each task keeps only its local top N, so the window stays small even for a huge bloc.
    rank = F.rank().over(Window.partitionBy("bloc").orderBy(-F.round("total")))
    return totals_with_bloc.withColumn("rank", rank).filter(col("rank") <= top)


def rank_by_trade_balance(
    panel: DataFrame, countries: DataFrame | None = None, year: int | None = None
) -> DataFrame:
    """Rank countries by exports minus imports in ``year`` (default: the latest year where any country has both)."""
    latest_year = panel.agg(F.max(year_if_not_null(trade_balance()))).scalar()
    trade_rows = panel.filter(
        col("year") == (latest_year if year is None else year)
    ).filter(isnotnull("exports_usd") | isnotnull("imports_usd"))
    balances = with_bloc(trade_rows, countries).select(
        "country_code",
        "bloc",
        "year",
        "exports_usd",
        "imports_usd",
        trade_balance().alias("balance_usd"),
    )
    return with_rank(balances, "balance_rank", ["bloc"], -col("balance_usd"))


def rank_by_fiscal_health(
    panel: DataFrame, countries: DataFrame | None = None
) -> DataFrame:
    """Rank countries by latest debt ratio, ascending, breaking ties by its change since the earliest value."""
    debt_col = "debt_pct_gdp"
    fiscal_stats = panel.groupBy("country_code").agg(
        F.max(year_if_not_null(debt_col)).alias("debt_year"),
        last_known(debt_col).alias("last_debt"),
        (last_known(debt_col) - earliest_non_null(debt_col)).alias("debt_change"),
        last_known("govt_expenditure_pct_gdp").alias("last_spending"),
    )
    stats_with_bloc = with_bloc(fiscal_stats, countries).select(
        "country_code", "bloc", *fiscal_stats.columns[1:]
    )
    sort_key = when(
        isnotnull("last_debt"),
        struct(round_for_comparison("last_debt"), round_for_comparison("debt_change")),
    )
    return with_rank(stats_with_bloc, "fiscal_rank", ["bloc"], sort_key)


def world_rank_movements(panel: DataFrame, measure: str = "gdp_usd") -> DataFrame:
    """Rank all countries for each year and compute the year-over-year change in rank."""
    values = panel.filter(isnotnull(measure)).select("country_code", "year", measure)
    ranked = with_rank(
        values, "world_rank", ["year"], -col(measure), {"ranked": lit(1)}, dtype="long"
    )
    lagged = ranked.withColumn(
        "previous_rank", previous_year_value("world_rank", year_window("country_code"))
    )
    return lagged.withColumn("places_gained", col("previous_rank") - col("world_rank"))
