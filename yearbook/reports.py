"""Dashboard pipeline: load landed responses into the long and panel tables, then write the KPI pages and ranking."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from yearbook.model import COUNTRY_YEAR_KEYS, Period
from yearbook.operators import dashboard
from yearbook.operators.figures import pivot_first, stored_figures
from yearbook.operators.groups import salted_join
from yearbook.operators.panel import drop_missing, filter_by_scope
from yearbook.operators.rankings import growth_ranking
from yearbook.sinks.folders import save
from yearbook.sinks.long_table import LongTable
from yearbook.sinks.panel_table import PanelTable, refresh_table
from yearbook.sources.catalog import IndicatorCatalog


class Reports(NamedTuple):
    """The written reports, each read back from the subfolder named after its field."""

    overview: DataFrame
    trade: DataFrame
    people: DataFrame
    growth_ranking: DataFrame

    def headlines(self) -> DataFrame:
        """Return each published country-year with its bloc's headline KPI from each page and its growth rank."""

        def select_bloc_kpi(page_df: DataFrame, column: str) -> DataFrame:
            return page_df.filter(col("row_level") == "bloc").select(
                "bloc", "year", col(column).alias(f"bloc_{column}")
            )

        bloc_kpis = (
            select_bloc_kpi(self.overview, "gdp_usd")
            .join(select_bloc_kpi(self.trade, "balance_usd"), ["bloc", "year"])
            .join(select_bloc_kpi(self.people, "population"), ["bloc", "year"])
        )
        country_df = self.overview.filter(
            col("row_level") == "country"
        ).withColumnRenamed("entity", "country_code")
        growth_ranks = self.growth_ranking.select(
            "country_code", "total_growth_pct", "total_rank"
        )
        ranked_df = country_df.select(*COUNTRY_YEAR_KEYS, "bloc").join(
            growth_ranks, "country_code"
        )
        return salted_join(
            ranked_df, bloc_kpis, ["bloc", "year"], "country_code"
        ).select(
            *COUNTRY_YEAR_KEYS,
            "bloc",
            *bloc_kpis.columns[2:],
            *growth_ranks.columns[1:],
        )


def publish_dashboard(
    responses: DataFrame,
    countries: DataFrame,
    catalog: IndicatorCatalog,
    long_table: LongTable,
    panel_table: PanelTable,
    folder: str,
    period: Period,
) -> Reports:
    """Append responses to the long table, publish its first-release values for the period, and write the reports.

    Fails before publishing if the period has no values. Idempotent: a rerun adds no rows and changes no values.
    """
    long_table.append(responses, countries, catalog)
    observations = drop_missing(long_table.read()).filter(
        period.covers() & catalog.lists()
    )
    country_names = countries.select("country_code", "country_name")
    refresh_table(
        panel_table,
        pivot_first(observations, COUNTRY_YEAR_KEYS, panel_table.measures).join(
            country_names, "country_code"
        ),
    )
    return write_reports(panel_table, countries, folder, period)


def write_reports(
    panel_table: PanelTable, countries: DataFrame, folder: str, period: Period
) -> Reports:
    """Build the three KPI pages and the growth ranking from the published table, and overwrite them in ``folder``."""
    panel = stored_figures(filter_by_scope(panel_table.read(), period=period))
    builders = (
        dashboard.overview_kpis,
        dashboard.trade_kpis,
        dashboard.people_kpis,
        growth_ranking,
    )
    report_dfs = (
        save(build(panel, countries), f"{folder}/{name}")
        for name, build in zip(Reports._fields, builders)
    )
    return Reports(*report_dfs)
