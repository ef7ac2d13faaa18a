"""Input tables for the built-in jobs, read from a data directory with Spark config overrides applied."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from yearbook.model import REPORTING_PERIOD, Period
from yearbook.operators import figures
from yearbook.operators.panel import filter_by_scope
from yearbook.sources.download import read_request_attempts
from yearbook.sources.raw_files import read_catalog
from yearbook.sources.tables import TableDirectory

YEARS_SETTING = "spark.yearbook.years"


def get_path_setting_key(table_name: str) -> str:
    """Return the Spark config key that overrides a table's path."""
    return f"spark.yearbook.path.{table_name}"


class InputTables(TableDirectory):
    """Provides the input tables and their indicator values for the configured period."""

    def path(self, name: str) -> str:
        return self.spark.conf.get(get_path_setting_key(name), None) or super().path(
            name
        )

    def read(self, name: str) -> DataFrame:
        """Read a table. A path override may also point to a CSV catalog or, for responses, a landing directory."""
        path = self.spark.conf.get(get_path_setting_key(name), None)
        if path and name in ("countries", "indicators"):
            return read_catalog(self.spark, name, path)
        return (
            read_request_attempts(self.spark, path)
            if path and name == "api_responses"
            else super().read(name)
        )

    @property
    def chosen_period(self) -> Period | None:
        years = self.spark.conf.get(YEARS_SETTING, None)
        return Period.parse(years) if years else None

    @property
    def period(self) -> Period:
        return self.chosen_period or REPORTING_PERIOD

    @property
    def stored_figures(self) -> DataFrame:
        """The stored panel, cleaned for analysis. Includes all loaded years unless a period is configured."""
        return figures.stored_figures(
            filter_by_scope(self.stored_panel, period=self.chosen_period)
        )

    def first_figures(self, indicators: Sequence[str] | None = None) -> DataFrame:
        return figures.first_figures(self.observations, indicators, self.period)

    def first_series(self) -> DataFrame:
        return figures.first_series(self.observations, period=self.period)

    def figure_panel(self, measures: Sequence[str]) -> DataFrame:
        return figures.figure_panel(self.observations, measures, self.period)
