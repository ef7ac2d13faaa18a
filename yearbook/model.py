"""The shared data model: measures, key columns, column length limits and the reporting period.

Data is represented in four forms:

* *observations*: the raw long-format table, including duplicates, revisions and missing values;
* *figures*: deduplicated values, one per ``country_code``, ``indicator_name`` and ``year``;
* *series*: one row per country and indicator, with an array of ``values``;
* *panel*: one row per ``country_code`` and ``year``, with one column per measure and nulls for missing values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

# The measure columns of the published panel, in schema order.
MEASURES = (
    "gdp_usd",
    "gdp_per_capita",
    "gdp_growth_pct",
    "population",
    "population_growth_pct",
    "life_expectancy",
    "inflation_pct",
    "unemployment_pct",
    "exports_usd",
    "imports_usd",
    "trade_pct_gdp",
    "debt_pct_gdp",
    "govt_expenditure_pct_gdp",
    "fdi_inflows_usd",
    "co2_per_capita",
    "literacy_rate",
    "internet_users_pct",
    "health_expenditure_pct_gdp",
)

# An indicator that may appear in the long-format table but has no column in the standard panel.
CURRENT_ACCOUNT = "current_account_pct_gdp"

COUNTRY_YEAR_KEYS = ("country_code", "year")
PANEL_KEYS = ("country_code", "country_name", "year")
SERIES_KEYS = ("country_code", "indicator_name")
REQUEST_KEYS = ("country_code", "indicator_code")
PAGE_KEYS = (*REQUEST_KEYS, "page")
CELL_KEYS = (*REQUEST_KEYS, "year")

# Maximum length, in characters, of each text column in the published table.
MAX_TEXT_LENGTHS = {"country_code": 10, "country_name": 100}

# Default bloc for countries that have no bloc or are missing from the catalog.
NO_BLOC = "none"

SHOCK_YEAR = 2020


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar years."""

    start: int
    end: int

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"The period starts in {self.start}, after its end in {self.end}"
            )

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a period from a ``START:END`` string."""
        start, end = text.split(":")
        return cls(int(start), int(end))

    def __str__(self) -> str:
        return f"{self.start}:{self.end}"

    @property
    def years(self) -> range:
        return range(self.start, self.end + 1)

    def covers(self, column: str = "year") -> Column:
        """Return a predicate that is true when the year in ``column`` falls within the period."""
        return col(column).between(self.start, self.end)

    def last(self, num_years: int) -> Period:
        """Return the last ``num_years`` years of the period."""
        return Period(max(self.start, self.end - num_years + 1), self.end)


REPORTING_PERIOD = Period(2000, 2024)
