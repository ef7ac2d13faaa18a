"""The indicator catalog, embedded in query plans as literals.

Each indicator is a panel column, so the catalog stays schema-sized regardless of the number of
countries. It is collected once, subject to a size limit, so that lookups can replace joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from yearbook.errors import YearbookError
from yearbook.functions.evaluation import typed_literal
from yearbook.model import MEASURES

MAX_INDICATORS = 50_000

# Public series codes of the standard measures, used when a download does not provide a catalog.
STANDARD_SERIES = {
    "NY.GDP.MKTP.CD": "gdp_usd",
    "NY.GDP.PCAP.CD": "gdp_per_capita",
    "NY.GDP.MKTP.KD.ZG": "gdp_growth_pct",
    "SP.POP.TOTL": "population",
    "SP.POP.GROW": "population_growth_pct",
    "SP.DYN.LE00.IN": "life_expectancy",
    "FP.CPI.TOTL.ZG": "inflation_pct",
    "SL.UEM.TOTL.ZS": "unemployment_pct",
    "NE.EXP.GNFS.CD": "exports_usd",
    "NE.IMP.GNFS.CD": "imports_usd",
    "NE.TRD.GNFS.ZS": "trade_pct_gdp",
    "GC.DOD.TOTL.GD.ZS": "debt_pct_gdp",
    "GC.XPN.TOTL.GD.ZS": "govt_expenditure_pct_gdp",
    "BX.KLT.DINV.CD.WD": "fdi_inflows_usd",
    "EN.ATM.CO2E.PC": "co2_per_capita",
    "SE.ADT.LITR.ZS": "literacy_rate",
    "IT.NET.USER.ZS": "internet_users_pct",
    "SH.XPD.CHEX.GD.ZS": "health_expenditure_pct_gdp",
}


@dataclass(frozen=True)
class IndicatorCatalog:
    """Series codes and their panel column names, both in catalog order."""

    codes: tuple[str, ...]
    names: tuple[str, ...]

    @classmethod
    def load(cls, indicators: DataFrame) -> IndicatorCatalog:
        ordered = indicators.orderBy("ordinal", "indicator_code").select(
            "indicator_code", "indicator_name"
        )
        entries = ordered.take(MAX_INDICATORS + 1)
        if len(entries) > MAX_INDICATORS:
            raise YearbookError(
                f"A panel cannot have more than {MAX_INDICATORS} indicator columns"
            )
        return cls(
            tuple(code for code, _ in entries), tuple(name for _, name in entries)
        )

    @classmethod
    def standard(cls) -> IndicatorCatalog:
        return cls(tuple(STANDARD_SERIES), tuple(STANDARD_SERIES.values()))

    def __len__(self) -> int:
        return len(self.codes)

    @property
    def measures(self) -> tuple[str, ...]:
        """The panel's measure columns: the standard measures, followed by any others in this catalog."""
        return tuple(dict.fromkeys([*MEASURES, *self.names]))

    def code_array(self) -> Column:
        return typed_literal(self.codes, "array<string>")

    def lists(self) -> Column:
        """Return a predicate that is true when ``indicator_code`` is in the catalog."""
        return col("indicator_code").isin(list(self.codes))

    def label(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``indicator_code`` is in the catalog and add ``indicator_name``."""
        name_by_code = typed_literal(
            dict(zip(self.codes, self.names)), "map<string, string>"
        )
        return df.filter(self.lists()).withColumn(
            "indicator_name", name_by_code[col("indicator_code")]
        )
