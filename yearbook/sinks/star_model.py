"""Publish a panel as a star schema for BI tools: one long-format fact table and two dimensions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    col,
    count_if,
    isnotnull,
    lit,
    posexplode,
)

from yearbook.errors import IntegrityError
from yearbook.model import COUNTRY_YEAR_KEYS, NO_BLOC
from yearbook.operators.groups import with_row_number
from yearbook.sinks.folders import save
from yearbook.sources.catalog import IndicatorCatalog


@dataclass(frozen=True)
class StarSchema:
    """The published fact table and its two dimension tables."""

    facts: DataFrame
    countries: DataFrame
    indicators: DataFrame

    def check(self) -> None:
        """Validate referential integrity: raise unless each fact matches exactly one row in each dimension."""
        invalid_keys = _find_invalid_foreign_keys(
            self.facts, self.countries, "country_key"
        ).union(
            _find_invalid_foreign_keys(self.facts, self.indicators, "indicator_key")
        )
        if violation := invalid_keys.first():
            raise IntegrityError(
                f"Facts with {violation.column} {violation.key} find {violation.rows} dimension rows"
            )

    def flattened(self) -> DataFrame:
        """Return the facts denormalized with their dimension attributes."""
        joined_df = self.facts.join(self.countries, "country_key").join(
            self.indicators, "indicator_key"
        )
        return joined_df.select(
            "country_code",
            "indicator_code",
            "year",
            "country_key",
            "indicator_key",
            "bloc",
            "topic",
            "value",
        )


def _find_invalid_foreign_keys(
    facts: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    all_keys = facts.select(key, lit(True).alias("is_fact")).union(
        dimension.select(key, lit(False))
    )
    key_counts = all_keys.groupBy(lit(key).alias("column"), col(key).alias("key")).agg(
        bool_or("is_fact").alias("is_used"), count_if(~col("is_fact")).alias("rows")
    )
    return key_counts.filter(col("is_used") & (col("rows") != 1))


def publish_star_model(
    panel: DataFrame, countries: DataFrame, indicators: DataFrame, folder: str
) -> StarSchema:
    """Overwrite and validate the fact and dimension tables under ``folder``. Surrogate keys are deterministic.

    Every country in the panel gets a dimension row, even if it is missing from ``countries``, so no facts are dropped.
    """
    catalog = IndicatorCatalog.load(indicators)
    indicator_key = array_position(catalog.code_array(), col("indicator_code"))
    indicator_dimension = save(
        indicators.select(indicator_key.alias("indicator_key"), "*"),
        f"{folder}/dim_indicator",
    )

    country_keys = with_row_number(
        panel.select("country_code").distinct(), "country_key", ["country_code"]
    )
    enriched_countries = country_keys.join(
        countries.drop("ordinal"), "country_code", "left"
    ).fillna({"bloc": NO_BLOC})
    country_dimension = save(enriched_countries, f"{folder}/dim_country")

    measures = set(panel.columns) - set(COUNTRY_YEAR_KEYS)
    measure_values = array(
        *(col(name) if name in measures else lit(None) for name in catalog.names)
    )
    facts = (
        panel.join(
            country_dimension.select("country_code", "country_key"), "country_code"
        )
        .select(
            "country_key",
            "year",
            posexplode(measure_values.cast("array<double>")).alias("position", "value"),
        )
        .filter(isnotnull("value"))
        .select(
            "country_key",
            (col("position") + 1).cast("long").alias("indicator_key"),
            "year",
            "value",
        )
    )
    star_schema = StarSchema(
        save(facts, f"{folder}/fact_figure"), country_dimension, indicator_dimension
    )
    star_schema.check()
    return star_schema
