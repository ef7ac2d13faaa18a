"""Jobs that reshape the long table into the country-year panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearbook.operators import panel, scopes
from yearbook.operators.figures import deduplicate_country_years
from yearbook.operators.responses import (
    listed_once,
    parsed_answers,
    explode_records_with_seq,
)
from yearbook.plans.inputs import InputTables


def pivot_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the long table to one row per country and year and one column per indicator, with nulls for gaps."""
    tables = InputTables(spark, data_dir)
    return panel.pivot_panel(tables.observations, period=tables.period)


def panel_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the final panel for review before publishing."""
    tables = InputTables(spark, data_dir)
    return panel.preview_panel(
        tables.observations, tables.catalog, period=tables.period
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the archived long table with the latest download, recording the source batch of each value."""
    tables = InputTables(spark, data_dir)
    latest_batch_df = explode_records_with_seq(
        listed_once(parsed_answers(tables.responses), tables.countries, tables.catalog)
    )
    return panel.union_batches(tables.observations, latest_batch_df)


def restore_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored panel with placeholder zeros replaced by nulls for measures that cannot be zero."""
    return panel.restore_missing(
        deduplicate_country_years(
            InputTables(spark, data_dir).stored_panel.drop("load_date")
        )
    )


def scope_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the long table to the countries, indicators and years of each saved scope."""
    tables = InputTables(spark, data_dir)
    return scopes.scope_extracts(tables.scopes, tables.observations, tables.period)
