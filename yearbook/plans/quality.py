"""Data quality jobs for the long table, the stored panel and the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, size

from yearbook.errors import IntegrityError
from yearbook.model import CELL_KEYS
from yearbook.operators import quality, reporting
from yearbook.operators.panel import NONZERO_MEASURES, drop_missing, require_non_empty
from yearbook.plans.inputs import InputTables
from yearbook.sinks.folders import save, save_with_quarantine
from yearbook.sources.tables import repartition_if_needed
from yearbook.storage import new_run_folder


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the long table without missing values, and report the number of rows dropped per indicator."""
    observations_df = InputTables(spark, data_dir).observations
    save(
        require_non_empty(drop_missing(observations_df), "No observation has a value"),
        new_run_folder(spark, "clean_long"),
    )
    return quality.audit_nulls(observations_df)


def missing_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog indicators with no value for any country, whose published columns are therefore all zeros."""
    tables = InputTables(spark, data_dir)
    return quality.find_missing_indicators(
        tables.observations, tables.indicators, tables.period
    )


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the dataset: countries, indicators, period and records."""
    tables = InputTables(spark, data_dir)
    return quality.profile_panel(tables.observations, tables.period)


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the year ranges with no data for each country and indicator in the catalog."""
    tables = InputTables(spark, data_dir)
    return quality.find_coverage_gaps(
        tables.observations, tables.countries, tables.catalog, tables.period
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the rows expected from the long table with the rows in the stored panel, per country."""
    tables = InputTables(spark, data_dir)
    return quality.reconcile_load(
        tables.observations, tables.stored_panel, period=tables.period
    )


def observation_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the long table into valid and quarantined rows, and return one row per rule violation."""
    tables = InputTables(spark, data_dir)
    observations_df = repartition_if_needed(tables.observations)
    validated_df = quality.with_broken_rules(
        observations_df, tables.countries, tables.catalog, tables.period
    )
    written_df = save_with_quarantine(
        validated_df, size("broken_rules") == 0, new_run_folder(spark, "validation")
    )
    if written_df.count() != tables.observations.count():
        raise IntegrityError(
            "The passing and the quarantined rows do not add up to the input"
        )
    quarantined_df = written_df.filter(col("outcome") == "quarantined")
    return quarantined_df.select(
        "seq", explode("broken_rules").alias("broken_rule"), *CELL_KEYS
    )


def identity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored GDP per capita and trade share values that are inconsistent with other columns in their row."""
    return quality.find_identity_violations(InputTables(spark, data_dir).stored_figures)


def export_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between each exported CSV file and the stored panel."""
    tables = InputTables(spark, data_dir)
    return reporting.compute_export_drift(tables.export_lines, tables.stored_panel)


def figure_slip_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely sign or decimal point errors in stable indicators, and suggest corrected values."""
    return quality.suggest_entry_error_fixes(
        InputTables(spark, data_dir).first_figures(NONZERO_MEASURES)
    )


def country_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingested country names that differ from the catalog and therefore split panel rows."""
    tables = InputTables(spark, data_dir)
    return quality.find_name_conflicts(tables.observations, tables.countries)
