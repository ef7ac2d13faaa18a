"""Jobs that track data revisions and apply them to the stored panel."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from yearbook.model import CURRENT_ACCOUNT
from yearbook.operators import history, revisions
from yearbook.operators.figures import deduplicate_country_years
from yearbook.plans.inputs import InputTables
from yearbook.sinks.folders import save
from yearbook.sinks.long_table import LongTable
from yearbook.sinks.panel_table import PanelTable, backfill_table, upsert_table
from yearbook.storage import new_run_folder

REPORT_DATES = (
    datetime.date(2025, 10, 1),
    datetime.date(2025, 12, 1),
    datetime.date(2026, 2, 1),
)


def panel_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and revised values into the stored panel, and return each row with its change type."""
    tables = InputTables(spark, data_dir)
    panel_table = PanelTable.for_run(
        spark, deduplicate_country_years(tables.stored_panel)
    )
    upsert_table(panel_table, tables.observations, tables.period)
    return panel_table.read().drop("load_date")


def panel_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the stored panel against the latest downloads, listing values that are new, changed or no longer in the source."""
    tables = InputTables(spark, data_dir)
    return revisions.build_change_report(
        tables.stored_panel, tables.observations, period=tables.period
    )


def indicator_column_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a current account column to the stored panel and backfill its historical values."""
    tables = InputTables(spark, data_dir)
    panel_table = PanelTable.for_run(
        spark, deduplicate_country_years(tables.stored_panel)
    )
    backfill_table(panel_table, tables.observations, CURRENT_ACCOUNT)
    return panel_table.read()


def value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the revision history of every value, with a validity interval for each version (SCD Type 2)."""
    return save(
        history.build_value_history(InputTables(spark, data_dir).observations),
        new_run_folder(spark, "value_history"),
    )


def observations_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the long table by archiving missing and repeated values. First, latest and historical values are preserved."""
    long_table = LongTable.for_run(spark, InputTables(spark, data_dir).observations)
    long_table.compact()
    return long_table.read().drop("source_id", "record_no")


def panel_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a point-in-time snapshot of the panel for each past report date, so those reports can be reproduced."""
    tables = InputTables(spark, data_dir)
    return revisions.panel_as_of(
        tables.observations, REPORT_DATES, period=tables.period
    )


def revision_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and magnitude of revisions after first release, per indicator."""
    return revisions.revision_statistics(InputTables(spark, data_dir).observations)
