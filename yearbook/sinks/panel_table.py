"""The published panel as a catalog table, with full refresh, upsert and backfill operations.

Overwriting a Parquet table deletes its data first. To avoid that, each change is staged as a new version,
and the table location is switched only once the write completes, so a failed run leaves the existing rows intact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, when

from yearbook import storage
from yearbook.errors import EmptyInputError, IntegrityError
from yearbook.model import MEASURES, REPORTING_PERIOD, Period
from yearbook.operators import revisions
from yearbook.operators.panel import fits_column_widths
from yearbook.operators.reporting import VIEW_COLUMNS
from yearbook.sinks import loading
from yearbook.sinks.folders import VersionStore, save
from yearbook.sinks.loading import LoadReport
from yearbook.sources.tables import panel_schema


@dataclass(frozen=True)
class PanelTable:
    """The catalog table ``name``, with its versions and rejected rows stored in ``folder``."""

    spark: SparkSession
    name: str
    folder: str
    measures: Sequence[str] = MEASURES

    @classmethod
    def for_run(
        cls, spark: SparkSession, initial_df: DataFrame | None = None
    ) -> PanelTable:
        """Create a table unique to this run in the shared folder, seeded with ``initial_df`` if given."""
        table = cls(
            spark,
            storage.generate_unique_name("panel"),
            storage.new_run_folder(spark, "panel"),
        )
        if initial_df is not None:
            table.replace(initial_df)
        return table

    @classmethod
    def existing(cls, spark: SparkSession, name: str, folder: str) -> PanelTable:
        """Open the table previously loaded into ``folder``, inferring its measures from the latest schema."""
        version_store = VersionStore(spark, folder)
        if not (latest_version := version_store.latest()):
            raise EmptyInputError(f"No panel has been loaded into {folder} yet")
        dtypes = spark.read.parquet(version_store.path(latest_version)).dtypes
        table = cls(
            spark,
            name,
            folder,
            [column for column, data_type in dtypes if data_type == "double"],
        )
        table.ensure()
        return table

    @property
    def rejects_folder(self) -> str:
        return f"{self.folder}/rejected"

    @property
    def _versions(self) -> VersionStore:
        return VersionStore(self.spark, self.folder)

    def ensure(self) -> None:
        """Create the table if it does not exist, and point it at the latest committed version in ``folder``, if any."""
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.name}
            ({panel_schema(self.measures)}, load_date timestamp DEFAULT current_timestamp())
            USING parquet LOCATION {self._location("empty")}
            """)
        if latest_version := self._versions.latest():
            self._serve(
                latest_version,
                self.spark.read.parquet(self._versions.path(latest_version)),
            )
        else:
            storage.make_folder(self.spark, self._versions.path("empty"))

    def read(self) -> DataFrame:
        """Return the current rows, keeping ``load_date`` as the last column even after schema evolution."""
        df = self.spark.table(self.name)
        return df.select(*sorted(df.columns, key=lambda column: column == "load_date"))

    def replace(self, df: DataFrame, expected_rows: int | None = None) -> None:
        """Atomically replace the table's contents with ``df``, validating its row count if ``expected_rows`` is set."""
        self.ensure()
        if "load_date" not in df.columns:
            df = df.withColumn("load_date", current_timestamp())
        version = self._versions.write(df, "load").name
        if expected_rows is not None:
            written_count = (
                self.spark.read.schema(df.schema)
                .parquet(self._versions.path(version))
                .count()
            )
            if written_count != expected_rows:
                raise IntegrityError(
                    f"{self.name} would have {written_count} rows instead of {expected_rows}"
                )
        self._versions.release(version)
        self._serve(version, df)

    def _serve(self, version: str, df: DataFrame) -> None:
        existing_columns = set(self.spark.table(self.name).columns)
        if new_column_defs := [
            f"`{column}` {data_type}"
            for column, data_type in df.dtypes
            if column not in existing_columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({', '.join(new_column_defs)})"
            )
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {self._location(version)}"
        )

    def _location(self, version: str) -> str:
        qualified_path = storage.qualify_path(self.spark, self._versions.path(version))
        return "'" + qualified_path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def refresh_table(table: PanelTable, panel: DataFrame) -> LoadReport:
    """Replace all rows with ``panel``. Input is validated first, and rows exceeding column widths are quarantined."""
    return load_prepared(
        table, storage.materialize(loading.load_rows(panel, table.measures))
    )


def load_prepared(table: PanelTable, prepared_df: DataFrame) -> LoadReport:
    """Like :func:`refresh_table`, for rows that already match the table schema and are cheap to scan repeatedly."""
    prepared_count, rejected_count = loading.count_rows(prepared_df)
    if prepared_count == 0:
        raise EmptyInputError(f"Refusing to replace {table.name} with an empty panel")
    table.replace(loading.set_rejects_aside(prepared_df, table.rejects_folder))
    return loading.reconcile_counts(
        table.name, prepared_count, rejected_count, table.read().count()
    )


def upsert_table(
    table: PanelTable, observations: DataFrame, period: Period = REPORTING_PERIOD
) -> None:
    """Upsert the period's latest values. Inserts exceeding column widths are quarantined; no rows are deleted."""
    merged_df = storage.materialize(
        revisions.upsert_latest(table.read(), observations, table.measures, period)
    )
    merge_action = col("merge_action")
    is_rejected = (merge_action == "inserted") & ~fits_column_widths()
    save(merged_df.filter(is_rejected), table.rejects_folder)
    load_date = when(merge_action == "unchanged", col("load_date")).otherwise(
        current_timestamp()
    )
    table.replace(merged_df.filter(~is_rejected).withColumn("load_date", load_date))


def backfill_table(table: PanelTable, observations: DataFrame, measure: str) -> None:
    """Backfill ``measure`` for all rows, adding the column if it is missing. Raises if the row count changes."""
    current_df = table.read()
    table.replace(
        revisions.backfill_measure(current_df, observations, measure),
        expected_rows=current_df.count(),
    )


def create_reporting_view(table: PanelTable, view_name: str) -> None:
    """Create or replace the reporting view in the catalog for BI tools. The view reflects all later loads."""
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS SELECT {', '.join(VIEW_COLUMNS)} FROM {table.name}"
    )
