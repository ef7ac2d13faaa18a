"""Schemas and readers for the input tables in a data folder."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from yearbook.model import MEASURES
from yearbook.sinks.folders import VersionStore
from yearbook.sources.catalog import IndicatorCatalog
from yearbook.storage import is_folder


def panel_schema(measures: Sequence[str] = MEASURES) -> str:
    """Return the DDL schema of a published panel: three key columns, then one double column per measure."""
    return ", ".join(
        [
            "country_code string, country_name string, year int",
            *(f"`{name}` double" for name in measures),
        ]
    )


SCHEMAS = {
    "countries": (
        "country_code string, country_name string, ordinal bigint, bloc string, "
        "world_region string, income_group string"
    ),
    "indicators": "indicator_code string, indicator_name string, ordinal int, topic string",
    "api_responses": (
        "response_id bigint, country_code string, indicator_code string, page int, attempt int, "
        "requested_at timestamp, elapsed_ms int, http_status int, error string, body string"
    ),
    "observations": (
        "seq bigint, country_code string, country_name string, indicator_code string, "
        "indicator_name string, year int, value double, fetched_at timestamp"
    ),
    "stored_panel": f"{panel_schema()}, load_date timestamp",
    "export_lines": "file_name string, line_no bigint, line string",
    "report_scopes": (
        "scope_id bigint, country_codes array<string>, indicator_codes array<string>, start_year int, end_year int, "
        "weights struct<growth: double, fdi: double, inflation: double, unemployment: double, debt: double>"
    ),
}


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the input table ``name`` from ``path``, which holds plain Parquet or a library-managed versioned table."""
    version_store = VersionStore(spark, path)
    current_versions = version_store.current() if is_folder(spark, path) else []
    return spark.read.schema(SCHEMAS[name]).parquet(
        *(map(version_store.path, current_versions) if current_versions else [path])
    )


@dataclass(frozen=True)
class TableDirectory:
    """A folder that stores each table as ``<name>.parquet``, either a single file or a folder of files."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, name, self.path(name))

    @property
    def countries(self) -> DataFrame:
        """The country catalog. It grows with the data, so no job forces a broadcast of it."""
        return self.read("countries")

    @property
    def indicators(self) -> DataFrame:
        """The indicator catalog: one row per panel column."""
        return self.read("indicators")

    @property
    def catalog(self) -> IndicatorCatalog:
        return IndicatorCatalog.load(self.indicators)

    @property
    def responses(self) -> DataFrame:
        """One row per call to the statistics API, with its raw response."""
        return repartition_if_needed(self.read("api_responses"))

    @property
    def observations(self) -> DataFrame:
        """All records received so far in long format, with arrival order in ``seq``."""
        return self.read("observations")

    @property
    def stored_panel(self) -> DataFrame:
        """The published table. It stores missing values as 0 and may contain duplicate rows."""
        return self.read("stored_panel")

    @property
    def export_lines(self) -> DataFrame:
        """Raw lines from CSV exports of the reporting view."""
        return repartition_if_needed(self.read("export_lines"))

    @property
    def scopes(self) -> DataFrame:
        """Saved selections of countries, indicators and years."""
        return self.read("report_scopes")


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition an input that has far fewer partitions than cores, ahead of expensive per-row work.

    A large input already has enough partitions and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
