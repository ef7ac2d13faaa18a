"""Refresh pipeline: publish the panel as CSV and a table from the API or landed responses, with an optional audit."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline, lit

from yearbook.errors import YearbookError
from yearbook.model import (
    COUNTRY_YEAR_KEYS,
    MEASURES,
    REPORTING_PERIOD,
    REQUEST_KEYS,
    Period,
)
from yearbook.operators.figures import pivot_first
from yearbook.operators.panel import drop_missing, require_non_empty
from yearbook.operators.requests import list_first_pages
from yearbook.operators.responses import parsed_answers, explode_records_with_seq
from yearbook.session import override_scan_splits, compute_task_count
from yearbook.sinks.csv_files import write_csv
from yearbook.sinks.database import DatabaseTable, write_jdbc
from yearbook.sinks.loading import LoadReport, load_rows
from yearbook.sinks.panel_table import PanelTable, load_prepared
from yearbook.sources.catalog import IndicatorCatalog
from yearbook.sources.download import Transport, download
from yearbook.storage import materialize

log = logging.getLogger(__name__)

# A country's pages are spread across the downloaded files, so a pivot task may hold one panel row per input record.
RECORDS_PER_TASK = 400_000


@dataclass(frozen=True)
class RefreshConfig:
    """Scope and output locations of a refresh.

    The target is a Spark catalog table, a SQL ``database`` table, or both. Neither is written if ``load_table`` is
    false. ``audit`` adds an audit record for the load, at the cost of checkpointing all decoded records.
    """

    csv_folder: str
    table_name: str | None = None
    table_folder: str | None = None
    load_table: bool = True
    audit: bool = False
    period: Period = REPORTING_PERIOD
    measures: Sequence[str] = MEASURES
    database: DatabaseTable | None = None

    def __post_init__(self) -> None:
        if self.load_table and not (self.has_catalog_table or self.database):
            raise YearbookError(
                "Loading the table needs its name and its folder, or a database"
            )
        if self.audit and not self.load_table:
            raise YearbookError(
                "The audit counts the stored rows, so it needs the table load"
            )

    @property
    def has_catalog_table(self) -> bool:
        return bool(self.table_name and self.table_folder)

    @property
    def database_rejects_folder(self) -> str:
        return f"{self.csv_folder.rstrip('/')}_rejected_by_database"


@dataclass(frozen=True)
class RefreshResult:
    """The table load's row counts and the single-row audit record. Each is ``None`` unless enabled."""

    load: LoadReport | None = None
    audit: DataFrame | None = None


def refresh_from_service(
    transport: Transport,
    landing_folder: str,
    countries: DataFrame,
    catalog: IndicatorCatalog,
    config: RefreshConfig,
) -> RefreshResult:
    """Download all countries and indicators, then call :func:`run_refresh`. Rerun to resume after an interruption."""
    responses = download(
        list_first_pages(countries, catalog), transport, landing_folder
    )
    page_count, failed_count, record_count = responses.agg(
        count("*"), count_if(~col("succeeded")), F.sum("records")
    ).first()
    log.info(
        "Fetched %d records on %d pages, of which %d ran out of attempts",
        record_count or 0,
        page_count,
        failed_count,
    )
    with override_scan_splits(
        responses.sparkSession,
        compute_task_count(responses.sparkSession, record_count or 0, RECORDS_PER_TASK),
    ):
        return run_refresh(responses, countries, catalog, config)


def run_refresh(
    responses: DataFrame,
    countries: DataFrame,
    catalog: IndicatorCatalog,
    config: RefreshConfig,
) -> RefreshResult:
    """Publish the panel as CSV and, if enabled, as a table. Fails before writing if the panel is empty.

    Idempotent: all outputs are overwritten, never appended to.
    """
    parsed_df = (
        materialize(parsed_answers(responses))
        if config.audit
        else parsed_answers(responses)
    )
    panel = materialize(
        build_panel(parsed_df, countries, catalog, config.period, config.measures)
    )
    write_csv(
        require_non_empty(panel, "No value could be decoded from the responses"),
        config.csv_folder,
    )
    if not config.load_table:
        return RefreshResult()
    if config.has_catalog_table:
        table = PanelTable(
            responses.sparkSession,
            config.table_name,
            config.table_folder,
            config.measures,
        )
        load_report = load_prepared(table, panel)
    if config.database:
        load_report = write_jdbc(config.database, panel, config.database_rejects_folder)
    return RefreshResult(
        load_report,
        (
            build_audit_record(
                parsed_df, countries, catalog, load_report, config.period
            )
            if config.audit
            else None
        ),
    )


def build_panel(
    parsed_df: DataFrame,
    countries: DataFrame,
    catalog: IndicatorCatalog,
    period: Period = REPORTING_PERIOD,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Build the zero-filled panel for the given countries and indicators from parsed responses.

    The pivot keeps the first value, so duplicate responses need no separate deduplication shuffle. Countries are
    joined after the pivot, when each has at most one row per year.
    """
    observations = drop_missing(
        explode_records_with_seq(catalog.label(parsed_df))
    ).filter(period.covers())
    country_names = countries.select("country_code", "country_name")
    return load_rows(
        pivot_first(observations, COUNTRY_YEAR_KEYS, measures).join(
            country_names, "country_code"
        ),
        measures,
    )


def build_audit_record(
    parsed_df: DataFrame,
    countries: DataFrame,
    catalog: IndicatorCatalog,
    load_report: LoadReport,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Build a single-row DataFrame with the counts for each step of a run, from requests to stored rows."""
    indicator_counts = (
        parsed_df.filter(catalog.lists())
        .dropDuplicates(["response_id"])
        .select(*REQUEST_KEYS, inline("records"))
        .filter(period.covers())
        .groupBy(*REQUEST_KEYS)
        .agg(count("*").alias("records"), count("value").alias("values"))
        .join(countries, "country_code", "left_semi")
        .groupBy("indicator_code")
        .agg(
            count("*").alias("answered"),
            F.sum("records").alias("records"),
            F.sum("values").alias("values"),
        )
    )
    totals = indicator_counts.agg(
        *(F.sum(name).alias(name) for name in ("answered", "records", "values")),
        count_if(col("values") > 0).alias("filled_columns"),
    ).fillna(0)
    request_count = countries.agg(count("*")).scalar() * len(catalog)
    return totals.select(
        request_count.alias("requests"),
        (request_count - col("answered")).alias("empty_requests"),
        col("records").alias("rows_fetched"),
        (col("records") - col("values")).alias("null_rows_removed"),
        (len(catalog) - col("filled_columns")).alias("missing_columns"),
        lit(load_report.prepared).cast("long").alias("panel_rows"),
        lit(load_report.rejected).cast("long").alias("rejected_rows"),
        lit(load_report.stored).cast("long").alias("stored_rows"),
        lit(load_report.matches).alias("counts_match"),
    )
