"""Command-line interface. Run ``python -m yearbook COMMAND --help`` for details of each command."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from yearbook import plans
from yearbook.errors import YearbookError
from yearbook.model import REPORTING_PERIOD, Period
from yearbook.operators.figures import deduplicate_country_years
from yearbook.operators.requests import MAX_PAGE_NUMBER, ServiceConfig, list_first_pages
from yearbook.plans.inputs import YEARS_SETTING, get_path_setting_key
from yearbook.refresh import (
    RefreshConfig,
    RefreshResult,
    refresh_from_service,
    run_refresh,
)
from yearbook.reports import write_reports
from yearbook.session import build_session, temporary_settings
from yearbook.sinks import csv_files
from yearbook.sinks.database import DatabaseTable, write_jdbc
from yearbook.sinks.folders import save
from yearbook.sinks.long_table import LongTable
from yearbook.sinks.panel_table import (
    PanelTable,
    backfill_table,
    create_reporting_view,
    upsert_table,
)
from yearbook.sources import raw_files
from yearbook.sources.calls import RetryPolicy
from yearbook.sources.catalog import IndicatorCatalog
from yearbook.sources.download import Transport, download, http_transport, read_landed
from yearbook.sources.tables import read_table
from yearbook.streaming.feeds import read_file_stream
from yearbook.streaming.observations import BlocTotals, PanelUpsert, RevisionAlerts
from yearbook.streaming.responses import FetchHealth, OutageSessions, ResponseIngest

AddOption = Callable[..., argparse.Action]

# Maps each streaming job name to its class and the names of its constructor keyword arguments.
STREAM_JOBS = {
    "response-ingest": (ResponseIngest, ("countries", "catalog", "period")),
    "panel-upsert": (PanelUpsert, ("period",)),
    "bloc-totals": (BlocTotals, ("countries", "period")),
    "revision-alerts": (RevisionAlerts, ()),
    "fetch-health": (FetchHealth, ()),
    "outage-sessions": (OutageSessions, ()),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 on success, 1 if it raises a ``YearbookError``."""
    options = build_parser().parse_args(argv)
    if options.command == "list":
        for name, plan in plans.discover_plans().items():
            print(f"{name:28}{inspect.getdoc(plan).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("yearbook").setLevel(logging.INFO)
    try:
        options.action(
            SparkSession.getActiveSession()
            or build_session(options.master, dict(options.conf)),
            options,
        )
    except YearbookError as error:
        print(f"yearbook: {error}", file=sys.stderr)
        return 1
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in job on a folder of tables, or on the tables maintained by the other commands."""
    overrides = {
        YEARS_SETTING: options.years,
        get_path_setting_key("countries"): options.countries,
        get_path_setting_key("indicators"): options.indicators,
        get_path_setting_key("api_responses"): options.responses,
        get_path_setting_key("observations"): options.observations,
        get_path_setting_key("stored_panel"): options.table_folder,
    }
    with temporary_settings(
        spark, {key: str(value) for key, value in overrides.items() if value}
    ):
        result_df = plans.discover_plans()[options.job](spark, options.data)
    (save(result_df, options.output) if options.output else result_df).show(
        options.show, truncate=False
    )


def _sync(spark: SparkSession, options: argparse.Namespace) -> None:
    """Download, refresh the CSV and the tables, append to the long table and write the reports in one run."""
    countries_df = _read_countries(spark, options)
    catalog = _load_indicator_catalog(spark, options)
    config = _build_refresh_config(spark, options, catalog)
    if options.reports and not (config.load_table and config.has_catalog_table):
        raise YearbookError(
            "The reports are made from the panel table, so they need its load and --table-folder"
        )
    _show_audit(
        refresh_from_service(
            _build_transport(options), options.landing, countries_df, catalog, config
        )
    )
    if options.observations:
        LongTable(spark, options.observations).append(
            read_landed(spark, options.landing), countries_df, catalog
        )
    if options.reports:
        write_reports(
            _open_panel_table(spark, options),
            countries_df,
            options.reports,
            options.years,
        )


def _download(spark: SparkSession, options: argparse.Namespace) -> None:
    """Download every country and indicator. Rerun the command to resume an interrupted download."""
    if options.backlog:
        requests_df = spark.read.parquet(options.backlog)
    else:
        requests_df = list_first_pages(
            _read_countries(spark, options), _load_indicator_catalog(spark, options)
        )
    responses_df = download(
        requests_df,
        _build_transport(options),
        options.landing,
        options.retry_failed,
        options.most_pages,
    )
    responses_df.groupBy("succeeded").count().show()


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the panel CSV and table from landed responses. A new catalog indicator adds a column."""
    countries_df = _read_countries(spark, options)
    catalog = _load_indicator_catalog(spark, options)
    config = _build_refresh_config(spark, options, catalog)
    _show_audit(
        run_refresh(_read_responses(spark, options), countries_df, catalog, config)
    )


def _append(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append landed responses to the long table, creating it if needed. Responses already ingested are skipped."""
    table = LongTable(spark, options.observations)
    if options.start_with:
        table.start_with(read_table(spark, "observations", options.start_with))
    row_count = table.append(
        _read_responses(spark, options),
        _read_countries(spark, options),
        _load_indicator_catalog(spark, options),
    )
    print(f"{row_count} rows appended")


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Move missing and repeated values from the long table to its archive."""
    print(f"{LongTable(spark, options.observations).compact()} rows archived")


def _upsert(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert new and revised observations into the panel table."""
    table = _open_panel_table(spark, options)
    upsert_table(
        table, read_table(spark, "observations", options.observations), options.years
    )
    table.read().groupBy("merge_action").count().show()


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add an indicator column to the panel table and backfill its history."""
    observations_df = read_table(spark, "observations", options.observations)
    backfill_table(_open_panel_table(spark, options), observations_df, options.measure)


def _load_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite a SQL database table with the rows of the panel table."""
    table = _open_panel_table(spark, options)
    target = _build_database_table(spark, options, table.measures)
    write_jdbc(
        target,
        deduplicate_country_years(table.read()),
        f"{table.folder}/rejected_by_database",
    )


def _create_view(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create the reporting view over the panel table in the Spark catalog."""
    create_reporting_view(_open_panel_table(spark, options), options.view)


def _export_view(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the reporting view of the panel table as ordered, headerless CSV."""
    csv_files.export_view(_open_panel_table(spark, options).read(), options.output)


def _import_view(spark: SparkSession, options: argparse.Namespace) -> None:
    """Read CSV exports of the reporting view into a typed table, and quarantine malformed lines."""
    imported_df = csv_files.import_view(
        raw_files.read_export_lines(spark, options.input), options.output
    )
    imported_df.groupBy("line_status").count().show()


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job that updates its result as Parquet files land in a folder."""
    job_class, arg_names = STREAM_JOBS[options.job]
    arg_loaders = {
        "countries": _read_countries,
        "catalog": _load_indicator_catalog,
        "period": lambda *_: options.years,
    }
    job = job_class(
        spark,
        options.state,
        **{name: arg_loaders[name](spark, options) for name in arg_names},
    )
    stream_df = read_file_stream(
        spark, job.source, options.input, options.files_per_batch
    )
    job.start(stream_df, options.interval).awaitTermination()
    job.result().show(truncate=False)


def _read_countries(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if not options.countries:
        raise YearbookError("This job needs --countries")
    return raw_files.read_catalog(spark, "countries", options.countries)


def _load_indicator_catalog(
    spark: SparkSession, options: argparse.Namespace
) -> IndicatorCatalog:
    if not options.indicators:
        return IndicatorCatalog.standard()
    return IndicatorCatalog.load(
        raw_files.read_catalog(spark, "indicators", options.indicators)
    )


def _open_panel_table(spark: SparkSession, options: argparse.Namespace) -> PanelTable:
    return PanelTable.existing(spark, options.table, options.table_folder)


def _build_database_table(
    spark: SparkSession, options: argparse.Namespace, measures: Sequence[str]
) -> DatabaseTable:
    properties = (
        json.loads(options.jdbc_properties.read_text())
        if options.jdbc_properties
        else {}
    )
    return DatabaseTable(
        spark, options.jdbc_url, options.jdbc_table, properties, measures
    )


def _read_responses(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return (raw_files.read_responses if options.format == "json" else read_landed)(
        spark, options.responses
    )


def _build_transport(options: argparse.Namespace) -> Transport:
    retry_policy = RetryPolicy(
        options.attempts,
        options.timeout,
        options.pause,
        options.error_wait,
        options.timeout_wait,
    )
    return http_transport(
        ServiceConfig(options.service_url, options.years), retry_policy, options.lanes
    )


def _build_refresh_config(
    spark: SparkSession, options: argparse.Namespace, catalog: IndicatorCatalog
) -> RefreshConfig:
    return RefreshConfig(
        csv_folder=options.csv,
        table_name=options.table,
        table_folder=options.table_folder,
        load_table=options.load_table,
        audit=options.audit,
        period=options.years,
        measures=catalog.measures,
        database=(
            _build_database_table(spark, options, catalog.measures)
            if options.jdbc_url
            else None
        ),
    )


def _show_audit(result: RefreshResult) -> None:
    if result.audit is not None:
        result.audit.show(vertical=True)


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand uses its handler's docstring as its help text."""
    parser = argparse.ArgumentParser(
        "yearbook", description="Spark jobs for yearly indicators of countries."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, else this machine",
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made jobs.")
    for name, handler, *option_groups in (
        ("run", _run, _add_catalog_options, _add_run_options),
        (
            "sync",
            _sync,
            _add_catalog_options,
            _add_year_options,
            _add_service_options,
            _add_refresh_options,
            _add_sync_options,
        ),
        (
            "download",
            _download,
            _add_catalog_options,
            _add_year_options,
            _add_service_options,
            _add_download_options,
        ),
        (
            "refresh",
            _refresh,
            _add_catalog_options,
            _add_year_options,
            _add_response_options,
            _add_refresh_options,
        ),
        (
            "append",
            _append,
            _add_catalog_options,
            _add_response_options,
            _add_observation_options,
            _add_append_options,
        ),
        ("compact", _compact, _add_observation_options),
        (
            "upsert",
            _upsert,
            _add_table_options,
            _add_year_options,
            _add_observation_options,
        ),
        (
            "backfill",
            _backfill,
            _add_table_options,
            _add_observation_options,
            _add_backfill_options,
        ),
        ("load-database", _load_database, _add_table_options, _add_database_options),
        ("create-view", _create_view, _add_table_options, _add_view_options),
        ("export-view", _export_view, _add_table_options, _add_export_options),
        ("import-view", _import_view, _add_import_options),
        (
            "stream",
            _stream,
            _add_catalog_options,
            _add_year_options,
            _add_stream_options,
        ),
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for add_options in option_groups:
            add_options(subparser.add_argument)
    return parser


def _add_catalog_options(add: AddOption) -> None:
    add("--countries", help="country catalog: Parquet, or a .csv file with a header")
    add(
        "--indicators",
        help="indicator catalog, likewise; by default the 18 standard series",
    )


def _add_year_options(
    add: AddOption, default: Period | None = REPORTING_PERIOD
) -> None:
    add(
        "--years",
        type=Period.parse,
        default=default,
        metavar="START:END",
        help="first and last year to cover",
    )


def _add_table_options(add: AddOption, required: bool = True) -> None:
    add(
        "--table",
        default="indicator_panel",
        help="name of the panel table in the Spark catalog",
    )
    add("--table-folder", required=required, help="folder of the panel table")


def _add_observation_options(add: AddOption) -> None:
    add("--observations", required=True, help="folder of the long table")


def _add_run_options(add: AddOption) -> None:
    add(
        "job",
        choices=plans.discover_plans(),
        metavar="JOB",
        help="one of the names that 'list' shows",
    )
    add(
        "--data",
        default=".",
        help="folder of the input tables that no other option names",
    )
    add("--responses", help="landing folder of a download")
    add("--observations", help="folder of the long table")
    add("--table-folder", help="folder of the panel table")
    _add_year_options(add, default=None)
    add("--output", help="folder to write the result to, as Parquet")
    add("--show", type=int, default=20, help="number of rows to print")


def _add_sync_options(add: AddOption) -> None:
    add("--observations", help="folder of the long table to append the download to")
    add("--reports", help="folder for the dashboard's pages and the growth ranking")


def _add_download_options(add: AddOption) -> None:
    add("--backlog", help="Parquet list of pages to ask for, in place of the catalogs")
    add(
        "--retry-failed",
        action="store_true",
        help="ask again for landed pages that ran out of attempts",
    )
    add(
        "--most-pages",
        type=int,
        default=MAX_PAGE_NUMBER,
        help="report a request with more pages instead of following it",
    )


def _add_service_options(add: AddOption) -> None:
    add(
        "--service-url",
        required=True,
        help="address of the statistics service, up to '/country'",
    )
    add("--landing", required=True, help="folder for the answers")
    add("--lanes", type=int, default=8, help="calls in flight at a time")
    add(
        "--attempts", type=int, default=RetryPolicy.attempts, help="most calls per page"
    )
    add(
        "--timeout",
        type=float,
        default=RetryPolicy.timeout,
        help="seconds to wait for an answer",
    )
    add(
        "--pause",
        type=float,
        default=RetryPolicy.between_requests,
        help="mean seconds between requests",
    )
    add(
        "--error-wait",
        type=float,
        default=RetryPolicy.after_error,
        help="seconds to wait after an error",
    )
    add(
        "--timeout-wait",
        type=float,
        default=RetryPolicy.after_timeout,
        help="seconds to wait after a timeout",
    )


def _add_response_options(add: AddOption) -> None:
    add("--responses", required=True, help="folder of landed responses")
    add(
        "--format",
        choices=("parquet", "json"),
        default="parquet",
        help="format of the landed responses",
    )


def _add_append_options(add: AddOption) -> None:
    add(
        "--start-with",
        help="earlier observations, as Parquet, that a new long table begins with",
    )


def _add_refresh_options(add: AddOption) -> None:
    add("--csv", required=True, help="folder for the panel CSV")
    add(
        "--load-table",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="whether to load the table",
    )
    _add_table_options(add, required=False)
    _add_database_options(add, required=False)
    add(
        "--audit",
        action="store_true",
        help="print the counts of the run, from requests to stored rows",
    )


def _add_backfill_options(add: AddOption) -> None:
    add(
        "--measure",
        required=True,
        help="the indicator's name, which becomes that of its column",
    )


def _add_database_options(add: AddOption, required: bool = True) -> None:
    add("--jdbc-url", required=required, help="address of the SQL database")
    add(
        "--jdbc-table",
        default="indicator_panel",
        help="name of the table in the database",
    )
    add(
        "--jdbc-properties",
        type=Path,
        help="JSON file of connection properties, such as user and password",
    )


def _add_view_options(add: AddOption) -> None:
    add("--view", default="reporting_view", help="name of the view")


def _add_export_options(add: AddOption) -> None:
    add("--output", required=True, help="folder for the CSV files")


def _add_import_options(add: AddOption) -> None:
    add("--input", required=True, help="an exported file, or a folder of them")
    add("--output", required=True, help="folder for the typed rows and the quarantine")


def _add_stream_options(add: AddOption) -> None:
    add("job", choices=STREAM_JOBS)
    add("--input", required=True, help="folder in which the files land")
    add("--state", required=True, help="folder for the job's progress and result")
    add(
        "--files-per-batch",
        type=int,
        default=1000,
        help="most files to take in one batch",
    )
    add(
        "--interval",
        help="keep running with a batch this often, such as '1 minute'; by default stop when done",
    )
