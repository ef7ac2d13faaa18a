"""Streaming job entry points. Each replays a full input table as a stream of micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearbook.plans.inputs import InputTables
from yearbook.storage import new_run_folder
from yearbook.streaming.feeds import replay_table_as_stream
from yearbook.streaming.job import StreamJob
from yearbook.streaming.observations import BlocTotals, PanelUpsert, RevisionAlerts
from yearbook.streaming.responses import FetchHealth, OutageSessions, ResponseIngest


def stream_response_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode incoming responses and incrementally update a long table of first-release values."""
    tables = InputTables(spark, data_dir)
    job = ResponseIngest(
        spark,
        new_run_folder(spark, "response_ingest"),
        tables.countries,
        tables.catalog,
        tables.period,
    )
    return _run_with_replay(job, tables)


def stream_panel_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and revised observations into the wide panel."""
    tables = InputTables(spark, data_dir)
    return _run_with_replay(
        PanelUpsert(spark, new_run_folder(spark, "panel_upsert"), period=tables.period),
        tables,
    )


def stream_bloc_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each bloc's yearly GDP total as new and revised values arrive for its members."""
    tables = InputTables(spark, data_dir)
    return _run_with_replay(
        BlocTotals(
            spark, new_run_folder(spark, "bloc_totals"), tables.countries, tables.period
        ),
        tables,
    )


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when the values received for one data point differ by more than five percent."""
    return _run_with_replay(
        RevisionAlerts(spark, new_run_folder(spark, "revision_alerts")),
        InputTables(spark, data_dir),
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a running download's requests, retries, errors and latency over ten-minute windows."""
    return _run_with_replay(
        FetchHealth(spark, new_run_folder(spark, "fetch_health")),
        InputTables(spark, data_dir),
    )


def stream_outage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize a running download's failed requests into outages per indicator."""
    return _run_with_replay(
        OutageSessions(spark, new_run_folder(spark, "outage_sessions")),
        InputTables(spark, data_dir),
    )


def _run_with_replay(job: StreamJob, tables: InputTables) -> DataFrame:
    return job.catch_up(
        replay_table_as_stream(tables, job.source, f"{job.folder}/feed")
    )
