"""Ingestion jobs: plan API requests, run the download and decode the responses."""

from __future__ import annotations

import dataclasses
import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, when

from yearbook.model import PAGE_KEYS
from yearbook.operators import requests, responses
from yearbook.operators.requests import ServiceConfig
from yearbook.plans.inputs import InputTables
from yearbook.sinks.folders import save
from yearbook.sinks.long_table import LongTable
from yearbook.sources.calls import RequestFn, SleepFn, call_service
from yearbook.sources.download import (
    download,
    http_transport,
    replay_transport,
    dry_run_transport,
    report_truncated_requests,
)
from yearbook.storage import new_run_folder

log = logging.getLogger(__name__)

SERVICE_URL_SETTING = "spark.yearbook.serviceUrl"
LANDING_SETTING = "spark.yearbook.landing"


def request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every request of a download with its sequence number and URL."""
    tables = InputTables(spark, data_dir)
    return requests.build_request_plan(
        tables.countries, tables.catalog, ServiceConfig(period=tables.period)
    )


def live_api_download(
    spark: SparkSession,
    data_dir: str,
    call: RequestFn = call_service,
    wait: SleepFn = time.sleep,
) -> DataFrame:
    """Download every country and indicator over HTTP, with rate limiting and retries, and land the raw responses.

    Returns one row per landed page. The base URL comes from ``spark.yearbook.serviceUrl``. To resume an interrupted
    run, set ``spark.yearbook.landing`` to its landing directory. ``call`` and ``wait`` override the HTTP client and
    the sleep function. If no URL is set, the job does a dry run: it replays the recorded responses without delays,
    as there is no service to rate limit, and sets ``answered_by`` to ``recording``.
    """
    tables = InputTables(spark, data_dir)
    base_url = spark.conf.get(SERVICE_URL_SETTING, None)
    service_config = ServiceConfig(base_url or ServiceConfig.base_url, tables.period)
    transport = dataclasses.replace(
        http_transport(service_config), call=call, wait=wait
    )
    if not base_url:
        log.warning(
            "%s is not set, so the recorded answers stand in for the service",
            SERVICE_URL_SETTING,
        )
        transport = dry_run_transport(transport, tables.read("api_responses"))
    landing_dir = spark.conf.get(LANDING_SETTING, None) or new_run_folder(
        spark, "download"
    )
    return download(
        requests.list_first_pages(tables.countries, tables.catalog),
        transport,
        landing_dir,
    ).select(
        *PAGE_KEYS,
        service_config.page_url().alias("url"),
        *("attempt", "http_status", "error", "succeeded", "records"),
        octet_length("body").alias("body_bytes"),
        lit("service" if base_url else "recording").alias("answered_by"),
    )


def fetch_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the download from recorded responses, with retries and pagination, and return each page's outcome."""
    tables = InputTables(spark, data_dir)
    transport = replay_transport(tables.read("api_responses"))
    pages_df = download(
        requests.list_first_pages(tables.countries, tables.catalog),
        transport,
        new_run_folder(spark, "download"),
    )
    response_id = when(col("succeeded"), col("recorded_id")).alias("response_id")
    return pages_df.select(
        *PAGE_KEYS,
        col("attempt").alias("attempts"),
        "succeeded",
        response_id,
        "records",
    )


def fetch_restart_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the list of pending pages needed to resume an interrupted download."""
    tables = InputTables(spark, data_dir)
    run_dir = new_run_folder(spark, "backlog")
    backlog = requests.compute_restart_backlog(
        tables.responses, tables.countries, tables.catalog
    )
    report_truncated_requests(backlog.overlong, run_dir)
    return save(backlog.pages, f"{run_dir}/pages")


def response_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landed response as ok, empty or failed, with the reason."""
    return responses.classify_responses(InputTables(spark, data_dir).responses)


def decoded_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the landed responses into a long table, and write undecodable responses to a separate directory."""
    tables = InputTables(spark, data_dir)
    run_dir = new_run_folder(spark, "decoded")
    parsed_df = responses.listed_once(
        responses.parsed_answers(tables.responses), tables.countries, tables.catalog
    )
    if failure_count := save(
        responses.filter_undecodable(parsed_df), f"{run_dir}/undecodable"
    ).count():
        log.warning(
            "%d responses could not be decoded; they are listed in %s/undecodable",
            failure_count,
            run_dir,
        )
    return save(responses.decode_observations(parsed_df), f"{run_dir}/observations")


def observations_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed responses to the long table, with arrival order and fetch time, and return the full table."""
    tables = InputTables(spark, data_dir)
    long_table = LongTable.for_run(spark, tables.observations)
    long_table.append(tables.responses, tables.countries, tables.catalog)
    return long_table.read()


def fetch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise a download's requests, outcomes, API calls and records per indicator."""
    tables = InputTables(spark, data_dir)
    return responses.fetch_summary(tables.responses, tables.countries, tables.catalog)
