"""Distributed download: executors call the API, and each page's final response is written once.

A lazy plan would repeat the API calls on every action, so responses go straight to a Parquet landing folder
that all downstream steps read. A lost task repeats its calls, but only one task attempt is committed.
"""

from __future__ import annotations

import dataclasses
import functools
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    dense_rank,
    explode,
    expr,
    format_string,
    lag,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from yearbook import storage
from yearbook.model import PAGE_KEYS, REQUEST_KEYS
from yearbook.operators.requests import (
    MAX_PAGE_NUMBER,
    ServiceConfig,
    list_subsequent_pages,
    overlong,
)
from yearbook.session import override_scan_splits, compute_task_count
from yearbook.sinks.folders import save
from yearbook.sources import calls
from yearbook.sources.calls import RequestFn, RetryPolicy, SleepFn
from yearbook.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

# Subsequent pages are fetched in ranges of this many page numbers, so a very large request does not block the others.
PAGES_PER_WAVE = 1_000_000

# Target bytes of recorded responses per sort task, and the estimated size of a row excluding its body.
RECORDED_BYTES_PER_TASK = 48 * 2**20
_ROW_OVERHEAD_BYTES = 128

_ATTEMPT_SCHEMA = "attempt int, requested_at timestamp, elapsed_ms int, http_status int, error string, body string"
LANDED_SCHEMA = (
    f"{SCHEMAS['api_responses']}, succeeded boolean, records int, pages bigint, recorded_id bigint, "
    f"earlier_calls array<struct<{_ATTEMPT_SCHEMA}>>"
)


@dataclass(frozen=True)
class Transport:
    """A strategy for fetching responses.

    ``prepare`` adds the request columns that ``call`` needs on the executors, and ``wait`` sleeps for the delays in
    ``policy``. ``lanes`` limits concurrent calls. Responses are committed after at most ``pages_per_commit`` pages,
    which bounds the work lost on interruption. ``scan_tasks`` is the scan parallelism for files that ``prepare`` reads.
    """

    prepare: Callable[[DataFrame], DataFrame]
    call: RequestFn
    policy: RetryPolicy = RetryPolicy()
    lanes: int | None = None
    pages_per_commit: int | None = None
    wait: SleepFn = time.sleep
    scan_tasks: int = 1


def http_transport(
    service: ServiceConfig,
    policy: RetryPolicy = RetryPolicy(),
    lanes: int = 8,
    pages_per_commit: int = 5_000,
) -> Transport:
    """Build a transport that calls the live API. The rate limit is shared across all ``lanes`` concurrent tasks."""
    task_policy = dataclasses.replace(
        policy, between_requests=policy.between_requests * lanes
    )

    def prepare(requests: DataFrame) -> DataFrame:
        return requests.withColumn("url", service.page_url())

    return Transport(prepare, calls.call_service, task_policy, lanes, pages_per_commit)


def replay_transport(
    responses: DataFrame, policy: RetryPolicy = calls.NO_DELAY_POLICY
) -> Transport:
    """Build a transport that replays an earlier download: a page's nth attempt gets its nth distinct response.

    The bodies are shuffled and sorted once; deduplication, collecting the attempts and the join all reuse that order.
    Their size is measured first because Spark would size tasks by compressed bytes, far less than the sort holds.
    """
    row_bytes = zeroifnull(octet_length("body")).cast("long") + _ROW_OVERHEAD_BYTES
    num_tasks = compute_task_count(
        responses.sparkSession,
        responses.agg(F.sum(row_bytes)).first()[0] or 0,
        RECORDED_BYTES_PER_TASK,
    )
    window = Window.partitionBy(*PAGE_KEYS).orderBy("response_id")
    is_duplicate = col("response_id").eqNullSafe(lag("response_id").over(window))
    response = struct(
        col("response_id").alias("recorded_id"), "http_status", "error", "body"
    )
    page_responses = collect_list(response).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    recordings = (
        responses.repartition(num_tasks, *PAGE_KEYS)
        .withColumn(
            "is_used", ~is_duplicate & (dense_rank().over(window) <= policy.attempts)
        )
        .where("is_used")
        .select(
            *PAGE_KEYS,
            page_responses.alias("recorded"),
            row_number().over(window).alias("turn"),
        )
        .where(col("turn") == 1)
        .drop("turn")
    )

    def prepare(requests: DataFrame) -> DataFrame:
        # Force a sort-merge join: bodies compress so well that Spark would underestimate and broadcast them.
        return requests.join(recordings.hint("merge"), list(PAGE_KEYS), "left")

    return Transport(prepare, calls.call_recording, policy, scan_tasks=num_tasks)


def dry_run_transport(transport: Transport, responses: DataFrame) -> Transport:
    """Replay an earlier download without delays, keeping the URLs, concurrency and attempt limit of ``transport``."""
    replay = replay_transport(
        responses,
        dataclasses.replace(calls.NO_DELAY_POLICY, attempts=transport.policy.attempts),
    )
    return dataclasses.replace(
        replay,
        prepare=lambda requests: replay.prepare(transport.prepare(requests)),
        lanes=transport.lanes,
    )


def fetch_responses(requests: DataFrame, transport: Transport) -> DataFrame:
    """Return the final response for each requested page. Exhausted retries produce a row rather than an exception."""
    prepared = transport.prepare(requests)
    if transport.lanes:
        prepared = prepared.repartition(transport.lanes, *PAGE_KEYS)
    schema = StructType.fromDDL(LANDED_SCHEMA)
    fetch = functools.partial(
        calls.fetch_page,
        call=transport.call,
        policy=transport.policy,
        wait=transport.wait,
    )
    fetch_partition = functools.partial(
        calls.fetch_batches, fetch=fetch, schema=to_arrow_schema(schema)
    )
    return prepared.mapInArrow(fetch_partition, schema)


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per downloaded page, with its final response and any previous attempts in ``earlier_calls``."""
    return spark.read.schema(LANDED_SCHEMA).parquet(folder)


def read_request_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per attempt, including failures. The result is a drop-in replacement for the responses table."""
    landed = read_landed(spark, folder)
    columns = StructType.fromDDL(_ATTEMPT_SCHEMA).names
    all_attempts = array_append(coalesce("earlier_calls", array()), struct(*columns))
    later_attempt_count = zeroifnull(col("attempt") - col("call.attempt"))
    response_id = (col("response_id") - later_attempt_count).alias("response_id")
    return landed.withColumn("call", explode(all_attempts)).select(
        response_id, *PAGE_KEYS, "call.*"
    )


def download(
    requests: DataFrame,
    transport: Transport,
    folder: str,
    retry_failed: bool = False,
    most_pages: int = MAX_PAGE_NUMBER,
) -> DataFrame:
    """Download the requested pages, follow their pagination, and return all pages in the landing folder.

    Pages already in ``folder`` are skipped, so rerunning resumes an interrupted download. With ``retry_failed``,
    pages that exhausted their retries in an earlier run are fetched and written again. A request with more than
    ``most_pages`` pages is not paginated and is reported through :func:`report_truncated_requests` instead.
    """
    spark = requests.sparkSession
    requests = requests.select(*PAGE_KEYS)
    storage.make_folder(spark, folder)

    def filter_pending(pages: DataFrame) -> DataFrame:
        landed = read_landed(spark, folder)
        return pages.join(
            landed.where("succeeded") if retry_failed else landed,
            list(PAGE_KEYS),
            "left_anti",
        )

    is_first_page = col("page") == 1
    _fetch_and_write_pages(filter_pending(requests), is_first_page, transport, folder)
    first_pages = read_landed(spark, folder).where(is_first_page)
    report_truncated_requests(overlong(first_pages, most_pages), folder)
    within_limit = first_pages.where(col("pages") <= min(most_pages, MAX_PAGE_NUMBER))
    last_page = (
        within_limit.select("pages")
        .union(requests.select("page"))
        .agg(F.max("pages"))
        .first()[0]
        or 1
    )
    for start in range(2, last_page + 1, PAGES_PER_WAVE):
        end = min(start + PAGES_PER_WAVE - 1, last_page)
        page_requests = (
            list_subsequent_pages(first_pages, most_pages, start, end)
            .unionByName(requests)
            .distinct()
        )
        _fetch_and_write_pages(
            filter_pending(page_requests),
            col("page").between(start, end),
            transport,
            folder,
        )
    return read_landed(spark, folder)


def report_truncated_requests(requests: DataFrame, folder: str) -> None:
    """If there are requests whose later pages are not asked for, warn and list them in ``folder/_reports/overlong``."""
    if not requests.isEmpty():
        report_path = f"{folder}/_reports/overlong"
        log.warning(
            "%d requests announce too many pages to follow; see %s",
            save(requests, report_path).count(),
            report_path,
        )


def _fetch_and_write_pages(
    pages: DataFrame, page_filter: Column, transport: Transport, folder: str
) -> None:
    """Fetch the ``pages`` that match ``page_filter`` and append the responses to ``folder``, one batch at a time.

    Pages are numbered and partitioned by batch once, so the cost per batch is independent of the batch count.
    Response IDs increase with the page, exceed all existing IDs, and leave room for every attempt.
    """
    spark = pages.sparkSession
    batch_size = transport.pages_per_commit
    max_id = zeroifnull(read_landed(spark, folder).agg(F.max("response_id")).scalar())
    numbered = (
        pages.where(page_filter)
        .orderBy("page", *REQUEST_KEYS)
        .withColumn("number", monotonically_increasing_id())
    )
    pending = numbered.select(
        *PAGE_KEYS,
        (max_id + col("number") * transport.policy.attempts).alias("response_id"),
        format_string(
            "%019d", expr(f"number DIV {batch_size}") if batch_size else lit(0)
        ).alias("portion"),
    )
    with storage.scratch_folder(spark, "download") as scratch:
        pending.write.partitionBy("portion").parquet(f"{scratch}/pending")
        for name in storage.list_names(spark, f"{scratch}/pending"):
            if name.startswith("portion="):
                batch = spark.read.schema(pending.drop("portion").schema).parquet(
                    f"{scratch}/pending/{name}"
                )
                # Reapply the filter so that it is also pushed down to any table the transport joins.
                responses = fetch_responses(batch.where(page_filter), transport)
                output = responses.withColumn(
                    "response_id", expr("response_id + attempt")
                )
                with override_scan_splits(spark, transport.scan_tasks):
                    output.write.mode("append").parquet(folder)
