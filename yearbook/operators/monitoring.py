"""Download monitoring: windowed call and error metrics, and outage detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from yearbook.operators.groups import salted_join
from yearbook.operators.payloads import HTTP_OK
from yearbook.storage import materialize

OUTAGE_GAP_SECONDS = 60
MICROS_PER_SECOND = 1_000_000


def compute_fetch_health(
    responses: DataFrame, window_duration: str = "10 minutes"
) -> DataFrame:
    """Aggregate calls, retries, errors and latency per tumbling window of request time. Supports streaming input."""
    status = col("http_status")
    return (
        responses.select(
            "response_id", "requested_at", "attempt", "http_status", "elapsed_ms"
        )
        .dropDuplicates(["response_id"])
        .groupBy(window("requested_at", window_duration))
        .agg(
            count("*").alias("calls"),
            count_if(col("attempt") > 1).alias("retries"),
            count_if(status.isNull()).alias("unanswered"),
            count_if(status != HTTP_OK).alias("http_errors"),
            avg(when(status.isNotNull(), col("elapsed_ms"))).alias("mean_elapsed_ms"),
        )
        .withColumn("window", col("window.start"))
        .withColumnRenamed("window", "window_start")
    )


def failed_calls(responses: DataFrame) -> DataFrame:
    """Return the calls with no response or a non-200 status. Supports streaming input."""
    failed_df = responses.filter(~col("http_status").eqNullSafe(HTTP_OK))
    return failed_df.select(
        "response_id", "country_code", "indicator_code", "requested_at"
    )


def sessionize_failures(
    failures: DataFrame, gap_seconds: int = OUTAGE_GAP_SECONDS
) -> DataFrame:
    """Count failed calls per indicator, time slot and country, and add the start time of their run.

    A run is a session of one indicator's failures in which consecutive calls are at most ``gap_seconds`` apart.
    Calls in the same gap-length slot always share a run, so the window operates on slots, whose number depends
    on the download's duration rather than the failure count. An outage concentrates its calls in a few slots,
    so they are pre-aggregated per country and joined with a salt.
    """
    gap_micros = gap_seconds * MICROS_PER_SECOND
    slot = expr(
        f"unix_micros(requested_at) - pmod(unix_micros(requested_at), {gap_micros}) AS slot"
    )
    counts_df = materialize(
        failures.groupBy("indicator_code", slot, "country_code").agg(
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
            count("*").alias("calls"),
        )
    )
    slots_df = counts_df.groupBy("indicator_code", "slot").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    slot_window = Window.partitionBy("indicator_code").orderBy("slot")
    is_within_gap = (
        unix_micros("first_at") - unix_micros(lag("last_at").over(slot_window))
        <= gap_micros
    )
    sessions_df = slots_df.withColumn(
        "opening", when(~is_within_gap.eqNullSafe(True), col("first_at"))
    ).select(
        "indicator_code", "slot", F.max("opening").over(slot_window).alias("started_at")
    )
    return salted_join(
        counts_df, sessions_df, ["indicator_code", "slot"], "country_code"
    )


def aggregate_failure_runs(
    failures: DataFrame, gap_seconds: int = OUTAGE_GAP_SECONDS
) -> DataFrame:
    """Return one row per run from :func:`sessionize_failures`, with its end time and call and country counts."""
    return (
        sessionize_failures(failures, gap_seconds)
        .groupBy("indicator_code", "started_at")
        .agg(
            F.max("last_at").alias("ended_at"),
            F.sum("calls").alias("failed_calls"),
            count_distinct("country_code").alias("countries"),
        )
    )


def compute_run_updates(
    runs: DataFrame,
    failures: DataFrame,
    new_failures: DataFrame,
    gap_seconds: int = OUTAGE_GAP_SECONDS,
) -> DataFrame:
    """Return the changes to apply to ``runs`` after ``new_failures`` have been appended to ``failures``.

    A run that merged into an earlier one is returned with null metrics. Runs that ended more than the gap before
    every new call are unaffected, so recomputation starts at the earliest remaining run or new call.
    """
    earliest_new_micros = new_failures.agg(F.min(unix_micros("requested_at"))).first()[
        0
    ]
    if earliest_new_micros is None:
        return runs.limit(0)
    is_open = (
        unix_micros("ended_at") >= earliest_new_micros - gap_seconds * MICROS_PER_SECOND
    )
    open_runs_df = runs.filter(is_open).select(
        "indicator_code", "started_at", col("failed_calls").alias("calls_before")
    )
    start_micros = open_runs_df.agg(
        least(F.min(unix_micros("started_at")), lit(earliest_new_micros))
    ).first()[0]
    recomputed_df = aggregate_failure_runs(
        failures.filter(col("requested_at") >= timestamp_micros(lit(start_micros))),
        gap_seconds,
    )
    joined_df = recomputed_df.filter(is_open).join(
        open_runs_df, ["indicator_code", "started_at"], "full"
    )
    return joined_df.filter(~col("failed_calls").eqNullSafe(col("calls_before"))).drop(
        "calls_before"
    )
