"""Streaming jobs over the API responses of a running download. Duplicate responses are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from yearbook.model import CELL_KEYS, REPORTING_PERIOD, REQUEST_KEYS, Period
from yearbook.operators import monitoring
from yearbook.operators.panel import drop_missing
from yearbook.operators.responses import (
    label_observations,
    parsed_answers,
    explode_records_with_seq,
    filter_undecodable,
)
from yearbook.sources.catalog import IndicatorCatalog
from yearbook.streaming.job import StreamJob
from yearbook.streaming.keyed_table import KeyedTable


class ResponseIngest(StreamJob):
    """Maintains each cell's first value in long format. The lowest ``response_id`` wins, even if it arrives late.

    Responses that cannot be decoded are recorded in ``quarantine`` and do not fail the job.
    """

    source = "api_responses"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        countries: DataFrame,
        catalog: IndicatorCatalog,
        period: Period = REPORTING_PERIOD,
    ) -> None:
        super().__init__(spark, folder)
        self.countries = countries
        self.catalog = catalog
        self.period = period
        value_schema = (
            "country_code string, indicator_code string, year int, indicator_name string, value double, "
            "response_id bigint"
        )
        self.table = KeyedTable(
            spark,
            f"{folder}/first_values",
            value_schema,
            CELL_KEYS,
            precedence=["response_id"],
        )
        failure_schema = "response_id bigint, country_code string, indicator_code string, reason string"
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", failure_schema, ["response_id"]
        )

    def relevant(self, df: DataFrame) -> DataFrame:
        return df.select("response_id", *REQUEST_KEYS, "http_status", "body")

    def changes(self, stream: DataFrame) -> DataFrame:
        return parsed_answers(stream)

    def store(self, batch: DataFrame) -> None:
        batch.persist()
        try:
            self.quarantine.upsert(filter_undecodable(batch).distinct())
            self.table.upsert(self._first_values(batch))
        finally:
            batch.unpersist()

    def _first_values(self, parsed_responses: DataFrame) -> DataFrame:
        first_values = (
            drop_missing(explode_records_with_seq(parsed_responses))
            .filter(self.period.covers())
            .groupBy(*CELL_KEYS)
            .agg(
                min_by("value", "seq").alias("value"), F.min("seq").alias("response_id")
            )
        )
        return label_observations(first_values, self.countries, self.catalog).drop(
            "country_name"
        )


class FetchHealth(StreamJob):
    """Aggregates calls, retries, errors and latency per ten-minute window. Late rows update their event-time window."""

    source = "api_responses"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = (
            "window_start timestamp, calls bigint, retries bigint, unanswered bigint, http_errors bigint, "
            "mean_elapsed_ms double"
        )
        self.table = KeyedTable(spark, f"{folder}/health", schema, ["window_start"])

    def relevant(self, df: DataFrame) -> DataFrame:
        return df.drop("body")

    def changes(self, stream: DataFrame) -> DataFrame:
        return monitoring.compute_fetch_health(stream)


class OutageSessions(StreamJob):
    """Sessionizes failed calls per indicator and reports runs of at least ``min_calls`` failures as outages.

    A late-arriving call can extend a short run or merge two outages, so all runs and their calls are retained.
    """

    source = "api_responses"

    def __init__(self, spark: SparkSession, folder: str, min_calls: int = 3) -> None:
        super().__init__(spark, folder)
        self.min_calls = min_calls
        failure_schema = "response_id bigint, country_code string, indicator_code string, requested_at timestamp"
        self.failures = KeyedTable(
            spark, f"{folder}/failures", failure_schema, ["requested_at", "response_id"]
        )
        run_schema = "indicator_code string, started_at timestamp, ended_at timestamp, failed_calls bigint, countries bigint"
        run_keys = ["indicator_code", "started_at"]
        self.table = KeyedTable(
            spark,
            f"{folder}/runs",
            run_schema,
            run_keys,
            withdrawn="failed_calls IS NULL",
        )

    def relevant(self, df: DataFrame) -> DataFrame:
        return monitoring.failed_calls(df)

    def store(self, batch: DataFrame) -> None:
        new_failures = self.failures.upsert(batch.distinct())
        self.table.upsert(
            monitoring.compute_run_updates(
                self.table.read(), self.failures.read(), new_failures
            )
        )

    def result(self) -> DataFrame:
        return self.table.read().filter(col("failed_calls") >= self.min_calls)
