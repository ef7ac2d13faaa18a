"""Classify, decode and summarise raw API responses.

Response bodies are parsed right after the scan, so they are never carried into a join or an aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    count,
    count_if,
    explode,
    posexplode,
    size,
    transform,
    when,
)

from yearbook.model import REQUEST_KEYS
from yearbook.operators.groups import salted_join
from yearbook.operators.payloads import is_resolved, parse_responses
from yearbook.sources.catalog import IndicatorCatalog
from yearbook.storage import materialize


def classify_responses(responses: DataFrame) -> DataFrame:
    """Classify each distinct response as ``ok``, ``no_data`` or ``failed``, with the reason and record count."""
    reason = col("reason")
    response_class = (
        when(reason == "ok", "ok")
        .when(reason == "empty", "no_data")
        .otherwise("failed")
    )
    columns = (
        "response_id",
        response_class.alias("response_class"),
        "reason",
        size("records").alias("records"),
    )
    return parse_responses(responses).select(*columns).distinct()


def label_observations(
    observations: DataFrame, countries: DataFrame, catalog: IndicatorCatalog
) -> DataFrame:
    """Add the catalog names and drop rows with unknown codes. Assumes few rows per country (no skew)."""
    return catalog.label(observations).join(
        countries.select("country_code", "country_name"), "country_code"
    )


def parsed_answers(responses: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse responses into their id, request keys, ``reason``, ``records`` and ``extra_cols``. Supports streaming."""
    return parse_responses(responses).select(
        "response_id", *REQUEST_KEYS, "reason", "records", *extra_cols
    )


def listed_once(
    answers: DataFrame, countries: DataFrame, catalog: IndicatorCatalog
) -> DataFrame:
    """Deduplicate parsed responses and add the catalog names, dropping those with unknown codes.

    The join is salted to handle skew by country. Responses are checkpointed so salting and reuse do not reparse them.
    """
    deduplicated = materialize(catalog.label(answers).dropDuplicates(["response_id"]))
    return salted_join(
        deduplicated,
        countries.select("country_code", "country_name"),
        ["country_code"],
        "response_id",
    )


def filter_undecodable(answers: DataFrame) -> DataFrame:
    """Return the parsed responses that failed, with the failure reason."""
    return answers.filter(~is_resolved()).select("response_id", *REQUEST_KEYS, "reason")


def decode_observations(answers: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode labelled responses into one row per record, with ``extra_cols``. Keeps nulls and duplicate dates."""
    return answers.select(
        "*", posexplode("records").alias("position", "record")
    ).select(
        "response_id",
        (col("position") + 1).alias("record_no"),
        "country_code",
        "country_name",
        "indicator_code",
        "indicator_name",
        "record.year",
        "record.value",
        *extra_cols,
    )


def explode_records_with_seq(answers: DataFrame) -> DataFrame:
    """Explode responses into one row per record, where the lowest ``seq`` marks a year's first non-null value.

    Within a response, only the first non-null record of each year is a candidate. Its ``seq`` is the response
    id and all others get null, so downstream aggregations can order by one integer instead of a composite key.
    """
    non_null_years = transform(
        "records", lambda record: when(record["value"].isNotNull(), record["year"])
    )
    records = answers.withColumn("valued_years", non_null_years).select(
        "*", posexplode("records").alias("position", "record")
    )
    is_first_non_null = (
        array_position("valued_years", col("record.year")) == col("position") + 1
    )
    passthrough_cols = [name for name in answers.columns if name != "records"]
    return records.select(
        *passthrough_cols,
        "record.year",
        "record.value",
        when(is_first_non_null, col("response_id")).alias("seq"),
    )


def fetch_summary(
    responses: DataFrame, countries: DataFrame, catalog: IndicatorCatalog
) -> DataFrame:
    """Count each indicator's requests by the best outcome of their calls, along with total calls and records."""
    calls = parse_responses(responses.filter(catalog.lists())).select(
        "response_id",
        *REQUEST_KEYS,
        is_resolved().alias("settled"),
        size("records").alias("records"),
    )
    requests = (
        calls.distinct()
        .groupBy(*REQUEST_KEYS)
        .agg(
            count("*").alias("calls"),
            F.sum("records").alias("records"),
            bool_or("settled").alias("settled"),
        )
        .join(countries, "country_code", "left_semi")
    )
    resolved = col("settled")
    has_records = col("records") > 0
    outcome_counts = requests.groupBy("indicator_code").agg(
        count("*").alias("asked"),
        count_if(has_records).alias("ok"),
        count_if(resolved & ~has_records).alias("no_data"),
        count_if(~resolved).alias("failed"),
        F.sum("calls").alias("calls"),
        F.sum("records").alias("records"),
    )
    planned_counts = countries.agg(count("*").alias("requests")).select(
        explode(catalog.code_array()).alias("indicator_code"), "requests"
    )
    unsent_count = (col("requests") - col("asked")).alias("not_asked")
    return (
        planned_counts.join(outcome_counts, "indicator_code", "left")
        .fillna(0)
        .select(
            "indicator_code",
            "requests",
            "ok",
            "no_data",
            "failed",
            unsent_count,
            "calls",
            "records",
        )
    )
