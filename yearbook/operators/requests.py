"""Plan the API requests for a download and determine which are still pending."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    sequence,
    when,
)

from yearbook.model import PAGE_KEYS, REPORTING_PERIOD, REQUEST_KEYS, Period
from yearbook.operators.groups import with_row_number
from yearbook.operators.payloads import is_resolved, parse_responses
from yearbook.session import get_shuffle_partitions
from yearbook.sources.calls import RetryPolicy
from yearbook.sources.catalog import IndicatorCatalog
from yearbook.storage import materialize

# The largest value that fits in the 32-bit ``page`` column.
MAX_PAGE_NUMBER = 2**31 - 1
PAGES_PER_BLOCK = 50_000


@dataclass(frozen=True)
class ServiceConfig:
    """Base URL and query parameters for the statistics API. The default URL is a placeholder."""

    base_url: str = "https://api.example.invalid/v2"
    period: Period = REPORTING_PERIOD
    per_page: int = 100

    def request_url(self) -> Column:
        """Build the URL of the first page for the row's country and indicator."""
        query = f"?format=json&date={self.period}&per_page={self.per_page}"
        country_path = lit(f"{self.base_url.rstrip('/')}/country/")
        return concat(
            country_path,
            "country_code",
            lit("/indicator/"),
            "indicator_code",
            lit(query),
        )

    def page_url(self) -> Column:
        """Build the URL for the row's ``page``."""
        page_param = when(col("page") > 1, col("page").cast("string"))
        return concat_ws("&page=", self.request_url(), page_param)


def build_request_grid(countries: DataFrame, catalog: IndicatorCatalog) -> DataFrame:
    """Return one request per country and indicator, using an explode instead of a cross join."""
    return countries.select(
        "country_code", explode(catalog.code_array()).alias("indicator_code")
    )


def build_request_plan(
    countries: DataFrame, catalog: IndicatorCatalog, service: ServiceConfig
) -> DataFrame:
    """Return the requests with their URLs, numbered from 1 in catalog order by country, then indicator."""
    numbered = with_row_number(
        countries.select("country_code", "ordinal"),
        "country_no",
        ["ordinal", "country_code"],
    )
    return numbered.select(
        "*", posexplode(catalog.code_array()).alias("position", "indicator_code")
    ).select(
        *REQUEST_KEYS,
        ((col("country_no") - 1) * len(catalog) + col("position") + 1).alias(
            "request_no"
        ),
        service.request_url().alias("url"),
    )


def list_first_pages(countries: DataFrame, catalog: IndicatorCatalog) -> DataFrame:
    """List page 1 of every request, the starting point of a download."""
    return build_request_grid(countries, catalog).withColumn("page", lit(1))


def list_subsequent_pages(
    first_pages: DataFrame,
    max_pages: int = MAX_PAGE_NUMBER,
    start: int = 2,
    end: int = MAX_PAGE_NUMBER,
) -> DataFrame:
    """List pages ``start`` to ``end`` of each request, up to its page count. Skips :func:`overlong` requests.

    The page count comes from the API and can be arbitrarily large. The range is exploded into blocks, which are
    repartitioned before being exploded into pages, so no single row or task holds all pages of a large request.
    """
    eligible = first_pages.filter(
        col("pages").between(start, min(max_pages, MAX_PAGE_NUMBER))
    )
    capped = eligible.withColumn("pages", least("pages", lit(end)))
    block_start = explode(sequence(lit(start), "pages", lit(PAGES_PER_BLOCK))).alias(
        "first"
    )
    blocks = capped.select(*REQUEST_KEYS, "pages", block_start)
    # An explicit partition count stops AQE from coalescing the small block rows back into one partition.
    repartitioned = blocks.repartition(
        get_shuffle_partitions(first_pages.sparkSession), *REQUEST_KEYS, "first"
    )
    block_end = least("pages", col("first") + PAGES_PER_BLOCK - 1)
    return repartitioned.select(
        *REQUEST_KEYS,
        explode(sequence("first", block_end).cast("array<int>")).alias("page"),
    )


def overlong(first_pages: DataFrame, max_pages: int = MAX_PAGE_NUMBER) -> DataFrame:
    """Return the requests whose page count exceeds ``max_pages`` or ``MAX_PAGE_NUMBER``."""
    return first_pages.filter(col("pages") > min(max_pages, MAX_PAGE_NUMBER)).select(
        *REQUEST_KEYS, "pages"
    )


class Backlog(NamedTuple):
    """A download's pending ``pages``, and the ``overlong`` requests that have too many pages to list."""

    pages: DataFrame
    overlong: DataFrame


def compute_restart_backlog(
    responses: DataFrame,
    countries: DataFrame,
    catalog: IndicatorCatalog,
    max_attempts: int = RetryPolicy.attempts,
) -> Backlog:
    """Return an interrupted download's pending pages and their attempt counts. ``responses`` has one row per call."""
    calls = parse_responses(responses.filter(catalog.lists())).select(
        *PAGE_KEYS,
        "response_id",
        "http_status",
        is_resolved().alias("settled"),
        "pages",
    )
    # Materialize because both the required and the resolved pages derive from this, and parsing bodies is expensive.
    progress = materialize(
        calls.distinct()
        .groupBy(*PAGE_KEYS)
        .agg(
            count("*").alias("calls"),
            bool_or("settled").alias("settled"),
            max_by("http_status", "response_id").alias("last_status"),
            min_by("pages", when(col("settled"), col("response_id"))).alias("pages"),
        )
    )
    first_pages = progress.filter(col("page") == 1).join(
        countries, "country_code", "left_semi"
    )
    required_pages = list_first_pages(countries, catalog).unionByName(
        list_subsequent_pages(first_pages)
    )
    attempt_count = coalesce("calls", lit(0))
    state = (
        when(attempt_count == 0, "not_asked")
        .when(attempt_count < max_attempts, "retry")
        .otherwise("exhausted")
    )
    pending_pages = (
        required_pages.join(progress, list(PAGE_KEYS), "left")
        .filter(~col("settled").eqNullSafe(True))
        .select(
            *PAGE_KEYS,
            attempt_count.alias("calls"),
            state.alias("backlog_state"),
            "last_status",
        )
    )
    return Backlog(pending_pages, overlong(first_pages))
