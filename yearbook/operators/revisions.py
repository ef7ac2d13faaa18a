"""Track value revisions between downloads and merge them into the stored table."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    nullif,
    signum,
    struct,
    when,
)

from yearbook.functions.aggregates import has_variation
from yearbook.functions.numeric import is_finite, percent_of
from yearbook.functions.years import utc_date
from yearbook.model import (
    COUNTRY_YEAR_KEYS,
    MEASURES,
    PANEL_KEYS,
    REPORTING_PERIOD,
    SERIES_KEYS,
    Period,
)
from yearbook.operators.figures import (
    filter_finite_observations,
    unpivot_panel,
    get_latest_per_key,
    pivot_first,
    pivot_last,
    recency_key,
    stored_figures,
)
from yearbook.operators.groups import aggregate_with_median
from yearbook.operators.panel import drop_missing


def panel_as_of(
    observations: DataFrame,
    dates: Sequence[datetime.date],
    measures: Sequence[str] = MEASURES,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Build a point-in-time snapshot of the panel as of 00:00 UTC on each of ``dates``.

    A single pass finds the values that are new at each date; only those are replicated to later snapshots.
    """
    snapshot_dates = array(*map(lit, sorted(set(dates))))
    known_from = coalesce(
        *(when(col("fetched_on") < date, date) for date in sorted(dates))
    )
    dated = (
        filter_finite_observations(observations, measures, period)
        .withColumn("fetched_on", utc_date("fetched_at"))
        .withColumn("known_from", known_from)
    )
    deltas = get_latest_per_key(
        dated.filter(isnotnull("known_from")), (*SERIES_KEYS, "year", "known_from")
    )
    snapshot_rows = deltas.withColumn("as_of", explode(snapshot_dates)).filter(
        col("known_from") <= col("as_of")
    )
    return pivot_last(
        snapshot_rows, ("as_of", *COUNTRY_YEAR_KEYS), measures, col("known_from")
    )


def revision_statistics(observations: DataFrame) -> DataFrame:
    """Count the values refetched, revised up and revised down per indicator and year, with revision sizes."""
    endpoints = (
        observations.filter(is_finite("value"))
        .withColumn("recency", recency_key())
        .groupBy(*SERIES_KEYS, "year")
        .agg(
            min_by("value", "recency").alias("first"),
            max_by("value", "recency").alias("last"),
            has_variation("fetched_at").alias("is_refetched"),
        )
    )
    change = col("last") - col("first")
    revisions = endpoints.select(
        *SERIES_KEYS,
        "year",
        "is_refetched",
        signum(change).cast("byte").alias("direction"),
        when(change != 0, percent_of(F.abs(change), F.abs("first"))).alias("size"),
    )
    return aggregate_with_median(
        revisions,
        ["indicator_name", "year"],
        "size",
        "median_revision_pct",
        {
            "cells": (F.sum, lit(1)),
            "refetched": (F.sum, col("is_refetched").cast("int")),
            "raised": (F.sum, (col("direction") > 0).cast("int")),
            "lowered": (F.sum, (col("direction") < 0).cast("int")),
            "max_revision_pct": (F.max, "size"),
        },
    ).select(
        "indicator_name",
        "year",
        "cells",
        "refetched",
        "raised",
        "lowered",
        "median_revision_pct",
        "max_revision_pct",
    )


def build_change_report(
    stored: DataFrame,
    observations: DataFrame,
    measures: Sequence[str] = MEASURES,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Diff the stored table against the latest observations, returning added, changed and removed values.

    The stored table cannot distinguish 0 from missing, so a latest value of 0 is also treated as missing.
    """
    keys = [*SERIES_KEYS, "year"]
    old_values = unpivot_panel(stored_figures(stored, measures), measures).select(
        *keys, col("value").alias("old_value")
    )
    latest = get_latest_per_key(
        filter_finite_observations(observations, measures, period), keys
    )
    new_values = latest.select(*keys, nullif("value", lit(0.0)).alias("new_value"))
    change_type = (
        when(isnull("old_value"), "added")
        .when(isnull("new_value"), "removed")
        .otherwise("changed")
    )
    differences = old_values.join(new_values, keys, "full").filter(
        ~col("old_value").eqNullSafe(col("new_value"))
    )
    return differences.withColumn("change_type", change_type)


def upsert_latest(
    target: DataFrame,
    observations: DataFrame,
    measures: Sequence[str] = MEASURES,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Upsert the period's latest values into ``target``, which must be unique by country and year.

    Matched rows keep their country name, other columns and any measure without a new value. Inserted rows
    get 0 for missing measures. ``merge_action`` is ``inserted``, ``updated`` or ``unchanged``.
    """
    valid = filter_finite_observations(observations, measures, period)
    latest_values = pivot_last(
        get_latest_per_key(valid, (*SERIES_KEYS, "year")),
        COUNTRY_YEAR_KEYS,
        measures,
        col("recency"),
    )
    # Aggregating a string forces a sort-based aggregate, so first reduce the names to a row or two per country-year.
    name_versions = valid.groupBy(*PANEL_KEYS).agg(
        F.max(recency_key()).alias("recency")
    )
    latest_names = name_versions.groupBy(*COUNTRY_YEAR_KEYS).agg(
        max_by("country_name", "recency").alias("country_name")
    )
    new_record = struct("country_name", *measures).alias("new")
    updates = latest_values.join(latest_names, list(COUNTRY_YEAR_KEYS)).select(
        *COUNTRY_YEAR_KEYS, new_record
    )
    joined = target.withColumn("is_stored", lit(True)).join(
        updates, list(COUNTRY_YEAR_KEYS), "full"
    )
    merge_exprs = {
        name: f"coalesce(new.`{name}`, if(is_stored, `{name}`, 0d))"
        for name in measures
    }
    is_unchanged = " AND ".join(
        f"{expr} <=> `{name}`" for name, expr in merge_exprs.items()
    )
    action = (
        when(isnull("is_stored"), "inserted")
        .when(F.expr(is_unchanged), "unchanged")
        .otherwise("updated")
    )
    return joined.withColumns(
        {
            "country_name": coalesce("country_name", "new.country_name"),
            **{name: F.expr(expr) for name, expr in merge_exprs.items()},
            "merge_action": action,
        }
    ).select(*dict.fromkeys([*target.columns, "merge_action"]))


def backfill_measure(
    target: DataFrame, observations: DataFrame, measure: str
) -> DataFrame:
    """Set ``measure`` in ``target`` to its first observed value, or 0 if none. No rows are added or removed."""
    first_values = pivot_first(
        drop_missing(observations).filter(col("indicator_name") == measure),
        COUNTRY_YEAR_KEYS,
        [measure],
    )
    backfilled = (
        target.drop(measure)
        .join(first_values, list(COUNTRY_YEAR_KEYS), "left")
        .fillna(0, [measure])
    )
    return backfilled.select(*dict.fromkeys([*target.columns, measure]))
