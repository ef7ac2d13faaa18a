"""Transform the long table into the published panel: filter, clean, pivot, fill and validate."""

from __future__ import annotations

import functools
import operator
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    length,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from yearbook.errors import EmptyInputError, MissingColumnsError
from yearbook.functions.numeric import count_true, is_present
from yearbook.model import (
    CELL_KEYS,
    MEASURES,
    PANEL_KEYS,
    REPORTING_PERIOD,
    MAX_TEXT_LENGTHS,
    Period,
)
from yearbook.operators.figures import pivot_first
from yearbook.sources.catalog import IndicatorCatalog

# Measures for which 0 is a valid value, and so is indistinguishable from a zero-filled null.
ZERO_ALLOWED_MEASURES = (
    "gdp_growth_pct",
    "population_growth_pct",
    "inflation_pct",
    "fdi_inflows_usd",
    "internet_users_pct",
)
NONZERO_MEASURES = tuple(
    measure for measure in MEASURES if measure not in ZERO_ALLOWED_MEASURES
)

PREVIEW_MEASURES = ("gdp_usd", "gdp_growth_pct", "population", "inflation_pct")


def filter_by_scope(
    df: DataFrame,
    country_codes: Collection[str] | None = None,
    indicator_codes: Collection[str] | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Filter by country, indicator and year. ``None`` disables a filter; an empty collection matches no rows."""
    for column, allowed_codes in (
        ("country_code", country_codes),
        ("indicator_code", indicator_codes),
    ):
        if allowed_codes is not None:
            df = df.filter(col(column).isin(list(allowed_codes)))
    return df if period is None else df.filter(period.covers())


def drop_missing(observations: DataFrame) -> DataFrame:
    """Drop rows whose value is null or NaN. Zero, negative and infinite values are kept."""
    return observations.filter(is_present("value"))


def require_non_empty(df: DataFrame, error_message: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``EmptyInputError`` with ``error_message`` if it is empty."""
    if df.isEmpty():
        raise EmptyInputError(error_message)
    return df


def pivot_panel(
    observations: DataFrame,
    measures: Sequence[str] = MEASURES,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Pivot to one row per country code, name and year with data, keeping each measure's first value received.

    The name is part of the key, so a renamed country can have two rows for a year.
    """
    return pivot_first(
        _filter_usable_observations(observations, measures, period),
        PANEL_KEYS,
        measures,
    )


def _filter_usable_observations(
    observations: DataFrame, indicator_names: Sequence[str], period: Period
) -> DataFrame:
    return drop_missing(observations).filter(
        period.covers() & col("indicator_name").isin(list(indicator_names))
    )


def preview_panel(
    observations: DataFrame,
    catalog: IndicatorCatalog,
    num_rows: int = 10,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Return the first ``num_rows`` rows of the final panel in key order, with row numbers and the preview measures."""
    panel = pivot_first(
        _filter_usable_observations(observations, catalog.names, period),
        PANEL_KEYS,
        PREVIEW_MEASURES,
    )
    head_df = zero_fill(panel).orderBy(*PANEL_KEYS).limit(num_rows)
    numbered_df = head_df.agg(
        sort_array(collect_list(struct("*"))).alias("head")
    ).select(posexplode("head"))
    return numbered_df.select((col("pos") + 1).alias("row_no"), "col.*")


def add_missing_columns(
    panel: DataFrame, measures: Sequence[str] = MEASURES, fill_value: float = 0.0
) -> DataFrame:
    """Add a constant ``fill_value`` column for each measure missing from the panel."""
    existing_cols = set(panel.columns)
    return panel.withColumns(
        {
            measure: lit(float(fill_value))
            for measure in measures
            if measure not in existing_cols
        }
    )


def zero_fill(panel: DataFrame) -> DataFrame:
    """Replace null and NaN with 0 in numeric columns. Intended for publishing: filled zeros distort analyses."""
    return panel.fillna(0)


def conform_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select exactly ``columns`` in order, or raise ``MissingColumnsError`` listing all that are missing."""
    existing_cols = set(df.columns)
    if missing_cols := [column for column in columns if column not in existing_cols]:
        raise MissingColumnsError(
            f"The rows to load lack these columns: {', '.join(missing_cols)}"
        )
    return df.select(*columns)


def fits_column_widths() -> Column:
    """Return whether a row's code and name fit the published table's column widths, in characters."""
    return functools.reduce(
        operator.and_,
        (length(name) <= width for name, width in MAX_TEXT_LENGTHS.items()),
    )


def restore_missing(
    panel: DataFrame, measures: Sequence[str] = NONZERO_MEASURES
) -> DataFrame:
    """Convert zeros in ``measures`` back to nulls, counting them per row in ``restored``."""
    nullified_cols = {measure: expr(f"nullif(`{measure}`, 0d)") for measure in measures}
    return panel.withColumns(
        {
            **nullified_cols,
            "restored": count_true(expr(f"`{measure}` = 0") for measure in measures),
        }
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union observation batches and deduplicate to one value per cell, recording its source batch.

    Earlier batches take precedence, then the lowest ``seq`` within a batch. ``copies`` counts all the cell's rows.
    """
    tagged_batches = [
        batch.select(*CELL_KEYS, "value", "seq", lit(batch_no).alias("batch_no"))
        for batch_no, batch in enumerate(batches, start=1)
    ]
    source_batch = when(is_present("value"), col("batch_no"))
    first_values = (
        min_by("value", when(source_batch == batch_no, col("seq")))
        for batch_no in range(1, len(batches) + 1)
    )
    return (
        functools.reduce(DataFrame.unionByName, tagged_batches)
        .groupBy(*CELL_KEYS)
        .agg(
            coalesce(*first_values).alias("value"),
            F.min(source_batch).alias("batch_no"),
            count("*").alias("copies"),
        )
    )
