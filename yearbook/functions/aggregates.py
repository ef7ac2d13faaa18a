"""Aggregate expressions over yearly rows. All of them support partial aggregation before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    isnotnull,
    max_by,
    min_by,
    stddev_pop,
    try_divide,
    when,
)

from yearbook.functions.numeric import ColumnLike, as_column


def year_if_not_null(value: ColumnLike) -> Column:
    """Return the row's year if ``value`` is not null, otherwise null so that aggregates skip the row."""
    return when(isnotnull(value), col("year"))


def earliest_non_null(value: ColumnLike) -> Column:
    """Return the earliest non-null value by year."""
    return min_by(value, year_if_not_null(value))


def last_known(value: ColumnLike) -> Column:
    """Return the latest non-null value by year."""
    return max_by(value, year_if_not_null(value))


def value_for_year(value: ColumnLike, year: int) -> Column:
    """Return the value for ``year``, or null if it is missing."""
    return F.max(when(col("year") == year, as_column(value)))


def has_variation(value: ColumnLike) -> Column:
    """Check whether the values are non-constant. Unlike a variance check, this has no floating-point error."""
    return F.min(value) < F.max(value)


def safe_correlation(left: ColumnLike, right: ColumnLike) -> Column:
    """Compute the Pearson correlation of two non-null columns. Return null instead of failing if one is constant."""
    stddev_product = stddev_pop(left) * stddev_pop(right)
    return when(
        has_variation(left) & has_variation(right),
        try_divide(covar_pop(left, right), stddev_product),
    )


def ratio_of_sums(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Compute ``sum(numerator) / sum(denominator)`` over the rows where both are non-null."""
    numerator_col = as_column(numerator)
    denominator_col = as_column(denominator)
    return try_divide(
        F.sum(when(denominator_col.isNotNull(), numerator_col)),
        F.sum(when(numerator_col.isNotNull(), denominator_col)),
    )


def weighted_mean(value: ColumnLike, weight: ColumnLike) -> Column:
    """Compute the weighted mean over the rows where both the value and the weight are non-null."""
    return ratio_of_sums(as_column(value) * as_column(weight), weight)
