"""Numeric column expressions. Division returns null when the divisor is zero or null."""

from __future__ import annotations

import functools
import itertools
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    isnan,
    isnotnull,
    lit,
    shiftright,
    try_divide,
    when,
)

ColumnLike = Column | str

COMPARISON_DECIMALS = 9


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column. An existing Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def is_present(value: ColumnLike) -> Column:
    """Check that the value is neither null nor NaN. Zero counts as present."""
    return isnotnull(value) & ~isnan(value)


def is_finite(value: ColumnLike) -> Column:
    """Check that the value is present and finite. Spark orders NaN above infinity, so one comparison covers both."""
    return F.abs(value) < float("inf")


def finite_or_zero(name: str) -> Column:
    """Replace null, NaN and infinite values with 0 for reporting."""
    return expr(f"if(abs(`{name}`) < double('inf'), `{name}`, 0d)")


def nonzero_or_null(name: str) -> Column:
    """Replace zero and non-finite values with null to prepare a zero-filled column for analysis."""
    return expr(f"if(abs(`{name}`) < double('inf') and `{name}` != 0, `{name}`, null)")


def round_for_comparison(value: ColumnLike) -> Column:
    """Round off floating-point summation error so that ties and signs do not depend on row order."""
    return F.round(value, COMPARISON_DECIMALS)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return functools.reduce(operator.add, columns)


def split_by_magnitude(value: ColumnLike) -> list[Column]:
    """Split a value into parts that sum to it exactly: its fractional part, and its integer part in 26-bit blocks.

    Blocks sum without rounding, so summing each part separately avoids precision loss when one value is very large.
    """
    remainders = [
        lit(0.0),
        *(as_column(value) % float(2**bits) for bits in (0, 26, 52)),
        as_column(value),
    ]
    return [larger - smaller for smaller, larger in itertools.pairwise(remainders)]


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true in each row, treating null as false."""
    return sum_columns(
        condition.eqNullSafe(True).cast("int") for condition in conditions
    )


def percent_of(part: ColumnLike, total: ColumnLike) -> Column:
    """Return ``part`` as a percentage of ``total``."""
    return try_divide(100 * as_column(part), total)


def percent_change(before: ColumnLike, after: ColumnLike) -> Column:
    """Return the percent change from ``before`` to ``after``, regardless of their signs."""
    return 100 * (try_divide(after, before) - 1)


def total_growth(start_value: ColumnLike, end_value: ColumnLike) -> Column:
    """Return the percent change between two values, or null unless both are positive."""
    return when(
        _both_positive(start_value, end_value), percent_change(start_value, end_value)
    )


def annual_growth(
    start_value: ColumnLike, end_value: ColumnLike, years: Column
) -> Column:
    """Return the compound annual growth rate in percent, or null unless both values are positive and ``years`` is not 0."""
    growth_factor = F.pow(
        try_divide(end_value, start_value), try_divide(lit(1.0), years)
    )
    return when(_both_positive(start_value, end_value), 100 * (growth_factor - 1))


def _both_positive(left: ColumnLike, right: ColumnLike) -> Column:
    return (as_column(left) > 0) & (as_column(right) > 0)


def trade_balance(
    exports: ColumnLike = "exports_usd", imports: ColumnLike = "imports_usd"
) -> Column:
    """Return exports minus imports, or null if either is null."""
    return as_column(exports) - as_column(imports)


def percent_of_gdp(amount: ColumnLike) -> Column:
    """Return ``amount`` as a percentage of the row's ``gdp_usd``, or null unless GDP is positive."""
    return when(col("gdp_usd") > 0, percent_of(amount, "gdp_usd"))


def standardised(name: str, mean: float, deviation: float) -> Column:
    """Return the column's z-score, or 0 if the standard deviation is zero."""
    return (col(name) - mean) / deviation if deviation else lit(0.0)


def median_of_sorted(values: ColumnLike) -> Column:
    """Return the exact median of a sorted array, or null if empty. For an even size, average the middle two values."""
    size = F.size(values)
    return (get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))) / 2
