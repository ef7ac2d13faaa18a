"""Expressions about calendar years and UTC dates. None depends on the session's time zone."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    date_from_unix_date,
    floor,
    get,
    getbit,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    unix_seconds,
    when,
)

from yearbook.functions.numeric import ColumnLike, sum_columns, as_column
from yearbook.model import Period

SECONDS_PER_DAY = 86_400
YEARS_PER_WORD = 64


def year_window(*keys: str) -> WindowSpec:
    """One series in calendar order. It has at most a row per year, so no partition can grow large."""
    return Window.partitionBy(*keys).orderBy("year")


def previous_year_value(value: ColumnLike, series: WindowSpec) -> Column:
    """The value of the previous calendar year. A plain ``lag`` would jump over a missing year."""
    return when(lag("year").over(series) == col("year") - 1, lag(value).over(series))


def next_year_value(value: ColumnLike, series: WindowSpec) -> Column:
    """The value of the next calendar year, null if that year has no row."""
    return when(lead("year").over(series) == col("year") + 1, lead(value).over(series))


def consecutive_run_id(series: WindowSpec) -> Column:
    """A number shared by exactly the rows of one unbroken run of consecutive years."""
    return col("year") - row_number().over(series)


def utc_date(timestamp: ColumnLike) -> Column:
    """The calendar date of an instant in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


@dataclass(frozen=True)
class YearBitset:
    """Sets of a period's years as arrays of bit masks.

    A whole series becomes one small row before the shuffle, and the aggregate stays hash-based,
    which ``collect_set`` would not.
    """

    period: Period

    @property
    def _words(self) -> range:
        return range((self.period.end - self.period.start) // YEARS_PER_WORD + 1)

    def collect(self) -> Column:
        """Aggregate: the set of the rows' years, all of which must lie in the period."""
        word, bit = self._locate(col("year"))
        mask = call_function("shiftleft", lit(1).cast("long"), bit)
        return array(
            *(bit_or(when(word == index, mask).otherwise(0)) for index in self._words)
        )

    def union(self, years: ColumnLike) -> Column:
        """Aggregate: the union of the rows' sets."""
        return array(*(bit_or(as_column(years)[index]) for index in self._words))

    def size(self, years: ColumnLike) -> Column:
        return sum_columns(bit_count(as_column(years)[index]) for index in self._words)

    def members(self, years: ColumnLike) -> Column:
        """The set as an ascending array of years; empty for a null set."""

        def is_member(year: Column) -> Column:
            word, bit = self._locate(year)
            return getbit(get(years, word), bit) == 1

        return F.filter(
            sequence(lit(self.period.start), lit(self.period.end)), is_member
        )

    def _locate(self, year: Column) -> tuple[Column, Column]:
        offset = year - self.period.start
        return (offset / YEARS_PER_WORD).cast("int"), offset % YEARS_PER_WORD
