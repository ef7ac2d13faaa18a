"""Strict formatting and parsing of CSV fields.

Spark's CSV parser silently repairs malformed quoting, so lines that may be corrupt are validated
against these patterns instead. All quantifiers are possessive to prevent regex backtracking.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from yearbook.functions.numeric import ColumnLike, as_column

YEAR_PATTERN = r"[0-9]{4}"
INTEGER_PATTERN = r"-?[0-9]++"
PLAIN_DECIMAL_PATTERN = rf"{INTEGER_PATTERN}(?:\.[0-9]++)?+"

# Matches one CRLF-terminated record. Quoted fields may contain embedded line breaks.
CRLF_RECORD_PATTERN = r'((?:"[^"]*+"|[^"\r]++)*+)\r\n'

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def matches(text: ColumnLike, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, the end anchor does not ignore a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def split_fields(line: ColumnLike) -> Column:
    """Split a CSV line into unquoted fields. Return null if a quoted field is unterminated or has trailing text."""
    line_col = as_column(line)
    raw_fields = regexp_extract_all(
        concat(line_col, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~line_col.contains('"'), split(line_col, ",")).when(
        matches(line_col, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"),
        transform(raw_fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def strip_bom_and_cr(line: ColumnLike) -> Column:
    """Strip one leading byte-order mark and one trailing carriage return, if present."""
    line_col = as_column(line)
    bom_length = line_col.startswith("\ufeff").cast("int")
    cr_length = line_col.endswith("\r").cast("int")
    return line_col.substr(1 + bom_length, length(line_col) - bom_length - cr_length)


def quote_if_needed(value: ColumnLike) -> Column:
    """Quote a value that contains a comma, quote or line break, escaping embedded quotes by doubling them."""
    text = as_column(value)
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text)


def format_plain_decimal(col_name: str, decimals: int) -> Column:
    """Format finite values with at most ``decimals`` decimal places, without scientific notation or trailing zeros."""
    scale = max(decimals, 1)
    decimal_expr = f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM string(try_cast(`{col_name}` AS decimal(38, {scale})))))"
    overflow_expr = f"format_string('%.0f', `{col_name}`)"
    return expr(f"coalesce({decimal_expr}, {overflow_expr})")
