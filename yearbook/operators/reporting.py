"""The reporting view for dashboards and its headerless CSV export."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    get,
    isnull,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from yearbook.functions import csv_text
from yearbook.functions.evaluation import with_pushdown_barrier
from yearbook.functions.numeric import finite_or_zero
from yearbook.operators.groups import salted_join
from yearbook.operators.panel import add_missing_columns
from yearbook.storage import materialize


class ViewField(NamedTuple):
    """A column of the view: ``measure`` divided by ``unit`` and rounded to ``decimals`` places."""

    name: str
    measure: str
    unit: float
    decimals: int

    def sql(self) -> str:
        """Return the field's SQL expression: scaled as a double, rounded half away from zero, and never -0.0.

        Spark's ``round`` gives the same result, but converts every value to a decimal.
        """
        scale = 10**self.decimals
        scaled = f"(if(abs({self.measure}) < double('inf'), {self.measure}, 0d) / {self.unit}d * {scale})"
        rounded = f"if(abs({scaled} - rint({scaled})) = 0.5d, {scaled} + signum({scaled}) / 2, rint({scaled}))"
        return f"{rounded} / {scale} + 0d AS {self.name}"


# The view's measure columns, with their units and precision. They follow country_name and year.
VIEW_FIELDS = (
    ViewField("gdp_trillion", "gdp_usd", 1e12, 2),
    ViewField("gdp_per_capita", "gdp_per_capita", 1, 0),
    ViewField("gdp_growth_pct", "gdp_growth_pct", 1, 2),
    ViewField("population_billion", "population", 1e9, 2),
    ViewField("life_expectancy", "life_expectancy", 1, 1),
    ViewField("inflation_pct", "inflation_pct", 1, 2),
    ViewField("unemployment_pct", "unemployment_pct", 1, 2),
    ViewField("exports_billion", "exports_usd", 1e9, 1),
    ViewField("imports_billion", "imports_usd", 1e9, 1),
    ViewField("trade_pct_gdp", "trade_pct_gdp", 1, 1),
    ViewField("fdi_billion", "fdi_inflows_usd", 1e9, 2),
    ViewField("debt_pct_gdp", "debt_pct_gdp", 1, 1),
    ViewField("internet_users_pct", "internet_users_pct", 1, 1),
    ViewField("health_expenditure_pct_gdp", "health_expenditure_pct_gdp", 1, 2),
)
VIEW_SCHEMA = {
    "country_name": "string",
    "year": "int",
    **{field.name: "double" for field in VIEW_FIELDS},
}
VIEW_COLUMNS = ("country_name", "year", *(field.sql() for field in VIEW_FIELDS))
EXPORT_ORDER = ("country_name", "country_code", "year")


def build_reporting_view(stored: DataFrame) -> DataFrame:
    """Rescale and round the measures for display. Missing values become 0."""
    return add_missing_columns(stored).selectExpr(*VIEW_COLUMNS)


def export_lines(stored: DataFrame) -> DataFrame:
    """Format each row of the view as a CSV ``line``, sorted by country name, code and year."""
    # The last sort key only breaks ties, so a large group of duplicates can be split across partitions.
    ordered = stored.withColumn("copy", monotonically_increasing_id()).orderBy(
        *EXPORT_ORDER, "copy"
    )
    formatted_measures = (
        csv_text.format_plain_decimal(field.name, field.decimals)
        for field in VIEW_FIELDS
    )
    line = concat_ws(
        ",", csv_text.quote_if_needed("country_name"), "year", *formatted_measures
    )
    return build_reporting_view(ordered).select(line.alias("line"))


def parse_export(lines: DataFrame) -> DataFrame:
    """Parse CSV lines, adding ``line_status`` and the view's typed columns, which are null unless it is ``ok``.

    The status is the first match among ``blank``, ``bad_shape``, ``bad_year``, ``bad_value`` and
    ``ok``. An empty or ``NULL`` measure is parsed as null; 0 is preserved.
    """
    fields = col("_fields")
    num_measures = len(VIEW_FIELDS)
    value_pattern = f"(?:{csv_text.PLAIN_DECIMAL_PATTERN}|NULL|)"
    measures_text = array_join(F.slice(fields, 3, num_measures), ",")
    status = (
        when(col("_text") == "", "blank")
        .when(~_has_all_fields(), "bad_shape")
        .when(~csv_text.matches(_get_field("year"), csv_text.YEAR_PATTERN), "bad_year")
        .when(
            ~csv_text.matches(measures_text, ",".join([value_pattern] * num_measures)),
            "bad_value",
        )
        .otherwise("ok")
    )
    validated = _with_fields(lines).withColumn(
        "line_status", with_pushdown_barrier(status)
    )
    cast_exprs = (
        _cast_field_sql(index, name) for index, name in enumerate(VIEW_SCHEMA)
    )
    return validated.selectExpr(*lines.columns, "line_status", *cast_exprs)


def _cast_field_sql(index: int, name: str) -> str:
    raw_value = f"get(_fields, {index})"
    data_type = VIEW_SCHEMA[name]
    has_value = "true" if data_type == "string" else f"{raw_value} NOT IN ('', 'NULL')"
    return f"cast(if(line_status = 'ok' AND {has_value}, {raw_value}, null) AS {data_type}) AS {name}"


def _with_fields(lines: DataFrame) -> DataFrame:
    cleaned = lines.withColumn("_text", csv_text.strip_bom_and_cr("line"))
    return cleaned.withColumn(
        "_fields", with_pushdown_barrier(csv_text.split_fields("_text"))
    )


def _has_all_fields() -> Column:
    return size("_fields").eqNullSafe(len(VIEW_SCHEMA))


def _get_field(name: str) -> Column:
    return get("_fields", list(VIEW_SCHEMA).index(name))


def compute_export_drift(
    lines: DataFrame, stored: DataFrame, tolerance: float = 0.5
) -> DataFrame:
    """Reconcile exported GDP per capita against the stored table, counting each file's lines by outcome.

    Exports have no country code, so the join key is name and year. A name shared by several codes is ambiguous.
    """
    year = _get_field("year")
    gdp_per_capita = _get_field("gdp_per_capita")
    is_valid = (
        _has_all_fields()
        & csv_text.matches(year, csv_text.YEAR_PATTERN)
        & csv_text.matches(gdp_per_capita, csv_text.INTEGER_PATTERN)
    )
    exported_record = struct(
        _get_field("country_name").alias("country_name"),
        year.cast("int").alias("year"),
        gdp_per_capita.cast("double").alias("exported"),
    )
    exported_values = materialize(
        _with_fields(lines)
        .select(
            "file_name",
            with_pushdown_barrier(when(is_valid, exported_record)).alias("claim"),
        )
        .groupBy("file_name", "claim.country_name", "claim.year", "claim.exported")
        .agg(count("*").alias("lines"))
    )
    current_values = stored.groupBy("country_name", "year").agg(
        (F.min("country_code") < F.max("country_code")).alias("is_shared"),
        F.max(finite_or_zero("gdp_per_capita")).alias("current"),
    )
    match_status = (
        when(isnull("year"), "unusable")
        .when(isnull("is_shared"), "unmatched")
        .when(col("is_shared"), "ambiguous")
        .when(F.abs(col("exported") - col("current")) > tolerance, "drifted")
        .otherwise("agreeing")
    )
    joined = salted_join(
        exported_values, current_values, ["country_name", "year"], "file_name", "left"
    )
    status_counts = (
        F.sum(when(col("verdict") == status, col("lines")).otherwise(0)).alias(status)
        for status in ("unusable", "unmatched", "ambiguous", "drifted", "agreeing")
    )
    return (
        joined.withColumn("verdict", match_status)
        .groupBy("file_name")
        .agg(*status_counts)
    )
