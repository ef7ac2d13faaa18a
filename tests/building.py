"""Helpers for building small test inputs. Names and values are synthetic unless a test says otherwise."""

from __future__ import annotations

import datetime
import json
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from yearbook.sources.tables import SCHEMAS

BASE_TIMESTAMP = datetime.datetime(2026, 2, 9, tzinfo=datetime.UTC)

# Mimic query plans on a large cluster: no partition coalescing, no automatic broadcast joins, and a non-UTC time zone.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


def at(seconds: float) -> datetime.datetime:
    return BASE_TIMESTAMP + datetime.timedelta(seconds=seconds)


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of input table ``name``. Columns missing from a row are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def make_panel(spark: SparkSession, measures: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame with ``country_code``, ``year`` and a column for each of the space-separated ``measures``."""
    return make_df(
        spark,
        ", ".join(
            [
                "country_code string, year int",
                *(f"{m} double" for m in measures.split()),
            ]
        ),
        rows,
    )


def make_observation(seq: int, value: float | None, **overrides) -> dict:
    defaults = {
        "country_code": "AA",
        "country_name": "Aland",
        "indicator_code": "GDP",
        "indicator_name": "gdp_usd",
    }
    return {
        **defaults,
        "seq": seq,
        "year": 2020,
        "value": value,
        "fetched_at": at(seq),
        **overrides,
    }


def body(*records: tuple, pages: int = 1) -> str:
    return json.dumps(
        [
            {"pages": pages},
            [{"date": str(year), "value": value} for year, value in records],
        ]
    )


def make_response(response_id: int, response_body: str | None, **overrides) -> dict:
    defaults = {
        "country_code": "AA",
        "indicator_code": "GDP",
        "page": 1,
        "attempt": 1,
        "http_status": 200,
    }
    return {
        **defaults,
        "response_id": response_id,
        "requested_at": at(response_id),
        "body": response_body,
        **overrides,
    }


def countries(spark: SparkSession, **names: str) -> DataFrame:
    rows = [
        {"country_code": code, "country_name": name, "ordinal": i}
        for i, (code, name) in enumerate(names.items())
    ]
    return table(spark, "countries", rows)


def indicators(spark: SparkSession, **names: str) -> DataFrame:
    rows = [
        {"indicator_code": code, "indicator_name": name, "ordinal": i}
        for i, (code, name) in enumerate(names.items())
    ]
    return table(spark, "indicators", rows)


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as sorted tuples, with nulls first and timestamps in UTC."""
    arrow_table = (result.select(*columns) if columns else result).toArrow()
    rows = zip(*(column.to_pylist() for column in arrow_table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_executed_plan(result: DataFrame) -> str:
    """Return the physical plan as a string. Once the DataFrame has been executed, this is the final AQE plan."""
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
