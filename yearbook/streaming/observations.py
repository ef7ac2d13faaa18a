"""Streaming jobs over incoming observations. All results are independent of arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, max_by, struct

from yearbook.functions.numeric import is_finite
from yearbook.model import (
    CELL_KEYS,
    COUNTRY_YEAR_KEYS,
    MEASURES,
    REPORTING_PERIOD,
    Period,
)
from yearbook.operators.figures import (
    filter_finite_observations,
    get_latest_per_key,
    pivot_last,
    with_bloc,
)
from yearbook.sources.tables import panel_schema
from yearbook.streaming.job import StreamJob
from yearbook.streaming.keyed_table import KeyedTable


class PanelUpsert(StreamJob):
    """Maintains the panel of latest finite values. Late rows never overwrite newer ones, and nulls are ignored."""

    source = "observations"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        measures: Sequence[str] = MEASURES,
        period: Period = REPORTING_PERIOD,
    ) -> None:
        super().__init__(spark, folder)
        self.measures = measures
        self.period = period
        schema = f"{panel_schema(measures)}, updated_at timestamp"
        self.table = KeyedTable(spark, f"{folder}/panel", schema, COUNTRY_YEAR_KEYS)

    def relevant(self, df: DataFrame) -> DataFrame:
        return filter_finite_observations(df, self.measures, self.period).drop(
            "indicator_code"
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        sort_key = struct("fetched_at", "seq")
        country_name = max_by("country_name", sort_key).alias("country_name")
        updated_at = F.max("fetched_at").alias("updated_at")
        return pivot_last(
            stream, COUNTRY_YEAR_KEYS, self.measures, sort_key, country_name, updated_at
        )


class BlocTotals(StreamJob):
    """Maintains total GDP per bloc and year, with revised values replacing earlier ones.

    Only affected totals are recomputed, from the members' current values. Applying deltas instead would
    accumulate rounding errors and double-count replayed batches. Bloc membership is static: if ``countries``
    changes, start the job with a new folder.
    """

    source = "observations"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        countries: DataFrame,
        period: Period = REPORTING_PERIOD,
    ) -> None:
        super().__init__(spark, folder)
        self.countries = countries
        self.period = period
        value_schema = "country_code string, year int, bloc string, value double"
        self.figures = KeyedTable(
            spark,
            f"{folder}/figures",
            value_schema,
            ("bloc", *COUNTRY_YEAR_KEYS),
            cluster_by="bloc",
        )
        total_schema = "bloc string, year int, gdp_usd double, reporting bigint"
        self.table = KeyedTable(
            spark, f"{folder}/totals", total_schema, ("bloc", "year")
        )

    def relevant(self, df: DataFrame) -> DataFrame:
        return filter_finite_observations(df, ["gdp_usd"], self.period).drop(
            "country_name", "indicator_code"
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return get_latest_per_key(stream, COUNTRY_YEAR_KEYS).select(
            *COUNTRY_YEAR_KEYS, "value"
        )

    def store(self, batch: DataFrame) -> None:
        changed_keys = (
            self.figures.upsert(with_bloc(batch, self.countries))
            .select("bloc", "year")
            .distinct()
        )
        grouped = self.figures.read_matching(changed_keys).groupBy("bloc", "year")
        self.table.upsert(
            grouped.agg(F.sum("value").alias("gdp_usd"), count("*").alias("reporting"))
        )


class RevisionAlerts(StreamJob):
    """Maintains one alert per cell whose value range exceeds ``tolerance`` times its largest absolute value.

    A cell's range can only widen, so alerts are updated but never retracted.
    """

    source = "observations"

    def __init__(
        self, spark: SparkSession, folder: str, tolerance: float = 0.05
    ) -> None:
        super().__init__(spark, folder)
        if not 0 <= tolerance <= 1:
            raise ValueError("The tolerance is a fraction from 0 to 1")
        self.tolerance = tolerance
        schema = (
            "country_code string, indicator_code string, year int, low_value double, high_value double, "
            "sightings bigint, last_fetched_at timestamp"
        )
        self.table = KeyedTable(spark, f"{folder}/alerts", schema, CELL_KEYS)

    def relevant(self, df: DataFrame) -> DataFrame:
        return df.filter(is_finite("value")).select(*CELL_KEYS, "value", "fetched_at")

    def changes(self, stream: DataFrame) -> DataFrame:
        ranges = stream.groupBy(*CELL_KEYS).agg(
            F.min("value").alias("low_value"),
            F.max("value").alias("high_value"),
            count("*").alias("sightings"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        low = col("low_value")
        high = col("high_value")
        return ranges.filter(
            high - low > self.tolerance * greatest(F.abs(low), F.abs(high))
        )
