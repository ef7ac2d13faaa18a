"""Build the version history (SCD Type 2) of each cell and flag redundant observations.

Most cells have few observations and need a single shuffle. A first pass over the keys detects skewed
cells that would overload a task, and these are range-partitioned by fetch time instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from yearbook.functions.numeric import is_finite, is_present
from yearbook.model import CELL_KEYS

# Skew is measured per hash bucket of cell keys, which bounds the list collected to the driver.
NUM_BUCKETS = 65_536
SKEW_ROW_THRESHOLD = 100_000
SKEW_FACTOR = 4


def build_value_history(
    observations: DataFrame, crowded_rows: int = SKEW_ROW_THRESHOLD
) -> DataFrame:
    """Return one row per version of each cell. A new version starts whenever the finite value changes."""
    finite_df = observations.filter(is_finite("value")).select(
        *CELL_KEYS, "fetched_at", "seq", "value"
    )
    unskewed_df, skewed_df = _split_skewed_cells(finite_df, CELL_KEYS, crowded_rows)
    history_df = _versions(unskewed_df, *CELL_KEYS)
    return (
        history_df
        if skewed_df is None
        else history_df.unionByName(_build_sliced_history(skewed_df))
    )


def with_retention_flag(
    observations: DataFrame, crowded_rows: int = SKEW_ROW_THRESHOLD
) -> DataFrame:
    """Add ``is_needed``, which is false for rows that no first, latest or historical value depends on.

    Missing values are not needed; infinite values are. Among a cell's finite values in fetch order, the first,
    the last and every change are needed, as is the row with the lowest ``seq`` for each country name.
    """
    key_cols = (*CELL_KEYS, "indicator_name")
    unskewed_df, skewed_df = _split_skewed_cells(
        observations.filter(is_finite("value")), key_cols, crowded_rows
    )
    non_finite_df = observations.filter(
        ~is_finite("value").eqNullSafe(True)
    ).withColumn("is_needed", is_present("value"))
    flagged_df = unskewed_df.withColumn(
        "is_needed", _is_boundary_row(*key_cols) | _is_value_change(*key_cols)
    ).unionByName(non_finite_df)
    if skewed_df is None:
        return flagged_df

    # Group all slices' boundary rows in lane -1, where each slice's first row follows the previous slice's last row.
    slice_flags_df = skewed_df.withColumns(
        {
            "lane": when(_is_boundary_row("slice", *key_cols), -1).otherwise(
                col("slice")
            ),
            "is_change": _is_value_change("slice", *key_cols),
        }
    )
    is_change = coalesce("is_change", _is_value_change("lane", *key_cols))
    is_needed = ((col("lane") == -1) & _is_boundary_row("lane", *key_cols)) | is_change
    return flagged_df.unionByName(
        slice_flags_df.select(*observations.columns, is_needed.alias("is_needed"))
    )


def _timeline_window(*partition_cols: str) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy("fetched_at", "seq")


def _is_boundary_row(*partition_cols: str) -> Column:
    """Return whether a row is first or last in its window partition, or has the lowest ``seq`` for its country name."""
    prev_seq, next_seq = (
        offset_fn("seq").over(_timeline_window(*partition_cols))
        for offset_fn in (lag, lead)
    )
    arrival_rank = row_number().over(
        Window.partitionBy(*partition_cols, "country_name").orderBy("seq")
    )
    return prev_seq.isNull() | next_seq.isNull() | (arrival_rank == 1)


def _is_value_change(*partition_cols: str) -> Column:
    """Return whether the value differs from the previous row's; null for the first row of a window partition."""
    return col("value") != lag("value").over(_timeline_window(*partition_cols))


def _split_skewed_cells(
    df: DataFrame, key_cols: Sequence[str], crowded_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split into unskewed rows and skewed rows (``None`` if absent), adding a range partition ID ``slice`` to the latter.

    A hash bucket of cells is skewed if its row count exceeds both ``crowded_rows`` and ``SKEW_FACTOR`` times the mean.
    """
    bucket = pmod(xxhash64(*key_cols), lit(NUM_BUCKETS))
    bucket_counts_df = df.groupBy(bucket.alias("bucket")).agg(count("*").alias("rows"))
    large_buckets = collect_list(
        when(col("rows") > crowded_rows, struct("bucket", "rows"))
    )
    candidates, total_rows = bucket_counts_df.agg(large_buckets, F.sum("rows")).first()
    skewed_buckets = [
        bucket_id
        for bucket_id, row_count in candidates
        if row_count * NUM_BUCKETS > SKEW_FACTOR * total_rows
    ]
    if not skewed_buckets:
        return df, None
    skewed_df = df.filter(bucket.isin(skewed_buckets)).repartitionByRange(
        *key_cols, "fetched_at", "seq"
    )
    return df.filter(~bucket.isin(skewed_buckets)), skewed_df.withColumn(
        "slice", spark_partition_id()
    )


def _versions(observations: DataFrame, *partition_cols: str) -> DataFrame:
    """Collapse consecutive equal values in each window partition into numbered versions, each valid until the next."""
    window = _timeline_window(*partition_cols)
    numbered_df = observations.select(
        "*",
        row_number().over(window).alias("position"),
        count("*")
        .over(window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("size"),
        lag("value").over(window).alias("previous"),
    )
    next_start = coalesce(lead("position").over(window), col("size") + 1)
    return numbered_df.filter(~col("value").eqNullSafe(col("previous"))).select(
        *partition_cols,
        row_number().over(window).alias("version_no"),
        "value",
        col("fetched_at").alias("valid_from"),
        lead("fetched_at").over(window).alias("valid_to"),
        (next_start - col("position")).alias("sightings"),
    )


def _build_sliced_history(sliced_df: DataFrame) -> DataFrame:
    """Compute versions within each slice, then merge them across slice boundaries."""
    local_versions_df = _versions(sliced_df, "slice", *CELL_KEYS).withColumnRenamed(
        "version_no", "piece_no"
    )

    # Group the first and last version of every slice in lane -1; the others stay partitioned by slice.
    is_first = col("piece_no") == 1
    is_last = isnull("valid_to")
    boundary_window = Window.partitionBy("lane", *CELL_KEYS).orderBy(
        "slice", "piece_no"
    )
    continues_previous = (
        is_first & col("value").eqNullSafe(lag("value").over(boundary_window))
    ).cast("int")
    slice_version_count = when(is_last, col("piece_no")).otherwise(0)
    with_offsets_df = (
        local_versions_df.withColumn(
            "lane", when(is_first | is_last, -1).otherwise(col("slice"))
        )
        .withColumn("continued", continues_previous)
        .withColumns(
            {
                "shift": when(
                    is_first,
                    F.sum(slice_version_count - col("continued")).over(boundary_window)
                    - slice_version_count,
                ),
                "valid_to": coalesce(
                    "valid_to", lead("valid_from").over(boundary_window)
                ),
            }
        )
    )
    version_no = col("piece_no") + F.max("shift").over(
        Window.partitionBy("slice", *CELL_KEYS)
    )
    return (
        with_offsets_df.withColumn("version_no", version_no.cast("int"))
        .groupBy(*CELL_KEYS, "version_no")
        .agg(
            min_by("value", "slice").alias("value"),
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "slice").alias("valid_to"),
            F.sum("sightings").alias("sightings"),
        )
    )
