"""Skew-resistant exact ranks, aggregates and joins.

A window partitioned by bloc or year sends the whole group to one task, and one group may hold a large
share of all rows. These operators split each group by range partitioning or salting, process the splits
in parallel and merge only one or two rows per split.
"""

from __future__ import annotations

import collections
import math
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from yearbook.functions.numeric import ColumnLike, as_column
from yearbook.session import get_shuffle_partitions
from yearbook.storage import materialize

# An aggregate function that can merge its own partial results (min, max or sum), and its input column.
GroupStat = tuple[Callable[[ColumnLike], Column], ColumnLike]

# Salt buckets of a hot key hash to arbitrary partitions, so several small ones balance better than one large one.
SPLITS_PER_PARTITION = 4

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_ALL_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def with_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_key: Column,
    ahead: Mapping[str, ColumnLike],
    totals: Mapping[str, ColumnLike] | None = None,
    spread_by: str = "country_code",
) -> DataFrame:
    """Add exclusive prefix sums and totals within each group.

    Each column of ``ahead`` sums a non-null weight over the rows with a strictly smaller ``sort_key``;
    null keys sort last. Each column of ``totals`` sums an amount over the whole group.

    Rows are range-partitioned into evenly sized slices. ``spread_by`` must be unique within a group, so that
    even a very large tie can be split. Each slice is summed independently and checkpointed, which pins the
    sampled partition boundaries. Offsets are then computed from one row per slice and joined back.
    """
    totals = totals or {}
    amount_cols = {
        f"_amount_{name}": as_column(amount)
        for name, amount in {**ahead, **totals}.items()
    }
    sliced_df = (
        df.withColumns({"_key": sort_key, **amount_cols})
        .repartitionByRange(*group_cols, asc_nulls_last("_key"), spread_by)
        .withColumn("_slice", spark_partition_id())
    )
    group_cols_sql = "".join(f", `{name}`" for name in group_cols)
    slice_window = (
        f"PARTITION BY _slice{group_cols_sql} ORDER BY _key NULLS LAST, `{spread_by}`"
    )
    local_sums_df = materialize(
        _sum_within_slices(sliced_df, slice_window, ahead, totals).drop(*amount_cols)
    )
    keyed_df = local_sums_df.withColumn("_piece", struct("_slice", *group_cols))
    group_window = f"PARTITION BY _is_last{group_cols_sql} ORDER BY _slice"
    offsets_df = _compute_slice_offsets(
        keyed_df.filter("_is_last"), group_window, ahead, totals
    )

    def global_prefix_sum_sql(name: str) -> str:
        return f"coalesce(if(_key <=> _opening_key, _tie_{name}, _offset_{name} + _local_{name}), _local_{name})"

    # Safe to broadcast: a boundary splits at most one group, so there are at most two offset rows per partition.
    return keyed_df.join(broadcast(offsets_df), "_piece", "left").selectExpr(
        *(f"`{name}`" for name in df.columns),
        *(f"{global_prefix_sum_sql(name)} AS `{name}`" for name in ahead),
        *(f"coalesce(_total_{name}, _all_{name}) AS `{name}`" for name in totals),
    )


def _sum_within_slices(
    sliced_df: DataFrame, window: str, ahead: Iterable[str], totals: Iterable[str]
) -> DataFrame:
    """Add slice-local prefix sums, which tied rows share, along with the slice's first key and totals."""
    summed_df = sliced_df.selectExpr(
        "*",
        f"lead(_slice) OVER ({window}) IS NULL AS _is_last",
        f"first(_key) OVER ({window} ROWS UNBOUNDED PRECEDING) AS _opening_key",
        f"{_continues_tie_sql('_key', window)} AS _continues",
        *(
            f"{_prefix_sum_sql(f'_amount_{name}', window)} AS _before_{name}"
            for name in ahead
        ),
        *(
            f"sum(_amount_{name}) OVER ({window} {_ALL_ROWS_FRAME}) AS _all_{name}"
            for name in (*ahead, *totals)
        ),
    )
    local_sum_exprs = (
        f"{_value_at_tie_start_sql(f'_before_{name}', window)} AS _local_{name}"
        for name in ahead
    )
    return summed_df.selectExpr("*", *local_sum_exprs).drop(
        "_continues", *(f"_before_{name}" for name in ahead)
    )


def _compute_slice_offsets(
    last_rows_df: DataFrame, window: str, ahead: Iterable[str], totals: Iterable[str]
) -> DataFrame:
    """Return the offset, first-key prefix sum and group totals for each slice of a multi-slice group.

    A tie that spans slices includes the last row of the slice where it starts, so the last rows suffice to locate it.
    """
    offsets_df = last_rows_df.selectExpr(
        "*",
        f"count(*) OVER ({window} {_ALL_ROWS_FRAME}) AS _slices",
        f"{_continues_tie_sql('_key', window)} AS _continues",
        f"{_continues_tie_sql('_opening_key', window)} AS _opens_in_tie",
        *(
            f"{_prefix_sum_sql(f'_all_{name}', window)} AS _offset_{name}"
            for name in ahead
        ),
        *(
            f"sum(_all_{name}) OVER ({window} {_ALL_ROWS_FRAME}) AS _total_{name}"
            for name in totals
        ),
    )

    def first_key_prefix_sum_sql(name: str) -> str:
        tie_start_sql = _value_at_tie_start_sql(
            f"_offset_{name} + _local_{name}", window, _PRECEDING_ROWS_FRAME
        )
        return f"if(_opens_in_tie, {tie_start_sql}, _offset_{name})"

    return offsets_df.filter("_slices > 1").selectExpr(
        "_piece",
        *(f"_offset_{name}" for name in ahead),
        *(f"{first_key_prefix_sum_sql(name)} AS _tie_{name}" for name in ahead),
        *(f"_total_{name}" for name in totals),
    )


def _prefix_sum_sql(amount_col: str, window: str) -> str:
    return f"coalesce(sum({amount_col}) OVER ({window} {_PRECEDING_ROWS_FRAME}), 0)"


def _continues_tie_sql(key_col: str, window: str) -> str:
    return (
        f"row_number() OVER ({window}) > 1 AND {key_col} <=> lag(_key) OVER ({window})"
    )


def _value_at_tie_start_sql(
    value_sql: str, window: str, frame: str = "ROWS UNBOUNDED PRECEDING"
) -> str:
    return (
        f"last(if(_continues, null, {value_sql})) IGNORE NULLS OVER ({window} {frame})"
    )


def with_rank(
    df: DataFrame,
    output_col: str,
    group_cols: Sequence[str],
    sort_key: Column,
    totals: Mapping[str, ColumnLike] | None = None,
    spread_by: str = "country_code",
    dtype: str = "int",
) -> DataFrame:
    """Rank rows within each group by ascending ``sort_key``; negate the key for descending order.

    Ties share a rank (1, 1, 3). A null key gets a null rank and does not affect other ranks.
    """
    prefix_sums_df = with_prefix_sums(
        df, group_cols, sort_key, {output_col: lit(1)}, totals, spread_by
    )
    return prefix_sums_df.withColumn(
        output_col, when(sort_key.isNotNull(), col(output_col) + 1).cast(dtype)
    )


def with_ranks(
    df: DataFrame, group_cols: Sequence[str], sort_keys: Mapping[str, Column]
) -> DataFrame:
    """Rank each country within its group by several keys, unpivoting the keys so that all ranks share their shuffles."""
    unpivoted_df = df.select(
        "*", posexplode(array(*sort_keys.values())).alias("_ranking", "_value")
    )
    ranked_df = with_rank(
        unpivoted_df, "_rank", [*group_cols, "_ranking"], col("_value")
    )
    id_cols = [*group_cols, "country_code"]
    pivoted_df = ranked_df.groupBy(*id_cols).agg(
        *(first(name).alias(name) for name in df.columns if name not in id_cols),
        *(
            F.max(when(col("_ranking") == index, col("_rank"))).alias(name)
            for index, name in enumerate(sort_keys)
        ),
    )
    return pivoted_df.select(*df.columns, *sort_keys)


def with_row_number(
    df: DataFrame, output_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Add a consecutive global row number starting at 1. ``order_cols`` must uniquely identify a row."""
    return with_rank(
        df, output_col, [], struct(*order_cols), spread_by=order_cols[-1], dtype="long"
    )


def aggregate_with_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str,
    stats: Mapping[str, GroupStat],
) -> DataFrame:
    """Return one row per group, with ``stats`` and the exact median of ``value_col`` as ``output_col``.

    Spark's built-in ``median`` holds all of a group's values in one task. This counts the rows per distinct
    value first, then selects the middle values by cumulative count.
    """
    counts_df = df.groupBy(*group_cols, value_col).agg(
        count(value_col).alias("_count"), *_partial_aggs(stats)
    )
    cumulative_df = with_prefix_sums(
        counts_df,
        group_cols,
        col(value_col),
        {"_ahead": "_count"},
        {"_known": "_count"},
        spread_by=value_col,
    )

    def value_at(index_sql: str) -> Column:
        return F.max(when(expr(f"_ahead <= {index_sql}"), col(value_col)))

    median = (value_at("(_known - 1) DIV 2") + value_at("_known DIV 2")) / 2
    return cumulative_df.groupBy(*group_cols).agg(
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in stats.items()),
        median.alias(output_col),
    )


def _partial_aggs(stats: Mapping[str, GroupStat]) -> list[Column]:
    return [
        agg_fn(input_col).alias(name) for name, (agg_fn, input_col) in stats.items()
    ]


def with_group_stats(
    df: DataFrame,
    group_cols: Sequence[str],
    stats: Mapping[str, GroupStat],
    spread_by: str = "country_code",
) -> DataFrame:
    """Add group-level aggregates to each row. ``group_cols`` must not contain nulls.

    The aggregates are replicated for each salt bucket of a group, so the join back has no hot key.
    """
    # Make the salt non-nullable. Otherwise Spark would push a null check into just one side of the
    # join, and the two sides could no longer reuse their upstream shuffles.
    salt = expr(
        f"coalesce(pmod(xxhash64(`{spread_by}`), {get_shuffle_partitions(df.sparkSession)}), 0)"
    )
    salted_df = df.withColumn("_salt", salt)
    partial_stats_df = salted_df.groupBy(*group_cols, "_salt").agg(
        *_partial_aggs(stats)
    )
    group_window = Window.partitionBy(*group_cols)
    group_stats_df = partial_stats_df.withColumns(
        {name: agg_fn(name).over(group_window) for name, (agg_fn, _) in stats.items()}
    )
    return salted_df.join(group_stats_df, [*group_cols, "_salt"]).drop("_salt")


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``skewed_df`` to ``lookup_df``, which should have few rows per key.

    Join key types must match on both sides. A first pass over ``skewed_df`` finds the hot keys. Only those are
    salted, each in proportion to its share of the rows, and only their lookup rows are replicated.
    """
    num_buckets = _salt_buckets_per_key(skewed_df, join_keys)
    salted_df = skewed_df.withColumn("_salt", pmod(F.hash(spread_by), num_buckets))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def _salt_buckets_per_key(df: DataFrame, join_keys: Sequence[str]) -> Column:
    """Return the number of salt buckets for a row's key: a power of two, and 1 for nearly all keys.

    Only keys that exceed one bucket's share of the rows are collected, so the partition count bounds their number.
    """
    key_hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in join_keys)})"
    key_counts_df = df.groupBy(expr(key_hash_sql).alias("fingerprint")).count()
    total_buckets = get_shuffle_partitions(df.sparkSession) * SPLITS_PER_PARTITION
    hot_keys_df = (
        key_counts_df.withColumn(
            "pieces",
            try_divide("count", key_counts_df.agg(F.sum("count")).scalar())
            * total_buckets,
        )
        .filter(col("pieces") > 1)
        .select("fingerprint", "pieces")
    )
    hashes_by_bucket_count = collections.defaultdict(list)
    for key_hash, num_buckets in hot_keys_df.collect():
        hashes_by_bucket_count[2 ** math.ceil(math.log2(num_buckets))].append(
            f"{key_hash}L"
        )
    cases = (
        expr(f"if({key_hash_sql} IN ({', '.join(hashes)}), {num_buckets}, null)")
        for num_buckets, hashes in hashes_by_bucket_count.items()
    )
    return coalesce(*cases, lit(1))
