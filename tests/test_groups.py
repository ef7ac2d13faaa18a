"""Check the large-group operators against brute force, with a hot key and tied values spanning many partitions."""

from __future__ import annotations

import collections
import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.building import make_df, rows_of
from yearbook.operators import groups

pytestmark = pytest.mark.usefixtures("cluster_like")

SCHEMA = "country_code string, bloc string, value double"


@pytest.fixture(params=[3, 1200], ids=["few", "many"])
def members(request):
    rng = random.Random(request.param)
    return [
        (
            f"C{i}",
            rng.choice(["hot", "hot", f"small{i % 90}"]),
            rng.choice(
                [
                    None,
                    -0.0,
                    0.0,
                    7.0,
                    7.0,
                    7.0,
                    float(rng.randint(-40, 40)),
                    rng.random(),
                ]
            ),
        )
        for i in range(request.param)
    ]


def values_by_bloc(members):
    values = collections.defaultdict(list)
    for _, bloc, value in members:
        values[bloc] += [] if value is None else [value]
    return values


def test_ascending_and_descending_ranks(spark, members):
    values = values_by_bloc(members)
    expected = [
        (
            (code, None, None)
            if value is None
            else (
                code,
                1 + sum(other < value for other in values[bloc]),
                1 + sum(other > value for other in values[bloc]),
            )
        )
        for code, bloc, value in members
    ]
    ranked_df = groups.with_ranks(
        make_df(spark, SCHEMA, members),
        ["bloc"],
        {"low": col("value"), "high": -col("value")},
    )
    assert rows_of(ranked_df, "country_code", "low", "high") == sorted(expected)


def test_group_totals_are_added_to_every_row(spark, members):
    values = values_by_bloc(members)
    sizes = collections.Counter(bloc for _, bloc, _ in members)
    df = make_df(spark, SCHEMA, members)
    ranked_df = groups.with_rank(
        df, "rank", ["bloc"], col("value"), {"total": "value", "size": lit(1)}
    )
    joined_df = groups.with_group_stats(
        df, ["bloc"], {"total": (F.sum, "value"), "size": (F.sum, lit(1))}
    )
    for result in (ranked_df.collect(), joined_df.collect()):
        assert len(result) == len(members)
        for row in result:
            assert row.size == sizes[row.bloc]
            assert row.total == (
                pytest.approx(sum(values[row.bloc])) if values[row.bloc] else None
            )


def test_medians_are_exact(spark, members):
    df = make_df(spark, SCHEMA, members)
    medians_df = groups.aggregate_with_median(
        df, ["bloc"], "value", "median", {"top": (F.max, "value")}
    )
    assert rows_of(medians_df) == sorted(
        (bloc, max(values), statistics.median(values)) if values else (bloc, None, None)
        for bloc, values in values_by_bloc(members).items()
    )


def test_row_numbers_have_no_gaps(spark, members):
    numbered_df = groups.with_row_number(
        make_df(spark, SCHEMA, members), "number", ["bloc", "country_code"]
    )
    sorted_keys = sorted((bloc, code) for code, bloc, _ in members)
    assert rows_of(numbered_df, "number", "bloc", "country_code") == [
        (n, *row) for n, row in enumerate(sorted_keys, start=1)
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, members, how):
    left_df = make_df(spark, SCHEMA, [*members, ("X", None, 1.0)])
    right_df = make_df(
        spark,
        "bloc string, year int",
        [("hot", 1), ("hot", 2), ("small1", 1), ("unasked", 1), (None, 1)],
    )
    assert rows_of(
        groups.salted_join(left_df, right_df, ["bloc"], "country_code", how)
    ) == rows_of(left_df.join(right_df, "bloc", how))


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(4000).withColumn("bloc", when(col("id") >= 0, "hot"))
    joined_df = groups.salted_join(
        skewed_df, make_df(spark, "bloc string, year int", [("hot", 1)]), ["bloc"], "id"
    )
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 2000
    )
