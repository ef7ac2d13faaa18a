"""Tests for the physical plan properties that determine whether a job scales."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tests.building import get_executed_plan
from yearbook.operators.quality import with_broken_rules
from yearbook.operators.responses import listed_once, parsed_answers
from yearbook.plans import discover_plans
from yearbook.refresh import build_panel
from yearbook.sources.tables import TableDirectory, repartition_if_needed

PLANS = discover_plans()


@pytest.fixture
def plan_of(spark, cluster_like, data_dir, monkeypatch):
    """Return a function that runs a job and returns its executed plan, preceded by the plans of its checkpoints."""
    dataframe_class = type(spark.range(0))
    checkpoint_plans = []
    original_checkpoint = dataframe_class.checkpoint

    def checkpoint_and_record_plan(df):
        checkpointed_df = original_checkpoint(df)
        checkpoint_plans.append(get_executed_plan(df))
        return checkpointed_df

    def run_job(name):
        checkpoint_plans.clear()
        result_df = PLANS[name](spark, data_dir)
        result_df.collect()
        return "".join([*checkpoint_plans, get_executed_plan(result_df)])

    monkeypatch.setattr(dataframe_class, "checkpoint", checkpoint_and_record_plan)
    return run_job


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("pivot_panel", 1),
        ("response_classes", 1),
        ("trend_slope", 1),
        ("observations_compaction", 1),
        ("deficit_streaks", 2),
        ("cumulative_fdi_ranking", 4),
        ("bloc_share", 6),
    ],
)
def test_keyed_shuffle_count(plan_of, name, shuffles):
    assert len(re.findall(" Exchange (hash|range|Single)", plan_of(name))) == shuffles


def test_top_n_ranking_applies_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of("cumulative_fdi_ranking"))


@pytest.mark.parametrize(
    "name",
    ["panel_change_report", "panel_as_of", "revision_statistics", "panel_upsert"],
)
def test_latest_values_use_hash_aggregate_instead_of_sort(plan_of, name):
    plan = plan_of(name)
    assert re.search(r"HashAggregate.*max_by\(value", plan) and not re.search(
        r"SortAggregate.*\bvalue#", plan
    )


def test_repartitions_only_when_input_has_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        repartition_if_needed(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )
    assert "Exchange" not in get_executed_plan(
        repartition_if_needed(spark.range(100, numPartitions=parallelism))
    )


def with_skewed_country(df, id_col):
    return df.withColumn(
        "country_code", expr(f"if({id_col} % 3 = 0, 'HOT', country_code)")
    ).repartition(8)


def test_catalog_joins_keep_partitions_balanced_with_skewed_country(
    spark, cluster_like, data_dir
):
    tables = TableDirectory(spark, data_dir)
    observations_df = with_skewed_country(tables.observations, "seq")
    responses_df = parsed_answers(with_skewed_country(tables.responses, "response_id"))
    for operator, df in (
        (with_broken_rules, observations_df),
        (listed_once, responses_df),
    ):
        joined_df = operator(df, tables.countries, tables.catalog)
        partition_ids = (
            joined_df.withColumn("task", spark_partition_id())
            .toArrow()["task"]
            .to_pandas()
        )
        assert partition_ids.value_counts(normalize=True).max() < 0.25


@pytest.mark.parametrize(
    "name",
    [
        "growth_ranking",
        "investor_score",
        "growth_potential",
        "bloc_growth_synchrony",
        "growth_contributions",
        "business_question_leaders",
        "revision_statistics",
        "kpi_cube",
        "scope_extracts",
    ],
)
def test_large_table_is_scanned_once(plan_of, name):
    assert len(re.findall(r"FileScan parquet \[[^]]*\byear#", plan_of(name))) == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    (scan,) = re.findall(r"FileScan parquet \[seq.*", plan_of("growth_potential"))
    assert "GreaterThanOrEqual(year,2015)" in scan and "In(indicator_name" in scan
    assert "country_name" not in scan and "fetched_at" not in scan
    assert "struct<country_code:string,year:int,gdp_usd:double>" in plan_of(
        "world_rank_movements"
    )


def test_filters_do_not_duplicate_body_parsing(spark, plan_of, data_dir):
    tables = TableDirectory(spark, data_dir)
    panel_df = build_panel(
        parsed_answers(tables.responses), tables.countries, tables.catalog
    )
    for plan in (
        plan_of("response_classes"),
        plan_of("fetch_summary"),
        plan_of("union_batches"),
        get_executed_plan(panel_df),
    ):
        assert plan.count("regexp_extract(") == 1
