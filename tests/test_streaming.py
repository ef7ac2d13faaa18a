"""Streaming tests for restarts, replays and late data. The plan tests compare the final results with SQL."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql.functions import spark_partition_id

from tests import building
from tests.building import at, body, make_df, make_observation, make_response, rows_of
from yearbook.operators.monitoring import sessionize_failures
from yearbook.plans import sql
from yearbook.session import temporary_settings
from yearbook.sources.catalog import IndicatorCatalog
from yearbook.sources.tables import TableDirectory
from yearbook.streaming.feeds import read_file_stream, replay_table_as_stream
from yearbook.streaming.keyed_table import KeyedTable
from yearbook.streaming.observations import BlocTotals, PanelUpsert, RevisionAlerts
from yearbook.streaming.responses import FetchHealth, OutageSessions, ResponseIngest

JOBS = {
    "stream_response_ingest": (ResponseIngest, "countries", "catalog"),
    "stream_panel_upsert": (PanelUpsert,),
    "stream_bloc_totals": (BlocTotals, "countries"),
    "stream_revision_alerts": (RevisionAlerts,),
    "stream_fetch_health": (FetchHealth,),
    "stream_outage_sessions": (OutageSessions,),
}


def process_batch(job, *rows):
    """Append rows to the job's input folder, process all available data, and return the job's result."""
    input_path = f"{job.folder}/feed"
    building.table(job.spark, job.source, rows).write.mode("append").parquet(input_path)
    return job.catch_up(
        read_file_stream(job.spark, job.source, input_path, files_per_batch=100)
    )


def test_revision_updates_bloc_total_unless_stale(spark, tmp_path):
    job = BlocTotals(spark, str(tmp_path), building.countries(spark))
    assert rows_of(
        process_batch(
            job, make_observation(5, 10.0), make_observation(6, 1.0, country_code="BB")
        )
    ) == [("none", 2020, 11, 2)]
    assert rows_of(
        process_batch(job, make_observation(7, 20.0), make_observation(8, None))
    ) == [("none", 2020, 21, 2)]
    assert rows_of(
        process_batch(job, make_observation(9, 99.0, fetched_at=at(-1e8)))
    ) == [("none", 2020, 21, 2)]


def test_late_call_merges_two_outage_sessions(spark, tmp_path):
    job = OutageSessions(spark, str(tmp_path))
    assert (
        process_batch(
            job,
            *(
                make_response(second, None, http_status=500)
                for second in (0, 1, 2, 122, 123, 124)
            ),
        ).count()
        == 2
    )
    merged_df = process_batch(
        job, make_response(62, None, http_status=None, country_code="BB")
    )
    assert rows_of(merged_df) == [("GDP", at(0), at(124), 7, 2)]


def test_late_lower_response_id_takes_precedence_and_invalid_responses_are_quarantined_once(
    spark, tmp_path
):
    catalog = IndicatorCatalog(codes=("GDP",), names=("gdp_usd",))
    job = ResponseIngest(
        spark, str(tmp_path), building.countries(spark, AA="Aland"), catalog
    )
    assert job.result().count() == 0
    process_batch(
        job, make_response(5, body((2020, 5), (2021, 5))), make_response(6, "<html>")
    )
    result_df = process_batch(
        job,
        make_response(4, body((2020, 4))),
        make_response(7, body((2021, 7))),
        make_response(6, "<html>"),
    )
    assert rows_of(result_df, "year", "value", "response_id") == [
        (2020, 4, 4),
        (2021, 5, 5),
    ]
    assert rows_of(job.quarantine.read(), "response_id", "reason") == [(6, "bad_body")]


def test_keyed_table_compacts_changes_into_snapshots(spark, tmp_path):
    schema, expected = "key int, value int", {}
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], max_changes=2)
    for step in range(6):
        changes = {step: step, step // 2: -step}
        table.upsert(make_df(spark, schema, changes.items()))
        expected |= changes
        assert rows_of(table.read()) == sorted(expected.items())
        assert len({file.rsplit("/", 1)[0] for file in table.read().inputFiles()}) <= 2


def test_keyed_table_deletes_only_its_own_superseded_versions(spark, tmp_path):
    for num_upserts in (1, 5):
        table = KeyedTable(spark, str(tmp_path), "key int", ["key"], max_changes=2)
        for _ in range(num_upserts):
            table.upsert(make_df(spark, "key int", [(1,)]))
    assert sorted(int(path.name[:9]) for path in tmp_path.glob("0*")) == [
        1,
        7,
        8,
        9,
        10,
    ]


def test_clustered_table_reads_only_files_for_requested_keys(spark, tmp_path):
    schema = "bloc string, year int, value int"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["bloc", "year"], cluster_by="bloc"
    )
    for value in (1, 2):
        table.upsert(
            make_df(
                spark,
                schema,
                [(f"bloc {i}", year, value) for i in range(50) for year in (1, 2)],
            )
        )
    matched_df = table.read_matching(
        make_df(spark, "bloc string, year int", [("bloc 7", 2)])
    )
    assert rows_of(matched_df) == [("bloc 7", 2, 2)]
    assert (len(matched_df.inputFiles()), len(table.read().inputFiles())) == (2, 16)


def test_micro_batch_writes_one_file_per_figures_partition(spark, tmp_path):
    country_rows = [
        {"country_code": f"C{i}", "bloc": f"bloc {i % 100}"} for i in range(400)
    ]
    job = BlocTotals(
        spark, str(tmp_path), building.table(spark, "countries", country_rows)
    )
    totals_df = process_batch(
        job, *(make_observation(i, 1.5, country_code=f"C{i}") for i in range(400))
    )
    assert rows_of(totals_df, "gdp_usd", "reporting") == [(6, 4)] * 100
    file_counts = collections.Counter(
        path.parent for path in (tmp_path / "figures").rglob("part-*")
    )
    assert list(file_counts.values()) == [1] * 8


def test_micro_batch_writes_only_changed_outages(spark, tmp_path):
    job = OutageSessions(spark, str(tmp_path))
    process_batch(
        job,
        *(
            make_response(1000 * outage + call, None, http_status=500)
            for outage in range(5)
            for call in range(3)
        ),
    )
    assert process_batch(job, make_response(1999, None, http_status=500)).count() == 5
    written_df = spark.read.parquet(str(max((tmp_path / "runs").glob("0*"))))
    assert rows_of(written_df, "started_at", "failed_calls") == [
        (at(1999), 4),
        (at(2000), None),
    ]


def test_sessionization_distributes_single_outage_across_partitions(
    spark, cluster_like
):
    calls = [
        make_response(i, None, country_code=f"C{i}", requested_at=at(0))
        for i in range(4000)
    ]
    sessions_df = sessionize_failures(building.table(spark, "api_responses", calls))
    partition_sizes = collections.Counter(
        rows_of(sessions_df.select(spark_partition_id()))
    )
    assert partition_sizes.total() == 4000 and max(partition_sizes.values()) < 1500


def test_replay_streams_full_table_in_batches_using_session_shuffle_partitions(
    spark, data_dir, tmp_path
):
    tables = TableDirectory(spark, data_dir)
    job = BlocTotals(spark, str(tmp_path / "job"), tables.countries)
    with temporary_settings(spark, {"spark.sql.parquet.filterPushdown": "false"}):
        query = job.start(
            replay_table_as_stream(tables, job.source, str(tmp_path / "feed"))
        )
    query.awaitTermination()
    batches = query.recentProgress
    assert (
        len(batches) == 3
        and sum(batch.numInputRows for batch in batches) == tables.observations.count()
    )
    assert {
        state.numShufflePartitions
        for batch in batches
        for state in batch.stateOperators
    } == {8}
