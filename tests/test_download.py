"""Offline download tests using recorded responses or a stubbed HTTP library."""

from __future__ import annotations

import collections
import dataclasses
import functools
import io
import subprocess
import sys
import urllib.error
import urllib.request
import urllib.response

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    input_file_name,
    lit,
    size,
    spark_partition_id,
)

from tests import building
from tests.building import body, get_executed_plan, make_df, make_response, rows_of
from yearbook.model import PAGE_KEYS, Period
from yearbook.operators.requests import (
    MAX_PAGE_NUMBER,
    ServiceConfig,
    list_subsequent_pages,
    compute_restart_backlog,
)
from yearbook.operators.responses import parsed_answers
from yearbook.plans import sql
from yearbook.plans.ingest import (
    LANDING_SETTING,
    SERVICE_URL_SETTING,
    live_api_download,
)
from yearbook.plans.inputs import YEARS_SETTING
from yearbook.refresh import RefreshConfig, refresh_from_service
from yearbook.session import temporary_settings
from yearbook.sinks.csv_files import read_csv
from yearbook.sinks.folders import save
from yearbook.sources import calls
from yearbook.sources.calls import ApiResponse, RetryPolicy
from yearbook.sources.catalog import IndicatorCatalog
from yearbook.sources.download import (
    download,
    fetch_responses,
    http_transport,
    read_request_attempts,
    replay_transport,
    dry_run_transport,
)
from yearbook.sources.tables import TableDirectory

OK_RESPONSE = ApiResponse(200, body((2020, 1.5)))
TIMEOUT_RESPONSE = ApiResponse(error="timeout")


@pytest.mark.parametrize(
    ("answers", "succeeded", "waits"),
    [
        ([OK_RESPONSE], True, [0.3]),
        ([ApiResponse(200, "[{},null]")], True, [0.3]),
        ([TIMEOUT_RESPONSE, ApiResponse(404), OK_RESPONSE], True, [2, 1, 0.3]),
        (
            [
                ApiResponse(200, "<html>"),
                ApiResponse(error="connection reset"),
                TIMEOUT_RESPONSE,
            ],
            False,
            [1, 1, 0.3],
        ),
    ],
)
def test_fetch_page_retries_with_expected_delays(answers, succeeded, waits):
    actual_waits, timeouts = [], []

    def fake_call(request, attempt, timeout):
        timeouts.append(timeout)
        return answers[attempt - 1]

    row = calls.fetch_page({}, fake_call, RetryPolicy(), actual_waits.append)
    assert (row["attempt"], row["succeeded"], actual_waits) == (
        len(answers),
        succeeded,
        waits,
    )
    assert timeouts == [30] * len(answers)


def test_http_call_escapes_url_and_decodes_body(monkeypatch):
    urlopen_calls = []

    def fake_urlopen(url, timeout):
        urlopen_calls.append((url, timeout))
        return urllib.response.addinfourl(
            io.BytesIO('\ufeff["é"]'.encode()), {}, url, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert calls.call_service(
        {"url": "https://host.invalid/a b?date=1:2&x=y"}, 1, 7
    ) == ApiResponse(200, '["é"]')
    assert urlopen_calls == [("https://host.invalid/a%20b?date=1:2&x=y", 7)]


@pytest.mark.parametrize(
    ("failure", "answer"),
    [
        (
            urllib.error.HTTPError("url", 503, "busy", {}, io.BytesIO()),
            ApiResponse(503),
        ),
        (urllib.error.URLError(TimeoutError()), TIMEOUT_RESPONSE),
        (TimeoutError(), TIMEOUT_RESPONSE),
        (
            ConnectionResetError("connection reset"),
            ApiResponse(error="connection reset"),
        ),
    ],
)
def test_network_error_is_returned_as_response(monkeypatch, failure, answer):
    def fake_urlopen(url, timeout):
        raise failure

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert calls.call_service({"url": "https://host.invalid"}, 1, 7) == answer


def pages(spark, *country_codes):
    return make_df(
        spark,
        "country_code string, indicator_code string, page int",
        [(code, "GDP", 1) for code in country_codes],
    )


def test_interrupted_download_resumes_without_duplicate_requests(spark, tmp_path):
    request_log = tmp_path / "journal"
    outage_flag = tmp_path / "outage"
    landing_dir = str(tmp_path / "landing")
    two_page_body = body((2020, 1), pages=2)

    def fake_call(request, attempt, timeout):
        if request["page"] == 2 and outage_flag.read_text():
            raise RuntimeError("stopped")
        with request_log.open("a") as log_file:
            log_file.write(request["url"] + "\n")
        return ApiResponse(200, two_page_body)

    service = ServiceConfig("https://host.invalid/v2/", Period(2010, 2011))
    transport = dataclasses.replace(
        http_transport(service, calls.NO_DELAY_POLICY, lanes=2, pages_per_commit=2),
        call=fake_call,
    )
    outage_flag.write_text("on")
    with pytest.raises(Exception, match="stopped"):
        download(pages(spark, *"ABC"), transport, landing_dir)
    outage_flag.write_text("")
    for _ in range(2):
        landed_df = download(pages(spark, *"ABC"), transport, landing_dir)

    url_template = "https://host.invalid/v2/country/{}/indicator/GDP?format=json&date=2010:2011&per_page=100{}"
    assert sorted(request_log.read_text().split()) == [
        url_template.format(code, page_param)
        for code in "ABC"
        for page_param in ("", "&page=2")
    ]
    assert [page for _, page in rows_of(landed_df, "response_id", "page")] == [
        1,
        1,
        1,
        2,
        2,
        2,
    ]
    assert landed_df.select("response_id").distinct().count() == 6


def test_download_without_requests_returns_empty_table(spark, tmp_path):
    assert (
        download(
            pages(spark), http_transport(ServiceConfig()), str(tmp_path / "landing")
        ).count()
        == 0
    )


def test_request_delay_scales_with_concurrency():
    assert http_transport(
        ServiceConfig(), lanes=10
    ).policy.between_requests == pytest.approx(3.0)


def test_replay_deduplicates_responses_and_stops_after_three_attempts(spark, tmp_path):
    recorded = [
        *[make_response(1, None, http_status=500)] * 3,
        make_response(2, body((2020, 1), pages=2)),
        *(
            make_response(response_id, "", country_code="BB")
            for response_id in (3, 4, 5)
        ),
        make_response(6, body((2020, 1)), country_code="BB"),
    ]
    transport = replay_transport(building.table(spark, "api_responses", recorded))
    landed_df = download(pages(spark, "AA", "BB"), transport, str(tmp_path / "landing"))
    assert rows_of(
        landed_df, "country_code", "page", "attempt", "succeeded", "error"
    ) == [
        ("AA", 1, 2, True, None),
        ("AA", 2, 3, False, "timeout"),
        ("BB", 1, 3, False, None),
    ]


def test_failed_pages_are_refetched_only_with_retry_failed(spark, tmp_path):
    def run_download(response_body, **options):
        transport = replay_transport(
            building.table(spark, "api_responses", [make_response(1, response_body)])
        )
        return rows_of(
            download(pages(spark, "AA"), transport, str(tmp_path), **options),
            "succeeded",
        )

    assert run_download("<html>") == run_download(OK_RESPONSE.body) == [(False,)]
    assert (
        run_download(OK_RESPONSE.body, retry_failed=True)
        == run_download(OK_RESPONSE.body, retry_failed=True)
        == [(False,), (True,)]
    )


def test_live_download_throttles_retries_and_resumes(spark, tmp_path):
    event_log = tmp_path / "journal"
    outage_flag = tmp_path / "outage"
    building.countries(spark, AA="Aland", BB="Bland").write.parquet(
        f"{tmp_path}/countries.parquet"
    )
    building.indicators(spark, GDP="gdp_usd").write.parquet(
        f"{tmp_path}/indicators.parquet"
    )
    url_template = "https://host.invalid/country/{}/indicator/GDP?format=json&date=2019:2025&per_page=100"
    responses_by_url = {
        url_template.format("AA"): [
            TIMEOUT_RESPONSE,
            ApiResponse(503),
            ApiResponse(200, body((2020, 1), pages=2)),
        ],
        url_template.format("AA") + "&page=2": [OK_RESPONSE],
        url_template.format("BB"): [OK_RESPONSE],
    }

    def log_event(entry):
        with event_log.open("a") as log_file:
            log_file.write(f"{entry}\n")

    def fake_call(request, attempt, timeout):
        if request["page"] == 2 and outage_flag.read_text():
            raise RuntimeError("stopped")
        log_event(request["url"])
        return responses_by_url[request["url"]][attempt - 1]

    settings = {
        SERVICE_URL_SETTING: "https://host.invalid",
        LANDING_SETTING: f"{tmp_path}/landing",
    }
    with temporary_settings(spark, {**settings, YEARS_SETTING: "2019:2025"}):
        outage_flag.write_text("on")
        with pytest.raises(Exception, match="stopped"):
            live_api_download(spark, str(tmp_path), fake_call, wait=log_event)
        outage_flag.write_text("")
        landed_df = live_api_download(spark, str(tmp_path), fake_call, wait=log_event)

    expected_calls = {
        url: len(responses) for url, responses in responses_by_url.items()
    }
    assert rows_of(
        landed_df.filter("succeeded AND answered_by = 'service'"), "url", "attempt"
    ) == list(expected_calls.items())
    expected_delays = {"2.0": 1, "1.0": 1, str(0.3 * 8): 3}
    assert (
        collections.Counter(event_log.read_text().split())
        == expected_calls | expected_delays
    )


def test_large_page_count_is_distributed_across_partitions(spark):
    def expand_pages(page_count):
        return list_subsequent_pages(
            make_df(
                spark,
                "country_code string, indicator_code string, pages long",
                [("A", "B", page_count)],
            )
        )

    partition_stats = rows_of(
        expand_pages(5_000_001)
        .groupBy(spark_partition_id())
        .agg(F.count("*"), F.sum("page"))
    )
    assert sum(total for *_, total in partition_stats) == sum(range(2, 5_000_002))
    assert max(count for _, count, _ in partition_stats) < 1_250_000
    assert len(expand_pages(MAX_PAGE_NUMBER).take(3)) == 3


def test_huge_request_does_not_block_other_requests_or_restart(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("yearbook.sources.download.PAGES_PER_WAVE", 10)
    responses = {
        "AA": ApiResponse(200, body(pages=MAX_PAGE_NUMBER)),
        "BB": ApiResponse(200, body(pages=3)),
    }

    def download_until(failing_page):
        def fake_call(request, attempt, timeout):
            if request["page"] >= failing_page:
                raise RuntimeError("stopped")
            return responses[request["country_code"]]

        transport = dataclasses.replace(
            http_transport(ServiceConfig(), calls.NO_DELAY_POLICY, lanes=1),
            call=fake_call,
        )
        with pytest.raises(Exception, match="stopped"):
            download(pages(spark, *responses), transport, str(tmp_path))
        return rows_of(
            read_request_attempts(spark, str(tmp_path)).groupBy("country_code").count()
        )

    assert download_until(12) == [("AA", 11), ("BB", 3)]
    assert download_until(22) == [("AA", 21), ("BB", 3)]


def test_page_count_over_limit_is_reported_and_does_not_block_restart(spark, tmp_path):
    page_counts = {"AA": 2**40, "BB": MAX_PAGE_NUMBER, "CC": 2}
    recorded = [
        make_response(1, body((2020, 1), pages=count), country_code=code)
        for code, count in page_counts.items()
    ]
    transport = replay_transport(building.table(spark, "api_responses", recorded))
    for _ in range(2):
        landed_df = download(
            pages(spark, *page_counts), transport, str(tmp_path), most_pages=1000
        )
        assert rows_of(landed_df, "country_code", "page") == [
            ("AA", 1),
            ("BB", 1),
            ("CC", 1),
            ("CC", 2),
        ]
    report_df = spark.read.parquet(f"{tmp_path}/_reports/overlong")
    assert rows_of(report_df, "country_code", "pages") == [
        ("AA", 2**40),
        ("BB", MAX_PAGE_NUMBER),
    ]


def test_restart_backlog_counts_failed_attempts(spark, tmp_path):
    recorded = [make_response(i, None, http_status=500 + i) for i in range(3)]
    recorded += [
        make_response(5, "<html>", country_code="BB"),
        make_response(6, OK_RESPONSE.body, country_code="BB"),
    ]
    transport = replay_transport(building.table(spark, "api_responses", recorded))
    download(pages(spark, "AA", "BB"), transport, str(tmp_path))
    attempts_df = read_request_attempts(spark, str(tmp_path))
    assert len(set(rows_of(attempts_df, "response_id"))) == 5
    countries_df = building.countries(spark, AA="Aland", BB="Bland", CC="Cland")
    assert rows_of(
        compute_restart_backlog(
            attempts_df, countries_df, IndicatorCatalog(("GDP",), ("gdp_usd",))
        ).pages
    ) == [
        ("AA", "GDP", 1, 3, "exhausted", 502),
        ("CC", "GDP", 1, 0, "not_asked", None),
    ]


def test_recorded_bodies_are_shuffled_once(spark, cluster_like, data_dir):
    transport = replay_transport(TableDirectory(spark, data_dir).read("api_responses"))
    plan = get_executed_plan(fetch_responses(pages(spark, "AA"), transport))
    assert plan.count("Exchange hashpartitioning") == 2 and "SortAggregate" not in plan


def test_recorded_bodies_are_sorted_once(spark):
    transport = replay_transport(
        building.table(spark, "api_responses", [make_response(1, OK_RESPONSE.body)])
    )
    plan = get_executed_plan(fetch_responses(pages(spark, "AA", "BB"), transport))
    assert plan.count("- Sort [") == 2 and "Aggregate" not in plan


def make_padded_responses(spark, count):
    """Build highly compressible synthetic 10 KB responses, one per country."""
    return spark.range(count).select(
        col("id").alias("response_id"),
        format_string("C%d", "id").alias("country_code"),
        lit("GDP").alias("indicator_code"),
        lit(1).alias("page"),
        lit(200).alias("http_status"),
        lit(None).cast("string").alias("error"),
        lit(OK_RESPONSE.body.ljust(10_000)).alias("body"),
    )


@pytest.mark.parametrize("count", [1000, 4000])
def test_replay_task_size_stays_bounded_as_input_grows(
    spark, tmp_path, monkeypatch, count
):
    monkeypatch.setattr(
        "yearbook.sources.download.RECORDED_BYTES_PER_TASK", 1_000_000, raising=False
    )
    recorded_df = save(make_padded_responses(spark, count), f"{tmp_path}/recorded")
    landed_df = download(
        recorded_df, replay_transport(recorded_df), f"{tmp_path}/landing"
    )
    rows_per_task = collections.Counter(
        rows_of(landed_df.filter("succeeded").select(input_file_name()))
    )
    assert rows_per_task.total() == count and max(rows_per_task.values()) < 150


def test_dry_run_sorts_in_small_partitions_and_fetches_at_configured_concurrency(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "yearbook.sources.download.RECORDED_BYTES_PER_TASK", 1_000_000, raising=False
    )
    recorded_df = save(make_padded_responses(spark, 4000), str(tmp_path))
    transport = dry_run_transport(http_transport(ServiceConfig(), lanes=2), recorded_df)
    requests_df = recorded_df.select(*PAGE_KEYS)
    prepared_df = transport.prepare(requests_df).filter(size("recorded") == 1)
    rows_per_sort_task = collections.Counter(
        rows_of(prepared_df.select(spark_partition_id()))
    )
    assert rows_per_sort_task.total() == 4000 and max(rows_per_sort_task.values()) < 150
    responses_df = fetch_responses(requests_df, transport).filter("succeeded")
    rows_per_fetch_task = collections.Counter(
        rows_of(responses_df.select(spark_partition_id()))
    )
    assert rows_per_fetch_task.total() == 4000 and len(rows_per_fetch_task) == 2


def test_refresh_partitions_landed_pages_by_record_count(spark, tmp_path, monkeypatch):
    partition_counts = []

    def parse_spy(landed_df):
        partition_counts.append(landed_df.rdd.getNumPartitions())
        return parsed_answers(landed_df)

    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr("yearbook.refresh.RECORDS_PER_TASK", 20, raising=False)
    monkeypatch.setattr("yearbook.refresh.parsed_answers", parse_spy)
    recorded_df = make_padded_responses(spark, 80 * cores)
    countries_df = recorded_df.select(
        "country_code", col("country_code").alias("country_name")
    )
    transport = dataclasses.replace(replay_transport(recorded_df), lanes=4 * cores)
    config = RefreshConfig(f"{tmp_path}/csv", load_table=False)
    refresh_from_service(
        transport,
        f"{tmp_path}/landing",
        countries_df,
        IndicatorCatalog(("GDP",), ("gdp_usd",)),
        config,
    )
    assert partition_counts[0] >= 2 * cores
    assert (
        rows_of(read_csv(spark, config.csv_folder), "gdp_usd") == [(1.5,)] * 80 * cores
    )


def test_pickled_task_runs_without_package_installed(tmp_path):
    task = functools.partial(
        calls.fetch_page, {"recorded": []}, calls.call_recording, calls.NO_DELAY_POLICY
    )
    script = "import pickle, sys; sys.modules['yearbook'] = None; print(pickle.load(sys.stdin.buffer)()['error'])"
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=cloudpickle.dumps(task), cwd=tmp_path
    )
    assert stdout.strip() == b"timeout"
