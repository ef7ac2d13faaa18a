"""End-to-end CLI tests using synthetic catalogs and API responses."""

from __future__ import annotations

import re

import pytest

from tests import building
from tests.building import body, make_observation, make_response, rows_of
from yearbook.cli import main
from yearbook.model import MEASURES
from yearbook.sinks.csv_files import read_csv
from yearbook.sinks.panel_table import PanelTable
from yearbook.sources import raw_files
from yearbook.sources.catalog import STANDARD_SERIES


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to a temporary directory containing two CSV catalogs."""
    (tmp_path / "countries.csv").write_text(
        'country_code,country_name\nAA,"Aland, Rep. of"\n'
    )
    (tmp_path / "indicators.csv").write_text(
        "indicator_code,indicator_name\nRAIN,rainfall\nGDP,gdp_usd\n"
    )
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


CATALOGS = "--countries @/countries.csv --indicators @/indicators.csv"


def test_list_and_run(run, spark, data_dir, tmp_path, capsys):
    assert run("list") == 0
    assert "growth_ranking" in capsys.readouterr().out
    assert run(f"run panel_preview --data {data_dir} --output @/preview") == 0
    assert spark.read.parquet(f"{tmp_path}/preview").count() == 10


def test_upsert_filters_to_year_range(run, spark, tmp_path):
    table = PanelTable.for_run(spark, building.table(spark, "stored_panel", []))
    updates = [make_observation(year, 1.0, year=year) for year in (2024, 2025, 2026)]
    building.table(spark, "observations", updates).write.parquet(f"{tmp_path}/news")
    options = (
        f"--table {table.name} --table-folder {table.folder} --observations @/news"
    )
    assert run(f"upsert {options} --years 2000:2025") == 0
    assert rows_of(table.read(), "year") == [(2024,), (2025,)]


def test_refresh_with_no_load_table_creates_no_table(run, spark, tmp_path):
    raw_files.write_responses_jsonl(
        building.table(spark, "api_responses", [make_response(1, body((2020, 0.1)))]),
        f"{tmp_path}/raw",
    )
    table_count = spark.sql("SHOW TABLES").count()
    assert (
        run(
            f"refresh {CATALOGS} --responses @/raw --format json --csv @/csv --no-load-table"
        )
        == 0
    )
    csv_df = read_csv(spark, f"{tmp_path}/csv", [*MEASURES, "rainfall"])
    assert rows_of(csv_df) == [("AA", "Aland, Rep. of", 2020, 0.1, *[0] * 18)]
    assert spark.sql("SHOW TABLES").count() == table_count


def test_standard_series_populate_standard_measures(run, spark, tmp_path):
    responses = [
        make_response(n, body((2020, n)), indicator_code=code)
        for n, code in enumerate(STANDARD_SERIES, start=1)
    ]
    building.table(spark, "api_responses", responses).write.parquet(f"{tmp_path}/raw")
    assert (
        run(
            "refresh --countries @/countries.csv --responses @/raw --csv @/csv --no-load-table"
        )
        == 0
    )
    assert rows_of(read_csv(spark, f"{tmp_path}/csv"), *MEASURES) == [
        tuple(range(1, 19))
    ]


def test_refresh_with_only_null_values_fails_before_writing(
    run, spark, tmp_path, capsys
):
    building.table(
        spark, "api_responses", [make_response(1, body((2020, None)))]
    ).write.parquet(f"{tmp_path}/raw")
    assert (
        run(f"refresh {CATALOGS} --responses @/raw --csv @/csv --table-folder @/table")
        == 1
    )
    assert "No value" in capsys.readouterr().err
    assert not (tmp_path / "csv").exists() and not (tmp_path / "table").exists()


def test_stream_requires_catalogs_and_runs_to_completion(run, spark, tmp_path, capsys):
    building.table(
        spark, "observations", [make_observation(1, 1234.5, year=2030)]
    ).write.parquet(f"{tmp_path}/feed")
    assert run("stream bloc-totals --input @/feed --state @/state") == 1
    assert (
        run(
            f"stream bloc-totals --input @/feed --state @/state {CATALOGS} --years 2030:2030"
        )
        == 0
    )
    captured = capsys.readouterr()
    assert "--countries" in captured.err and "1234.5" in captured.out
