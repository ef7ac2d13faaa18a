from __future__ import annotations

import math
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import raise_error

from tests import building
from tests.building import get_executed_plan, make_df, make_observation, rows_of
from yearbook import storage
from yearbook.errors import (
    EmptyInputError,
    IntegrityError,
    MissingColumnsError,
    UnsafeLocationError,
)
from yearbook.model import MEASURES, PANEL_KEYS
from yearbook.operators.figures import stored_figures
from yearbook.operators.reporting import VIEW_SCHEMA, build_reporting_view
from yearbook.session import temporary_settings
from yearbook.sinks import csv_files
from yearbook.sinks.folders import COMMITS_PER_FOLDER, VersionStore, save
from yearbook.sinks.panel_table import (
    PanelTable,
    backfill_table,
    refresh_table,
    upsert_table,
)
from yearbook.sinks.star_model import StarSchema, publish_star_model
from yearbook.sources import raw_files
from yearbook.sources.tables import TableDirectory, panel_schema

GDP = (*PANEL_KEYS, "gdp_usd")
EXISTING_ROWS = [("AA", "Aland", 2020, 1.0)]


def make_gdp_panel(spark, rows):
    return make_df(spark, panel_schema(["gdp_usd"]), rows)


@pytest.fixture
def table(spark, tmp_path):
    panel_table = PanelTable(
        spark, storage.generate_unique_name("panel"), str(tmp_path / "it's a table")
    )
    refresh_table(panel_table, make_gdp_panel(spark, EXISTING_ROWS))
    return panel_table


def test_save_overwrites_own_output_but_rejects_unrelated_paths(spark, tmp_path):
    for num_rows in (5, 2):
        assert save(spark.range(num_rows), str(tmp_path / "out")).count() == num_rows
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(UnsafeLocationError):
            save(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_current_versions_are_latest_snapshot_and_subsequent_changes(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    kinds = ["load", "changes", "load", *["changes"] * (2 * COMMITS_PER_FOLDER)]
    version_names = [
        f"{number:09d}_{kind}" for number, kind in enumerate(kinds, start=1)
    ]
    for name in version_names:
        store.release(name)
    assert store.current() == version_names[2:]
    assert store.next_number() == len(version_names) + 1


def test_new_table_is_empty_and_sets_load_date_on_insert(spark, tmp_path):
    new_table = PanelTable(spark, storage.generate_unique_name("panel"), str(tmp_path))
    new_table.ensure()
    assert new_table.read().columns == [*PANEL_KEYS, *MEASURES, "load_date"]
    assert new_table.read().count() == 0
    spark.sql(f"INSERT INTO {new_table.name} (country_code) VALUES ('AA')")
    assert new_table.read().first().load_date is not None


def test_failed_refresh_preserves_existing_rows(spark, table):
    new_df = make_gdp_panel(spark, [("BB", "Bland", 2021, 2.0)])
    with pytest.raises(EmptyInputError):
        refresh_table(table, make_gdp_panel(spark, []))
    with pytest.raises(MissingColumnsError, match="country_name, year"):
        refresh_table(table, new_df.drop("country_name", "year"))
    with pytest.raises(IntegrityError):
        table.replace(new_df, expected_rows=2)
    with pytest.raises(Exception, match="lost"):
        table.replace(
            table.read().withColumn("gdp_usd", raise_error("lost").cast("double"))
        )
    assert rows_of(table.read(), *GDP) == EXISTING_ROWS
    assert (
        rows_of(
            PanelTable.existing(
                spark, storage.generate_unique_name("panel"), table.folder
            ).read(),
            *GDP,
        )
        == EXISTING_ROWS
    )


def test_repeated_upsert_leaves_values_unchanged(spark, table):
    updates = [
        make_observation(1, 5.0),
        make_observation(2, 6.0, year=2021),
        make_observation(3, 7.0, country_code="B" * 11),
    ]
    for expected_actions in (("updated", "inserted"), ("unchanged", "unchanged")):
        upsert_table(table, building.table(spark, "observations", updates))
        assert rows_of(table.read(), "year", "gdp_usd", "merge_action") == [
            (2020, 5, expected_actions[0]),
            (2021, 6, expected_actions[1]),
        ]
        assert rows_of(spark.read.parquet(table.rejects_folder), "country_code") == [
            ("B" * 11,)
        ]


def test_backfill_adds_column_once_and_persists_it(spark, table):
    original_rows = rows_of(table.read())
    history = [
        make_observation(seq, float(seq), indicator_name="rainfall", year=year)
        for seq, year in ((2, 2020), (1, 2021))
    ]
    for _ in range(2):
        backfill_table(
            table, building.table(spark, "observations", history), "rainfall"
        )
    reopened_df = PanelTable.existing(
        spark, storage.generate_unique_name("panel"), table.folder
    ).read()
    assert reopened_df.columns == [*PANEL_KEYS, *MEASURES, "rainfall", "load_date"]
    assert (
        rows_of(reopened_df, "rainfall"),
        rows_of(reopened_df.drop("rainfall")),
    ) == ([(2.0,)], original_rows)


names = st.text(
    st.sampled_from(list(' ,"\\\r\n\t#aÉ\U0001f30d\ufeff')), max_size=6
) | st.sampled_from(["NULL", "NaN"])


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(names, names, st.integers(0, 9999), st.floats(allow_nan=False)),
        min_size=30,
        max_size=60,
    )
)
def test_panel_csv_round_trip_is_lossless(spark, rows):
    folder = storage.new_run_folder(spark, "csv")
    csv_files.write_csv(make_gdp_panel(spark, rows), folder)
    assert rows_of(csv_files.read_csv(spark, folder, ["gdp_usd"])) == sorted(rows)


def test_export_is_ordered_across_files_and_round_trips_to_reporting_view(
    spark, cluster_like, data_dir, tmp_path
):
    panel_df = TableDirectory(spark, data_dir).stored_panel
    folder = str(tmp_path / "export")
    csv_files.export_view(panel_df, folder, lines_per_file=100)
    files = sorted(Path(folder).glob("part-*"))
    line_numbers, lines = zip(*rows_of(csv_files.read_export(spark, folder)))
    assert len(files) > 20
    assert line_numbers == tuple(range(1, panel_df.count() + 1))
    assert (
        b"".join(file.read_bytes() for file in files)
        == "".join(f"{line}\r\n" for line in lines).encode()
    )

    imported_df = csv_files.import_view(
        raw_files.read_export_lines(spark, folder), str(tmp_path / "import")
    )
    assert rows_of(imported_df, *VIEW_SCHEMA) == rows_of(build_reporting_view(panel_df))


def test_export_of_over_1000_files_per_task_keeps_order_and_reads_without_shuffle(
    spark, tmp_path
):
    rows = [
        {"country_code": "AA", "country_name": "Aland", "year": year}
        for year in range(1, 1012)
    ]
    csv_files.export_view(
        building.table(spark, "stored_panel", rows), str(tmp_path), lines_per_file=1
    )
    expected_lines = [f"Aland,{row['year']}{',0' * 14}" for row in rows]
    assert [
        file.read_text().strip() for file in sorted(tmp_path.glob("part-*"))
    ] == expected_lines
    exported_df = csv_files.read_export(spark, str(tmp_path))
    assert rows_of(exported_df) == list(enumerate(expected_lines, start=1))
    assert get_executed_plan(exported_df).count(
        "FileScan"
    ) == 1 and "Exchange" not in get_executed_plan(exported_df)


def test_line_numbers_are_preserved_across_input_splits(spark, cluster_like, tmp_path):
    lines = [f"line {number}\r" if number % 7 else "" for number in range(1, 3001)]
    (tmp_path / "large.csv").write_bytes("\n".join(lines).encode())
    (tmp_path / "small.csv").write_bytes(b"only\n")
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        actual = rows_of(raw_files.read_export_lines(spark, str(tmp_path)))
    assert actual == [
        *(("large.csv", *entry) for entry in enumerate(lines, start=1)),
        ("small.csv", 1, "only"),
    ]


def test_exported_numbers_are_plain_decimals(spark, tmp_path):
    measures = {
        "gdp_usd": 1e52,
        "gdp_per_capita": 12345678900.5,
        "gdp_growth_pct": -0.004,
        "inflation_pct": 1.005,
    }
    row = {
        "country_code": "AA",
        "country_name": 'A, "B"',
        "year": 2020,
        "unemployment_pct": -3.545,
        **measures,
    }
    csv_files.export_view(building.table(spark, "stored_panel", [row]), str(tmp_path))
    expected_line = f'"A, ""B""",2020,{10**40},12345678901,0,0,0,1,-3.55,0,0,0,0,0,0,0'
    assert rows_of(csv_files.read_export(spark, str(tmp_path))) == [(1, expected_line)]


def test_star_schema_publish_is_idempotent_and_check_detects_key_violations(
    spark, awkward_dir, tmp_path
):
    tables = TableDirectory(spark, awkward_dir)

    def publish():
        return publish_star_model(
            stored_figures(tables.stored_panel),
            tables.countries,
            tables.indicators,
            str(tmp_path),
        )

    first_run_rows = rows_of(publish().flattened())
    model = publish()
    assert rows_of(model.flattened()) == first_run_rows
    with pytest.raises(IntegrityError, match="country_key"):
        StarSchema(
            model.facts, model.countries.union(model.countries), model.indicators
        ).check()
    with pytest.raises(IntegrityError, match="indicator_key"):
        StarSchema(
            model.facts,
            model.countries,
            model.indicators.filter("indicator_name != 'population'"),
        ).check()
