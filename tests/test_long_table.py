from __future__ import annotations

import math

import pytest

from tests import building
from tests.building import at, body, make_observation, make_response, rows_of
from yearbook.errors import IntegrityError, UnsafeLocationError
from yearbook.sinks.folders import VersionStore
from yearbook.sinks.long_table import LongTable
from yearbook.sources.catalog import IndicatorCatalog
from yearbook.sources.tables import read_table

VALUES = [5, 5, 6, 6, 5, 5, math.inf, math.nan, None]
LANDED_RESPONSES = [
    make_response(8, body((2021, 1), (2021, 2))),
    make_response(3, body((1990, None))),
    make_response(4, "<html>"),
] * 2


@pytest.fixture
def table(spark):
    rows = [make_observation(seq, value) for seq, value in enumerate(VALUES, start=1)]
    return LongTable.for_run(spark, building.table(spark, "observations", rows))


def append(table, responses) -> int:
    landed_df = building.table(table.spark, "api_responses", responses)
    return table.append(
        landed_df,
        building.countries(table.spark, AA="Aland"),
        IndicatorCatalog(("GDP",), ("gdp_usd",)),
    )


def test_append_and_compact_are_idempotent(spark, table):
    assert append(table, LANDED_RESPONSES) == 3
    assert rows_of(
        table.read().filter("seq >= 9"),
        "seq",
        "source_id",
        "record_no",
        "value",
        "fetched_at",
    ) == [
        (9, 9, 0, None, at(9)),
        (10, 3, 1, None, at(3)),
        (11, 8, 1, 1, at(8)),
        (12, 8, 2, 2, at(8)),
    ]
    assert rows_of(
        spark.read.parquet(table.undecodable_folder), "response_id", "reason"
    ) == [(4, "bad_body")]

    assert (table.compact(), table.compact()) == (5, 0)
    later_response_with_same_id = make_response(3, body((1990, 7)), requested_at=at(99))
    assert append(table, LANDED_RESPONSES) == 0
    assert append(table, [later_response_with_same_id]) == 1
    assert [seq for (seq,) in rows_of(table.archive(), "seq")] == [2, 4, 8, 9, 10]
    stored_df = read_table(spark, "observations", table.folder)
    assert [seq for (seq,) in rows_of(stored_df, "seq")] == [1, 3, 5, 6, 7, 11, 12, 13]


@pytest.mark.parametrize(
    "change",
    [LongTable.compact, lambda table: append(table, LANDED_RESPONSES)],
    ids=["compact", "append"],
)
def test_write_that_loses_rows_is_not_committed(table, monkeypatch, change):
    original_write = VersionStore.write
    monkeypatch.setattr(
        VersionStore,
        "write",
        lambda self, df, kind: original_write(self, df.limit(1), kind),
    )
    with pytest.raises(IntegrityError):
        change(table)
    assert (table.read().count(), table.archive().count()) == (len(VALUES), 0)


def test_plain_parquet_directory_is_not_treated_as_empty_table(spark, tmp_path):
    building.table(spark, "observations", [make_observation(1, 1.0)]).write.parquet(
        f"{tmp_path}/plain"
    )
    with pytest.raises(UnsafeLocationError):
        LongTable(spark, f"{tmp_path}/plain")
