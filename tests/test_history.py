from __future__ import annotations

import itertools
import random

import pytest

from tests.building import at, make_observation, rows_of, table
from yearbook.operators.history import build_value_history, with_retention_flag

COLUMNS = ("year", "version_no", "value", "valid_from", "valid_to", "sightings")


def test_reverted_value_starts_new_version_and_missing_values_are_ignored(spark):
    values = [5, None, 5, 6, float("nan"), 5]
    rows = [
        make_observation(10 - index, value, fetched_at=at(index))
        for index, value in enumerate(values)
    ]
    assert rows_of(
        build_value_history(table(spark, "observations", rows)), *COLUMNS
    ) == [
        (2020, 1, 5, at(0), at(3), 2),
        (2020, 2, 6, at(3), at(5), 1),
        (2020, 3, 5, at(5), None, 1),
    ]


@pytest.mark.parametrize("chance_of_change", [0, 0.005, 0.3, 1])
def test_value_history_is_exact_for_skewed_keys(spark, cluster_like, chance_of_change):
    rng, rows, expected = random.Random(7), [], []
    for year, size in ((2000, 3), (2001, 900), (2002, 12), (2003, 1), (2004, 400)):
        values = itertools.accumulate(
            rng.random() < chance_of_change for _ in range(size)
        )
        timeline = [
            make_observation(
                len(rows) + i, float(v % 3), year=year, fetched_at=at(i // 4)
            )
            for i, v in enumerate(values)
        ]
        runs = [
            list(run)
            for _, run in itertools.groupby(timeline, key=lambda row: row["value"])
        ]
        end_times = [run[0]["fetched_at"] for run in runs[1:]] + [None]
        for version_no, (run, valid_to) in enumerate(zip(runs, end_times), start=1):
            expected.append(
                (
                    year,
                    version_no,
                    run[0]["value"],
                    run[0]["fetched_at"],
                    valid_to,
                    len(run),
                )
            )
        rows += timeline
    rng.shuffle(rows)
    history_df = build_value_history(
        table(spark, "observations", rows), crowded_rows=10
    )
    assert rows_of(history_df, *COLUMNS) == expected


@pytest.mark.parametrize("crowded_rows", [10, 10_000])
def test_retention_flag_matches_brute_force(spark, cluster_like, crowded_rows):
    rng, rows, retained_seqs = random.Random(3), [], set()
    shuffled_seqs = iter(rng.sample(range(5000), 5000))
    for year, size in ((2000, 1), (2001, 900), (2002, 6), (2003, 300)):
        values = itertools.accumulate(rng.random() < 0.02 for _ in range(size))
        timeline = [
            make_observation(
                next(shuffled_seqs),
                v % 2,
                year=year,
                fetched_at=at(i),
                country_name=rng.choice("AAAAB"),
            )
            for i, v in enumerate(values)
        ]
        changes = [
            row
            for previous, row in itertools.pairwise(timeline)
            if row["value"] != previous["value"]
        ]
        first_row_by_name = {
            row["country_name"]: row
            for row in sorted(timeline, key=lambda row: -row["seq"])
        }
        retained_seqs |= {
            row["seq"]
            for row in (
                timeline[0],
                timeline[-1],
                *changes,
                *first_row_by_name.values(),
            )
        }
        rows += timeline
    flagged_df = with_retention_flag(table(spark, "observations", rows), crowded_rows)
    assert rows_of(flagged_df, "seq", "is_needed") == sorted(
        (row["seq"], row["seq"] in retained_seqs) for row in rows
    )
