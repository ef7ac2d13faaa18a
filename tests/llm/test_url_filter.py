"""All URLs and filter list entries in this module are synthetic test data."""

from __future__ import annotations

import datetime
import random

from pyspark.sql.functions import lit

from tests.building import make_df, rows_of
from yearbook.llm.url_filter import classify_captures, build_validity_intervals


def make_date(days: int) -> datetime.date:
    return datetime.date(2025, 1, 1) + datetime.timedelta(days=days)


def make_timestamp(days: float) -> datetime.datetime:
    return datetime.datetime(2025, 1, 1, tzinfo=datetime.UTC) + datetime.timedelta(
        days=days
    )


def make_entries(spark, rows):
    entries_df = make_df(
        spark,
        "list_name string, pattern string, action string, effective_on date",
        rows,
    )
    return entries_df.withColumns(
        dict.fromkeys(["url", "valid_from", "depth"], lit("clash"))
    )


def make_captures(spark, rows):
    captures_df = make_df(spark, "page_id long, url string, fetched_at timestamp", rows)
    return captures_df.withColumns(
        dict.fromkeys(["pattern", "host", "kept", "capture"], lit("clash"))
    )


def test_builds_validity_intervals_from_entries(spark):
    history = [
        ("block", 1),
        ("block", 3),
        ("remove", 5),
        ("remove", 8),
        ("BLOCK", 8),
        ("allow", 9),
        ("allow", 9),
    ]
    rows = [
        ("a", "HTTP://Bad.example./Ads/", action, make_date(day))
        for action, day in history
    ]
    rows += [
        (None, "x.example", "block", make_date(2)),
        ("a", None, "block", make_date(1)),
        ("a", "/only/a/path", "block", make_date(1)),
    ]
    rows += [
        ("a", "y.example", "block", None),
        ("a", "y.example", None, make_date(1)),
        ("a", "y.example", "warn", make_date(1)),
    ]
    assert rows_of(build_validity_intervals(make_entries(spark, rows))) == [
        (None, "x.example", "block", make_date(2), None),
        ("a", "bad.example/ads", "allow", make_date(9), None),
        ("a", "bad.example/ads", "block", make_date(1), make_date(5)),
        ("a", "bad.example/ads", "block", make_date(8), make_date(9)),
    ]


def test_classification_matches_point_in_time_replay_of_lists(spark, cluster_like):
    rng = random.Random(0)
    hosts = ["a.example", "www.a.example", "x.www.a.example", "ba.example", "b.example"]
    paths = ["", "/en", "/en/news", "/english"]
    actions = ["remove", "allow", "block"]
    entries = [
        (
            rng.choice("pq"),
            rng.choice(hosts[:4]) + rng.choice(paths),
            rng.choice(actions),
            rng.randrange(20),
        )
        for _ in range(90)
    ]
    captures = [
        (rng.choice(hosts[:1] * 8 + hosts), rng.choice(paths), rng.randrange(88) / 4)
        for _ in range(600)
    ]

    def classify_by_replay(host, path, fetch_time):
        history = sorted(
            (row for row in entries if row[3] <= fetch_time),
            key=lambda row: (row[3], actions.index(row[2])),
        )
        matching_rules = []
        for (list_name, pattern), action in {
            row[:2]: row[2] for row in history
        }.items():
            domain, slash, prefix = pattern.partition("/")
            if (
                action != "remove"
                and f".{host}".endswith(f".{domain}")
                and f"{path}/".startswith(f"{slash}{prefix}/")
            ):
                matching_rules.append(
                    (
                        -domain.count("."),
                        -pattern.count("/"),
                        action == "allow",
                        list_name,
                        pattern,
                    )
                )
        return min(matching_rules)[2:] if matching_rules else (True, None, None)

    pages = [
        (page_id, f"https://{host}{path}?q=/en", make_timestamp(fetch_time))
        for page_id, (host, path, fetch_time) in enumerate(captures)
    ]
    classified_df = classify_captures(
        make_captures(spark, pages),
        make_entries(spark, [(*row[:3], make_date(row[3])) for row in entries]),
    )
    expected = [
        (page_id, *classify_by_replay(*row)) for page_id, row in enumerate(captures)
    ]
    assert rows_of(classified_df, "page_id", "kept", "list_name", "pattern") == expected


def test_edge_case_captures_get_expected_reason(spark):
    reasons = {
        " HTTPS://user:word@WWW.Bad.Example.:8080/x#y ": "blocked",
        "bad.example": "blocked",
        f"http://{'a.' * 20_000}bad.example{'/b' * 20_000}": "blocked",
        "http://192.0.2.1/": "blocked",
        "http://[2001:db8::1]:80/": "unlisted",
        "http://bad.example@good.example/bad.example": "unlisted",
        "http://bad.example.good.example": "unlisted",
        "http://": "invalid_url",
        "not an address": "invalid_url",
        "": "invalid_url",
        None: "invalid_url",
    }
    rows = [(page_id, url, make_timestamp(1)) for page_id, url in enumerate(reasons)]
    entries_df = make_entries(
        spark,
        [
            ("a", pattern, "block", make_date(0))
            for pattern in ("bad.example", "192.0.2.1")
        ],
    )
    classified_df = classify_captures(
        make_captures(spark, [*rows, *rows, (None, "http://bad.example", None)]),
        entries_df,
    )
    expected = [
        (page_id, reason, reason == "unlisted")
        for page_id, reason in enumerate(reasons.values())
    ]
    assert rows_of(classified_df, "page_id", "reason", "kept") == [
        (None, "undated", False),
        *expected,
    ]


def test_empty_tables(spark):
    captures_df = make_captures(spark, [(1, "http://a.example", make_timestamp(0))])
    assert rows_of(
        classify_captures(captures_df, make_entries(spark, [])), "host", "reason"
    ) == [("a.example", "unlisted")]
    assert classify_captures(
        make_captures(spark, []),
        make_entries(spark, [("a", "a.example", "block", make_date(0))]),
    ).isEmpty()
