"""Small synthetic input tables covering edge cases: ties, duplicates, unusual strings and special numeric values."""

from __future__ import annotations

import datetime
import math
import random
from collections.abc import Mapping
from pathlib import Path

import pyarrow.parquet as pq

from tests.building import make_arrow_table, at, body
from yearbook.model import MEASURES
from yearbook.sources.tables import SCHEMAS

COUNTRY_NAMES = {
    "HOT": "Hotland",
    "hot": "hotland",
    "HOT ": " Hotland ",
    "": "",
    "NULL": "NULL",
    "#1": '"Quoted", and\\slashed',
    "ÄÖ": "Two\r\nlines\nand\rmore",
    "\U0001f30d": "\U0001f30d" * 100,
    "～": "～ tilde",
    "TENLETTERS": "é" * 100,
    "ELEVENCHARS": "Long code",
    "WIDE": "w" * 100 + " ",
    "TWIN1": "Twin",
    "TWIN2": "Twin",
    **{f"C{i}": f"Country {i}" for i in range(16)},
}
UNLISTED_COUNTRY_CODES = ("C14", "C15")
SERIES_CODES = {
    name: f"S.{i}"
    for i, name in enumerate([*MEASURES, "current_account_pct_gdp", "GDP_USD"])
}
EDGE_CASE_NUMBERS = (
    None,
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -100.0,
    100.0,
    20.0,
    1000.0,
    1.005,
    -0.004,
    2.5,
)

# Deliberately malformed or unusual API response bodies.
EDGE_CASE_BODIES = (
    None,
    "",
    "<html>",
    "null",
    '{"pages":2}',
    "[]",
    "[{}]",
    ' [{"pages":2},null]\n',
    '[{"pages":"3"},[]]',
    '[{"pages":2.0},[],"more"]',
    '[{},"[]"]',
    "[{},{}]",
    "[{},[]] trailing",
    "[{},[]]]",
    "[{},[null]]",
    '[{},[{"date":"2020"}]]',
    '[{},[{"date":"2020","value":"1.5"}]]',
    '[{},[{"date":"2020","value":true}]]',
    '[{},[{"date":"2020\\n","value":1}]]',
    '[{},[{"date":2020.0,"value":1}]]',
    '[{},[{"date":"20201","value":1}]]',
    '[{},[{"date":"2020","area":{"value":3}}]]',
    '[{},[{"date":"2020","value":1},{"date":"2021Q1","value":2}]]',
    '[7,[{"area":{"date":"x","value":"y"},"value":1.5E+3,"date":2019}]]',
    '[{},[{"date":"2020","value":1',
)


def build(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    stored_panel = _generate_stored_panel(rng)
    return {
        "countries": _generate_countries(rng),
        "indicators": _generate_indicators(rng),
        "observations": _generate_observations(rng),
        "api_responses": _generate_responses(rng),
        "stored_panel": stored_panel,
        "export_lines": _generate_export_lines(rng, stored_panel),
        "report_scopes": _generate_scopes(rng),
    }


def write(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write each input table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _random_number(rng: random.Random) -> float | None:
    if rng.random() < 0.2:
        return rng.choice(EDGE_CASE_NUMBERS)
    return rng.choice(
        [rng.randint(-2, 6), rng.randint(-40, 400) / 4, rng.randint(1, 30) * 500.0]
    )


def _generate_countries(rng: random.Random) -> list[dict]:
    return [
        {
            "country_code": code,
            "country_name": name,
            "ordinal": rng.choice([-5, 0, 0, 7, 2**40]),
            "bloc": (
                "Solo"
                if code == "C0"
                else rng.choice(["Big", "Big", "Big", "big", "none", "", None, "HOT"])
            ),
            "world_region": rng.choice(["North", "all", "unknown", None]),
            "income_group": rng.choice(["Low", "High", None]),
        }
        for code, name in COUNTRY_NAMES.items()
        if code not in UNLISTED_COUNTRY_CODES
    ]


def _generate_indicators(rng: random.Random) -> list[dict]:
    return [
        {
            "indicator_code": code,
            "indicator_name": name,
            "ordinal": rng.randint(0, 5),
            "topic": rng.choice(["t", None]),
        }
        for name, code in SERIES_CODES.items()
        if name not in ("literacy_rate", "GDP_USD")
    ] + [{"indicator_code": "S.'again\"", "indicator_name": "gdp_usd", "ordinal": 3}]


def _generate_observations(rng: random.Random) -> list[dict]:
    midnight = datetime.datetime(2025, 10, 1, tzinfo=datetime.UTC)
    timestamps = [
        midnight + datetime.timedelta(days=days, microseconds=offset)
        for days in (0, 61, 123)
        for offset in (-1, 0)
    ]
    rows = []
    for seq in rng.sample(range(-20_000, 2**40), 18_000):
        code = "HOT" if rng.random() < 1 / 3 else rng.choice(list(COUNTRY_NAMES))
        name = rng.choice(list(SERIES_CODES))
        if code in ("C1", "C2") and rng.random() < 0.96:
            continue
        rows.append(
            {
                "seq": seq,
                "country_code": code,
                "country_name": (
                    COUNTRY_NAMES[code] if rng.random() < 0.97 else "Renamed"
                ),
                "indicator_code": SERIES_CODES[name] if rng.random() < 0.99 else "S.0",
                "indicator_name": name,
                "year": rng.randint(1999, 2025),
                "value": (
                    None
                    if name == "co2_per_capita"
                    else 7e15 if code.startswith("TWIN") else _random_number(rng)
                ),
                "fetched_at": rng.choice(timestamps),
            }
        )
    return rows


def _generate_responses(rng: random.Random) -> list[dict]:
    rows = []
    for response_id in rng.sample(range(-50, 10_000), 900):
        records = [
            (rng.randint(2016, 2026), rng.choice([None, 0, 1.25, -3, 1e21]))
            for _ in range(6)
        ]
        valid_body = body(*records, pages=rng.choice([0, 1, 1, 3]))
        rows.append(
            {
                "response_id": response_id,
                "country_code": (
                    "HOT" if rng.random() < 1 / 3 else rng.choice(list(COUNTRY_NAMES))
                ),
                "indicator_code": rng.choice(
                    ["S.0", "S.1", "S.15", "S.18", "s.0", "S.'again\""]
                ),
                "page": rng.choice([1, 1, 1, 2, 3]),
                "attempt": rng.randint(1, 3),
                "requested_at": at(30 * rng.randint(0, 90) + rng.choice([0, 0, 1e-6])),
                "elapsed_ms": rng.choice([None, 5, 2**31 - 1]),
                "http_status": rng.choice([200, 200, 200, 200, 500, None]),
                "body": (
                    valid_body if rng.random() < 0.6 else rng.choice(EDGE_CASE_BODIES)
                ),
            }
        )
    return rows + rng.sample(rows, 60) + rows[:1] * 200


def _generate_stored_panel(rng: random.Random) -> list[dict]:
    constants = {"C3": 0.0, "TWIN1": 4.0, "TWIN2": 4.0}
    rows = [
        {
            "country_code": code,
            "country_name": name,
            "year": year,
            **{
                measure: constants[code] if code in constants else _random_number(rng)
                for measure in MEASURES
            },
            "co2_per_capita": 0.1,
            "load_date": at(year),
        }
        for code, name in COUNTRY_NAMES.items()
        for year in range(2000, 2025)
        if code != "C4" and rng.random() < (0.1 if code == "C5" else 0.9)
    ]
    return rows + rng.sample(rows, 40) + rows[:1] * 300


def _generate_export_lines(rng: random.Random, stored_panel: list[dict]) -> list[dict]:
    edge_case_fields = [
        "",
        "NULL",
        "null",
        '"3"',
        '""',
        "1.",
        ".5",
        "1e3",
        "+1",
        " 1",
        "-0",
        "٣",
        '"1,5"',
        'a"b',
        '"open',
        '"a"b',
    ]
    lines = ["", "\r", "\ufeff", "\ufeff\r", "\r\r", " ", "\ufeff\ufeff", "," * 15]
    for row in rng.sample(stored_panel, 400):
        quoted_name = '"' + row["country_name"].replace('"', '""') + '"'
        income = row["gdp_per_capita"]
        fields = [
            rng.choice([quoted_name, row["country_name"]]),
            str(row["year"]),
            *["-1.25"] * 14,
        ]
        fields[3] = (
            str(round(income) + rng.choice([0, 0, 1]))
            if income and math.isfinite(income)
            else "0"
        )
        if rng.random() < 0.5:
            fields[rng.choice([0, 1, 2, 3, 9, 15])] = rng.choice(edge_case_fields)
        fields = rng.choice([fields] * 8 + [fields[:-1], [*fields, ""]])
        lines.append(
            rng.choice(["", "\ufeff"])
            + ",".join(fields)
            + rng.choice(["", "\r", "\r", "\r\r"])
        )
    return [
        {"file_name": f"f{index % 3}.csv", "line_no": index + 1, "line": line}
        for index, line in enumerate(lines)
    ]


def _generate_scopes(rng: random.Random) -> list[dict]:
    def sample_codes(codes: list, common_code: str) -> list | None:
        return rng.choice(
            [None, [], *[[common_code, *rng.choices([*codes, None, "?"], k=7)]] * 8]
        )

    def sample_weights() -> dict | None:
        names = ("growth", "fdi", "inflation", "unemployment", "debt")
        weights = {
            name: rng.choice([None, 0.0, -1.0, math.nan, math.inf, 2.0, 0.5])
            for name in names
        }
        return rng.choice([None, dict.fromkeys(names, 0.0), weights, weights])

    return [
        {
            "scope_id": scope_id,
            "country_codes": sample_codes(list(COUNTRY_NAMES), "HOT"),
            "indicator_codes": sample_codes(list(SERIES_CODES.values()), "S.0"),
            "start_year": rng.choice([None, -(2**31), 2005, 2023]),
            "end_year": rng.choice([None, 2**31 - 1, 2005, 2019]),
            "weights": sample_weights(),
        }
        for scope_id in range(60)
    ]
