"""Tests for parsing, classifying and decoding API responses. The malformed bodies are synthetic."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import building
from tests.building import body, make_response, rows_of
from yearbook.operators import responses
from yearbook.operators.figures import pivot_first
from yearbook.operators.payloads import parse_responses
from yearbook.sources.calls import MAX_PAGE_COUNT, ApiResponse, validate_response
from yearbook.sources.catalog import IndicatorCatalog

RECORD = '{"date":"2020","value":1.5}'

EXPECTED_REASONS = {
    f"[{{}},[{RECORD}]]": "ok",
    f' [ {{"a":"}},"}} ,\n[{RECORD}] ]\r\n': "ok",
    f'[{{"nested":{{}}}},[{RECORD}]]': "ok",
    f'[null,[{RECORD}],"third"]': "ok",
    '[{},[{"value":null,"date":2020}]]': "ok",
    '[{},[{"d\\u0061te":"2020","value":1E+3,"pages":{"x":1}}]]': "ok",
    '[{},[{"date":"2020","value":1e400}]]': "ok",
    "[]": "empty",
    "[{},null]": "empty",
    "[{},[]]": "empty",
    "[1,[]]": "empty",
    '[{"message":[{"id":1}]}]': "empty",
    f"[[{RECORD}]]": "empty",
    None: "bad_body",
    "": "bad_body",
    "<html>": "bad_body",
    "null": "bad_body",
    '"[]"': "bad_body",
    '{"error":"slow down"}': "bad_body",
    f"[{{}},[{RECORD}]": "bad_body",
    f"[{{}},[{RECORD}]]]": "bad_body",
    f"[{{}},[{RECORD}]]}}": "bad_body",
    f"[{{}},[{RECORD}]][]": "bad_body",
    f'[{{}},[{RECORD}]],"more":[]': "bad_body",
    f"[{{}},[{RECORD},]]": "bad_body",
    "[{},[{'date':'2020','value':1}]]": "bad_body",
    '[{},[{"date":"2020","value":NaN}]]': "bad_body",
    '[{},"[]"]': "bad_records",
    '[{},"null"]': "bad_records",
    f"[{{}},{RECORD}]": "bad_records",
    f"[{{}},[[{RECORD}]]]": "bad_records",
    f"[{{}},[{RECORD},3,{RECORD}]]": "bad_records",
    f"[{{}},[{RECORD},null]]": "bad_records",
    f'[{{}},[{RECORD},{{"date":"2021Q1","value":2}}]]': "bad_records",
    '[{},[{"date":null,"value":2}]]': "bad_records",
    '[{},[{"date":2020.0,"value":2}]]': "bad_records",
    '[0,[{"date":2020.0,"value":2}]]': "bad_records",
    '[{},[{"date":"2020","area":{"value":2}}]]': "bad_records",
    '[{},[{"date":"2020","value":"2"}]]': "bad_records",
    '[{},[{"date":"2020","value":"null"}]]': "bad_records",
    '[{},[{"date":"2020","value":[2]}]]': "bad_records",
    '[{},[{"date":"2020","value":false}]]': "bad_records",
    '[{},[{"date":"2020","value":"NaN"}]]': "bad_records",
    '[{},[{"date":"2020","value":"\\u004eaN"}]]': "bad_records",
    '[{},[{"date":"2020","value":""}]]': "bad_records",
    '[{},[{"date":"2020","value":-Infinity}]]': "bad_body",
    '[{},[{"date":"2020","value":null,"note":"NaN \\null"}]]': "ok",
    '[{},[{"date":"~2020","value":1}]]': "bad_records",
    '[{},[{"date":"2020","value":1.5,"area":{"id":1,"id":2}}]]': "ok",
    '[{},[{"date":"x","value":"x","date":"2020","value":1.5}]]': "ok",
    '[{},[{"date":"2020","value":{"a":1,"a":2},"value":1.5}]]': "ok",
    '[{},[{"date":"2020","value":1.5,"value":"1.5"}]]': "bad_records",
    '[{},[{"date":"2020","value":{"a":1,"a":2}}]]': "bad_records",
    '[{},null,{"a":1,"a":2}]': "empty",
}

# The expected reason does not depend on the first element, though only a short, flat one takes the fast parsing path.
FIRST_ELEMENTS = (
    "null",
    '{"é":1,"é":2}',
    '{"a":{"b":1,"b":2}}',
    f'{{"note":"{"long " * 99}"}}',
)
EXPECTED_REASONS |= {
    f"[{first},{text[4:]}": reason
    for text, reason in EXPECTED_REASONS.items()
    for first in FIRST_ELEMENTS
    if text and text.startswith("[{},")
}


def parse(spark, bodies):
    responses_df = building.table(
        spark,
        "api_responses",
        [make_response(index, text) for index, text in enumerate(bodies)],
    )
    return sorted(
        parse_responses(responses_df).collect(), key=lambda row: row.response_id
    )


def assert_python_parser_agrees(parsed_rows):
    for row in parsed_rows:
        expected = (
            (len(row.records), row.pages) if row.reason in ("ok", "empty") else None
        )
        assert validate_response(ApiResponse(200, row.body)) == expected, row.body


def test_classifies_each_body_with_expected_reason(spark):
    parsed_rows = parse(spark, EXPECTED_REASONS)
    assert {row.body: row.reason for row in parsed_rows} == EXPECTED_REASONS
    assert_python_parser_agrees(parsed_rows)


def test_http_status_takes_precedence_over_body(spark):
    rows = [
        make_response(1, body((2020, 1)), http_status=203),
        make_response(2, None, http_status=None),
    ]
    classified_df = responses.classify_responses(
        building.table(spark, "api_responses", rows * 2)
    )
    assert rows_of(classified_df) == [
        (1, "failed", "http_error", 0),
        (2, "failed", "no_answer", 0),
    ]


@pytest.mark.parametrize("paging", ['{"pages":%s}', '{"x":{},"pages":%s}'])
def test_page_count_accepts_only_positive_integers(spark, paging):
    expected_counts = {
        "3": 3,
        '9,"pages":2': 2,
        str(2**40): 2**40,
        str(10**50): MAX_PAGE_COUNT,
    }
    expected_counts |= dict.fromkeys(['"3"', "3.0", "3e0", "true", "null", "0", "-3"])
    parsed_rows = parse(
        spark, [f"[{paging % pages},null]" for pages in expected_counts]
    )
    assert [row.pages for row in parsed_rows] == list(expected_counts.values())
    assert_python_parser_agrees(parsed_rows)


json_numbers = st.floats(allow_nan=False, allow_infinity=False) | st.integers(
    -(10**45), 10**45
)
json_values = st.recursive(
    st.none() | st.booleans() | json_numbers | st.text('ab"\\{}[],20', max_size=5),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.sampled_from(["date", "value", "pages"]), inner),
    max_leaves=4,
)
records = st.fixed_dictionaries(
    {
        "date": st.sampled_from(["2020", 1999, "0001"]) | json_values,
        "value": json_numbers | json_values,
    },
    optional={"area": json_values},
)
payloads = st.tuples(json_values, st.lists(records, max_size=2) | json_values).map(
    json.dumps
)
truncated_payloads = st.tuples(payloads, st.integers(1, 5)).map(
    lambda pair: pair[0][: -pair[1]]
)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(payloads | truncated_payloads, min_size=15, max_size=30))
def test_python_validator_and_spark_parser_agree_on_any_body(spark, bodies):
    assert_python_parser_agrees(parse(spark, bodies))


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(json_numbers | st.none(), min_size=40, max_size=80))
def test_decodes_numbers_with_full_double_precision(spark, values):
    standard_body = body(*((2020, value) for value in values))
    expected = [None if value is None else float(value) for value in values]
    for row in parse(
        spark, [standard_body, standard_body.replace('{"pages": 1}', "null")]
    ):
        assert [record.value for record in row.records] == expected


@pytest.fixture
def answers(spark):
    rows = [
        make_response(9, body((2020, 9), (2021, 9))),
        *[make_response(5, body((2020, None), (2020, 7), (2020, 3)))] * 2,
        make_response(2, "<html>"),
        make_response(1, body((2020, 1)), country_code="aa"),
    ]
    catalog = IndicatorCatalog.load(building.indicators(spark, GDP="gdp_usd"))
    raw_df = building.table(spark, "api_responses", rows)
    return responses.listed_once(
        responses.parsed_answers(raw_df),
        building.countries(spark, AA=" Aland "),
        catalog,
    )


def test_decoding_keeps_nulls_and_repeated_dates_but_deduplicates_responses(answers):
    assert rows_of(
        responses.decode_observations(answers),
        "response_id",
        "record_no",
        "country_name",
        "value",
    ) == [
        (5, 1, " Aland ", None),
        (5, 2, " Aland ", 7),
        (5, 3, " Aland ", 3),
        (9, 1, " Aland ", 9),
        (9, 2, " Aland ", 9),
    ]
    assert rows_of(responses.filter_undecodable(answers)) == [
        (2, "AA", "GDP", "bad_body")
    ]


def test_first_value_is_selected_by_response_id_then_record_position(answers):
    assert rows_of(
        pivot_first(responses.explode_records_with_seq(answers), ["year"], ["gdp_usd"])
    ) == [(2020, 7), (2021, 9)]
