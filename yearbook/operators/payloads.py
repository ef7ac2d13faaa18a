"""Parse raw responses from the statistics service inside the JVM.

A valid body is ``[paging, [record, ...]]``, and a valid record has a four-digit ``date`` and a
``value`` that is a JSON number or null. One malformed record invalidates the whole response. For
duplicate keys, the last value is used.

No Spark schema describes an array that mixes an object and a list. The fast path wraps the paging object in
its own list, so a typical body has a uniform schema and parses in a single pass. It never rejects a body:
anything it cannot accept falls back to element-by-element parsing, which is a few times slower.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from yearbook.sources.calls import MAX_PAGE_COUNT

HTTP_OK = 200

_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_PAGING_HEADER_PATTERN = (
    rf'\A\s*+\[\s*+\{{(?:[^{{}}"]++|"{_STRING_TAIL_PATTERN})*+\}}(?=\s*+,\s*+\[)'
)
_NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]++|"{_STRING_TAIL_PATTERN}\s*+:)*+")({_STRING_TAIL_PATTERN})'
)


def _strict_parse_sql(data_type: str, json_sql: str, allow_nan: bool = False) -> str:
    """Build SQL that parses ``json_sql`` as ``data_type``, yielding null unless it is exactly one value of that schema.

    The parser ignores trailing content, so the JSON is wrapped in an envelope that ends with a size field to check.
    """
    envelope_sql = f"""concat('{{"content":[', {json_sql}, '],"size":', octet_length(body), '}}')"""
    options_sql = (
        f"map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', '{allow_nan}')"
    )
    parsed_sql = f"from_json({envelope_sql}, 'content array<{data_type}>, size int, _corrupt_record string', {options_sql})"
    is_valid_sql = "outcome.size = octet_length(body) AND size(outcome.content) = 1 AND outcome._corrupt_record IS NULL"
    return f"get(filter(array({parsed_sql}), outcome -> {is_valid_sql}), 0).content[0]"


def _tag_string_values_sql(json_sql: str) -> str:
    """Build SQL that prefixes every JSON string value (but no key) with ``~``.

    This preserves type information when values are read as strings. Variants would too, but they reject duplicate keys.
    """
    return f"regexp_replace({json_sql}, r'{_NEXT_STRING_VALUE_PATTERN}', '$1~$2')"


# NaN is not valid JSON, so it serves as a sentinel for explicit nulls: a value that still parses as null was absent.
_FAST_PATH_JSON_SQL = "concat('[', _head, ']', replace(string(substr(binary(body), octet_length(_head) + 1)), 'null', 'NaN'))"
# With NaN allowed, these would also parse as numbers, quoted or not. The last entries match Unicode-escaped letters.
_AMBIGUOUS_TOKENS = (
    "NaN",
    '"null"',
    "Infinity",
    "INF",
    *(rf"\u00{digit}" for digit in "4567"),
)
_HAS_AMBIGUOUS_TOKEN_SQL = " OR ".join(
    f"contains(body, r'{token}')" for token in _AMBIGUOUS_TOKENS
)

# Each step adds columns that later steps depend on.
_PARSE_STEPS = (
    {
        "_head": f"if(http_status = {HTTP_OK}, regexp_extract(left(body, 256), r'{_PAGING_HEADER_PATTERN}', 0), '')"
    },
    {"_items": f"""
            CASE WHEN _head != '' AND NOT ({_HAS_AMBIGUOUS_TOKEN_SQL})
                THEN get({_strict_parse_sql("array<array<struct<date: string, value: double>>>", _FAST_PATH_JSON_SQL, allow_nan=True)}, 1)
            END"""},
    {
        "_is_regular": r"forall(_items, item -> item.date RLIKE r'\A[0-9]{4}\z' AND item.value IS NOT NULL) IS TRUE"
    },
    {"_elements": f"""
            CASE WHEN http_status = {HTTP_OK} AND NOT _is_regular
                THEN {_strict_parse_sql("array<string>", _tag_string_values_sql("body"))}
            END"""},
    {
        "_texts": _strict_parse_sql(
            "array<struct<date: string, value: string>>", "get(_elements, 1)"
        ),
        "_fields": _strict_parse_sql("array<map<string, string>>", "get(_elements, 1)"),
    },
    {"_reason": rf"""
            CASE
                WHEN _is_regular THEN if(size(_items) = 0, 'empty', 'ok')
                WHEN http_status IS NULL THEN 'no_answer'
                WHEN http_status != {HTTP_OK} THEN 'http_error'
                WHEN _elements IS NULL THEN 'bad_body'
                WHEN get(_elements, 1) IS NULL OR size(_texts) = 0 THEN 'empty'
                WHEN forall(_fields, fields -> map_contains_key(fields, 'value'))
                    AND forall(_texts.date, date -> date RLIKE r'\A~?[0-9]{{4}}\z')
                    AND forall(_texts.value, value -> value IS NULL OR try_cast(value AS double) IS NOT NULL) THEN 'ok'
                ELSE 'bad_records'
            END"""},
)

# The generator blocks predicate pushdown, so downstream filters cannot duplicate the parsing expressions.
_RESULT_SQL = """
    inline(array(struct(
        _reason AS reason,
        if(_is_regular, substr(_head, instr(_head, '{')), get(_elements, 0)) AS _paging,
        cast(CASE
            WHEN _is_regular THEN transform(_items, item -> (int(item.date), nanvl(item.value, null)))
            WHEN _reason = 'ok' THEN transform(_texts, item -> (int(right(item.date, 4)), double(item.value)))
            ELSE array()
        END AS array<struct<year: int, value: double>>) AS records
    )))
"""
_PAGE_COUNT_TEXT_SQL = f"if(startswith(_paging, '{{'), from_json({_tag_string_values_sql('_paging')}, 'pages string').pages, null)"
_PAGE_COUNT_SQL = f"if(_pages RLIKE '^[1-9][0-9]*$', coalesce(try_cast(_pages AS bigint), {MAX_PAGE_COUNT}), null)"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``reason``, the reported number of ``pages``, and the (year, value) ``records``.

    The reason is the first match among ``no_answer``, ``http_error``, ``bad_body``, ``empty``,
    ``bad_records`` and ``ok``. Only ``ok`` responses have records. Supports streaming input.
    """
    parsed_df = base_df = responses.drop("reason", "pages", "records")
    for step in _PARSE_STEPS:
        parsed_df = parsed_df.selectExpr(
            "*", *(f"{expression} AS {name}" for name, expression in step.items())
        )
    result_df = parsed_df.select(*base_df.columns, expr(_RESULT_SQL)).withColumn(
        "_pages", expr(_PAGE_COUNT_TEXT_SQL)
    )
    return result_df.select(
        *base_df.columns, "reason", expr(_PAGE_COUNT_SQL).alias("pages"), "records"
    )


def is_resolved() -> Column:
    """Return whether a parsed response resolves its request, with either data or a valid empty result."""
    return col("reason").isin("ok", "empty")
