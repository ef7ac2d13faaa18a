"""The license statements in this module are synthetic test data and do not apply to anything."""

from __future__ import annotations

import random
import re

import pytest

from tests.building import rows_of
from tests.llm.corpora import EDGE_CASE_TEXTS, ascii_lower, collect_by_id, corpus, text
from yearbook.llm.__main__ import main
from yearbook.llm.license_expressions import (
    ExpressionError,
    evaluate_expression,
    tokenize_expression,
)
from yearbook.llm.license_scan import scan_licenses

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


@pytest.mark.parametrize(
    "written, canonical, freedom",
    [
        ("mit or gpl-2.0+ and cc-by-nc-4.0", "mit OR gpl-2.0+ AND cc-by-nc-4.0", 0.9),
        (
            "(mit or gpl-2.0+) and cc-by-nc-4.0",
            "(mit OR gpl-2.0+) AND cc-by-nc-4.0",
            0.2,
        ),
        (
            "cc0-1.0 and gplv2 with classpath-exception-2.0 */",
            "cc0-1.0 AND gplv2 WITH classpath-exception-2.0",
            0.55,
        ),
        ("((lgpl-2.1-or-later)) see the file", "lgpl-2.1-or-later", 0.6),
        ("apache-2.0. and then some prose", "apache-2.0", 0.85),
        ("mitre or (bsd-3-clause", "mitre", 0.1),
        pytest.param("(" * 5000 + "isc" + ")" * 5000, "isc", 0.9, id="deep brackets"),
    ],
)
def test_expressions_respect_precedence_and_parentheses(written, canonical, freedom):
    terms = evaluate_expression(tokenize_expression(written))
    assert (terms.text, terms.freedom) == (canonical, pytest.approx(freedom))


@pytest.mark.parametrize(
    "tokens",
    ["", "mit or", "or mit", "mit bsd", "( mit", "mit )", "( a or b ) with c", "( )"],
)
def test_malformed_expressions_raise_error(tokens):
    with pytest.raises(ExpressionError):
        evaluate_expression(tokens.split())


def test_combines_license_statements_into_one_expression(spark):
    cases = {
        "é // SPDX-License-Identifier: (MIT OR GPL-3.0)\nand more": (
            ["gpl", "mit"],
            "mit OR gpl-3.0",
            0.9,
        ),
        "Under the GNU General Public License or, if you like, the MIT License.": (
            ["gpl", "mit"],
            "gpl OR mit",
            0.9,
        ),
        "MIT License. Some parts: GNU GPL. MIT License.": (
            ["gpl", "mit"],
            "mit AND gpl",
            0.4,
        ),
        "Licensed under CC BY-NC 4.0.": (["cc-by", "cc-by-nc"], "cc-by-nc", 0.2),
        "All rights reserved. Apache\nLicense": (
            ["all-rights-reserved", "apache"],
            "apache",
            0.85,
        ),
        "All rights reserved.": (["all-rights-reserved"], "all-rights-reserved", 0.0),
        "SPDX-License-Identifier:": (["unknown"], "unknown", 0.1),
        "We submit licenses, émit license and permit license plates.": ([], None, 0.0),
        None: ([], None, 0.0),
    }
    actual = rows_of(
        scan_licenses(corpus(spark, enumerate(cases))),
        "doc_id",
        "labels",
        "expression",
        "score",
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_scans_rows_with_duplicate_or_null_ids(spark):
    docs = corpus(spark, [(1, "Our Terms"), (1, "Our Terms"), (None, "x our-terms")])
    expected_notices = [
        [{"word": pos, "phrase": "our terms", "label": "own"}] for pos in (1, 0, 0)
    ]
    actual = scan_licenses(docs, {"our terms": "own"}).orderBy("doc_id").toArrow()
    assert (actual["doc_id"].to_pylist(), actual["notices"].to_pylist()) == (
        [None, 1, 1],
        expected_notices,
    )
    assert actual["labels"].to_pylist() == [["own"]] * 3
    assert scan_licenses(corpus(spark, [])).isEmpty()


def test_license_report_matches_brute_force(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *PHRASES,
        "CC",
        "by",
        "nc",
        "MIT",
        "License",
        "GNU general",
        "é",
        "x",
        "or",
        "spdx-license-identifier",
    ]
    separators = [" ", " ", "\n", "-", "_", "", " ", ": ("]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice(separators) for _ in range(length % 40)
        )
        for length in range(300)
    ]
    texts += [*EDGE_CASE_TEXTS, f"{text(1, 100_000)} MIT license", "cc by " * 20_000]
    corpus(spark, enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))

    main(["license_report", str(tmp_path), f"{tmp_path}/report"])
    report = collect_by_id(spark.read.parquet(f"{tmp_path}/report"))
    for doc_id, doc_text in enumerate(texts):
        words, row = (
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(doc_text)),
            report[doc_id],
        )
        ngrams = (
            (pos, " ".join(words[pos : pos + n]))
            for n in (2, 4)
            for pos in range(len(words) - n + 1)
        )
        matches = sorted(
            (pos, PHRASES[phrase]) for pos, phrase in ngrams if phrase in PHRASES
        )
        labels = sorted({label for _, label in matches})
        assert (row["n_words"], row["n_base"], row["base_labels"]) == (
            len(words),
            len(matches),
            ",".join(labels),
        )
        assert (row["first_word"], row["last_word"]) == (
            (matches[0][0], matches[-1][0]) if matches else (None, None)
        )
        assert set(labels) <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1
