"""Detect the licences that documents declare, in a single pass without a shuffle.

An Aho-Corasick automaton matches all notice phrases and SPDX tags at once. The text after a tag, and notices joined
by "or" or "and", are evaluated as licence expressions (``license_expressions``).
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from yearbook.llm.frames import select_texts
from yearbook.llm.license_expressions import (
    ExpressionError,
    LicenseTerms,
    evaluate_expression,
    tokenize_expression,
)
from yearbook.llm.words import chunk_batches

# Notice phrases for the four most common licences, mapped to their labels.
BASE_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# The base notices plus additional licence names and standard licence wording.
NOTICES = {
    **BASE_NOTICES,
    "gnu general public licence": "gpl",
    "gnu gpl": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "apache licence": "apache",
    "apache software license": "apache",
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial sharealike": "cc-by-nc-sa",
    "creative commons attribution noncommercial noderivatives": "cc-by-nc-nd",
    "cc0": "public-domain",
    "dedicated to the public domain": "public-domain",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

SPDX_TAG = "spdx license identifier"

_ALL_RIGHTS_RESERVED = "all-rights-reserved"

# Words consist of digits, letters and non-ASCII bytes. All other bytes map to spaces, and A-Z is lowercased.
_NORMALISATION_TABLE = bytes(
    code if code > 0x7F or chr(code).isalnum() else 0x20 for code in range(256)
).lower()
_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

_NOTICE_TYPE = pa.struct(
    {"word": pa.int64(), "phrase": pa.string(), "label": pa.string()}
)
_FINDINGS_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "notices": pa.list_(_NOTICE_TYPE),
        "labels": pa.list_(pa.string()),
        "expression": pa.string(),
        "score": pa.float64(),
    }
)


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Scan each text for SPDX tags and for the phrases in ``notices``, a mapping of phrase to label.

    Returns one row per input row, including duplicates and rows with a null id: ``doc_id``, ``n_words``, ``notices``
    (each phrase match, with the index of its first word), the sorted ``labels``, the combined licence ``expression``,
    and its ``score``: how permissive the terms are, from 0 to 1.

    Phrases match whole words, ignoring ASCII case and punctuation. Separate declarations are combined with AND, but
    any licence overrides "all rights reserved". A tag that cannot be parsed counts as an ``unknown`` licence. A text
    that is null, empty or has no declaration gets no labels, a null expression and a score of 0.
    """
    notices = dict(notices)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _Scanner(notices)
        for chunk in chunk_batches(batches):
            findings = [
                scanner.scan(text)
                for text in chunk["text"].cast(pa.binary()).to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(findings, _FINDINGS_SCHEMA).add_column(
                0, "doc_id", chunk["doc_id"]
            )

    return select_texts(docs).mapInArrow(
        scan_partition,
        from_arrow_schema(_FINDINGS_SCHEMA.insert(0, pa.field("doc_id", pa.int64()))),
    )


class _Match(NamedTuple):
    """A phrase match over the word range ``[word, end)``, plus the next word. ``label`` is None for an SPDX tag."""

    word: int
    end: int
    phrase: str
    label: str | None
    next_word: str


class _Scanner:
    def __init__(self, notices: Mapping[str, str]):
        self._automaton = ahocorasick.Automaton()
        for phrase, label in {**notices, SPDX_TAG: None}.items():
            if words := phrase.encode().translate(_NORMALISATION_TABLE).split():
                self._automaton.add_word(
                    _join_with_padding(words), (len(words), phrase, label)
                )
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> dict[str, object]:
        words = text.translate(_NORMALISATION_TABLE).split()
        matches = sorted(
            self._matches(words), key=lambda match: (match.word, -match.end)
        )
        notices = [match for match in matches if match.label]
        tag_terms = list(
            _parse_tag_terms(text, [match for match in matches if not match.label])
        )
        declared_terms = [*tag_terms, *_parse_notice_terms(notices)]
        effective_terms = [
            terms for terms in declared_terms if terms.text != _ALL_RIGHTS_RESERVED
        ] or declared_terms
        combined_terms = effective_terms and functools.reduce(
            lambda acc, terms: acc.combined("and", terms),
            dict.fromkeys(effective_terms),
        )
        return {
            "n_words": len(words),
            "notices": [(match.word, match.phrase, match.label) for match in notices],
            "labels": sorted(
                {match.label for match in notices}.union(
                    *(terms.families for terms in tag_terms)
                )
            ),
            "expression": combined_terms.text if combined_terms else None,
            "score": combined_terms.freedom if combined_terms else 0.0,
        }

    def _matches(self, words: Sequence[bytes]) -> Iterator[_Match]:
        padded_text = _join_with_padding(words)
        offset = 0
        end = 0
        for last_space, (length, phrase, label) in self._automaton.iter(padded_text):
            end = end + padded_text.count(" ", offset, last_space)
            offset = last_space
            yield _Match(
                end - length,
                end,
                phrase,
                label,
                words[end].decode("latin-1") if end < len(words) else "",
            )


def _join_with_padding(words: Sequence[bytes]) -> str:
    """Join and pad words with single spaces so matches fall on word boundaries. Each byte decodes to one character."""
    return f" {b' '.join(words).decode('latin-1')} "


def _parse_tag_terms(text: bytes, tags: Sequence[_Match]) -> Iterator[LicenseTerms]:
    """Parse the expression after each SPDX tag from the raw text, where parentheses and versions are intact."""
    if not tags:
        return
    lower_text = text.lower().decode("latin-1")
    word_ends = [word.end() for word in _WORD_PATTERN.finditer(lower_text)]
    for tag in tags:
        start = word_ends[tag.end - 1]
        try:
            yield evaluate_expression(
                tokenize_expression(
                    lower_text, start + lower_text.startswith(":", start)
                )
            )
        except ExpressionError:
            yield LicenseTerms.of("unknown")


def _parse_notice_terms(
    notices: Sequence[_Match], max_gap_words: int = 6
) -> Iterator[LicenseTerms]:
    """Yield one expression per chain of notices joined by "or" or "and", skipping notices nested in a longer match."""
    tokens: list[str] = []
    previous = None
    for notice in notices:
        if previous and notice.end <= previous.end:
            continue
        if (
            previous
            and previous.next_word in ("or", "and")
            and notice.word - previous.end <= max_gap_words
        ):
            tokens.append(previous.next_word)
        elif tokens:
            yield evaluate_expression(tokens)
            tokens = []
        tokens.append(notice.label)
        previous = notice
    if tokens:
        yield evaluate_expression(tokens)
