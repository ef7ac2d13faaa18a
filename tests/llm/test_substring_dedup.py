from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    replace_random_words,
    generate_words,
    split,
    text,
)
from yearbook.llm import substring_dedup
from yearbook.llm.arrays import mix64, run_offsets
from yearbook.llm.recompression import NO_SYMBOL, recompress, window_anchors
from yearbook.llm.substring_dedup import remove_repeated_passages


def removed_by_brute_force(
    texts: dict[int, str | None], window: int
) -> dict[int, set[int]]:
    seen, removed = set(), {}
    for doc_id in sorted(texts):
        words = split(texts[doc_id])
        ngrams = [
            tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)
        ]
        removed[doc_id] = {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
    return removed


@pytest.mark.parametrize("window, rounds", [(50, 4), (12, 1)])
def test_removal_matches_brute_force(spark, cluster_like, monkeypatch, window, rounds):
    monkeypatch.setattr(substring_dedup, "CROWDED_ANCHOR", 200)
    rng = random.Random(window)
    passage = generate_words(1, 80)
    long_passage = generate_words(2, 40_000)
    texts = [
        *(
            f"{text(100 + n, n % 9)} {' '.join(passage[n % 5 : window - 2 + n % 11])}\n{text(n, 7)}"
            for n in range(90)
        ),
        *(replace_random_words(long_passage, seed, 300) for seed in range(2)),
        *(" ".join(rng.choices("ab", weights=[12, 1], k=300)) for _ in range(12)),
        *(
            "la " * 49,
            "la " * 50,
            "la " * 500,
            "tic tac toe " * 70,
            "tac toe tic " * 20,
            f"{text(3, 60)} " * 3,
        ),
        *(text(4, 60), text(4, 60).upper()),
        *EDGE_CASE_TEXTS * 2,
    ]
    texts_by_id = dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    actual = collect_by_id(
        remove_repeated_passages(corpus(spark, texts_by_id.items()), window, rounds)
    )
    assert actual.keys() == texts_by_id.keys()
    for doc_id, removed in removed_by_brute_force(texts_by_id, window).items():
        row, words = actual[doc_id], split(texts_by_id[doc_id])
        assert [
            pos for span in row["removed"] for pos in range(span["start"], span["end"])
        ] == sorted(removed)
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert split(row["text"]) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]


def test_preserves_whitespace_around_removed_spans_and_ignores_duplicate_rows(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "x\n\ty a"),
        (2, " x\n\ty a  b\nc  z\n"),
        (3, "k a b c \n"),
        (4, None),
    ]
    actual = collect_by_id(remove_repeated_passages(corpus(spark, rows), window=3))
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == {
        1: "a b c",
        2: " x\n\ty z\n",
        3: "k ",
        4: "",
    }


def test_empty_corpus_returns_no_rows(spark):
    assert collect_by_id(remove_repeated_passages(corpus(spark, []))) == {}


@settings(deadline=None, max_examples=300)
@given(st.data(), st.integers(2, 30), st.integers(0, 5))
def test_window_anchor_is_independent_of_surrounding_context(
    data, alphabet_size, rounds
):
    prefix, window, suffix = (
        data.draw(
            st.lists(st.integers(1, alphabet_size), min_size=min_size, max_size=50)
        )
        for min_size in (0, 20, 0)
    )
    expected_anchor = window_anchors(mix64(np.array(window)), len(window), rounds)[0]
    assert (
        window_anchors(mix64(np.array(prefix + window + suffix)), len(window), rounds)[
            len(prefix)
        ]
        == expected_anchor
    )


def test_anchors_are_sparse_and_cover_nearly_all_windows_of_typical_text():
    hashes = mix64(np.random.default_rng(0).integers(1, 5000, 100_000))
    anchors = window_anchors(hashes, 50, 4)[:-49]
    assert recompress(hashes, 4).lengths.sum() == len(hashes)
    assert len(run_offsets(anchors)) < len(anchors) / 10
    assert np.mean(anchors == NO_SYMBOL) < 0.001
