from __future__ import annotations

import collections
import math
import random
import re

import pytest

from tests.building import make_df, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    replace_random_words,
    text,
)
from yearbook.llm import decontamination, frames
from yearbook.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from yearbook.llm.simhash import HammingIndex

QUESTION_PREFIX = "which of the following is the best answer"
BENCHMARK_ITEMS = {
    item_id: f"{QUESTION_PREFIX} {text(item_id, length)}"
    for item_id, length in enumerate([7, 20, 20, 45, 60, 90])
}


def make_benchmark(spark, rows):
    return make_df(spark, "item_id long, text string, length int", rows)


def brute_force_leaks(
    texts: dict[int, str | None], items: dict[int, str], config: MatchConfig
) -> dict[tuple, tuple]:
    """Return the most similar window per (document, item) pair if it meets the threshold. Ties go to the earliest."""

    def get_shingles(content):
        words = re.findall(r"[^\W_]+", (content or "").lower())
        return [
            tuple(words[i : i + config.width])
            for i in range(len(words) - config.width + 1)
        ]

    item_frequency = collections.Counter(
        shingle for item in items.values() for shingle in set(get_shingles(item))
    )

    def sum_idf_weights(shingles):
        return sum(
            round(1000 * math.log1p(len(items) / max(item_frequency[shingle], 1)))
            for shingle in shingles
        )

    best_matches = {}
    for doc_id, doc_shingles in (
        (doc_id, get_shingles(content)) for doc_id, content in texts.items()
    ):
        for item_id, item_shingles in (
            (item_id, get_shingles(item)) for item_id, item in items.items()
        ):
            for start in reversed(
                range(max(len(doc_shingles) - len(item_shingles), 0) + 1)
            ):
                window = set(doc_shingles[start : start + len(item_shingles)])
                overlap = window.intersection(item_shingles)
                similarity = (
                    sum_idf_weights(overlap)
                    / sum_idf_weights(window.union(item_shingles))
                    if overlap
                    else 0
                )
                if (
                    similarity
                    >= best_matches.get((doc_id, item_id), (0, config.threshold))[1]
                ):
                    best_matches[doc_id, item_id] = (start, similarity)
    return best_matches


def make_contaminated_texts() -> dict[int, str | None]:
    leaks = [
        replace_random_words(BENCHMARK_ITEMS[seed % 6].split(), seed, seed // 6 % 4)
        for seed in range(72)
    ]
    texts = [
        f"{text(100 + seed, seed % 5 * 4)} {leak} {text(200 + seed, seed % 7)}"
        for seed, leak in enumerate(leaks)
    ]
    texts += [
        f"{BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[3]}. {BENCHMARK_ITEMS[1]}",
        f"{QUESTION_PREFIX} {text(9, 40)}",
        BENCHMARK_ITEMS[4][20:],
        f"{QUESTION_PREFIX} " * 30,
    ]
    return dict(
        enumerate([*texts, f"{text(10, 8000)} {BENCHMARK_ITEMS[2]}", *EDGE_CASE_TEXTS])
    )


def collect_leaks(spark, config: MatchConfig) -> dict[tuple, tuple]:
    leaks = find_leaks(
        corpus(spark, make_contaminated_texts().items()),
        make_benchmark(spark, BENCHMARK_ITEMS.items()),
        config,
    )
    return {
        row[:2]: row[2:]
        for row in rows_of(leaks, "doc_id", "item_id", "first_word", "similarity")
    }


def test_full_radius_search_without_broadcast_matches_brute_force(
    spark, cluster_like, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(decontamination, "FILTER_WORDS", 8)
    config = MatchConfig(
        width=3, threshold=0.6, index=HammingIndex(radius=64, blocks=64)
    )
    assert collect_leaks(spark, config) == brute_force_leaks(
        make_contaminated_texts(), BENCHMARK_ITEMS, config
    )


def test_default_radius_finds_all_exact_and_most_fuzzy_matches_without_false_positives(
    spark,
):
    actual = collect_leaks(spark, MatchConfig())
    expected = brute_force_leaks(
        make_contaminated_texts(), BENCHMARK_ITEMS, MatchConfig()
    )
    fuzzy_pairs = {pair for pair, (_, similarity) in expected.items() if similarity < 1}
    assert actual.keys() <= expected.keys()
    assert all(
        actual[pair] == match
        for pair, match in expected.items()
        if pair not in fuzzy_pairs
    )
    assert len(fuzzy_pairs) >= 10 and len(fuzzy_pairs & actual.keys()) >= 0.9 * len(
        fuzzy_pairs
    )


def test_matching_ignores_case_punctuation_and_invalid_items(spark):
    item = "Die Straße führt über den großen Fluß."
    items = make_benchmark(
        spark,
        [
            (8, item),
            (7, item.lower()),
            (1, None),
            (2, ""),
            (3, "too short"),
            (None, text(5, 9)),
        ],
    )
    upper_punctuated = "!! ".join(item.upper().split())
    docs = corpus(
        spark,
        [
            (1, f"x\n{upper_punctuated}"),
            (1, f"x\n{upper_punctuated}"),
            (None, item),
            (2, f"too short {text(5, 9)}"),
        ],
    )
    match = {
        "item_id": 7,
        "first_word": 1,
        "n_words": 7,
        "similarity": 1.0,
        "distance": 0,
    }
    assert collect_by_id(flag_contaminated(docs, items)) == {
        1: {"contaminated": True, "n_items": 1, **match},
        2: {"contaminated": False, "n_items": 0, **dict.fromkeys(match)},
    }


def test_document_shorter_than_item_is_compared_in_full(spark):
    item_words = BENCHMARK_ITEMS[5].split()
    shortened = {
        1: item_words[:-1],
        2: item_words[3:],
        3: item_words[:50] + item_words[51:],
        4: item_words[:50],
    }
    docs = corpus(
        spark, [(doc_id, " ".join(words)) for doc_id, words in shortened.items()]
    )
    leaks = find_leaks(docs, make_benchmark(spark, [(5, BENCHMARK_ITEMS[5])]))
    assert rows_of(leaks, "doc_id", "first_word", "n_words", "similarity") == [
        (1, 0, 97, pytest.approx(93 / 94)),
        (2, 0, 95, pytest.approx(91 / 94)),
        (3, 0, 97, pytest.approx(89 / 98)),
    ]


def test_empty_benchmark_drops_nothing_and_empty_corpus_has_no_leaks(spark):
    docs = corpus(spark, [(1, BENCHMARK_ITEMS[0]), (2, None)])
    clean_docs = drop_contaminated(docs, make_benchmark(spark, []))
    assert clean_docs.columns == docs.columns and clean_docs.count() == 2
    assert find_leaks(
        corpus(spark, []), make_benchmark(spark, BENCHMARK_ITEMS.items())
    ).isEmpty()


@pytest.mark.parametrize("index", [HammingIndex(), HammingIndex(radius=3, blocks=4)])
def test_hamming_index_returns_each_pair_within_radius_once(spark, index):
    rng = random.Random(0)
    entries = [rng.getrandbits(64) for _ in range(20)]
    probes = [
        entries[n % 20] ^ sum(1 << bit for bit in rng.sample(range(64), n % 19))
        for n in range(1500)
    ]

    def make_fingerprint_df(id_column, fingerprints):
        signed_rows = (
            (i, value - (value >> 63 << 64)) for i, value in enumerate(fingerprints)
        )
        return make_df(spark, f"{id_column} int, fingerprint long", signed_rows)

    matches = index.search(
        make_fingerprint_df("probe", probes), make_fingerprint_df("entry", entries), []
    )
    distances = (
        (i, j, (probe ^ entry).bit_count())
        for i, probe in enumerate(probes)
        for j, entry in enumerate(entries)
    )
    assert rows_of(matches, "probe", "entry", "distance") == [
        row for row in distances if row[2] <= index.radius
    ]
