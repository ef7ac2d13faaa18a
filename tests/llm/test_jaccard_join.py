from __future__ import annotations

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from tests.building import make_df, rows_of
from tests.llm.corpora import ascii_lower, corpus, split, text
from yearbook.llm.components import connected_components
from yearbook.llm.count_tree import BOTH_SIDES, LEFT, RIGHT, CountTree
from yearbook.llm.frames import staging
from yearbook.storage import list_names, get_shared_folder


def brute_force_components(
    texts: dict[int, str | None], width: int, threshold: Fraction
) -> dict[int, dict]:
    def get_shingles(text):
        words = split(ascii_lower(text))
        return {
            tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
        } - {()}

    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in texts}
    degrees = dict.fromkeys(texts, 0)
    for left, right in itertools.combinations(texts, 2):
        if shingles[left] and len(shingles[left] & shingles[right]) >= threshold * len(
            shingles[left] | shingles[right]
        ):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: {
            "n_shingles": len(shingles[doc_id]),
            "component_id": min(components[doc_id]),
            "n_links": degrees[doc_id],
        }
        for doc_id in texts
    }


@pytest.mark.parametrize("points", [1, 2, 9, 700])
@pytest.mark.parametrize("sides", [[BOTH_SIDES], [LEFT, RIGHT]])
def test_count_tree_yields_exactly_the_pairs_whose_overlap_bound_meets_threshold(
    points, sides
):
    rng = np.random.default_rng(points)
    vectors = rng.integers(0, 6, (30, 12))[rng.integers(0, 30, points)] + rng.integers(
        0, 2, (points, 12)
    )
    sizes = vectors.sum(axis=1) + rng.integers(0, 3, points)
    sides = rng.choice(sides, points)
    overlap_bounds = np.minimum(vectors[:, None], vectors).sum(axis=2)
    is_expected = (
        5 * overlap_bounds >= 4 * (sizes[:, None] + sizes - overlap_bounds)
    ) & (sides[:, None] | sides == BOTH_SIDES)
    batches = CountTree(vectors.astype(np.uint8), sizes, sides).candidate_pairs(
        Fraction(4, 5)
    )
    actual = sorted(
        sorted(pair)
        for left, right in batches
        for pair in zip(left.tolist(), right.tolist())
    )
    assert actual == np.argwhere(np.triu(is_expected, 1)).tolist()


def test_connected_components_on_shuffled_path_and_star_with_high_id_centre(
    spark, cluster_like
):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *itertools.pairwise(path),
        *((999, leaf) for leaf in range(100, 200)),
        (500, 500),
    ]
    with staging(spark, "components") as stage:
        actual = rows_of(
            connected_components(make_df(spark, "node long, root long", edges), stage)
        )
    assert actual == [
        *((node, 0) for node in range(60)),
        *((node, 100) for node in [*range(100, 200), 999]),
    ]
