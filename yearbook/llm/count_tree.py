"""An R-tree over the count vectors of sets, used to find candidate pairs for a Jaccard similarity join.

Tokens are hashed into buckets, and each set is represented by its token count per bucket. In each bucket, two sets
share at most the smaller of their two counts, so the sum of these minima is an upper bound on their overlap. The
upper corner of a bounding box gives the same kind of bound for all points inside it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

FANOUT = 8

# Join side bit flags. A pair needs one point from each side; in a self-join every point is on both.
LEFT, RIGHT = 1, 2
BOTH_SIDES = LEFT | RIGHT

_BOX_PAIRS_PER_STEP = 256


def count_vectors(
    tokens: np.ndarray, set_ids: np.ndarray, num_sets: int, num_buckets: int
) -> np.ndarray:
    """Return one row per set, with the number of its hashed ``tokens`` in each bucket."""
    counts = np.bincount(
        set_ids * num_buckets + (tokens % np.uint64(num_buckets)).view(np.int64),
        minlength=num_sets * num_buckets,
    )
    return counts.astype(np.min_scalar_type(counts.max(initial=0))).reshape(
        num_sets, num_buckets
    )


def meets_jaccard_threshold[Counts](
    overlap: Counts, size_sum: Counts, threshold: Fraction
) -> Counts:
    """Check whether the Jaccard similarity reaches ``threshold``, using exact arithmetic on arrays or columns."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


@dataclass(frozen=True)
class _BoundingBoxes:
    """The bounding boxes of one tree level. At the leaf level each box is a single point."""

    corners: np.ndarray
    smallest_size: np.ndarray
    largest_total: np.ndarray
    sides: np.ndarray

    def __len__(self) -> int:
        return len(self.sides)

    def parents(self) -> _BoundingBoxes:
        starts = np.arange(0, len(self), FANOUT)
        return _BoundingBoxes(
            np.maximum.reduceat(self.corners, starts),
            np.minimum.reduceat(self.smallest_size, starts),
            np.maximum.reduceat(self.largest_total, starts),
            np.bitwise_or.reduceat(self.sides, starts),
        )

    def promising(
        self, first: np.ndarray, second: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the box pairs that may contain a similar pair of sets. The cheap bounds are checked first."""
        size_sum = self.smallest_size[first] + self.smallest_size[second]
        is_candidate = meets_jaccard_threshold(
            np.minimum(self.largest_total[first], self.largest_total[second]),
            size_sum,
            threshold,
        )
        is_candidate &= (self.sides[first] | self.sides[second]) == BOTH_SIDES
        first = first[is_candidate]
        second = second[is_candidate]
        size_sum = size_sum[is_candidate]
        max_overlap = np.minimum(self.corners[first], self.corners[second]).sum(
            axis=1, dtype=np.int64
        )
        is_candidate = meets_jaccard_threshold(max_overlap, size_sum, threshold)
        return first[is_candidate], second[is_candidate]


class CountTree:
    """A bulk-loaded R-tree. ``vectors`` may omit tokens that occur in only one set; ``sizes`` counts all tokens."""

    def __init__(self, vectors: np.ndarray, sizes: np.ndarray, sides: np.ndarray):
        self._order = _packing_order(
            np.column_stack([sizes, vectors]).astype(np.float32), sides
        )
        points = vectors[self._order]
        self._levels = [
            _BoundingBoxes(
                points,
                sizes[self._order],
                points.sum(axis=1, dtype=np.int64),
                sides[self._order],
            )
        ]
        while len(self._levels[-1]) > 1:
            self._levels.append(self._levels[-1].parents())

    def candidate_pairs(
        self, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Self-join the tree depth first, yielding each candidate pair of rows once, in batches of bounded size."""
        root = np.zeros(1, np.int64)
        stack = [(len(self._levels) - 1, root, root)] if len(self._levels) > 1 else []
        while stack:
            height, first, second = stack.pop()
            children = self._levels[height - 1]
            first, second = children.promising(
                *_child_pairs(first, second, len(children), with_itself=height > 1),
                threshold,
            )
            if height > 1:
                chunks = (
                    slice(start, start + _BOX_PAIRS_PER_STEP)
                    for start in range(0, len(first), _BOX_PAIRS_PER_STEP)
                )
                stack.extend(
                    (height - 1, first[chunk], second[chunk]) for chunk in chunks
                )
            elif len(first):
                yield self._order[first], self._order[second]


def _child_pairs(
    first: np.ndarray, second: np.ndarray, num_children: int, with_itself: bool
) -> tuple[np.ndarray, np.ndarray]:
    first_offsets, second_offsets = np.divmod(np.arange(FANOUT**2), FANOUT)
    first = (first[:, None] * FANOUT + first_offsets).ravel()
    second = (second[:, None] * FANOUT + second_offsets).ravel()
    is_valid = (second < num_children) & (
        first <= second if with_itself else first < second
    )
    return first[is_valid], second[is_valid]


def _packing_order(points: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Order points to keep boxes tight: group by join side, then split recursively on the highest-variance axis."""

    def sort_recursively(indices: np.ndarray) -> np.ndarray:
        if len(indices) <= FANOUT:
            return indices
        indices = indices[
            np.argsort(
                points[indices, points[indices].var(axis=0).argmax()], kind="stable"
            )
        ]
        split = 1 << (len(indices) - 1).bit_length() - 1
        return np.concatenate(
            [sort_recursively(indices[:split]), sort_recursively(indices[split:])]
        )

    return np.concatenate(
        [
            sort_recursively(np.flatnonzero(sides == side))
            for side in (LEFT, RIGHT, BOTH_SIDES)
        ]
    )
