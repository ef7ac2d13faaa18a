"""Tokenize and hash batches of text directly on their Arrow buffers, without allocating a string per word."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yearbook.llm.arrays import (
    GOLDEN_RATIO_64,
    ArrowColumn,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

# Intermediate arrays use about 20x the memory of the input text, so tasks process text in chunks of this size.
CHUNK_BYTES = 2 << 20

_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def chunk_slices(texts: ArrowColumn) -> Iterator[slice]:
    """Return row slices that each hold about ``CHUNK_BYTES`` of text. A single text is never split."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return itertools.starmap(
        slice, itertools.pairwise(run_offsets(starts // CHUNK_BYTES))
    )


def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``CHUNK_BYTES`` in their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["text"])
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split on ASCII whitespace, with words indexed consecutively across the batch."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: ArrowColumn, fold_case: bool = False) -> TokenizedTexts:
        """Tokenize ``texts``, lowercasing ASCII letters if ``fold_case`` is set."""
        data, text_offsets = flatten_bytes(texts)
        if fold_case:
            data = data | (data - ord("A") < 26).view(np.uint8) << 5
        is_word_byte = (data != 0x20) & (data - 0x09 > 4)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)

        long_words = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_block_counts)
        block_idx = concat_ranges(1, extra_block_counts)
        block_starts = self.starts[word_idx] + 8 * block_idx
        block_values = (
            uint64_view[block_starts]
            & _LOW_BYTE_MASKS[np.minimum(self.ends[word_idx] - block_starts, 8)]
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(mix64(block_values) + block_idx.view(np.uint64) * GOLDEN_RATIO_64),
        )
        return hashes


def hash_spans(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit rolling hash of each span ``hashes[start:end]``, using prefix sums for O(1) cost per span."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64)), out=prefix_sums[1:]
    )
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * np.cumprod(np.full(len(hashes), _GOLDEN_INVERSE))[starts]
    )


def compute_shingle_sets(
    texts: ArrowColumn, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles as a flat array and offsets.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    words = TokenizedTexts.of(texts, fold_case=True)
    widths = np.minimum(words.counts, width)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    shingles = hash_spans(words.hashes(), starts, starts + np.repeat(widths, counts))
    offsets = lengths_to_offsets(counts)
    for start, end in itertools.pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_idx = run_offsets(
        shingles, np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    )[:-1]
    return shingles[distinct_idx], np.searchsorted(distinct_idx, offsets)
