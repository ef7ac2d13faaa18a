"""A minimal perfect hash over document keys, built as a cascade of bitmaps (Limasset et al., 2017).

Each level hashes the remaining keys into a bitmap with two bits per key. A key with no collision sets its bit, and
colliding keys fall through to the next level. A key's slot is the rank of its bit (the number of set bits before
it), so ``n`` keys fill slots 0 to ``n - 1``. A lookup probes 1.6 levels on average.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from yearbook.llm.arrays import GOLDEN_RATIO_64, mix64, lengths_to_offsets

_MAX_LEVELS = 64


def hash_keys(doc_ids: np.ndarray, copy_indices: np.ndarray, seed: int) -> np.ndarray:
    """Return a 64-bit hash of each (document id, copy index) key. Each seed gives a different hash function."""
    salt = mix64(np.array([seed])) + GOLDEN_RATIO_64
    return mix64(
        mix64(doc_ids.astype(np.uint64) + salt) + copy_indices.astype(np.uint64)
    )


@dataclass(frozen=True)
class PerfectHash:
    """The concatenated level bitmaps, with each level's word offset and the count of set bits before each word."""

    level_offsets: np.ndarray
    bits: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, doc_ids: np.ndarray, copy_indices: np.ndarray) -> PerfectHash:
        """Build a perfect hash over the given keys. Raises ``ValueError`` on duplicate keys."""
        levels: list[np.ndarray] = []
        while len(doc_ids):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("A perfect hash needs distinct keys")
            num_bits = 64 * -(-2 * len(doc_ids) // 64)
            positions = _places(doc_ids, copy_indices, len(levels), num_bits)
            is_unique = np.bincount(positions, minlength=num_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            doc_ids = doc_ids[~is_unique[positions]]
            copy_indices = copy_indices[~is_unique[positions]]
        bits = np.concatenate([np.empty(0, "<u8"), *levels])
        return cls._ranked(
            lengths_to_offsets(np.array([len(level) for level in levels])), bits
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        words = np.frombuffer(data, "<i8")
        header_end = 1 + words[0]
        return cls._ranked(words[1:header_end], words[header_end:].view("<u8"))

    @classmethod
    def _ranked(cls, level_offsets: np.ndarray, bits: np.ndarray) -> PerfectHash:
        return cls(level_offsets, bits, lengths_to_offsets(np.bitwise_count(bits)))

    def to_bytes(self) -> bytes:
        header = np.array([len(self.level_offsets), *self.level_offsets], "<i8")
        return header.tobytes() + self.bits.tobytes()

    def slots(self, doc_ids: np.ndarray, copy_indices: np.ndarray) -> np.ndarray:
        """Look up the slot of each key. An unknown key maps to either -1 or the slot of another key."""
        slots = np.full(len(doc_ids), -1)
        pending_rows = np.arange(len(doc_ids))
        for level, (start, num_words) in enumerate(
            zip(self.level_offsets, np.diff(self.level_offsets))
        ):
            positions = _places(
                doc_ids[pending_rows], copy_indices[pending_rows], level, 64 * num_words
            )
            word_index = start + positions // 64
            bit_mask = np.uint64(1) << (positions % 64).view(np.uint64)
            found = self.bits[word_index] & bit_mask != 0
            word_index = word_index[found]
            bit_mask = bit_mask[found]
            slots[pending_rows[found]] = self.ranks[word_index] + np.bitwise_count(
                self.bits[word_index] & bit_mask - 1
            )
            pending_rows = pending_rows[~found]
            if not len(pending_rows):
                break
        return slots


def _places(
    doc_ids: np.ndarray, copy_indices: np.ndarray, level: int, num_bits: int
) -> np.ndarray:
    return (hash_keys(doc_ids, copy_indices, level) % np.uint64(num_bits)).view(
        np.int64
    )
