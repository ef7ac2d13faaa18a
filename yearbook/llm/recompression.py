"""Recompression of word sequences, which maps identical passages to the same symbols regardless of position.

Each round replaces every run of equal symbols with one symbol, then does the same for every pair of a "left" and a
"right" symbol. A new symbol's name is a hash of the symbols it replaces, and its side in a round is a hash of that
name. All tasks therefore agree on names and sides without sharing a dictionary.

Near its boundaries, a passage's parse depends on the surrounding text. Each symbol therefore tracks its context:
the range of words read to produce it. The same context always produces the same symbol.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from yearbook.llm.arrays import GOLDEN_RATIO_64, mix64, run_offsets

# Sentinel anchor for a window that does not contain the full context of any symbol, e.g. inside a long run.
NO_SYMBOL = 0

_LENGTH_BITS = 5


@dataclass(frozen=True)
class Symbols:
    """A sequence of symbols, each with its length in words and its context as a range of word positions."""

    names: np.ndarray
    lengths: np.ndarray
    context_starts: np.ndarray
    context_ends: np.ndarray

    @classmethod
    def of_words(cls, hashes: np.ndarray) -> Symbols:
        positions = np.arange(len(hashes), dtype=np.int32)
        return cls(hashes, np.ones(len(hashes), np.int32), positions, positions + 1)

    def with_runs_named(self) -> Symbols:
        """Collapse each run into one symbol. Its context includes both neighbours, since they delimit the run."""
        offsets = run_offsets(self.names)
        starts = offsets[:-1]
        run_lengths = np.diff(offsets)
        names = self.names[starts]
        run_indices = np.flatnonzero(run_lengths > 1)
        names[run_indices] = mix64(
            mix64(names[run_indices]) + run_lengths[run_indices].view(np.uint64)
        )
        return self._replaced(
            names,
            self.lengths[starts] * run_lengths.astype(np.int32),
            starts - 1,
            offsets[1:],
        )

    def with_pairs_named(self, round_number: int) -> Symbols:
        """Merge each adjacent left-right pair into one symbol. An unpaired symbol's context includes one neighbour."""
        is_left = mix64(self.names + np.uint64(round_number)) >> 63 == 1
        is_pair_start = is_left & np.append(~is_left[1:], False)
        starts = np.flatnonzero(np.insert(~is_pair_start[:-1], 0, True))
        names = self.names[starts]
        lengths = self.lengths[starts]
        pair_indices = np.flatnonzero(is_pair_start[starts])
        right_indices = starts[pair_indices] + 1
        names[pair_indices] = mix64(
            names[pair_indices] * GOLDEN_RATIO_64 + self.names[right_indices]
        )
        lengths[pair_indices] += self.lengths[right_indices]
        has_lookahead = is_left[starts]
        return self._replaced(
            names, lengths, starts - ~has_lookahead, starts + has_lookahead
        )

    def _replaced(
        self,
        names: np.ndarray,
        lengths: np.ndarray,
        first: np.ndarray,
        last: np.ndarray,
    ) -> Symbols:
        """Build symbols whose contexts span the current symbols ``first`` to ``last``, which may be out of bounds."""
        starts = np.append(self.context_starts, np.int32(-1))[first]
        ends = np.append(self.context_ends, np.int32(np.iinfo(np.int32).max))[last]
        return Symbols(names, lengths, starts, ends)


def recompress(hashes: np.ndarray, rounds: int) -> Symbols:
    """Apply ``rounds`` rounds of recompression to a sequence of word hashes and return the resulting symbols."""
    symbols = Symbols.of_words(hashes)
    for round_number in range(rounds if len(hashes) else 0):
        symbols = symbols.with_runs_named().with_pairs_named(round_number)
    return symbols


def window_anchors(hashes: np.ndarray, window: int, rounds: int) -> np.ndarray:
    """Return the anchor of the window starting at each word: the longest top-level symbol whose context fits in it.

    The anchor depends only on the words in the window, so identical windows have the same anchor. Adjacent windows
    usually select the same symbol, so there are far fewer anchors than windows.
    """
    symbols = recompress(hashes, rounds)
    first = np.maximum(symbols.context_ends - window, 0)
    last = symbols.context_starts
    fits = first <= last
    first, last = first[fits], last[fits]
    lengths = np.minimum(symbols.lengths[fits], (1 << _LENGTH_BITS) - 1).astype(
        np.uint64
    )
    priorities = lengths << 64 - _LENGTH_BITS | symbols.names[fits] >> _LENGTH_BITS

    # Range-max updates using a reverse sparse table: each symbol's range of windows is covered by two blocks of a
    # power-of-two size. Each level halves the blocks and pushes the maximum priority down to both halves.
    anchors = np.full(len(hashes), NO_SYMBOL, np.uint64)
    for level in reversed(range(window.bit_length())):
        block_size = 1 << level
        anchors[block_size:] = np.maximum(anchors[block_size:], anchors[:-block_size])
        level_indices = np.flatnonzero((last - first + 1) >> level == 1)
        np.maximum.at(anchors, first[level_indices], priorities[level_indices])
        np.maximum.at(
            anchors, last[level_indices] - block_size + 1, priorities[level_indices]
        )
    return anchors.view(np.int64)
