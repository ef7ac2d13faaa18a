"""Language-agnostic statistics that distinguish prose from low-quality text, vectorized over a batch of texts."""

from __future__ import annotations

import string

import numpy as np

from yearbook.llm.arrays import (
    ArrowColumn,
    mix64,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    translate_bytes,
)
from yearbook.llm.words import TokenizedTexts, chunk_slices, hash_spans

# Byte classes whose fraction of each text is measured. All other bytes count as symbols.
_BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "full_stop": b".",
    "pause": b",;:'\"()-",
    "exclamation": b"!?",
    "non_ascii": bytes(range(0x80, 0x100)),
}
_BYTE_CLASS_NAMES = (*_BYTE_CLASSES, "symbol")
_CLASS_BY_BYTE = {
    byte: class_id
    for class_id, members in enumerate(_BYTE_CLASSES.values())
    for byte in members
}
_BYTE_CLASS_TABLE = bytes(
    _CLASS_BY_BYTE.get(byte, len(_BYTE_CLASSES)) for byte in range(256)
)

STATISTIC_NAMES = (
    *(f"{class_name}_share" for class_name in _BYTE_CLASS_NAMES),
    "n_words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "capitalised_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_trigram_share",
    "top_trigram_share",
    "words_per_line",
    "finished_line_share",
    "distinct_line_share",
    "top_line_share",
)


def text_statistics(texts: ArrowColumn) -> np.ndarray:
    """Return one row per text, with columns in ``STATISTIC_NAMES`` order. Null or empty text gives all zeros."""
    chunk_stats = [
        _compute_statistics(TokenizedTexts.of(texts[rows]))
        for rows in chunk_slices(texts)
    ]
    return np.concatenate(
        [np.empty((0, len(STATISTIC_NAMES)), np.float32), *chunk_stats]
    )


def _compute_statistics(words: TokenizedTexts) -> np.ndarray:
    hashes = words.hashes()
    columns = {
        **_byte_statistics(words),
        **_word_statistics(words, hashes),
        **_line_statistics(words, hashes),
    }
    return np.column_stack([columns[name] for name in STATISTIC_NAMES]).astype(
        np.float32
    )


def _byte_statistics(words: TokenizedTexts) -> dict[str, np.ndarray]:
    sizes = np.diff(words.text_offsets)
    num_classes = len(_BYTE_CLASS_NAMES)
    bin_indices = np.repeat(np.arange(len(sizes)) * num_classes, sizes)
    bin_indices += translate_bytes(words.data, _BYTE_CLASS_TABLE)
    counts = np.bincount(bin_indices, minlength=len(sizes) * num_classes).reshape(
        -1, num_classes
    )
    return {
        f"{class_name}_share": _safe_ratio(count, sizes)
        for class_name, count in zip(_BYTE_CLASS_NAMES, counts.T)
    }


def _word_statistics(
    words: TokenizedTexts, hashes: np.ndarray
) -> dict[str, np.ndarray]:
    text_indices = offsets_to_parent_indices(words.offsets)
    lengths = words.ends - words.starts
    counts = words.counts
    trigram_starts = concat_ranges(words.offsets[:-1], np.maximum(counts - 2, 0))

    def mean_by_text(values: np.ndarray) -> np.ndarray:
        return _safe_ratio(np.bincount(text_indices, values, len(counts)), counts)

    return {
        "n_words": counts,
        "mean_word_length": mean_by_text(lengths),
        "short_word_share": mean_by_text(lengths <= 3),
        "long_word_share": mean_by_text(lengths >= 15),
        "capitalised_word_share": mean_by_text(
            words.data[words.starts] - ord("A") < 26
        ),
        **_repetition_statistics("word", mix64(hashes), text_indices, len(counts)),
        **_repetition_statistics(
            "trigram",
            hash_spans(hashes, trigram_starts, trigram_starts + 3),
            text_indices[trigram_starts],
            len(counts),
        ),
    }


def _line_statistics(
    words: TokenizedTexts, hashes: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute line-level statistics, ignoring blank lines."""
    offsets = np.union1d(
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n"))),
        words.offsets,
    )
    line_starts = offsets[:-1]
    line_ends = offsets[1:]
    num_texts = len(words.counts)
    text_indices = np.searchsorted(words.offsets, line_starts, side="right") - 1
    line_counts = np.bincount(text_indices, minlength=num_texts)
    has_terminal_punctuation = np.isin(
        words.data[words.ends[line_ends - 1] - 1], list(b".!?\"'")
    )
    return {
        "words_per_line": _safe_ratio(words.counts, line_counts),
        "finished_line_share": _safe_ratio(
            np.bincount(text_indices, has_terminal_punctuation, num_texts), line_counts
        ),
        **_repetition_statistics(
            "line", hash_spans(hashes, line_starts, line_ends), text_indices, num_texts
        ),
    }


def _repetition_statistics(
    unit: str, hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> dict[str, np.ndarray]:
    """Return each text's fraction of distinct units and the relative frequency of its most common unit."""
    sorted_keys = np.sort(text_indices << 40 | (hashes >> 24).view(np.int64))
    offsets = run_offsets(sorted_keys)
    run_text_indices = sorted_keys[offsets[:-1]] >> 40
    top_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(top_counts, run_text_indices, np.diff(offsets))
    counts = np.bincount(text_indices, minlength=num_texts)
    distinct_counts = np.bincount(run_text_indices, minlength=num_texts)
    return {
        f"distinct_{unit}_share": _safe_ratio(distinct_counts, counts),
        f"top_{unit}_share": _safe_ratio(top_counts, counts),
    }


def _safe_ratio(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    return numerators / np.maximum(denominators, 1)
