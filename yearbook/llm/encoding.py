"""Batch encoding of texts to token ids with the ``tokenizers`` library."""

from __future__ import annotations

import itertools
import json
import os
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from yearbook.llm.arrays import (
    ArrowColumn,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    translate_bytes,
)

MAX_CACHE_BYTES = 24 << 20

# Character classes by leading UTF-8 byte. Non-ASCII whitespace starts with C2, E1, E2 or E3.
_MAYBE_BLANK, _FOREIGN, _PUNCTUATION, _ALPHANUMERIC = range(4)
_LEADING_BYTE_CLASSES = {
    **dict.fromkeys([*range(0xC3, 0xE1), *range(0xE4, 0xF5)], _FOREIGN),
    **dict.fromkeys(string.punctuation.encode(), _PUNCTUATION),
    **dict.fromkeys((string.ascii_letters + string.digits).encode(), _ALPHANUMERIC),
}

# A byte-level vocabulary maps printable Latin-1 bytes to themselves, and the rest to code points from U+0100 up.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_LEVEL_ALPHABET = "".join(
    chr(0x100 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)

_LATIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ž]+$"


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A plain byte-level tokenizer has guaranteed token boundaries at most spaces, newlines and punctuation marks. Texts
    are split at these boundaries and each distinct piece is encoded once and cached, which is many times faster
    because words repeat. Any other tokenizer encodes whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._by_pieces = _is_plain_byte_level(config)
        # Added tokens are matched first, so never split at punctuation that occurs inside one.
        reserved_chars = "".join(
            token["content"][1:] for token in config["added_tokens"]
        )
        byte_classes = _LEADING_BYTE_CLASSES | {
            ord(char): _FOREIGN for char in string.punctuation if char in reserved_chars
        }
        self._byte_kinds = bytes(
            byte_classes.get(byte, _MAYBE_BLANK) for byte in range(256)
        )
        self._forget()

    def encode(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their offsets. Null text produces no tokens."""
        if not self._by_pieces:
            ids, counts = _flatten_ids(self._encode_texts(texts.fill_null("")))
            return ids, lengths_to_offsets(counts)
        data, text_offsets = flatten_bytes(texts)
        piece_offsets = self._cuts(data, text_offsets)
        pieces = pa.Array.from_buffers(
            pa.large_string(),
            len(piece_offsets) - 1,
            [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)],
        )
        dict_encoded = pieces.dictionary_encode()
        cache_indices = self._places(dict_encoded.dictionary)
        dict_indices = dict_encoded.indices.to_numpy().astype(np.intp)
        starts = lengths_to_offsets(self._counts)[cache_indices][dict_indices]
        counts = self._counts[cache_indices][dict_indices]
        return (
            self._ids[concat_ranges(starts, counts)],
            lengths_to_offsets(counts)[np.searchsorted(piece_offsets, text_offsets)],
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Find split offsets: before a word's leading space, between a word and punctuation, and after a lone newline."""
        classes = translate_bytes(data, self._byte_kinds)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & (classes[1:] != _MAYBE_BLANK)
        is_boundary[1:-1] |= (classes[:-1] == _ALPHANUMERIC) & (
            classes[1:] == _PUNCTUATION
        )
        is_boundary[2:-1] |= (
            (classes[:-2] != _MAYBE_BLANK)
            & (data[1:-1] == ord("\n"))
            & (classes[2:] != _MAYBE_BLANK)
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct piece, encoding and caching any that are missing."""
        if self._known.nbytes > MAX_CACHE_BYTES:
            self._forget()
        # Build the hash table from the batch and probe it with the cached pieces, which keeps the table small.
        matches = pc.index_in(self._known, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        is_word = pc.match_substring_regex(
            pieces.take(misses), _LATIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        for indices, encode in (
            (misses[is_word], self._encode_words),
            (misses[~is_word], self._encode_texts),
        ):
            cache_indices[indices] = len(self._known) + np.arange(len(indices))
            ids, counts = _flatten_ids(encode(pieces.take(indices)))
            self._known = pa.concat_arrays([self._known, pieces.take(indices)])
            self._ids, self._counts = np.concatenate([self._ids, ids]), np.concatenate(
                [self._counts, counts]
            )
        return cache_indices

    def _encode_texts(self, texts: ArrowColumn) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                _to_string_list(texts), add_special_tokens=False
            )
        ]

    def _encode_words(self, words: pa.Array) -> list[list[int]]:
        """Encode single words directly with the tokenizer's model, since they need no pre-tokenization."""
        byte_level_text = (
            "".join(f"{word}!" for word in _to_string_list(words))
            .encode()
            .decode("latin-1")
            .translate(_BYTE_LEVEL_ALPHABET)
        )
        return [
            [token.id for token in tokens]
            for tokens in map(
                self._tokenizer.model.tokenize, byte_level_text.split("!")[:-1]
            )
        ]

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._ids, self._counts = _flatten_ids([])


def _to_string_list(texts: ArrowColumn) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


def _flatten_ids(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(itertools.chain.from_iterable(id_lists), np.uint32), np.fromiter(
        map(len, id_lists), np.int64
    )


def _is_plain_byte_level(config: dict) -> bool:
    def requires_full_text(token: dict) -> bool:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return bool(
            is_context_sensitive
            or re.search(rf"\s|{_LATIN_WORD_PATTERN}", token["content"])
        )

    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["model"].get("dropout")
        and not any(map(requires_full_text, config["added_tokens"]))
    )
