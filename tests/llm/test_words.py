from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import ascii_lower, split
from yearbook.llm import words as words_module
from yearbook.llm.arrays import from_blobs, pack_by_bucket
from yearbook.llm.words import TokenizedTexts, chunk_slices, compute_shingle_sets

TEXTS = st.lists(
    st.none() | st.text("aaaaaaaAbZ@[é\x00\x08\x0e  \t\n\r", max_size=60), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_match_only_for_equal_words(texts):
    words = TokenizedTexts.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split(text)]
    assert words.counts.tolist() == [len(split(text)) for text in texts]
    assert [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@settings(deadline=None)
@given(
    st.lists(st.text("aAb  ", max_size=24), min_size=2, max_size=2), st.integers(1, 4)
)
def test_shingle_set_overlap_matches_word_ngram_overlap(texts, width):
    def expected_ngrams(text):
        words = split(ascii_lower(text))
        return {
            tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
        } - {()}

    shingles, offsets = compute_shingle_sets(pa.array(texts), width)
    assert np.diff(offsets).tolist() == [len(expected_ngrams(text)) for text in texts]
    assert len(set(shingles.tolist())) == len(
        expected_ngrams(texts[0]) | expected_ngrams(texts[1])
    )


def test_chunks_cover_all_rows_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(words_module, "CHUNK_BYTES", 10)
    texts = pa.array(["abcd", None, "x" * 30, "", "abcdefg", "z"])
    assert [(chunk.start, chunk.stop) for chunk in chunk_slices(texts)] == [
        (0, 3),
        (3, 5),
        (5, 6),
    ]
    assert not list(chunk_slices(texts[:0]))


def test_pack_by_bucket_groups_records_by_bucket():
    packed = pack_by_bucket(np.array([7, 2, 7]), values=np.array([-1, 5, 2**40]))
    assert packed["bucket"].to_pylist() == [2, 7]
    assert from_blobs(packed["values"][1:], np.int64).tolist() == [-1, 2**40]
