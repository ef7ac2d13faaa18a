"""Substring deduplication: remove long passages that already appear in an earlier document.

1. Recompression assigns each window of words an anchor symbol that identical windows share (``recompression``).
2. Anchors are counted across the corpus. Only windows whose anchor occurs in multiple documents can be duplicates.
3. Candidates are verified by a fingerprint of the full window, and kept only in the smallest ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct, when

from yearbook.llm.arrays import (
    hash_bucket,
    from_blobs,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_by_bucket,
    concat_ranges,
    run_offsets,
    to_blobs,
)
from yearbook.llm.frames import Stage, deduplicate_by_doc_id, staging, select_texts
from yearbook.llm.recompression import NO_SYMBOL, window_anchors
from yearbook.llm.words import TokenizedTexts, chunk_batches, hash_spans
from yearbook.operators.groups import salted_join
from yearbook.session import get_shuffle_partitions
from yearbook.storage import materialize

WINDOWS_PER_BUCKET = 1_000_000

# Windows are bucketed by anchor for verification. Hot anchors with more windows than this are bucketed by fingerprint.
CROWDED_ANCHOR = 10_000

_SPANS_SCHEMA = "doc_id long, start int, end int"
_PACKED_SCHEMA = (
    "bucket int, fingerprints binary, doc_ids binary, starts binary, ends binary"
)
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, rounds: int = 4
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also appears in a document with a smaller id.

    Returns one row per document: ``doc_id``, the remaining ``text``, ``n_words`` (before removal), ``n_removed`` and
    ``removed``, the removed word ranges (zero-based, end exclusive). Whitespace after a removed span is removed too;
    all other text is unchanged. The number of recompression ``rounds`` only affects performance.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalization. Windows are matched against
    the original input, and duplicates within a single document are kept. Null text is returned as an empty string, and
    text shorter than a window is unchanged. Rows with a null id are ignored, and rows are deduplicated by id.
    """
    if window < 1 or rounds < 0:
        raise ValueError("window must be positive, and rounds must not be negative")
    texts = select_texts(deduplicate_by_doc_id(docs))
    with staging(docs.sparkSession, "substring_dedup") as stage:
        candidates = stage(
            _filter_shared_runs(stage(_build_anchor_runs(texts, window, rounds)), stage)
        )
        spans = _find_duplicate_spans(texts, candidates, window, stage)
        spans_by_doc = materialize(
            spans.groupBy("doc_id").agg(
                collect_list(struct("start", "end")).alias("spans")
            )
        )
    return texts.join(spans_by_doc, "doc_id", "left").mapInArrow(
        lambda batches: map(_remove_spans, chunk_batches(batches)), _RESULT_SCHEMA
    )


def _build_anchor_runs(texts: DataFrame, window: int, rounds: int) -> DataFrame:
    """Return one row per run of consecutive windows in a document that share an anchor."""

    def compute_runs(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedTexts.of(chunk["text"])
        window_counts = np.maximum(words.counts - window + 1, 0)
        starts = concat_ranges(words.offsets[:-1], window_counts)
        doc_indices = offsets_to_parent_indices(lengths_to_offsets(window_counts))
        anchors = window_anchors(words.hashes(), window, rounds)[starts]
        offsets = run_offsets(anchors, doc_indices)
        run_starts = offsets[:-1]
        doc_indices = doc_indices[offsets[:-1]]
        return pa.record_batch(
            {
                "anchor": anchors[run_starts],
                "doc_id": chunk["doc_id"].to_numpy()[doc_indices],
                "start": (starts[run_starts] - words.offsets[doc_indices]).astype(
                    np.int32
                ),
                "windows": np.diff(offsets).astype(np.int32),
            }
        )

    schema = "anchor long, doc_id long, start int, windows int"
    return texts.mapInArrow(
        lambda batches: map(compute_runs, chunk_batches(batches)), schema
    )


def _filter_shared_runs(runs: DataFrame, stage: Stage) -> DataFrame:
    """Keep the runs whose anchor also occurs in another document. Hot anchors are replaced with ``NO_SYMBOL``."""
    anchor_stats = runs.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
        (F.sum("windows") > CROWDED_ANCHOR).alias("is_crowded"),
    )
    shared_runs = salted_join(
        runs, stage(anchor_stats.filter("is_shared")), ["anchor"], "doc_id"
    )
    anchor = when(col("is_crowded"), NO_SYMBOL).otherwise(col("anchor"))
    return shared_runs.select("doc_id", anchor.alias("anchor"), "start", "windows")


def _find_duplicate_spans(
    texts: DataFrame, candidates: DataFrame, window: int, stage: Stage
) -> DataFrame:
    """Return the word ranges covered by duplicate windows.

    Each chunk is deduplicated map-side first, so a window that appears in much of the corpus is shuffled to its
    bucket once per chunk rather than once per document.
    """
    num_windows = candidates.agg(F.sum("windows")).first()[0] or 0
    num_buckets = max(
        get_shuffle_partitions(texts.sparkSession), num_windows // WINDOWS_PER_BUCKET
    )

    def deduplicate_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            duplicates, originals = _extract_candidate_windows(
                chunk, window, num_buckets
            ).split()
            yield from pa.concat_tables(
                [duplicates.spans(), originals.packed()], promote_options="default"
            ).to_batches()

    def verify_bucket(bucket: pa.Table) -> pa.Table:
        return _Windows.unpacked(bucket).split()[0].spans()

    runs_by_doc = candidates.groupBy("doc_id").agg(
        collect_list(struct("anchor", "start", "windows")).alias("stretches")
    )
    chunk_results = stage(
        texts.join(runs_by_doc, "doc_id").mapInArrow(
            deduplicate_chunks, f"{_SPANS_SCHEMA}, {_PACKED_SCHEMA}"
        )
    )
    local_spans = chunk_results.filter(col("bucket").isNull()).select(
        "doc_id", "start", "end"
    )
    pending_windows = chunk_results.filter(col("bucket").isNotNull()).drop(
        *local_spans.columns
    )
    return local_spans.unionByName(
        pending_windows.groupBy("bucket").applyInArrow(verify_bucket, _SPANS_SCHEMA)
    )


@dataclass(frozen=True)
class _Windows:
    """Window occurrences in columnar form. Each covers the words from ``start`` to ``end`` of a document."""

    buckets: np.ndarray
    fingerprints: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def unpacked(cls, table: pa.Table) -> _Windows:
        fingerprints = from_blobs(table["fingerprints"], np.uint64)
        return cls(
            np.full(len(fingerprints), table["bucket"][0].as_py(), np.int32),
            fingerprints,
            from_blobs(table["doc_ids"], np.int64),
            from_blobs(table["starts"], np.int32),
            from_blobs(table["ends"], np.int32),
        )

    def packed(self) -> pa.Table:
        """Pack into rows for a shuffle, merging overlapping occurrences of the same window (as in periodic text)."""
        merged = self._take(np.lexsort((self.starts, self.fingerprints)))
        merged = merged._joined(run_offsets(merged.fingerprints))._in_reading_order()
        fields = {
            name: getattr(merged, name)
            for name in ("fingerprints", "doc_ids", "starts", "ends")
        }
        return pa.table(pack_by_bucket(merged.buckets, **fields))

    def split(self) -> tuple[_Windows, _Windows]:
        """Split into duplicates (windows that also occur in a document with a smaller id) and originals."""
        unique_fingerprints, inverse = np.unique(self.fingerprints, return_inverse=True)
        min_doc_ids = np.full(len(unique_fingerprints), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, inverse, self.doc_ids)
        is_duplicate = self.doc_ids > min_doc_ids[inverse]
        return self._take(is_duplicate), self._take(~is_duplicate)

    def spans(self) -> pa.Table:
        """Return the merged word ranges that the occurrences cover in each document."""
        ordered = self._in_reading_order()
        merged = ordered._joined(run_offsets(ordered.doc_ids))
        return pa.table(
            {"doc_id": merged.doc_ids, "start": merged.starts, "end": merged.ends}
        )

    def _take(self, rows: np.ndarray) -> _Windows:
        return _Windows(*(column[rows] for column in vars(self).values()))

    def _in_reading_order(self) -> _Windows:
        return self._take(np.lexsort((self.starts, self.doc_ids)))

    def _joined(self, group_offsets: np.ndarray) -> _Windows:
        first_indices, ends = _merge_intervals(
            offsets_to_parent_indices(group_offsets), self.starts, self.ends
        )
        return replace(self._take(first_indices), ends=ends)


def _merge_intervals(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals sorted by group and start. Returns each result's first index and end."""
    running_max_end = np.maximum.accumulate((groups << 32) + ends)
    first_indices = np.flatnonzero(
        (groups << 32) + starts > np.insert(running_max_end, 0, -1)[:-1]
    )
    return first_indices, np.maximum.reduceat(ends, first_indices)


def _extract_candidate_windows(
    chunk: pa.RecordBatch, window: int, num_buckets: int
) -> _Windows:
    words = TokenizedTexts.of(chunk["text"])
    anchors, run_starts, run_lengths = (
        field.to_numpy() for field in chunk["stretches"].flatten().flatten()
    )
    doc_indices = np.repeat(_list_parent_indices(chunk["stretches"]), run_lengths)
    anchors = np.repeat(anchors, run_lengths).view(np.uint64)
    starts = concat_ranges(run_starts, run_lengths).astype(np.int32)
    positions = words.offsets[doc_indices] + starts
    fingerprints = hash_spans(words.hashes(), positions, positions + window)
    buckets = hash_bucket(
        np.where(anchors == NO_SYMBOL, fingerprints, anchors), num_buckets
    )
    return _Windows(
        buckets,
        fingerprints,
        chunk["doc_id"].to_numpy()[doc_indices],
        starts,
        starts + window,
    )


def _list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    return offsets_to_parent_indices(
        lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    )


def _remove_spans(chunk: pa.RecordBatch) -> pa.RecordBatch:
    words, doc_indices = TokenizedTexts.of(chunk["text"]), _list_parent_indices(
        chunk["spans"]
    )
    starts, ends = (field.to_numpy() for field in chunk["spans"].flatten().flatten())
    order = np.lexsort((starts, doc_indices))
    first_indices, ends = _merge_intervals(doc_indices, starts[order], ends[order])
    doc_indices, starts = doc_indices[first_indices], starts[order[first_indices]]

    byte_starts = words.starts[words.offsets[doc_indices] + starts]
    next_word_starts = np.append(words.starts, len(words.data))[
        words.offsets[doc_indices] + ends
    ]
    byte_lengths = (
        np.minimum(next_word_starts, words.text_offsets[doc_indices + 1]) - byte_starts
    )
    remaining_bytes = np.delete(words.data, concat_ranges(byte_starts, byte_lengths))

    def sum_by_doc(values: np.ndarray | None) -> np.ndarray:
        return np.bincount(doc_indices, values, len(chunk)).astype(np.int64)

    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "text": to_blobs(
                remaining_bytes,
                words.text_offsets - lengths_to_offsets(sum_by_doc(byte_lengths)),
            ).view(pa.string()),
            "n_words": words.counts,
            "n_removed": sum_by_doc(ends - starts),
            "removed": pa.ListArray.from_arrays(
                lengths_to_offsets(sum_by_doc(None)).astype(np.int32), spans
            ),
        }
    )
