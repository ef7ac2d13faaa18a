"""Prefix filtering: find each document's rarest shingles to generate candidates for a similarity join.

Under any global ordering of shingles, two sets with similarity ``t`` share a shingle among the first
``n - ceil(t * n) + 1`` of each. When ordered rarest first, the prefix shingles of most documents are unique in the
corpus, and those of the rest occur only in their near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from yearbook.llm.arrays import (
    hash_bucket,
    from_blobs,
    mix64,
    lengths_to_offsets,
    pack_by_bucket,
    concat_ranges,
    run_offsets,
    stable_argsort,
)
from yearbook.llm.frames import estimate_num_partitions
from yearbook.llm.words import chunk_batches, compute_shingle_sets

TEXT_BYTES_PER_BUCKET = 10 << 20

# To avoid skew, shingles this frequent are spread over all buckets instead of being counted in one. The hot list is
# broadcast, so its size is capped; a shingle left off the list is counted normally, with the same result.
HOT_SHINGLE_MIN_COUNT = 1000
MAX_HOT_SHINGLES = 1 << 20

# If this bit is set, the key is a truncated shingle hash. Otherwise it is an index into the hot shingle list.
_COUNTED_FLAG = np.uint32(1 << 31)

# A rank packs a frequency class above a 56-bit shingle id. Class 0 holds a count of unique shingles instead.
_CLASS_SHIFT = 56
_HOT_CLASS = 127


def find_rarest_shingles(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``least_overlap`` and ``rarest`` for each document that has shingles.

    ``least_overlap`` is the minimum overlap required for a match. Any two documents that meet ``threshold`` share a
    value in ``rarest``, which is empty if a document has too many unique shingles to match any other. Shingles are
    shuffled as 32-bit keys within their bucket; a collision overestimates a shingle's frequency, which can cause
    false positives but never false negatives.
    """
    num_buckets = estimate_num_partitions(texts, TEXT_BYTES_PER_BUCKET)
    hot_shingles_bc = texts.sparkSession.sparkContext.broadcast(
        _find_hot_shingles(texts, width)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_shingles = pd.Index(hot_shingles_bc.value)
        return (
            _build_postings(chunk, width, hot_shingles, num_buckets)
            for chunk in chunk_batches(batches)
        )

    def rank_bucket(postings: pa.Table) -> pa.Table:
        return _rank_shingles(postings, num_buckets)

    def select_prefixes(ranks: pa.Table) -> pa.Table:
        return _select_rarest(ranks, threshold)

    by_shingle = texts.mapInArrow(
        emit_postings, "bucket int, keys binary, owners binary"
    ).groupBy("bucket")
    by_document = by_shingle.applyInArrow(
        rank_bucket, "bucket int, ranks binary, owners binary"
    ).groupBy("bucket")
    return by_document.applyInArrow(
        select_prefixes,
        "doc_id long, n_shingles long, least_overlap long, rarest array<long>",
    )


def _find_hot_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """Return the shingles that repeat most often within chunks, in ascending order of frequency."""

    def count_repeated_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            shingles, counts = np.unique(
                compute_shingle_sets(chunk["text"], width)[0], return_counts=True
            )
            yield pa.record_batch(
                {
                    "shingle": shingles[counts > 1].view(np.int64),
                    "seen": counts[counts > 1],
                }
            )

    shingle_counts = (
        texts.mapInArrow(count_repeated_shingles, "shingle long, seen long")
        .groupBy("shingle")
        .agg(F.sum("seen").alias("seen"))
    )
    top_shingles = (
        shingle_counts.where(col("seen") >= HOT_SHINGLE_MIN_COUNT)
        .orderBy(desc("seen"), "shingle")
        .limit(MAX_HOT_SHINGLES)
    )
    return top_shingles.toArrow()["shingle"].to_numpy().view(np.uint64)[::-1]


def _build_postings(
    chunk: pa.RecordBatch, width: int, hot_shingles: pd.Index, num_buckets: int
) -> pa.RecordBatch:
    shingles, offsets = compute_shingle_sets(chunk["text"], width)
    doc_ids = np.repeat(chunk["doc_id"].to_numpy(), np.diff(offsets))
    hot_indices = hot_shingles.get_indexer(shingles)
    keys = np.where(
        hot_indices < 0,
        shingles.astype(np.uint32) | _COUNTED_FLAG,
        hot_indices.astype(np.uint32),
    )
    return pack_by_bucket(
        hash_bucket(
            np.where(hot_indices < 0, shingles, doc_ids.view(np.uint64)), num_buckets
        ),
        keys=keys,
        owners=doc_ids,
    )


def _rank_shingles(postings: pa.Table, num_buckets: int) -> pa.Table:
    """Count the shingles in one bucket and emit each document's shared shingle ranks and unique shingle count."""
    keys = from_blobs(postings["keys"], np.uint32)
    doc_ids = from_blobs(postings["owners"], np.int64)
    order = stable_argsort(keys)
    run_lengths = np.diff(run_offsets(keys[order]))
    counts = np.empty(len(keys), np.int32)
    counts[order] = np.repeat(run_lengths, run_lengths)
    is_unique = (counts == 1) & (keys >= _COUNTED_FLAG)

    unique_shingle_doc_ids = doc_ids[is_unique]
    doc_offsets = run_offsets(unique_shingle_doc_ids)

    keys = keys[~is_unique].astype(np.uint64)
    counts = counts[~is_unique]
    shingle_ids = (
        mix64(keys | np.uint64(postings["bucket"][0].as_py() << 32))
        >> 64 - _CLASS_SHIFT
    )
    counted_ranks = (4 * np.log2(counts)).astype(
        np.uint64
    ) << _CLASS_SHIFT | shingle_ids
    shared_ranks = np.where(
        keys >= _COUNTED_FLAG,
        counted_ranks,
        np.uint64(_HOT_CLASS << _CLASS_SHIFT) | keys,
    )

    ranks = np.concatenate([np.diff(doc_offsets), shared_ranks.view(np.int64)])
    doc_ids = np.concatenate(
        [unique_shingle_doc_ids[doc_offsets[:-1]], doc_ids[~is_unique]]
    )
    return pa.table(
        pack_by_bucket(hash_bucket(doc_ids, num_buckets), ranks=ranks, owners=doc_ids)
    )


def _select_rarest(rank_table: pa.Table, threshold: Fraction) -> pa.Table:
    ranks = from_blobs(rank_table["ranks"], np.int64)
    doc_indices, doc_ids = pd.factorize(from_blobs(rank_table["owners"], np.int64))
    is_count = ranks >> _CLASS_SHIFT == 0
    unique_counts = np.bincount(
        doc_indices[is_count], ranks[is_count], len(doc_ids)
    ).astype(np.int64)
    shared_counts = np.bincount(doc_indices[~is_count], minlength=len(doc_ids))
    sizes = unique_counts + shared_counts
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = np.maximum(shared_counts - min_overlap + 1, 0)

    is_candidate = ~is_count & (prefix_lengths[doc_indices] > 0)
    ranks = ranks[is_candidate]
    doc_indices = doc_indices[is_candidate]
    starts = lengths_to_offsets(np.where(prefix_lengths > 0, shared_counts, 0))[:-1]
    rarest = ranks[
        np.lexsort((ranks, doc_indices))[concat_ranges(starts, prefix_lengths)]
    ]
    prefixes = pa.ListArray.from_arrays(
        lengths_to_offsets(prefix_lengths).astype(np.int32), rarest
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_shingles": sizes,
            "least_overlap": min_overlap,
            "rarest": prefixes,
        }
    )
