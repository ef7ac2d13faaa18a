"""Executor-side NumPy helpers for hashing, ragged arrays and packing records for a shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

ArrowColumn = pa.Array | pa.ChunkedArray


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def hash_bucket(values: np.ndarray, num_buckets: int) -> np.ndarray:
    """Hash each value to a uniformly distributed bucket ID in ``[0, num_buckets)``."""
    return ((mix64(values) >> 32) * np.uint64(num_buckets) >> 32).astype(np.int32)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative 32-bit keys. Sorting packed (key, index) pairs is much faster."""
    packed_keys = keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    packed_keys.sort()
    return (packed_keys & 0xFFFFFFFF).view(np.int64)


def translate_bytes(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table. NumPy indexing would first upcast every byte to 64 bits."""
    return np.frombuffer(data.tobytes().translate(lookup_table), np.uint8)


def flatten_bytes(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary column, treating nulls as empty."""
    values = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize ``values`` to a binary column with one row per slice delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_blobs(column: ArrowColumn, dtype: type) -> np.ndarray:
    """Deserialize a column produced by ``to_blobs`` or ``pack_by_bucket`` into one flat array."""
    return flatten_bytes(column)[0].view(dtype)


def pack_by_bucket(bucket_ids: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row per bucket, with one blob per field.

    Per-word records are too small to shuffle as individual Spark rows: row overhead would be several times the payload.
    """
    sort_indices = stable_argsort(bucket_ids)
    offsets = run_offsets(bucket_ids[sort_indices])
    blobs = {
        name: to_blobs(values[sort_indices], offsets) for name, values in fields.items()
    }
    return pa.record_batch(
        {
            "bucket": pa.array(bucket_ids[sort_indices[offsets[:-1]]], pa.int32()),
            **blobs,
        }
    )
