"""File layout of a token store, and key lookups that do not need a Spark session.

``store.json``
    Store metadata: the token id dtype, the number of index partitions, and each shard's starting token offset.
    Written last, so its presence marks the store as complete.
``shards/NNNNNNNN.ids``
    Raw little-endian token ids with no delimiters. Reading the shards in name order gives the corpus in key order.
``index/NNNNNNNN.mph``
    Index of the keys that hash to this partition: an 8-byte length prefix, a minimal perfect hash of that length, and
    one ``INDEX_RECORD_DTYPE`` record per slot. Keys are not stored; the record's fingerprint rejects unknown keys.
"""

from __future__ import annotations

import contextlib
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from yearbook.llm.arrays import hash_bucket
from yearbook.llm.perfect_hash import PerfectHash, hash_keys

INDEX_RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i8"), ("offset", "<i8"), ("n_tokens", "<i8")]
)

# Negative because the perfect hash levels use seeds from 0 upward.
_FINGERPRINT_SEED, _PART_SEED = -1, -2


def assign_index_partition(
    doc_ids: np.ndarray, copies: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Return the index partition for each key."""
    return hash_bucket(hash_keys(doc_ids, copies, _PART_SEED), num_partitions)


@dataclass(frozen=True)
class StoreFolder:
    """Root directory of a store, as a URI accessible to the executors."""

    uri: str

    def create_shard(
        self, shard: int
    ) -> contextlib.AbstractContextManager[pa.NativeFile]:
        return self.create(f"shards/{shard:08d}.ids")

    def open_shard(self, shard: int) -> pa.NativeFile:
        return self.open(f"shards/{shard:08d}.ids")

    def write_index(self, partition: int, entries: pa.Table) -> None:
        """Write an index partition from rows of ``doc_id``, ``copy``, ``shard``, ``offset`` and ``n_tokens``."""
        keys = entries["doc_id"].to_numpy(), entries["copy"].to_numpy()
        perfect_hash = PerfectHash.build(*keys)
        slots = perfect_hash.slots(*keys)
        records = np.zeros(len(entries), INDEX_RECORD_DTYPE)
        records["fingerprint"][slots] = hash_keys(*keys, _FINGERPRINT_SEED)
        for name in INDEX_RECORD_DTYPE.names[1:]:
            records[name][slots] = entries[name].to_numpy()
        header = perfect_hash.to_bytes()
        with self.create(f"index/{partition:08d}.mph") as file:
            file.write(len(header).to_bytes(8, "little") + header + records.tobytes())

    def open_index(self, partition: int) -> pa.NativeFile:
        return self.open(f"index/{partition:08d}.mph")

    @contextlib.contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it on success, so failed or duplicate task attempts are safe."""
        file_system, path = FileSystem.from_uri(f"{self.uri}/{name}")
        parent = path.rpartition("/")[0]
        file_system.create_dir(parent)
        temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
        with file_system.open_output_stream(temp_path, compression=None) as file:
            yield file
        file_system.move(temp_path, path)

    def open(self, name: str) -> pa.NativeFile:
        file_system, path = FileSystem.from_uri(f"{self.uri}/{name}")
        return file_system.open_input_file(path)


class IndexPartition:
    """Reader for one index partition. Only its perfect hash, about four bits per key, is held in memory."""

    def __init__(self, folder: StoreFolder, partition: int):
        self._folder, self._part = folder, partition
        with folder.open_index(partition) as file:
            header_size = int.from_bytes(file.read(8), "little")
            self._hash = PerfectHash.from_bytes(file.read(header_size))
            self._records_from = 8 + header_size

    def find(
        self, doc_ids: np.ndarray, copies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the input indices of the keys found in the store, and their records, using a single read."""
        slots = self._hash.slots(doc_ids, copies)
        indices = np.flatnonzero(slots >= 0)
        if not len(indices):
            return indices, np.empty(0, INDEX_RECORD_DTYPE)
        min_slot = slots[indices].min()
        max_slot = slots[indices].max()
        with self._folder.open_index(self._part) as file:
            data = file.read_at(
                (max_slot + 1 - min_slot) * INDEX_RECORD_DTYPE.itemsize,
                self._records_from + min_slot * INDEX_RECORD_DTYPE.itemsize,
            )
        records = np.frombuffer(data, INDEX_RECORD_DTYPE)[slots[indices] - min_slot]
        is_match = records["fingerprint"] == hash_keys(
            doc_ids[indices], copies[indices], _FINGERPRINT_SEED
        )
        return indices[is_match], records[is_match]


class TokenStore:
    """A fully written token store. ``get`` costs one index read and one shard read, regardless of store size."""

    def __init__(
        self,
        folder: StoreFolder,
        id_type: str,
        index_parts: int,
        shard_starts: list[int],
    ):
        self.folder = folder
        self.id_type = id_type
        self.index_parts = index_parts
        self.shard_starts = shard_starts
        self._parts: dict[int, IndexPartition] = {}

    @classmethod
    def open(cls, uri: str) -> TokenStore:
        """Open the store at a URI or an absolute path."""
        folder = StoreFolder(uri)
        with folder.open("store.json") as file:
            return cls(folder, **json.loads(file.read()))

    def publish(self) -> None:
        metadata = {
            "id_type": self.id_type,
            "index_parts": self.index_parts,
            "shard_starts": self.shard_starts,
        }
        with self.folder.create("store.json") as file:
            file.write(json.dumps(metadata).encode())

    def get(self, doc_id: int, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, including the end token, or ``None`` if the key is not found."""
        key = np.array([doc_id]), np.array([copy])
        partition = int(assign_index_partition(*key, self.index_parts)[0])
        if partition not in self._parts:
            self._parts[partition] = IndexPartition(self.folder, partition)
        _, records = self._parts[partition].find(*key)
        return (
            self.read(*records[["shard", "offset", "n_tokens"]][0].tolist())
            if len(records)
            else None
        )

    def read(self, shard: int, offset: int, count: int) -> np.ndarray:
        """Read ``count`` token ids from a shard, starting at token ``offset``."""
        itemsize = np.dtype(self.id_type).itemsize
        with self.folder.open_shard(shard) as file:
            return np.frombuffer(
                file.read_at(count * itemsize, offset * itemsize), self.id_type, count
            )
