"""Assign documents to shards with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and the shards take turns claiming the
next free slot in their permutation. This balances the shards as evenly as possible, and adding or removing a shard
reassigns few other slots. A document is assigned to the shard that owns the slot its key hashes to.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

# The lookup table is broadcast, so its size is capped. 100 slots per shard keep the imbalance within 1%.
MAX_SLOTS = 2_000_000


@dataclass(frozen=True)
class ShardTable:
    """Lookup table that maps each slot to a shard."""

    owners: tuple[int, ...]

    @classmethod
    def fill(
        cls, shards: Iterable[int] | Mapping[int, float], slots: int = 65_537
    ) -> ShardTable:
        """Distribute a prime number of ``slots`` across shard ids, in proportion to their weights if given.

        Keep ``slots`` constant when the shards change: resizing the table remaps every key.
        """
        weights = (
            dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1.0)
        )
        if not weights or not all(weight > 0 for weight in weights.values()):
            raise ValueError(
                "There must be at least one shard, and every weight must be positive"
            )
        if not (len(weights) <= slots <= MAX_SLOTS and _is_prime(slots)):
            raise ValueError(
                f"slots must be a prime between the number of shards and {MAX_SLOTS}"
            )
        owners: list[int | None] = [None] * slots
        permutations = {shard: _slot_permutation(shard, slots) for shard in weights}
        heap = sorted((1 / weight, shard, 1) for shard, weight in weights.items())
        for _ in range(slots):
            _, shard, turn = heap[0]
            owners[
                next(slot for slot in permutations[shard] if owners[slot] is None)
            ] = shard
            heapq.heapreplace(heap, ((turn + 1) / weights[shard], shard, turn + 1))
        return cls(tuple(owners))

    def moved_share(self, other: ShardTable) -> float:
        """Return the fraction of keys reassigned when ``other``, a table of the same size, replaces this one."""
        return sum(
            old != new for old, new in zip(self.owners, other.owners, strict=True)
        ) / len(self.owners)


def assign_shards(docs: DataFrame, table: ShardTable, key: str = "doc_id") -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle, replacing any existing columns with those names.

    The key is cast to string before hashing, so its type does not matter. Rows with equal keys, including duplicate
    rows and null keys, are all kept and assigned to the same shard.
    """
    num_slots = len(table.owners)
    lookup = pa.table(
        {
            "slot": pa.array(range(num_slots), pa.int32()),
            "shard": pa.array(table.owners, pa.int32()),
        }
    )
    slot_df = docs.withColumn(
        "slot", pmod(xxhash64(col(key).cast("string")), lit(num_slots)).cast("int")
    )
    slot_df = slot_df.drop("shard")
    return slot_df.join(
        broadcast(docs.sparkSession.createDataFrame(lookup)), "slot"
    ).select(slot_df["*"], "shard")


def write_shards(
    docs: DataFrame, table: ShardTable, output_dir: str, key: str = "doc_id"
) -> DataFrame:
    """Write the output of ``assign_shards`` as Parquet under ``output_dir/shard=N`` and read it back.

    ``output_dir`` must not exist. A large shard, such as one with a hot key, is written by multiple tasks.
    """
    sharded_df = assign_shards(docs, table, key)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def _slot_permutation(shard: int, num_slots: int) -> Iterator[int]:
    """Return a slot permutation seeded only by the shard id. The size is prime, so any step visits every slot."""
    seed = int.from_bytes(hashlib.blake2b(str(shard).encode(), digest_size=16).digest())
    offset = seed % num_slots
    step = seed // num_slots % (num_slots - 1) + 1
    return ((offset + i * step) % num_slots for i in range(num_slots))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )
