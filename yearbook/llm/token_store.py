"""Write a corpus as shards of raw token ids with a minimal perfect hash index, and read documents back by key.

See ``token_files`` for the file layout. The key is a ``doc_id`` and a ``copy`` number, so a data mix that repeats
documents can be stored as is.
"""

from __future__ import annotations

import itertools
import math
import os
import urllib.parse
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    sequence,
    sha2,
)
from tokenizers import Tokenizer

from yearbook.errors import UnsafeLocationError
from yearbook.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets, to_blobs
from yearbook.llm.encoding import Encoder
from yearbook.llm.frames import estimate_num_partitions, staging, select_texts
from yearbook.llm.token_files import (
    INDEX_RECORD_DTYPE,
    IndexPartition,
    StoreFolder,
    TokenStore,
    assign_index_partition,
)
from yearbook.llm.words import chunk_batches
from yearbook.operators.groups import with_prefix_sums
from yearbook.session import get_shuffle_partitions
from yearbook.storage import list_names, qualify_path

KEYS_PER_INDEX_PARTITION = 1_000_000

# A bulk lookup reads most of an index partition, so this many Arrow batches of keys are combined into one lookup.
BATCHES_PER_LOOKUP = 100

# Requested documents that start in the same shard range of this many tokens are fetched with a single read.
IDS_PER_READ = 1 << 20

# Copy numbers for one id are generated in blocks of this size, so that separate tasks can explode them.
COPIES_PER_BLOCK = 1000

_INDEX_ENTRY_SCHEMA = "doc_id long, copy long, shard long, offset long, n_tokens long"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def write_token_store(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int = 0,
    text_bytes_per_shard: int = 64 << 20,
) -> TokenStore:
    """Tokenize each text with the given tokenizer, append ``end_id``, and write the token ids in ``doc_id`` order.

    ``output_dir`` must be new or empty, and shared by the executors. Token ids use two bytes if the vocabulary fits,
    otherwise four. Null or empty text is stored as just ``end_id``. Rows with a null ``doc_id`` are ignored. Rows that
    share a ``doc_id`` are all stored, as copies 0, 1, ... ordered by the SHA-256 of their text, and span multiple
    shards if there are many. Empty input produces a valid, empty store.
    """
    spark = docs.sparkSession
    if not 0 <= end_id < 1 << 32:
        raise ValueError("end_id must fit in an unsigned 32-bit integer")
    if list_names(spark, output_dir):
        raise UnsafeLocationError(
            f"A token store needs a folder of its own, but {output_dir} is not empty"
        )
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    id_type = (
        "<u2"
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        < 1 << 16
        else "<u4"
    )
    store_folder = StoreFolder(
        urllib.parse.quote(qualify_path(spark, output_dir), safe="/:@")
    )
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_shard(
            batches, store_folder, Encoder(tokenizer_broadcast.value), end_id, id_type
        )

    texts = select_texts(docs).filter(col("doc_id").isNotNull())
    num_shards = estimate_num_partitions(
        texts, text_bytes_per_shard, at_least=spark.sparkContext.defaultParallelism
    )
    with staging(spark, "token_store") as stage:
        entries = stage(
            _partition_and_sort_by_key(texts, num_shards).mapInArrow(
                write_partition, _INDEX_ENTRY_SCHEMA
            )
        )
        shard_stats = {
            row.shard: row
            for row in entries.groupBy("shard")
            .agg(count("*"), F.sum("n_tokens"))
            .collect()
        }
        num_keys = sum(row[1] for row in shard_stats.values())
        num_partitions = max(
            get_shuffle_partitions(spark),
            math.ceil(num_keys / KEYS_PER_INDEX_PARTITION),
        )
        _write_index(entries, store_folder, num_partitions)
    shard_sizes = (
        shard_stats[shard][2] if shard in shard_stats else 0
        for shard in range(max(shard_stats, default=-1) + 1)
    )
    store = TokenStore(
        store_folder,
        id_type,
        num_partitions,
        list(itertools.accumulate(shard_sizes, initial=0)),
    )
    store.publish()
    return store


def read_tokens(keys: DataFrame, store: TokenStore) -> DataFrame:
    """Look up ``keys`` (``doc_id`` and ``copy``) in the index and read their token ids from the shards.

    Returns ``doc_id``, ``copy``, ``start`` (the global token offset), ``n_tokens``, ``shard`` and ``ids`` (packed
    little-endian unsigned 32-bit integers). Null and unknown keys are dropped, and duplicate keys return one row.
    """
    distinct_keys = (
        keys.select(col("doc_id").cast("long"), col("copy").cast("long"))
        .dropna()
        .distinct()
    )
    partitioned_keys = (
        _with_index_partition(distinct_keys, store.index_parts)
        .repartition("part")
        .sortWithinPartitions("part")
    )
    entries = partitioned_keys.mapInArrow(
        lambda batches: _locate(batches, store.folder), _INDEX_ENTRY_SCHEMA
    )
    entries_by_shard = entries.repartition(
        len(store.shard_starts), "shard"
    ).sortWithinPartitions("shard", "offset")
    schema = "doc_id long, copy long, start long, n_tokens long, shard long, ids binary"
    return entries_by_shard.mapInArrow(
        lambda batches: _fetch_tokens(batches, store), schema
    )


def get_store_keys(docs: DataFrame) -> DataFrame:
    """Return the keys that ``write_token_store`` assigns to these rows."""
    counts = (
        docs.filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(count("*").alias("copies"))
    )
    return _explode_copies(counts.withColumn("first", lit(0)))


def _partition_and_sort_by_key(texts: DataFrame, num_shards: int) -> DataFrame:
    """Build one sorted partition per shard. Hot ids get ``copy`` numbers up front so they can span partitions."""
    digest = sha2("text", 256)
    keyed_df = texts.withColumn("copy", lit(None).cast("long"))
    if hot_ids := _find_hot_ids(texts, num_shards):
        is_hot = col("doc_id").isin(hot_ids)
        grouped = texts.filter(is_hot).groupBy("doc_id", digest.alias("digest"))
        distinct_texts = grouped.agg(
            first("text").alias("text"), count("*").alias("copies")
        )
        numbered_df = with_prefix_sums(
            distinct_texts,
            ["doc_id"],
            col("digest"),
            {"first": "copies"},
            spread_by="digest",
        )
        keyed_df = keyed_df.filter(~is_hot).unionByName(
            _explode_copies(numbered_df.drop("digest"))
        )
    return keyed_df.repartitionByRange(
        num_shards, "doc_id", "copy"
    ).sortWithinPartitions("doc_id", "copy", digest)


def _find_hot_ids(texts: DataFrame, num_shards: int) -> list[int]:
    """Return the ids with more rows than both ``COPIES_PER_BLOCK`` and an average shard (under ``num_shards`` ids)."""
    counts = texts.groupBy("doc_id").count()
    rows_per_shard = counts.agg(F.sum("count")).scalar() / num_shards
    return [
        row.doc_id
        for row in counts.filter(
            col("count") > greatest(rows_per_shard, lit(COPIES_PER_BLOCK))
        ).collect()
    ]


def _explode_copies(counts: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, with a ``copy`` number that starts at ``first``."""
    last_copy = col("first") + col("copies") - 1
    blocks = counts.withColumn(
        "block", explode(sequence("first", last_copy, lit(COPIES_PER_BLOCK)))
    )
    repartitioned_df = blocks.repartition(
        get_shuffle_partitions(counts.sparkSession), "doc_id", "block"
    )
    copy_numbers = sequence(
        "block", least(last_copy, col("block") + COPIES_PER_BLOCK - 1)
    )
    return repartitioned_df.withColumn("copy", explode(copy_numbers)).drop(
        "first", "copies", "block"
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: StoreFolder,
    encoder: Encoder,
    end_id: int,
    id_type: str,
) -> Iterator[pa.RecordBatch]:
    """Write a task's sorted rows as one shard, fill in missing ``copy`` numbers, and yield the index entries."""
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    last_doc_id = None
    last_copy = 0
    with folder.create_shard(shard) as file:
        for chunk in chunk_batches(batches):
            token_ids, offsets = encoder.encode(chunk["text"])
            file.write(np.insert(token_ids.astype(id_type), offsets[1:], end_id))
            doc_ids, counts = chunk["doc_id"].to_numpy(), np.diff(offsets) + 1
            copies = concat_ranges(0, np.diff(run_offsets(doc_ids))) + (
                doc_ids == last_doc_id
            ) * (last_copy + 1)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "copy": chunk["copy"].fill_null(pa.array(copies, pa.int64())),
                    "shard": np.full(len(chunk), shard),
                    "offset": tokens_written + lengths_to_offsets(counts)[:-1],
                    "n_tokens": counts,
                }
            )
            tokens_written, last_doc_id, last_copy = (
                tokens_written + counts.sum(),
                doc_ids[-1],
                copies[-1],
            )


def _write_index(entries: DataFrame, folder: StoreFolder, num_partitions: int) -> None:
    """Write every index partition, including empty ones."""

    def write_partition(key: tuple, _: pa.Table, rows: pa.Table) -> pa.Table:
        folder.write_index(key[0].as_py(), rows)
        return pa.table({"keys": [len(rows)]})

    all_partitions = entries.sparkSession.range(num_partitions).select(
        col("id").cast("int").alias("part")
    )
    grouped = all_partitions.groupBy("part").cogroup(
        _with_index_partition(entries, num_partitions).groupBy("part")
    )
    grouped.applyInArrow(write_partition, "keys long").count()


def _with_index_partition(keys: DataFrame, num_partitions: int) -> DataFrame:
    @arrow_udf("int")
    def partition_udf(doc_ids: pa.Array, copies: pa.Array) -> pa.Array:
        return pa.array(
            assign_index_partition(
                doc_ids.to_numpy(), copies.to_numpy(), num_partitions
            )
        )

    return keys.withColumn("part", partition_udf("doc_id", "copy"))


def _split_by_key(batch: pa.RecordBatch, *keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    return (batch[start:end] for start, end in itertools.pairwise(run_offsets(*keys)))


def _locate(
    batches: Iterator[pa.RecordBatch], folder: StoreFolder
) -> Iterator[pa.RecordBatch]:
    runs = (
        run
        for batch in batches
        for run in _split_by_key(batch, batch["part"].to_numpy())
    )
    for partition, partition_runs in itertools.groupby(
        runs, lambda run: run["part"][0].as_py()
    ):
        index = IndexPartition(folder, partition)
        for key_batches in itertools.batched(partition_runs, BATCHES_PER_LOOKUP):
            keys = pa.concat_batches(key_batches)
            indices, records = index.find(
                keys["doc_id"].to_numpy(), keys["copy"].to_numpy()
            )
            locations = {
                name: np.ascontiguousarray(records[name])
                for name in INDEX_RECORD_DTYPE.names[1:]
            }
            yield pa.record_batch(
                {
                    "doc_id": keys["doc_id"].take(indices),
                    "copy": keys["copy"].take(indices),
                    **locations,
                }
            )


def _fetch_tokens(
    batches: Iterator[pa.RecordBatch], store: TokenStore
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in _split_by_key(
            batch, batch["shard"].to_numpy(), batch["offset"].to_numpy() // IDS_PER_READ
        ):
            shard = group["shard"][0].as_py()
            offsets = group["offset"].to_numpy()
            counts = group["n_tokens"].to_numpy()
            token_ids = store.read(
                shard, offsets[0], offsets[-1] + counts[-1] - offsets[0]
            )
            yield pa.record_batch(
                {
                    "doc_id": group["doc_id"],
                    "copy": group["copy"],
                    "start": store.shard_starts[shard] + offsets,
                    "n_tokens": counts,
                    "shard": group["shard"],
                    "ids": to_blobs(
                        token_ids[concat_ranges(offsets - offsets[0], counts)].astype(
                            "<u4"
                        ),
                        lengths_to_offsets(counts),
                    ),
                }
            )
