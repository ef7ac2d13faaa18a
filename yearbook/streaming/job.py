"""Base class for streaming jobs, providing checkpointing, an on-disk state store and a result table."""

from __future__ import annotations

import abc
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from yearbook.session import temporary_settings
from yearbook.streaming.keyed_table import KeyedTable

# Revisions can arrive arbitrarily late, so no watermark may evict state. RocksDB keeps the state off-heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_QUERY_START_LOCK = threading.Lock()


class StreamJob(abc.ABC):
    """Maintains a result table under ``folder``. Restarting with the same folder resumes from the checkpoint."""

    source: str
    """The name of the input table that the job reads."""

    table: KeyedTable

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abc.abstractmethod
    def relevant(self, df: DataFrame) -> DataFrame:
        """Select the source rows and columns that can affect the result."""

    def changes(self, stream: DataFrame) -> DataFrame:
        """Build the streaming plan over the relevant rows. It runs in update mode, so batches hold only changed rows."""
        return stream

    def store(self, batch: DataFrame) -> None:
        """Apply one micro-batch of :meth:`changes`. The last batch may be replayed after a restart."""
        self.table.upsert(batch)

    def result(self) -> DataFrame:
        return self.table.read()

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``. Without an interval, process all available data and stop.

        The first start fixes the number of state partitions to the session's shuffle partition count.
        """
        writer = (
            self.changes(self.relevant(stream))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(lambda batch, _: self.store(batch))
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        # A query copies the session configuration when it starts.
        with _QUERY_START_LOCK, temporary_settings(self.spark, self._state_settings()):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _state_settings(self) -> dict[str, str]:
        return {
            key: value
            for key, value in STATE_STORE_CONF.items()
            if self.spark.conf.get(key, None) is None
        }
