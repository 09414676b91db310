"""Base class and helpers for streaming jobs: checkpoint and output location, and query startup.

Spark retries the last micro-batch after a failure. Writes are keyed by batch id to make them idempotent, so
a retry only writes the outputs that were not already committed.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from siftline.session import configured, is_local, shuffle_partitions
from siftline.sources.scratch import cached, frees_scratch

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# Handling arbitrarily late data requires unbounded state, so store it on disk instead of the heap.
STATE_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each state store in each partition preallocates 4 MB of local disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Use one state store per partition for stream-stream joins instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


class StreamJob(ABC):
    """A streaming job with its checkpoint and outputs in ``folder``. Restarting resumes from that checkpoint."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer that defines the job's transformations and sink."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every ``interval`` (e.g. "1 minute"), or process available data and stop if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.writer(*streams)
            .trigger(**trigger)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in STATE_SETTINGS.items()
        }
        if (
            settings[_STATE_STORE_PROVIDER_KEY]
            != STATE_SETTINGS[_STATE_STORE_PROVIDER_KEY]
        ):
            # The session uses a different state store provider, and these settings only apply to RocksDB.
            settings = {}
        if is_local(self.spark):
            # Each partition has its own state stores, and local mode gains nothing from more partitions than cores.
            num_partitions = min(
                shuffle_partitions(self.spark),
                self.spark.sparkContext.defaultParallelism,
            )
            settings["spark.sql.shuffle.partitions"] = str(num_partitions)
        # The query copies the session config at startup, so a temporary override is enough.
        with configured(self.spark, settings):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> Self:
        """Process everything that has arrived since the last run, then stop."""
        self.start(*streams).awaitTermination()
        return self


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Build a writer that caches each micro-batch and, if non-empty, passes it to ``handler`` with its write id."""

    @frees_scratch
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # The whole batch must be consumed to commit state, even if its outputs are already written.
            if batch_df.count():
                handler(batch_df, f"batch {batch_id}")

    return stream.writeStream.foreachBatch(process_batch)
