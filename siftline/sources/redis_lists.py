"""Redis-backed keyed JSON lists and status stream.

Requires the optional ``redis`` package on both the driver and the executors.
"""

import itertools
import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftline.errors import ConcurrentWrite
from siftline.operators.ordered import numbering
from siftline.sources.journal import Journal
from siftline.sources.lists import Lists
from siftline.sources.scratch import stage
from siftline.sources.tables import SCHEMAS, create_local_df

PAGE_ITEMS = 10_000
WRITE_ID_TTL_SECONDS = 7 * 24 * 3600

ConnectionFactory = Callable[[], Any]


@dataclass(frozen=True)
class RedisAddress:
    """Redis connection settings. Omitted fields fall back to environment variables, then to defaults."""

    host: str = field(default_factory=lambda: os.environ.get("REDIS_HOST", "localhost"))
    port: int = field(default_factory=lambda: int(os.environ.get("REDIS_PORT", 6379)))
    db: int = field(default_factory=lambda: int(os.environ.get("REDIS_DB", 0)))
    password: str | None = field(
        default_factory=lambda: os.environ.get("REDIS_PASSWORD"), repr=False
    )

    def connect(self):
        import redis

        return redis.Redis(
            **asdict(self), decode_responses=True, encoding_errors="replace"
        )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values())


def _read_pages(
    connect: ConnectionFactory, pages: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    client = connect()
    for key, start, stop in _iter_rows(pages):
        if payloads := client.lrange(key, start, stop):
            positions = range(start, start + len(payloads))
            yield pa.record_batch(
                {
                    "list_key": [key] * len(payloads),
                    "pos": positions,
                    "payload": payloads,
                }
            )


def _reserve_append_offsets(
    connect: ConnectionFactory, record: str, lists: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Clear flagged lists and save each list's length in the Redis hash ``record``, so retries get the same offsets."""
    client = connect()
    for key, should_flush in _iter_rows(lists):
        if client.hget(record, key) is None:
            if should_flush:
                client.delete(key)
            client.hset(record, key, client.llen(key))
            client.expire(record, WRITE_ID_TTL_SECONDS)
        yield pa.record_batch(
            {"list_key": [key], "next_pos": [int(client.hget(record, key))]}
        )


def _push_entries(
    connect: ConnectionFactory, page_items: int, entries: Iterator
) -> None:
    """Push entries, skipping any written by a previous attempt. The input must be sorted by list and position."""
    client = connect()
    for key, list_entries in itertools.groupby(
        entries, key=lambda entry: entry.list_key
    ):
        length = client.llen(key)
        for page in itertools.batched(
            (entry for entry in list_entries if entry.pos >= length), page_items
        ):
            if (
                client.rpush(key, *(entry.payload for entry in page))
                != page[-1].pos + 1
            ):
                raise ConcurrentWrite(f"The list {key} was changed by another writer")


class RedisListStore(Lists):
    """A Redis-backed list store that parallelizes reads across pages and writes across lists.

    Each list is written in pages by a single task: it is held in memory on one single-threaded server, which
    limits both its size and write throughput. ``connect`` is a client factory that is serialized to the executors.
    """

    def __init__(
        self,
        spark: SparkSession,
        connect: ConnectionFactory | None = None,
        page_items: int = PAGE_ITEMS,
    ):
        self.spark = spark
        self.connect = connect or RedisAddress().connect
        self.page_items = page_items

    def read(self, keys: Sequence[str]) -> DataFrame:
        """Return the entries of the given lists, up to their current lengths. A missing list is treated as empty."""
        client = self.connect()
        lengths = [{"list_key": key, "n": client.llen(key)} for key in set(keys)]
        return (
            create_local_df(self.spark, lengths, "list_key string, n bigint")
            .filter("n > 0")
            .selectExpr(
                "*", f"explode(sequence(0L, n - 1, {self.page_items}L)) AS start"
            )
            .selectExpr(
                "list_key", "start", f"least(start + {self.page_items}, n) - 1 AS stop"
            )
            .repartition(self.spark.sparkContext.defaultParallelism)
            .mapInArrow(partial(_read_pages, self.connect), SCHEMAS["list_entries"])
        )

    def append(
        self,
        items_df: DataFrame,
        order_by: Sequence[str],
        values: Sequence[Column | str] = ("payload",),
        flush: DataFrame | None = None,
        write_id: str | None = None,
    ) -> DataFrame:
        """Append items to their lists. Only the ``payload`` column of ``values`` is stored in Redis."""
        keys_df = items_df.selectExpr("list_key", "false AS flushed")
        if flush is not None:
            keys_df = keys_df.unionByName(
                flush.selectExpr("list_key", "true AS flushed")
            )
        reserve_offsets = partial(
            _reserve_append_offsets,
            self.connect,
            f"siftline:write:{write_id or uuid.uuid4().hex}",
        )
        affected_lists_df = keys_df.groupBy("list_key").agg(F.max("flushed"))
        offsets_df = stage(
            affected_lists_df.mapInArrow(
                reserve_offsets, "list_key string, next_pos bigint"
            )
        )
        with numbering(items_df, "list_key", order_by, offsets_df) as numbered:
            entries = stage(numbered.rows.select("list_key", "pos", *values))
        partitioned_df = entries.select("list_key", "pos", "payload").repartition(
            "list_key"
        )
        partitioned_df.sortWithinPartitions("list_key", "pos").foreachPartition(
            partial(_push_entries, self.connect, self.page_items)
        )
        return entries

    def flush(self, keys: Sequence[str]) -> None:
        if keys:
            self.connect().delete(*keys)


def _add_events(connect: ConnectionFactory, stream_key: str, events: Iterator) -> None:
    client = connect()
    for event in events:
        client.xadd(stream_key, event.asDict())


class RedisJournal(Journal):
    """A journal that also publishes each event to the Redis stream ``stream_key``.

    A retried write produces duplicate events only if the previous attempt failed while publishing them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        stream_key: str,
        connect: ConnectionFactory | None = None,
    ):
        super().__init__(spark, path)
        self.stream_key = stream_key
        self.connect = connect or RedisAddress().connect

    def _store(self, log_df: DataFrame, write_id: str | None) -> None:
        stored_df = self._log.append(log_df, write_id)
        client = self.connect()
        idempotency_key = f"siftline:events:{write_id}"
        if write_id and client.hget(idempotency_key, self.stream_key):
            return
        stored_df.select("stage", "ok", "msg").foreachPartition(
            partial(_add_events, self.connect, self.stream_key)
        )
        if write_id:
            client.hset(idempotency_key, self.stream_key, 1)
            client.expire(idempotency_key, WRITE_ID_TTL_SECONDS)
