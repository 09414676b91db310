"""The interface for keyed, ordered, append-only lists, and a Parquet-backed implementation."""

import os
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from siftline.operators.ordered import (
    RunningAggregate,
    numbering,
    with_running_aggregates,
)
from siftline.operators.skew import lookup_join
from siftline.session import run_concurrently
from siftline.sources.batches import (
    APPEND,
    MAX_UNCOMPACTED_BATCHES,
    Batch,
    BatchCommitLog,
    prepare_for_compaction,
)
from siftline.sources.scratch import frees_scratch
from siftline.sources.tables import create_empty_df

PATH_ENV_VAR = "SIFTLINE_LISTS"
DEFAULT_PATH = "lists"

_FLUSH_TAG = "flush"
_HEADS_SCHEMA = "list_key string, next_pos bigint, flushed boolean"


def create_keys_df(spark: SparkSession, keys: Sequence[str]) -> DataFrame:
    """Create a DataFrame with one ``list_key`` row per key."""
    keys_array = lit(list(keys)).cast("array<string>")
    return spark.range(1, numPartitions=1).select(explode(keys_array).alias("list_key"))


def with_item_numbers(entries: DataFrame) -> DataFrame:
    """Add ``item_no``, a contiguous zero-based index within each list, and ``n_items``, the list's length."""
    return with_running_aggregates(
        entries,
        ["list_key"],
        "pos",
        [RunningAggregate("sum", "1", "item_no", total="n_items")],
    )


class Lists(ABC):
    """Interface for a store of named lists whose entries are ``(list_key, pos, payload)`` rows."""

    @abstractmethod
    def read(self, keys: Sequence[str]) -> DataFrame:
        """Return the entries of the given lists without consuming them. A missing list is treated as empty."""

    @abstractmethod
    def append(
        self,
        items_df: DataFrame,
        order_by: Sequence[str],
        values: Sequence[Column | str] = ("payload",),
        flush: DataFrame | None = None,
        write_id: str | None = None,
    ) -> DataFrame:
        """Append each item to the list named by its ``list_key``, ordered by the SQL sort keys in ``order_by``.

        ``values`` are the columns to store. The lists named in the ``flush`` DataFrame are cleared first.
        Writes with the same ``write_id`` are idempotent. Returns the stored values with their ``list_key``
        and ``pos``. ``items_df`` is evaluated twice, so stage it if it is expensive to compute.
        """

    @abstractmethod
    def flush(self, keys: Sequence[str]) -> None:
        """Clear the given lists, leaving all others unchanged."""


class ListStore(Lists):
    """A list store backed by a Parquet directory, which tasks read and write in parallel.

    Each change is committed as one atomic batch. It contains the new items, sorted by list and position to
    enable data skipping, and metadata rows (heads) for each affected list, which give the next append its
    starting offset without scanning items. Compaction drops flushed entries. Concurrent writers are not
    supported.

    ``path`` defaults to the ``SIFTLINE_LISTS`` environment variable, then to "lists". ``fields`` is the
    DDL schema of the item columns, by default a single JSON payload. ``base`` is an existing DataFrame
    of initial entries; it is neither copied nor modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        fields: str = "payload string",
        base: DataFrame | None = None,
        max_pending: int = MAX_UNCOMPACTED_BATCHES,
    ):
        self.spark = spark
        self.folder = BatchCommitLog(
            spark, path or os.environ.get(PATH_ENV_VAR) or DEFAULT_PATH, max_pending
        )
        self.schema = f"list_key string, pos bigint, {fields}"
        self.base = base

    def _heads(self, batches: Sequence[Batch]) -> DataFrame:
        return self.folder.scan(batches, _HEADS_SCHEMA, "part=heads")

    def _tails(self, batches: Sequence[Batch]) -> DataFrame:
        latest_df = (
            self._heads(batches)
            .groupBy("list_key")
            .agg(expr("max(struct(batch, next_pos)) AS last"))
        )
        return latest_df.select("list_key", "last.*")

    def _last_flushes(self, batches: Sequence[Batch]) -> DataFrame:
        return (
            self._heads(batches)
            .filter("flushed")
            .groupBy("list_key")
            .agg(F.max("batch").alias("_flushed"))
        )

    def _write(self, output_dir: str, entries: DataFrame, heads: DataFrame) -> None:
        partitions = {"items": entries, "heads": heads}
        run_concurrently(
            self.spark,
            [
                partial(df.write.parquet, f"{output_dir}/part={name}")
                for name, df in partitions.items()
            ],
        )

    def _fold(self, batches: list[Batch], output_dir: str) -> None:
        last_flushes_df = self._last_flushes(batches)
        entries = _drop_flushed_entries(
            self.folder.scan(batches, self.schema, "part=items"), last_flushes_df
        ).orderBy("list_key", "pos")
        heads = (
            self._tails(batches)
            .selectExpr("*", "false AS flushed")
            .unionByName(
                last_flushes_df.selectExpr(
                    "list_key", "_flushed AS batch", "0L AS next_pos", "true AS flushed"
                )
            )
        )
        self._write(
            output_dir, prepare_for_compaction(entries), prepare_for_compaction(heads)
        )

    def _commit(
        self, write_batch: Callable[[str], None], write_id: str | None, mode: str
    ) -> Batch:
        """Commit a batch. Before the first commit, save the end offsets of ``base`` so appends don't rescan it."""
        if self.base is not None and not self.folder.current():
            offsets_df = self.base.groupBy("list_key").agg(
                expr("max(pos) + 1 AS next_pos"), expr("false AS flushed")
            )
            self.folder.commit(
                partial(self._write, entries=self.base.limit(0), heads=offsets_df),
                None,
                exclusive=True,
            )
        self.folder.fold_if_due(self._fold)
        return self.folder.commit(
            frees_scratch(write_batch), write_id, mode, exclusive=True
        )

    def _entries(self, batches: Sequence[Batch]) -> DataFrame:
        entries = self.folder.scan(batches, self.schema, "part=items")
        return (
            entries
            if self.base is None
            else entries.unionByName(self.base.selectExpr("*", "0L AS batch"))
        )

    def read(self, keys: Sequence[str] | None = None) -> DataFrame:
        """Return the entries of the given lists, or of all lists by default. A missing list is treated as empty.

        If ``keys`` is given, batches before each list's last flush are skipped, so reloads don't slow down reads.
        """
        batches = self.folder.current()
        key_filter = lit(True) if keys is None else col("list_key").isin(list(keys))
        flush_batches = [batch for batch in batches if batch.mode != APPEND]
        if not flush_batches:
            return self._entries(batches).filter(key_filter).drop("batch")

        last_flushes_df = self._last_flushes(flush_batches).filter(key_filter)
        if keys is None:
            return _drop_flushed_entries(self._entries(batches), last_flushes_df).drop(
                "batch"
            )
        min_batch_by_key = dict.fromkeys(keys, 0) | dict(last_flushes_df.collect())
        live_filters = [
            (col("list_key") == key) & (col("batch") >= min_batch)
            for key, min_batch in min_batch_by_key.items()
        ]
        batches_to_scan = [
            batch
            for batch in batches
            if batch.number >= min(min_batch_by_key.values(), default=0)
        ]
        return (
            self._entries(batches_to_scan)
            .filter(reduce(or_, live_filters, lit(False)))
            .drop("batch")
        )

    def append(
        self,
        items_df: DataFrame,
        order_by: Sequence[str],
        values: Sequence[Column | str] = ("payload",),
        flush: DataFrame | None = None,
        write_id: str | None = None,
    ) -> DataFrame:
        def write_batch(output_dir: str) -> None:
            flush_keys_df = (
                create_empty_df(self.spark, "list_key string")
                if flush is None
                else flush.select("list_key")
            )
            offsets_df = (
                self._tails(self.folder.current())
                .drop("batch")
                .join(flush_keys_df, "list_key", "left_anti")
            )
            with numbering(items_df, "list_key", order_by, offsets_df) as numbered:
                entries = numbered.rows.select("list_key", "pos", *values)
                heads = numbered.ends.selectExpr("*", "false AS flushed").unionByName(
                    _build_flush_heads(flush_keys_df)
                )
                self._write(output_dir, entries, heads)

        batch = self._commit(
            write_batch, write_id, APPEND if flush is None else _FLUSH_TAG
        )
        schema = items_df.select("list_key", expr("0L AS pos"), *values).schema
        return self.spark.read.schema(schema).parquet(
            f"{self.folder.folder_of(batch)}/part=items"
        )

    def flush(self, keys: Sequence[str]) -> None:
        def write_batch(output_dir: str) -> None:
            self._write(
                output_dir,
                create_empty_df(self.spark, self.schema),
                _build_flush_heads(create_keys_df(self.spark, keys)),
            )

        self._commit(write_batch, None, _FLUSH_TAG)


def _drop_flushed_entries(entries: DataFrame, last_flushes_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(entries, last_flushes_df, "list_key", "left")
    return joined_df.filter("batch >= coalesce(_flushed, 0)").drop("_flushed")


def _build_flush_heads(keys_df: DataFrame) -> DataFrame:
    return keys_df.selectExpr("list_key", "0L AS next_pos", "true AS flushed")
