"""Parquet tables with atomic, idempotent batch writes.

Each batch is a plain Parquet directory that becomes visible to readers once its commit marker exists.
A failed write leaves no marker, and retrying a committed write id is a no-op. Files are never renamed
or deleted, so the layout is also safe on object stores.

Tiered compaction keeps the number of directories per read small as a table grows, while rewriting each
row only a few times. Commit markers are grouped into pages and write ids are indexed by hash, so a
commit doesn't need to list the table's full history.
"""

import hashlib
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from siftline.errors import ConcurrentWrite, InvalidInput
from siftline.session import run_concurrently
from siftline.sources import files

APPEND, FOLD = "append", "fold"
MAX_UNCOMPACTED_BATCHES = 16
PAGE_SIZE = 256


class Batch(NamedTuple):
    """A committed batch. Its commit marker's file name is these fields joined by dots.

    If ``first`` is less than ``number``, this batch supersedes the earlier batches from ``first`` onward.
    """

    number: int
    first: int
    attempt: str
    write_digest: str
    mode: str

    @property
    def marker(self) -> str:
        return ".".join(map(str, self))


def _hash_write_id(write_id: str) -> str:
    return hashlib.sha256(write_id.encode()).hexdigest()[:32]


def _next_batch_number(batches: Sequence[Batch]) -> int:
    return batches[-1].number + 1 if batches else 1


def prepare_for_compaction(rows: DataFrame) -> DataFrame:
    """Rename ``batch`` to ``added_in`` so that rows retain their original batch number after compaction."""
    return rows.withColumnRenamed("batch", "added_in")


class BatchCommitLog:
    """Commit log that tracks which batch directories under a path are visible to readers."""

    def __init__(
        self, spark: SparkSession, path: str, max_pending: int = MAX_UNCOMPACTED_BATCHES
    ):
        if max_pending < 2:
            raise InvalidInput(f"max_pending must be at least 2, got {max_pending}")
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.max_pending = max_pending

    def _page_of(self, number: int) -> str:
        return f"{self.path}/_commits/{number // PAGE_SIZE**2}/{number // PAGE_SIZE % PAGE_SIZE}"

    def _markers_in(self, directory: str) -> list[Batch]:
        markers = (name.split(".") for name in files.names_in(self.spark, directory))
        return sorted(
            Batch(int(number), int(first), *rest)
            for number, first, *rest in markers
            if number
        )

    def current(self) -> list[Batch]:
        """Return the active (not superseded) batches, oldest first, by walking back from the latest commit."""
        list_markers = cache(self._markers_in)

        def list_dirs_descending(parent: str) -> list[str]:
            return [
                f"{parent}/{name}"
                for name in sorted(
                    files.names_in(self.spark, parent), key=int, reverse=True
                )
            ]

        pages = (
            page
            for group in list_dirs_descending(f"{self.path}/_commits")
            for page in list_dirs_descending(group)
        )
        number, active_batches = (
            next(
                (markers[-1].number for markers in map(list_markers, pages) if markers),
                0,
            ),
            [],
        )
        while number:
            matches = [
                batch
                for batch in list_markers(self._page_of(number))
                if batch.number == number
            ]
            number, active_batches = (
                min(batch.first for batch in matches) - 1,
                matches + active_batches,
            )
        return active_batches

    def _committed(self, write_id: str) -> Batch | None:
        attempts = self._markers_in(f"{self.path}/_writes/{_hash_write_id(write_id)}")
        return next(
            (
                b
                for b in attempts
                if files.exists(self.spark, f"{self._page_of(b.number)}/{b.marker}")
            ),
            None,
        )

    def has(self, write_id: str) -> bool:
        return self._committed(write_id) is not None

    def fold_from(self) -> int | None:
        """Return the first batch number to compact if the next number is a multiple of ``max_pending``, else None."""
        number = _next_batch_number(self.current())
        span = 1
        while number % (span * self.max_pending) == 0:
            span *= self.max_pending
        return number - span + 1 if span > 1 else None

    def folder_of(self, batch: Batch) -> str:
        provisional_number, _, attempt_id = batch.attempt.partition("-")
        return f"{self.path}/batch={provisional_number}/attempt={attempt_id}"

    def commit(
        self,
        write_fn: Callable[[str], None],
        write_id: str | None,
        mode: str = APPEND,
        exclusive: bool = False,
        replace_from: int | None = None,
    ) -> Batch:
        """Write a new batch directory with ``write_fn`` and commit it, unless ``write_id`` is already committed.

        An ``exclusive`` write depends on the snapshot it read and fails if another batch commits first. Other writes
        get their batch number only on completion, so that a concurrent compaction cannot supersede them.
        """
        if write_id and (batch := self._committed(write_id)):
            return batch
        initial_snapshot = self.current()
        attempt = f"{_next_batch_number(initial_snapshot)}-a{uuid.uuid4().hex}"
        batch = Batch(0, 0, attempt, _hash_write_id(write_id or attempt), mode)
        write_fn(self.folder_of(batch))

        snapshot = self.current()
        if exclusive and snapshot != initial_snapshot:
            raise ConcurrentWrite(
                f"{self.path} was changed by another writer; run the write again"
            )
        batch = batch._replace(
            number=_next_batch_number(snapshot),
            first=replace_from or _next_batch_number(snapshot),
        )
        if write_id:
            files.touch(
                self.spark, f"{self.path}/_writes/{batch.write_digest}/{batch.marker}"
            )
        files.touch(self.spark, f"{self._page_of(batch.number)}/{batch.marker}")
        return batch

    def fold_if_due(self, write_fn: Callable[[list[Batch], str], None]) -> None:
        """Compact any batches that are due into one directory with ``write_fn`` and commit it as their replacement."""
        if first := self.fold_from():

            def compact(batch_dir: str) -> None:
                write_fn(
                    [batch for batch in self.current() if batch.number >= first],
                    batch_dir,
                )

            # On a write conflict, leave the batches unchanged until the next higher-tier compaction.
            with suppress(ConcurrentWrite):
                self.commit(compact, None, FOLD, exclusive=True, replace_from=first)

    def scan(
        self, batches: Sequence[Batch], schema: str | StructType, subdir: str = ""
    ) -> DataFrame:
        """Read the given batches, or one subdirectory of each, with each row's original batch number in ``batch``."""
        data_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        read_schema = (
            StructType(list(data_schema)).add("added_in", "long").add("batch", "long")
        )
        if batches:
            paths = [f"{self.folder_of(batch)}/{subdir}" for batch in batches]
            df = (
                self.spark.read.schema(read_schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )
        else:
            df = (
                self.spark.range(0)
                .select(lit(None).cast(read_schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        return df.selectExpr(*data_schema.names, "coalesce(added_in, batch) AS batch")


class AppendTable:
    """An append-only table with idempotent writes.

    During compaction, ``keep`` receives the rows, including their ``batch`` column, and returns those to retain.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keep: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        max_pending: int = MAX_UNCOMPACTED_BATCHES,
    ):
        self.folder = BatchCommitLog(spark, path, max_pending)
        self.schema = schema
        self.keep = keep

    def append(self, rows: DataFrame, write_id: str | None = None) -> DataFrame:
        """Append the rows once per ``write_id`` and return the committed rows."""
        return self._commit(
            lambda batch_dir: rows.write.parquet(f"{batch_dir}/part=0"), write_id
        )

    def append_parts(
        self, builders: Sequence[Callable[[], DataFrame]], write_id: str | None = None
    ) -> DataFrame:
        """Append several DataFrames as one batch, building and writing them with bounded concurrency."""

        def write_part(rows: Callable[[], DataFrame], path: str) -> None:
            rows().write.parquet(path)

        def write_batch(batch_dir: str) -> None:
            writes = [
                partial(write_part, builder, f"{batch_dir}/part={i}")
                for i, builder in enumerate(builders)
            ]
            run_concurrently(self.folder.spark, writes)

        return self._commit(write_batch, write_id)

    def _fold(self, batches: list[Batch], batch_dir: str) -> None:
        prepare_for_compaction(
            self.keep(self.folder.scan(batches, self.schema))
        ).write.parquet(f"{batch_dir}/part=0")

    def _commit(
        self, write_fn: Callable[[str], None], write_id: str | None
    ) -> DataFrame:
        self.folder.fold_if_due(self._fold)
        return self.folder.scan(
            [self.folder.commit(write_fn, write_id)], self.schema
        ).drop("batch")

    def read_with_batch(self) -> DataFrame:
        return self.folder.scan(self.folder.current(), self.schema)

    def read(self) -> DataFrame:
        return self.read_with_batch().drop("batch")


class MergeTable:
    """A keyed merge-on-read table that accepts batches of upserts in any order.

    ``rules`` maps each non-key column to the SQL aggregate that merges rows with the same key. Aggregates
    must be associative and commutative. Outside of compaction, a merge writes only the incoming keys, so
    its cost scales with the size of the update rather than the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        rules: Mapping[str, str],
        max_pending: int = MAX_UNCOMPACTED_BATCHES,
    ):
        self.folder = BatchCommitLog(spark, path, max_pending)
        self.schema = schema
        self.keys = list(keys)
        self.rules = rules

    def _reduce(self, rows: DataFrame) -> DataFrame:
        agg_exprs = [expr(f"{rule} AS {name}") for name, rule in self.rules.items()]
        return rows.groupBy(*self.keys).agg(*agg_exprs)

    def _stored_from(self, first: int) -> DataFrame:
        batches = [batch for batch in self.folder.current() if batch.number >= first]
        return self.folder.scan(batches, self.schema).drop("batch")

    def merge(self, df: DataFrame, write_id: str) -> None:
        """Upsert the rows of ``df`` once per ``write_id``."""
        df, first = df.select(*self.keys, *self.rules), self.folder.fold_from()

        def write_batch(batch_dir: str) -> None:
            self._reduce(
                df.unionByName(self._stored_from(first)) if first else df
            ).write.parquet(batch_dir)

        self.folder.commit(
            write_batch, write_id, exclusive=bool(first), replace_from=first
        )

    def read(self) -> DataFrame:
        """Return one row per key. A single-batch table is read without a shuffle."""
        batches = self.folder.current()
        stored_df = self.folder.scan(batches, self.schema).select(
            *self.keys, *self.rules
        )
        return self._reduce(stored_df) if len(batches) > 1 else stored_df
