"""Staging of intermediate results in storage that survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import is_dataclass
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftline.errors import InvalidInput
from siftline.session import is_local
from siftline.sources.files import TemporaryFolder

_STAGING_DIR_BY_DF: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
_STAGED_BY_JOB: ContextVar[list[TemporaryFolder]] = ContextVar("staged_by_job")


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return tempfile.gettempdir()
    raise InvalidInput(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )


def _create_temp_dir(spark: SparkSession, purpose: str) -> TemporaryFolder:
    return TemporaryFolder(spark, _get_scratch_root(spark), f"siftline-{purpose}")


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return _create_temp_dir(spark, purpose).path


def stage(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize a DataFrame as a temporary Parquet table and read it back to truncate its lineage.

    Filters on the ``partition_by`` column then benefit from partition pruning.
    """
    staging_dir = _create_temp_dir(rows.sparkSession, "stage")
    _STAGED_BY_JOB.get([]).append(staging_dir)
    rows.write.parquet(f"{staging_dir.path}/rows", partitionBy=partition_by)
    staged_df = rows.sparkSession.read.schema(rows.schema).parquet(
        f"{staging_dir.path}/rows"
    )
    _STAGING_DIR_BY_DF[staged_df] = staging_dir
    return staged_df


def _iter_dataframes(result: object) -> Iterator[DataFrame]:
    if isinstance(result, DataFrame):
        yield result
    elif is_dataclass(result) or isinstance(result, tuple):
        for item in result if isinstance(result, tuple) else vars(result).values():
            yield from _iter_dataframes(item)


def frees_scratch[**Arguments, Result](
    job: Callable[Arguments, Result],
) -> Callable[Arguments, Result]:
    """Decorate a job to delete its staged tables on exit, except those read by a DataFrame in its result."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        staging_dirs, result = [], None
        token = _STAGED_BY_JOB.set(staging_dirs)
        try:
            result = job(*args, **kwargs)
            return result
        finally:
            _STAGED_BY_JOB.reset(token)
            input_uris = (
                [uri for df in _iter_dataframes(result) for uri in df.inputFiles()]
                if staging_dirs
                else []
            )
            referenced_names = {name for uri in input_uris for name in uri.split("/")}
            for staging_dir in staging_dirs:
                if staging_dir.name in referenced_names:
                    _STAGED_BY_JOB.get([]).append(staging_dir)
                else:
                    staging_dir.remove()

    return wrapper


def drop_staged(staged_df: DataFrame) -> None:
    """Delete the files backing a staged table. The table must not be read afterwards."""
    _STAGING_DIR_BY_DF.pop(staged_df).remove()


def stage_with_totals(
    rows: DataFrame, /, **aggregations: str
) -> tuple[DataFrame, dict[str, int]]:
    """Stage a DataFrame and compute the named SQL aggregations on the staged table; empty input yields 0."""
    staged_df = stage(rows)
    totals_row = staged_df.agg(
        *(F.expr(expr) for expr in aggregations.values())
    ).first()
    return staged_df, {
        name: value or 0 for name, value in zip(aggregations, totals_row)
    }


def stage_with_counts(
    rows: DataFrame, /, **conditions: str
) -> tuple[DataFrame, dict[str, int]]:
    """Stage a DataFrame and count the rows matching each named SQL condition."""
    return stage_with_totals(
        rows,
        **{name: f"count_if({condition})" for name, condition in conditions.items()},
    )


@contextmanager
def cached[Rows: (DataFrame, RDD)](rows: Rows) -> Iterator[Rows]:
    """Persist a DataFrame or RDD for the duration of a ``with`` block; lost partitions are recomputed."""
    rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def broadcasting[T](spark: SparkSession, value: T) -> Iterator[Broadcast[T]]:
    """Broadcast a model-sized value for the duration of a ``with`` block; ``Recipe`` limits the model size."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()
