"""Joins and duplicate handling that stay parallel under heavy key skew."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from siftline.session import shuffle_partitions
from siftline.sources import files
from siftline.sources.scratch import stage_with_totals
from siftline.sources.tables import choose_num_partitions

BROADCAST_BYTES = 32 << 20
ROWS_PER_TASK = 100_000
MAX_HOT_KEYS = 1000
SAMPLES_PER_HOT_KEY = 100


def hot_keys(rows: DataFrame, key: str, min_rows: int = ROWS_PER_TASK) -> list:
    """Return the keys whose row count exceeds both ``min_rows`` and half the average shuffle partition size.

    Counts are estimated from a sample of the key column, sized so that ``min_rows`` rows yield about 100 samples.
    """
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / min_rows)
    sample = rows.select(key).filter(col(key).isNotNull()).sample(fraction, seed=0)
    counts = dict(
        sample.rollup(key).count().orderBy(desc("count")).take(1 + MAX_HOT_KEYS)
    )
    threshold = max(
        min_rows * fraction,
        counts.pop(None, 0) / shuffle_partitions(rows.sparkSession) / 2,
    )
    return [value for value, count in counts.items() if count > threshold]


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    hot: list | None = None,
) -> DataFrame:
    """Inner or left join to a lookup table with one row per key, salting the ``hot`` keys across all tasks.

    Only the lookup rows for hot keys are replicated. If ``hot`` is omitted, they are detected with ``hot_keys``.
    """
    if hot is None:
        hot = hot_keys(rows, key) if files.get_small_input_size(rows) is None else []
    if not hot:
        return rows.join(lookup, key, how)
    num_salts = shuffle_partitions(rows.sparkSession)
    is_hot = col(key).isin(hot)
    row_salt = when(is_hot, expr(f"pmod(spark_partition_id(), {num_salts})")).otherwise(
        0
    )
    lookup_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    joined = rows.withColumn("_salt", row_salt).join(
        lookup.withColumn("_salt", lookup_salts), [key, "_salt"], how
    )
    return joined.drop("_salt")


def _hash_table_size_sql(lookup: DataFrame) -> str:
    """Return a SQL aggregate that estimates the hash table size in bytes for string and numeric columns."""
    string_bytes_sql = "".join(
        f" + coalesce(octet_length({name}), 0)"
        for name, dtype in lookup.dtypes
        if dtype == "string"
    )
    return f"coalesce(sum({32 + 8 * len(lookup.columns)}{string_bytes_sql}), 0)"


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table, using a broadcast join if it is small enough and a salted join otherwise.

    The lookup must have one row per key and only string and numeric columns.
    """
    (size_bytes,) = lookup.agg(expr(_hash_table_size_sql(lookup))).first()
    if size_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, how)


def stage_for_lookup(lookup: DataFrame) -> DataFrame:
    """Stage a lookup of string and numeric columns, hinting a broadcast join if small and sort-merge otherwise."""
    staged, totals = stage_with_totals(lookup, bytes=_hash_table_size_sql(lookup))
    return (
        broadcast(staged)
        if totals["bytes"] <= BROADCAST_BYTES
        else staged.hint("merge")
    )


def number_duplicates(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Add a 0-based ``copy_no`` that distinguishes duplicate rows, independent of input order.

    Duplicates are counted before the shuffle and expanded after it, with large counts split across tasks.
    """
    counts = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    overflow_chunks = (
        counts.filter(f"_copies > {rows_per_task}")
        .selectExpr(
            "*",
            f"explode(sequence({rows_per_task}L, _copies - 1, {rows_per_task}L)) AS _first",
        )
        .repartition(choose_num_partitions(rows), *rows.columns, "_first")
    )
    chunks = counts.selectExpr("*", "0L AS _first").unionByName(overflow_chunks)
    chunk_end_sql = f"least(_first + {rows_per_task}, _copies) - 1"
    return chunks.selectExpr(
        *rows.columns, f"explode(sequence(_first, {chunk_end_sql})) AS copy_no"
    )


def count_duplicates_within_batches(rows: DataFrame) -> DataFrame:
    """Collapse duplicates within each Arrow batch into one row with their count ``n``, without a shuffle.

    Streaming joins and deduplication have no map-side combine; this emulates one, so that a burst
    of duplicates doesn't overload a single state partition.
    """
    columns = rows.columns

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (
                pa.table(batch)
                .group_by(columns, use_threads=False)
                .aggregate([([], "count_all")])
            )
            yield from counts.select([*columns, "count_all"]).rename_columns(
                [*columns, "n"]
            ).to_batches()

    return rows.mapInArrow(
        combine, StructType([*rows.schema.fields, StructField("n", LongType())])
    )


def deduplicate_within_batches(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row per key within each Arrow batch to limit skew, as in ``count_duplicates_within_batches``.

    Only the key columns are sent to Python.
    """

    def is_first(*columns: pa.Array) -> pa.Array:
        row_indices = np.arange(len(columns[0]))
        names = [str(i) for i in range(len(columns))]
        key_table = pa.table([*columns, row_indices], [*names, "place"])
        first_rows = key_table.group_by(names, use_threads=False).aggregate(
            [("place", "min")]
        )
        return pa.array(np.isin(row_indices, first_rows["place_min"]))

    return rows.filter(arrow_udf(is_first, "boolean").asNondeterministic()(*key))
