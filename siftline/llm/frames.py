"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from siftline.session import configured
from siftline.sources.scratch import stage

BROADCAST_BYTES = 16 << 20

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(rows: DataFrame) -> DataFrame:
    """Stage the DataFrame in the shared scratch directory and immediately clean up its upstream shuffle files.

    Staging an aggregate before a join also lets adaptive query execution split skewed keys on the other side, which
    it can't do while the join reuses the aggregate's partitioning.
    """
    with configured(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return stage(rows)


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StringType | BinaryType):
        payload_bytes = octet_length(value) + 8
    elif isinstance(kind, ArrayType):
        payload_bytes = aggregate(
            value,
            F.expr("16L"),
            lambda acc, x: acc + _estimate_size_bytes(x, kind.elementType),
        )
    elif isinstance(kind, StructType):
        payload_bytes = sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            lit(16),
        )
    else:
        payload_bytes = lit(0)
    return coalesce(payload_bytes, lit(0)).cast("bigint") + 8


def with_join_hint(staged_df: DataFrame) -> DataFrame:
    """Hint a broadcast join if a staged lookup table (sources, rules, etc.) is small, otherwise a sort-merge join.

    Tables with a row per document, link or component grow with the corpus, so they are shuffled without this check.
    """
    (size_bytes,) = staged_df.agg(
        F.sum(_estimate_size_bytes(struct("*"), staged_df.schema))
    ).first()
    return staged_df.hint(
        "broadcast" if (size_bytes or 0) <= BROADCAST_BYTES else "merge"
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def alias_passthrough_columns(rows: DataFrame, *required_cols: str) -> DataFrame:
    """Give all columns except ``required_cols`` placeholder names to avoid collisions with intermediate columns."""
    return rows.toDF(
        *(
            name if name.lower() in required_cols else f"_other{i}"
            for i, name in enumerate(rows.columns)
        )
    )


def restore_columns(rows: DataFrame, original_df: DataFrame) -> DataFrame:
    """Undo ``alias_passthrough_columns``, returning exactly the columns of ``original_df``."""
    current_cols = (
        f"_other{i}" if f"_other{i}" in rows.columns else name
        for i, name in enumerate(original_df.columns)
    )
    return rows.select(*current_cols).toDF(*original_df.columns)


def left_join_null_safe(
    rows: DataFrame, right_df: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Left join ``rows`` to ``right_df`` with null-safe equality. ``right_df`` must have at most one row per key.

    ``keys`` maps each join key column of ``right_df`` to an expression over ``rows``. The columns of ``rows`` may
    have any names; those that share a name with a non-key column of ``right_df`` are replaced.
    """
    right_cols = [name for name in right_df.columns if name not in keys]
    left_cols = [name for name in rows.columns if name.lower() not in right_cols]
    left_df = rows.select(
        *(
            col(_quote_identifier(name)).alias(f"_own{i}")
            for i, name in enumerate(left_cols)
        ),
        *(expr.alias(f"_key_{name}") for name, expr in keys.items()),
    )
    joined_df = left_df.join(
        right_df, [col(f"_key_{name}").eqNullSafe(col(name)) for name in keys], "left"
    )
    return joined_df.select(
        *(col(f"_own{i}").alias(name) for i, name in enumerate(left_cols)), *right_cols
    )


def document_keys() -> dict[str, Column]:
    """Return the composite key that identifies a document, even when two rows share an id."""
    return {"doc_id": col("doc_id").cast("bigint"), "text_key": xxhash64("text")}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [expr.alias(name) for name, expr in columns.items()]


def with_prefix_sum(
    rows: DataFrame, order: Sequence[Column | str], value: Column, name: str
) -> DataFrame:
    """Add the global exclusive prefix sum of an integer ``value``. ``order`` must have no ties.

    The rows are range-partitioned and staged. Sums are computed within each partition, and only the partition
    totals are combined, so no task processes more than its share regardless of the sort key distribution.
    """
    partitioned_df = materialize(
        rows.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )

    def sum_preceding(amount: Column, window: Window) -> Column:
        return (
            F.sum(amount).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - amount
        )

    partition_totals = partitioned_df.groupBy("_range").agg(
        F.sum(value).alias("_total")
    )
    offsets = partition_totals.select(
        "_range", sum_preceding(col("_total"), Window.orderBy("_range")).alias("_start")
    )
    local_sum = sum_preceding(value, Window.partitionBy("_range").orderBy(*order))
    return partitioned_df.join(broadcast(offsets), "_range").select(
        *rows.columns, (col("_start") + local_sum).alias(name)
    )
