"""Order-dependent computations over groups that may be too large for one task.

A window partitioned by a group sends the whole group to one task. Here an integer position is bucketed
into nested blocks by its leading bits, and every window runs over the children of one block. Regardless
of data skew, a window then sees at most 2^16 positions or 2^24 block summaries.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, percentile_approx, spark_partition_id

from siftline.operators.skew import stage_for_lookup
from siftline.sources.scratch import cached
from siftline.sources.tables import choose_num_partitions

BLOCK_BITS = (16, 24)
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

_COMBINE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "max": "greatest({}, {})",
}


class RunningAggregate(NamedTuple):
    """An ``aggregate`` ("sum" or "max") of the SQL ``value`` over a group's preceding rows, output as ``before``.

    If ``total`` is given, the same aggregate over the whole group is added under that name.
    """

    aggregate: str
    value: str
    before: str
    total: str | None = None


def build_window_sql(keys: Sequence[str], order: Sequence[str] = ()) -> str:
    clauses = (("PARTITION BY", keys), ("ORDER BY", order))
    return " ".join(
        f"{clause} {', '.join(columns)}" for clause, columns in clauses if columns
    )


def _with_block(rows: DataFrame, position_col: str, bits: int, name: str) -> DataFrame:
    # A non-nullable block ID keeps joins from inferring filters, which would defeat exchange reuse.
    return rows.selectExpr(
        "*",
        f"coalesce(shiftright(CAST({position_col} AS bigint), {bits}), 0) AS {name}",
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    position_col: str,
    aggregates: Sequence[RunningAggregate],
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates over the preceding rows with the same ``keys``.

    Keys and the integer ``position_col`` must not be null. With no preceding rows, the sum is 0 and the max is null.
    """
    return _prefix_scan(rows, keys, [position_col, *tie_break], aggregates, BLOCK_BITS)


def _prefix_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: list[str],
    aggregates: Sequence[RunningAggregate],
    block_bits: Sequence[int],
) -> DataFrame:
    def build_prefix_sql(agg: RunningAggregate, partition_keys: Sequence[str]) -> str:
        return f"{agg.aggregate}({agg.value}) OVER ({build_window_sql(partition_keys, order)} {PRECEDING_ROWS_FRAME})"

    total_aggs = [agg for agg in aggregates if agg.total]
    if not block_bits:
        return rows.selectExpr(
            "*",
            *(f"{build_prefix_sql(agg, keys)} AS {agg.before}" for agg in aggregates),
            *(
                f"{agg.aggregate}({agg.value}) OVER ({build_window_sql(keys)}) AS {agg.total}"
                for agg in total_aggs
            ),
        )

    block_col = f"_block{len(block_bits)}"
    block_keys = [*keys, block_col]
    block_rows = _with_block(rows, order[0], block_bits[0], block_col)
    block_aggs = [
        agg._replace(value=f"{block_col}_own{i}", before=f"{block_col}_in{i}")
        for i, agg in enumerate(aggregates)
    ]
    summaries = block_rows.groupBy(*block_keys).agg(
        *(
            expr(f"{agg.aggregate}({agg.value}) AS {block_agg.value}")
            for agg, block_agg in zip(aggregates, block_aggs)
        )
    )
    return block_rows.join(
        _prefix_scan(summaries, keys, [block_col], block_aggs, block_bits[1:]),
        block_keys,
        "left",
    ).selectExpr(
        *rows.columns,
        *(
            f"{_COMBINE_TEMPLATES[agg.aggregate].format(block_agg.before, build_prefix_sql(agg, block_keys))} AS {agg.before}"
            for agg, block_agg in zip(aggregates, block_aggs)
        ),
        *(agg.total for agg in total_aggs),
    )


def reduce_ordered(
    rows: DataFrame,
    keys: Sequence[str],
    position_col: str,
    build_updates: Callable[[str], Mapping[str, str]],
    merge_exprs: Mapping[str, str],
    order: Sequence[str] = (),
    block_bits: Sequence[int] = BLOCK_BITS,
) -> DataFrame:
    """Reduce each group to one row with an associative, order-dependent operation.

    Each row summarizes a contiguous segment of its group. Given a SQL window spec over adjacent segments,
    ``build_updates`` returns new expressions for the columns that depend on preceding segments. ``merge_exprs``
    maps each column to the aggregate that then merges the segments.

    Rows are sorted by ``position_col``, or by the finer sort keys ``order``, along which it must be non-decreasing.
    Each level of ``block_bits`` shuffles the previous level's output, so prefer wider blocks for sparse positions.
    """
    order = order or [position_col]
    agg_cols = [
        expr(f"{aggregate} AS {name}") for name, aggregate in merge_exprs.items()
    ]

    def merge_segments(segments: DataFrame, partition_keys: list[str]) -> DataFrame:
        updates = {
            name: expr(value)
            for name, value in build_updates(
                build_window_sql(partition_keys, order)
            ).items()
        }
        return segments.withColumns(updates).groupBy(*partition_keys).agg(*agg_cols)

    for level, bits in enumerate(block_bits):
        block_col = f"_block{level}"
        rows = merge_segments(
            _with_block(rows, position_col, bits, block_col), [*keys, block_col]
        )
        position_col, order = block_col, [block_col]
    return merge_segments(rows, list(keys))


class NumberedRows(NamedTuple):
    """The ``rows`` with their ``pos``, and ``ends`` with the ``next_pos`` for each group and partition."""

    rows: DataFrame
    ends: DataFrame


@contextmanager
def numbering(
    rows: DataFrame, key: str, order: Sequence[str], starts: DataFrame
) -> Iterator[NumberedRows]:
    """Assign consecutive row numbers per group, ordered by any SQL sort keys, with a single shuffle of the rows.

    Each group starts at its ``next_pos`` in ``starts``, or at 0. The rows are range-partitioned, so
    a large group, and even a long run of duplicates, spans many tasks; only the row counts per group
    and partition are combined across tasks. The result is valid inside the ``with`` block.
    """
    sort_keys = [expr(column) for column in (key, *order)]
    sorted_rows = (
        rows.withColumn("_origin", spark_partition_id())
        .repartitionByRange(choose_num_partitions(rows), *sort_keys, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*sort_keys, *rows.columns)
        .selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _row",
        )
    )
    with cached(sorted_rows):
        preceding_count_sql = f"sum(_size) OVER ({build_window_sql([key], ['_part'])} {PRECEDING_ROWS_FRAME})"
        offsets = stage_for_lookup(
            sorted_rows.groupBy(key, "_part")
            .agg(F.min("_row").alias("_first_row"), count("*").alias("_size"))
            .join(starts, key, "left")
            .selectExpr(
                "*",
                f"coalesce(next_pos, 0) + coalesce({preceding_count_sql}, 0) AS _first_pos",
            )
        )
        joined = sorted_rows.join(offsets, [key, "_part"], "left")
        yield NumberedRows(
            joined.selectExpr(*rows.columns, "_first_pos + _row - _first_row AS pos"),
            offsets.selectExpr(key, "_first_pos + _size AS next_pos"),
        )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per group by the SQL sort keys, with their 1-based rank in ``place``.

    Spark applies the limit in every task before the shuffle, so even a large group shuffles few rows.
    """
    ranked = rows.selectExpr(
        "*", f"row_number() OVER ({build_window_sql(keys, order)}) AS place"
    )
    return ranked.filter(f"place <= {int(limit)}")


def compute_range_bounds(
    rows: DataFrame, position_sql: str, num_ranges: int
) -> list[int]:
    """Return the bounds that split a non-null integer expression into up to ``num_ranges`` similarly sized ranges.

    These are inclusive upper bounds; the last range has none.
    """
    percentiles = [i / num_ranges for i in range(1, num_ranges)]
    bounds = (
        rows.agg(
            percentile_approx(expr(position_sql), percentiles, 100 * num_ranges)
        ).first()[0]
        if percentiles
        else None
    )
    return sorted(set(bounds or ()))


def split_into_ranges(
    rows: DataFrame, position_sql: str, num_ranges: int
) -> list[DataFrame]:
    """Split the rows into ascending ranges using ``compute_range_bounds``."""
    bounds = [None, *compute_range_bounds(rows, position_sql, num_ranges), None]
    return [
        rows.filter("true" if low is None else f"{position_sql} > {low}").filter(
            "true" if high is None else f"{position_sql} <= {high}"
        )
        for low, high in pairwise(bounds)
    ]
