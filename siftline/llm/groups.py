"""Helpers for applying vectorised functions to groups of rows with bounded memory per task."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from siftline.llm.frames import materialize, with_join_hint
from siftline.llm.texts import run_offsets

# A row's join side within a tile: BOTH rows are compared with each other, and LEFT rows with RIGHT rows.
BOTH, LEFT, RIGHT = 0, 1, 2


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Repartition by an integer key and call ``func`` on batches of complete groups, along with their offsets.

    For small groups this is much cheaper than one call per group. The caller must bound the group size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*pending_batches, batch])
            offsets = run_offsets(table[key].to_numpy())[:-1]
            pending_batches = table.slice(offsets[-1]).to_batches()
            if offsets[-1]:
                yield from func(table.slice(0, offsets[-1]), offsets)
        if pending_batches:
            table = pa.Table.from_batches(pending_batches)
            yield from func(table, np.array([0, table.num_rows]))

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def assign_tiles(members: DataFrame, tile_rows: int) -> DataFrame:
    """Add ``tile`` and ``side`` so that each pair of ``node`` values in a ``cell`` is compared in one bounded tile.

    A cell with up to ``tile_rows`` members is a single tile. A larger cell is hash-partitioned into blocks of about
    that size, and each block and each pair of blocks forms a tile, spreading the work across tasks. Members with the
    same non-null ``team`` are already known to be in one cluster. Members of an oversized cell's largest cluster are
    only compared with non-members, which avoids quadratic work on one large group of near-duplicates.
    """
    oversized_cells = (
        members.groupBy("cell", "team")
        .count()
        .groupBy("cell")
        .agg(
            expr("sum(count) AS n"),
            expr("max(struct(if(team IS NULL, 0, count) AS n, team)) AS largest"),
        )
        .filter(f"n > {tile_rows}")
        .selectExpr(
            "cell",
            "largest.team AS _team",
            f"ceil((n - largest.n) / {tile_rows}) AS _open_parts",
            f"ceil(largest.n / {tile_rows}) AS _team_parts",
        )
    )
    regular_blocks = coalesce("_open_parts", lit(1))
    cluster_blocks = coalesce("_team_parts", lit(0))
    in_cluster = col("team") == col("_team")
    node_hash = xxhash64("node")
    other_block = col("_other")
    block = when(
        in_cluster, regular_blocks + pmod(node_hash, cluster_blocks)
    ).otherwise(pmod(node_hash, regular_blocks))
    blocks_to_compare = when(in_cluster, regular_blocks).otherwise(
        regular_blocks + cluster_blocks
    )
    return (
        members.join(with_join_hint(materialize(oversized_cells)), "cell", "left")
        .withColumn(
            "_other",
            explode(
                when(blocks_to_compare > 0, sequence(lit(0), blocks_to_compare - 1))
            ),
        )
        .select(
            *members.drop("cell").columns,
            xxhash64(
                "cell", least(block, other_block), greatest(block, other_block)
            ).alias("tile"),
            when(block < other_block, LEFT)
            .when(block > other_block, RIGHT)
            .otherwise(BOTH)
            .cast("tinyint")
            .alias("side"),
        )
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair in place (union-find). ``roots`` maps each element to its set's smallest member."""
    while len(left):
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
