import random
from itertools import groupby

import pytest

from siftline.operators import skew
from siftline.operators.ordered import (
    RunningAggregate,
    split_into_ranges,
    numbering,
    top_n_per_group,
    with_running_aggregates,
)
from tests.helpers import assert_same_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


def generate_sparse_position_rows() -> list[tuple[str, int, int | None]]:
    """Generate sorted rows for two groups, with positions spanning the full signed 64-bit range."""
    rng = random.Random(3)
    positions = {-(2**63), 2**63 - 1} | {
        rng.randrange(-(2**bits), 2**bits) for bits in range(63) for _ in range(4)
    }
    return sorted(
        (rng.choice("aab"), pos, rng.choice([None, *range(-5, 50)]))
        for pos in positions
    )


def test_running_aggregates_match_sequential_computation(table):
    expected = []
    for _, group in groupby(generate_sparse_position_rows(), key=lambda row: row[0]):
        rows, preceding = list(group), []
        for row in rows:
            expected.append(
                (
                    *row,
                    sum(preceding),
                    sum(value or 0 for *_, value in rows),
                    max(preceding, default=None),
                )
            )
            preceding += [] if row[2] is None else [row[2]]
    aggregates = [
        RunningAggregate("sum", "value", "sum_before", total="total"),
        RunningAggregate("max", "value", "max_before"),
    ]
    actual_df = with_running_aggregates(
        table("key string, pos bigint, value bigint", generate_sparse_position_rows()),
        ["key"],
        "pos",
        aggregates,
    )
    assert_same_rows(
        actual_df.select("key", "pos", "value", "sum_before", "total", "max_before"),
        expected,
    )


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, 0])
def test_numbering_is_contiguous_across_partitions_and_duplicate_rows(
    table, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    rows = (
        [("hot", 5)] * 300
        + [("hot", i) for i in range(100)]
        + [(f"small{i % 9}", i) for i in range(30)]
    )
    offsets = {"hot": 1000, "small3": 7, "absent": 1}
    expected = [
        (key, value, pos)
        for key, group in groupby(sorted(rows), key=lambda row: row[0])
        for pos, (_, value) in enumerate(group, offsets.get(key, 0))
    ]
    input_df = table("key string, value int", rows)
    offsets_df = table("key string, next_pos bigint", offsets.items())
    with numbering(input_df, "key", ["value"], offsets_df) as numbered:
        assert_same_rows(numbered.rows, expected)
        assert dict(sorted(collect_sorted_rows(numbered.ends))) == {
            key: pos + 1 for key, _, pos in expected
        }


def test_top_n_ranks_rows_within_each_group(table):
    df = table("key string, value int", [("a", i) for i in range(50)] + [("b", 1)])
    assert_same_rows(
        top_n_per_group(df, ["key"], ["value DESC"], 2),
        [("a", 49, 1), ("a", 48, 2), ("b", 1, 1)],
    )


@pytest.mark.parametrize("positions", [[], [4] * 9, list(range(-20, 20))])
def test_ranges_are_ascending_and_cover_each_row_once(table, positions):
    ranges = split_into_ranges(table("pos bigint", zip(positions)), "pos", 3)
    assert [
        pos for range_df in ranges for (pos,) in sorted(collect_sorted_rows(range_df))
    ] == positions
