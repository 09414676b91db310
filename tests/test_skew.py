from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from siftline.operators import skew
from tests.helpers import assert_same_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_tasks")

SKEWED_KEYS = ["hot"] * 200 + [None] * 3 + [f"k{i}" for i in range(100)]
LOOKUP = {"hot": -1, "unused": -2} | {f"k{i}": i for i in range(50)}


@pytest.fixture
def rows(table):
    return table("key string", zip(SKEWED_KEYS))


@pytest.fixture
def lookup(table):
    return table("key string, value int", LOOKUP.items())


def test_hot_keys_returns_only_skewed_keys(rows):
    assert skew.hot_keys(rows, "key", min_rows=5) == ["hot"]
    assert skew.hot_keys(rows, "key") == []
    assert skew.hot_keys(rows.filter("false"), "key") == []


def test_salted_join_spreads_hot_key_across_partitions_and_preserves_rows(rows, lookup):
    joined_df = skew.salted_join(
        rows.repartition(8), lookup, "key", "left", hot=["hot"]
    )
    assert_same_rows(joined_df, [(key, LOOKUP.get(key)) for key in SKEWED_KEYS])
    key_partitions = collect_sorted_rows(joined_df.select("key", spark_partition_id()))
    assert (
        len({partition_id for key, partition_id in key_partitions if key == "hot"}) > 1
    )


@pytest.mark.parametrize(
    ("limit", "strategy"),
    [(skew.BROADCAST_BYTES, "BroadcastHashJoin"), (100, "SortMergeJoin")],
)
def test_lookup_join_broadcasts_only_below_size_threshold(
    rows, lookup, monkeypatch, capsys, limit, strategy
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", limit)
    joined_df = skew.lookup_join(rows, lookup, "key")
    joined_df.explain()
    assert strategy in capsys.readouterr().out
    assert_same_rows(
        joined_df, [(key, LOOKUP[key]) for key in SKEWED_KEYS if key in LOOKUP]
    )


@pytest.mark.parametrize("rows_per_task", [1, 50, 64, 200])
def test_duplicates_are_numbered_from_zero(rows, rows_per_task):
    expected = [
        (key, index)
        for key, count in Counter(SKEWED_KEYS).items()
        for index in range(count)
    ]
    assert_same_rows(skew.number_duplicates(rows, rows_per_task), expected)


def test_per_batch_aggregation_reduces_rows_and_preserves_counts(rows):
    counts_df = skew.count_duplicates_within_batches(rows)
    assert counts_df.filter("key = 'hot'").count() < 40
    assert dict(collect_sorted_rows(counts_df.groupBy("key").sum("n"))) == Counter(
        SKEWED_KEYS
    )


def test_per_batch_deduplication_reduces_rows_and_preserves_keys(rows):
    key_counts = Counter(
        key
        for (key,) in collect_sorted_rows(
            skew.deduplicate_within_batches(rows, ["key"])
        )
    )
    assert key_counts["hot"] < 40
    assert set(key_counts) == set(SKEWED_KEYS)
