import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from siftline.llm import frames
from siftline.llm.components import connected_components
from siftline.llm.groups import BOTH, LEFT, RIGHT, assign_tiles, union_sets
from siftline.llm.texts import Texts, byte_classes, is_space, split_words
from tests.helpers import assert_same_rows
from tests.llm.corpus import reference_connected_components, words_of


@settings(deadline=None)
@given(st.lists(st.none() | st.text(" \n\x0bab\u00a0é日😀"), min_size=1))
def test_split_words_and_byte_classes_match_character_level_reference(values):
    texts = Texts.of(pa.array(["cut off", *values], pa.string())[1:])
    words, offsets = split_words(texts, ~is_space(texts.data))
    actual_words = words.to_arrow().cast(pa.string()).to_pylist()
    assert [actual_words[start:end] for start, end in zip(offsets, offsets[1:])] == [
        words_of(value) for value in values
    ]
    expected_classes = [
        char.isalpha()
        for value in values
        for char in value or ""
        for _ in char.encode()
    ]
    assert byte_classes(texts.data, str.isalpha).tolist() == expected_classes


@settings(deadline=None)
@given(st.sets(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_union_sets_matches_connected_components(edges):
    roots = np.arange(20)
    union_sets(roots, *np.array(list(edges), np.int64).reshape(-1, 2).T)
    assert roots.tolist() == reference_connected_components(
        list(range(20)), lambda i, j: {(i, j), (j, i)} & edges
    )


def test_connected_components_handles_chain_star_and_degenerate_edges(
    table, as_if_large
):
    chain = random.Random(0).sample(range(100, 140), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (1, 2),
        (2, 1),
        (3, 3),
        (4, None),
    ]
    expected = (
        [(n, 100) for n in chain]
        + [(n, 500) for n in (999, *range(500, 700))]
        + [(1, 1), (2, 1)]
    )
    assert_same_rows(connected_components(table("a bigint, b bigint", edges)), expected)


def test_skewed_cells_use_bounded_tiles_covering_each_pair_once_except_within_largest_group(
    table,
):
    cells = {0: range(5), 1: range(5, 105), 2: range(105, 155), 3: range(155, 200)}
    group_by_node = (
        dict.fromkeys(range(70), 1)
        | dict.fromkeys(range(70, 80), 2)
        | dict.fromkeys(cells[2], 3)
    )
    members = [
        (cell, node, group_by_node.get(node))
        for cell, nodes in cells.items()
        for node in nodes
    ]
    tiles = defaultdict(lambda: defaultdict(list))
    for row in assign_tiles(
        table("cell bigint, node bigint, team bigint", members), 10
    ).collect():
        tiles[row.tile][row.side].append(row.node)
    pair_counts = Counter(
        frozenset(pair)
        for sides in tiles.values()
        for pair in (*combinations(sides[BOTH], 2), *product(sides[LEFT], sides[RIGHT]))
    )
    skipped_pairs = {*combinations(range(5, 70), 2), *combinations(cells[2], 2)}
    all_pairs = {pair for nodes in cells.values() for pair in combinations(nodes, 2)}
    assert pair_counts == Counter(map(frozenset, all_pairs - skipped_pairs))
    assert max(sum(map(len, sides.values())) for sides in tiles.values()) < 40


def test_prefix_sum_spans_range_partitions(table, many_tasks):
    df = table(
        "place bigint, amount bigint",
        [(position, position % 7) for position in range(199, -1, -1)],
    )
    result_df = frames.with_prefix_sum(df, ["place"], col("amount"), "before")
    expected_sums = accumulate((position % 7 for position in range(200)), initial=0)
    assert_same_rows(result_df.drop("amount"), list(zip(range(200), expected_sums)))


def test_broadcasts_only_tables_below_size_threshold(table, monkeypatch):
    def get_join_plan(value_length: int) -> str:
        lookup_df = frames.with_join_hint(
            table("key bigint, names array<string>", [(1, ["x" * value_length])])
        )
        return (
            table("key bigint", [(1,)])
            .join(lookup_df, "key")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    monkeypatch.setattr(frames, "BROADCAST_BYTES", 1000)
    assert "BroadcastHashJoin" in get_join_plan(
        10
    ) and "Broadcast" not in get_join_plan(1000)
