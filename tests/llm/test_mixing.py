import random
from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest

from siftline.errors import InvalidInput
from siftline.llm import queries
from siftline.llm.inputs import MIXTURE
from siftline.llm.mixing import Mixture, mix, mixing_plan
from tests.helpers import assert_same_rows, read_stored_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    words_of,
)


def reference_targets(source_sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle((5, 2, 1)),
        )
    )
    targets = {}
    while True:
        budget_per_weight = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_targets = {
            source: 3 * source_sizes[source]
            for source, weight in weights.items()
            if weight * budget_per_weight > 3 * source_sizes[source]
        }
        if not capped_targets:
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        targets |= capped_targets
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }


def assert_fair_sampling(plan: list, documents: list[tuple]) -> None:
    """Assert that the plan samples each source evenly to its target. ``documents`` are (doc_id, text, source) tuples."""
    expected = Counter(
        (doc_id, len(words_of(text)), source) for doc_id, text, source in documents
    )
    assert Counter((row.doc_id, row.size, row.source) for row in plan) == expected
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    source_sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_targets(source_sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target)
            == (source_sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        epochs = {row.taken / row.size for row in source_rows if row.size}
        assert (
            epochs <= {0, 1, 2, 3}
            and max(epochs, default=0) - min(epochs, default=0) <= 1
        )
    assert (
        0
        <= sum(source_sizes.values()) - sum(row.taken for row in plan)
        <= max(row.size for row in plan)
    )


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "Z", "é", "😀", "\uffff", "tiny", None],
        [60, 10, 10, 8, 8, 1, 3],
        k=1500,
    )
    return [
        (i, "w " * rng.randrange(30), None, source) for i, source in enumerate(sources)
    ] + [(-1, "", None, "mute")]


def test_query_meets_source_targets(spark, sample_tables):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_stored_rows(sample_tables, "documents")
    ]
    assert_fair_sampling(queries.source_mix(spark, sample_tables).collect(), rows)


def test_plan_handles_skewed_and_capped_sources_regardless_of_row_order(
    table, skewed, as_if_large
):
    plan = mixing_plan(table(DOCUMENT_SCHEMA, skewed), MIXTURE).collect()
    assert_fair_sampling(
        plan, [(doc_id, text, source) for doc_id, text, _, source in skewed]
    )
    assert_same_rows(
        mixing_plan(table(DOCUMENT_SCHEMA, skewed[::-1]).repartition(5), MIXTURE),
        list(map(tuple, plan)),
    )


def test_offsets_are_contiguous_and_every_prefix_matches_source_weights(table, skewed):
    mixture = Mixture({"hot": 3, "Z": 1}, budget_share=0.5)
    mixed_rows = (
        mix(table(DOCUMENT_SCHEMA, skewed), mixture, "place").orderBy("place").collect()
    )
    sizes = [len(words_of(row.text)) for row in mixed_rows]
    assert [row.place for row in mixed_rows] == list(accumulate(sizes, initial=0))[:-1]
    assert {row.source for row in mixed_rows} == {"hot", "Z"}
    assert sum(sizes) == pytest.approx(
        sum(len(words_of(row[1])) for row in skewed) / 2, abs=30
    )
    prefix_deviations = accumulate(
        size * ((row.source == "hot") - 0.75) for row, size in zip(mixed_rows, sizes)
    )
    assert max(map(abs, prefix_deviations)) <= 30


def test_edge_case_row_counts_match_plan(odd_documents):
    plan = mixing_plan(odd_documents, MIXTURE).collect()
    mixed_df = mix(odd_documents, MIXTURE)
    assert_fair_sampling(
        plan,
        [(doc_id, text, source) for doc_id, text, _, source in EDGE_CASE_DOCUMENTS],
    )
    rows = mixed_df.collect()
    assert mixed_df.columns == odd_documents.columns and {row[4:] for row in rows} == {
        CONFLICTING_COLUMN_NAMES
    }
    planned_counts = Counter(
        (row.doc_id, row.size) for row in plan for _ in row.offsets
    )
    assert (
        Counter((row.doc_id, len(words_of(row.text))) for row in rows) == planned_counts
    )


def test_handles_empty_input_and_rejects_negative_weights(no_documents, table):
    assert mix(no_documents, MIXTURE).isEmpty()
    plan_df = mixing_plan(table(DOCUMENT_SCHEMA, [(1, None, None, None)]), MIXTURE)
    assert_same_rows(plan_df, [(1, None, 0, 0, 0.0, 0, [])])
    with pytest.raises(InvalidInput):
        Mixture({"a": -1})
