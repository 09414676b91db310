from collections import Counter, defaultdict

import pytest

from siftline.errors import InvalidInput
from siftline.model import STANDARD, WIDE, Recipe
from siftline.operators import features
from siftline.plans.features.queries import frequent_tokens, vocabulary_size_estimate
from tests import brute_force
from tests.helpers import assert_same_rows, read_stored_rows
from tests.odd_rows import EDGE_CASE_TEXTS, make_labeled_texts


def test_only_trailing_empty_tokens_are_dropped(table):
    expected = {
        "": [""],
        " ": [],
        " a b ": ["", "a", "b"],
        "a  b": ["a", "", "b"],
        "A\tB\n": ["a", "b"],
        "A\N{NO-BREAK SPACE}Б": ["a\N{NO-BREAK SPACE}б"],
    }
    assert_same_rows(
        features.with_tokens(table("text string", zip(expected)), collapse=False),
        list(expected.items()),
    )


def test_collapse_whitespace_does_not_trim(table):
    expected = {
        " a b ": " a b ",
        "A\t\x0bB\r\n": "A B ",
        "a\N{EM SPACE}b": "a\N{EM SPACE}b",
        "": "",
    }
    collapsed_df = table("text string", zip(expected)).select(
        "text", features.collapse_whitespace("text")
    )
    assert_same_rows(collapsed_df, list(expected.items()))


def test_known_tokens_hash_to_expected_buckets(table):
    expected = {
        "a": 8803,
        "ab": 3655,
        "abc": 7784,
        "abcd": 9676,
        "abcde": 11248,
        "": 3420,
        "спам": 2972,
    }
    assert_same_rows(
        features.with_bucket(table("token string", zip(expected)), 1 << 14),
        list(expected.items()),
    )
    assert {token: brute_force.bucket(token, 1 << 14) for token in expected} == expected


@pytest.mark.parametrize("recipe", [STANDARD, WIDE])
def test_term_frequencies_match_brute_force(table, recipe):
    texts = [*EDGE_CASE_TEXTS, "İSTANBUL ΟΔΟΣ ẞ"]
    vectors_df = features.vectorize(
        table("number int, text string", enumerate(texts)), recipe
    )
    for i, buckets, counts in vectors_df.select(
        "number", features.sparse_indices(), features.sparse_values()
    ).collect():
        tokens = brute_force.tokens(texts[i], recipe.collapse_whitespace)
        expected = Counter(
            brute_force.bucket(token, recipe.num_features) for token in tokens
        )
        assert list(zip(buckets, counts)) == sorted(expected.items())


def test_document_frequencies_merge_incrementally(table):
    texts = make_labeled_texts(30)
    first_df, second_df, combined_df = (
        features.vectorize(table("text string, label int", batch), STANDARD)
        for batch in (texts[:9], texts[9:], texts)
    )
    merged_df = features.document_frequencies(
        second_df, features.document_frequencies(first_df), known_docs=9
    )
    assert_same_rows(merged_df, features.document_frequencies(combined_df))


@pytest.mark.parametrize("width", [0, 1 << 23])
def test_rejects_out_of_range_num_features(width):
    with pytest.raises(InvalidInput):
        Recipe(num_features=width)


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables", "empty_tables"])
def test_vocabulary_size_estimates_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    docs_by_key = defaultdict(list, {None: []})
    for entry in read_stored_rows(data_dir, "list_entries"):
        if item := brute_force.decode(entry["payload"])[1]:
            for key in (entry["list_key"], None):
                docs_by_key[key].append(brute_force.tokens(item[1]))

    actual = vocabulary_size_estimate(spark, data_dir).collect()
    assert Counter(row.list_key for row in actual) == Counter(docs_by_key.keys())
    for row in actual:
        tokens = [token for doc in docs_by_key[row.list_key] for token in doc]
        assert (row.n_items, row.n_tokens) == (
            len(docs_by_key[row.list_key]),
            len(tokens),
        )
        assert row.distinct_tokens == pytest.approx(len(set(tokens)), rel=0.03, abs=1)


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
def test_frequent_tokens_include_all_heavy_hitters_and_exclude_rare_tokens(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    actual = frequent_tokens(spark, data_dir).collect()
    for label in (0, 1):
        bodies = [
            row["body"]
            for row in read_stored_rows(data_dir, "messages")
            if row["is_spam"] == label
        ]
        counts = Counter(
            token
            for body in bodies
            if body is not None
            for token in brute_force.tokens(body)
        )
        rows_by_token, total = {
            row.token: row for row in actual if row.label == label
        }, counts.total()
        assert set(rows_by_token) >= {
            token for token, count in counts.items() if 1000 * count >= total
        }
        for token, row in rows_by_token.items():
            assert row.total_tokens == total
            assert (
                2000 * counts[token]
                >= total
                >= 2000 * abs(row.occurrences - counts[token])
            )
