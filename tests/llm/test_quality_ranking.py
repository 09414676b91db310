import zlib
from collections import Counter

import numpy as np
import pytest

from siftline.llm import inputs, queries
from siftline.llm.quality_features import FEATURES
from siftline.llm.quality_ranking import (
    extract_features,
    fit_weights,
    preferences_from_labels,
    rank,
    rank_by_labels,
)
from tests.helpers import read_stored_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS, as_documents

LABEL_SCHEMA = "doc_id bigint, label int"
FEATURE_SCHEMA = "doc_id bigint, features array<double>"


def test_features_match_hand_computed_values(table):
    rows = extract_features(
        table(
            DOCUMENT_SCHEMA,
            as_documents(["x y", "go go go go\nÉ 12, #tag\ngo go go go", "go go"]),
        )
    ).collect()
    features = dict(zip(FEATURES, sorted(rows)[1].features))
    expected = {
        "log_words": np.log(12),
        "upper_case": 2 / 35,
        "digits": 2 / 35,
        "punctuation": 1 / 35,
        "symbols": 1 / 35,
        "short_words": 10 / 11,
        "repeated_words": 7 / 11,
        "commonest_word": 7 / 11,
        "stutters": 6 / 11,
        "repeated_triples": 3 / 11,
        "root_repeated_lines": (1 / 3) ** 0.5,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)


def test_recovers_weights_from_noisy_preferences(table):
    rng = np.random.default_rng(0)
    features = rng.random((500, len(FEATURES)))
    true_weights = rng.normal(size=len(FEATURES))
    pairs = rng.integers(500, size=(30_000, 2))
    swap_mask = (
        rng.logistic(size=len(pairs))
        > (features[pairs[:, 0]] - features[pairs[:, 1]]) @ true_weights
    )
    pairs[swap_mask] = pairs[swap_mask, ::-1]
    preferences_df = table(
        "winner_id bigint, loser_id bigint", [*pairs.tolist(), (None, 1), (1, 999)]
    )
    fitted_weights = fit_weights(
        table(FEATURE_SCHEMA, enumerate(features.tolist())), preferences_df
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.15)


def test_labels_yield_bounded_number_of_preference_pairs(table):
    labels_df = table(
        LABEL_SCHEMA, [(doc_id, int(doc_id >= 60)) for doc_id in range(400)]
    )
    pairs = preferences_from_labels(labels_df, opponents=3).collect()
    assert 900 < len(pairs) <= 1200 and all(
        loser < 60 <= winner for winner, loser in pairs
    )


def test_rejects_lowest_scoring_fraction_without_splitting_ties(table):
    zero_padding = [0.0] * (len(FEATURES) - 1)
    features_df = table(
        FEATURE_SCHEMA,
        [(doc_id, [1.0 + doc_id // 10, *zero_padding]) for doc_id in range(100)],
    )
    for reject_fraction, n_rejected in ((0.0, 0), (0.32, 30), (1.0, 100)):
        rows = sorted(
            rank(
                features_df, [1.0, *zero_padding], reject_fraction, pass_mark=0.3
            ).collect()
        )
        assert (
            [row.kept for row in rows]
            == [row.score >= 0.3 for row in rows]
            == [i >= n_rejected for i in range(100)]
        )


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(7, 1)],
        [(6, 1), (7, 1), (12, 1), (9, 0), (11, 0), (1, 1), (2, None), (None, 0)],
    ],
)
def test_scores_all_edge_case_rows(odd_documents, table, labels):
    rows = rank_by_labels(odd_documents, table(LABEL_SCHEMA, labels)).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in EDGE_CASE_DOCUMENTS
    )
    assert all(
        row.score == 0 if row.doc_id in (1, 2, 3) else 0 < row.score <= 1
        for row in rows
    )
    assert all(row.kept for row in rows if row.doc_id == 7)


def test_handles_empty_input(no_documents, table):
    assert (
        rank_by_labels(no_documents, table(LABEL_SCHEMA, [(1, 1), (2, 0)])).collect()
        == []
    )


def test_query_is_accurate_on_held_out_labels(spark, sample_tables):
    predictions = {
        row.doc_id: row
        for row in queries.quality_classifier(spark, sample_tables).collect()
    }
    held_out_ids = {
        doc_id for doc_id in predictions if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert held_out_ids == {
        doc_id for doc_id, row in predictions.items() if row.held_out
    }
    assert held_out_ids.isdisjoint(
        row.doc_id
        for row in inputs.load_training_labels(
            spark, sample_tables, "quality"
        ).collect()
    )
    for label in (0, 1):
        ids_with_label = [
            row["doc_id"]
            for row in read_stored_rows(sample_tables, "labels")
            if row["quality"] == label
        ]
        assert (
            np.mean(
                [
                    predictions[doc_id].predicted == label
                    for doc_id in held_out_ids.intersection(ids_with_label)
                ]
            )
            >= 0.9
        )
