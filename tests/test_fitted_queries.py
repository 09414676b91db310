"""Tests for queries that depend on model fitting or the current time: exact row sets and holdout accuracy."""

import math
import zipfile
from collections import Counter, defaultdict
from datetime import UTC, datetime
from itertools import groupby

import numpy as np
import pytest

from siftline.errors import NotEnoughRows
from siftline.plans import inputs
from siftline.plans.ingest.queries import csv_dataset_rows
from siftline.plans.lists.queries import split_counts_per_list
from siftline.plans.scoring.queries import predict_from_lists
from siftline.plans.sql_text import load_equivalent_sql
from siftline.plans.streams.queries import (
    stream_online_training,
    stream_retrain_and_swap,
)
from siftline.plans.training import queries
from tests import brute_force, odd_rows
from tests.helpers import (
    assert_same_rows,
    read_journal_events,
    collect_sorted_rows,
    run_sql,
    read_stored_rows,
    write_tables,
)

APRIL = datetime(2025, 4, 1, tzinfo=UTC)


@pytest.fixture(scope="module", params=["sample", "built"])
def tables(request, spark, sample_tables, tmp_path_factory) -> str:
    """Tables with enough labeled rows for training: the sample data, or edge cases mixed with regular rows."""
    if request.param == "sample":
        return sample_tables
    return write_tables(
        tmp_path_factory.mktemp("learnable"), odd_rows.build_trainable_tables()
    )


def compute_expected_auc(rows) -> float:
    labels, probs = zip(*((row.label, row.prob) for row in rows))
    return brute_force.auc(labels, probs)


def list_items(data_dir: str) -> dict[tuple, tuple]:
    """Return the (id, text, label) of each valid item, keyed by (list_key, pos)."""
    entries = read_stored_rows(data_dir, "list_entries")
    return {
        (row["list_key"], row["pos"]): item
        for row in entries
        if (item := brute_force.decode(row["payload"])[1])
    }


def get_labeled_item_keys(data_dir: str) -> list[tuple]:
    return sorted(
        (*key, id_, label)
        for key, (id_, _, label) in list_items(data_dir).items()
        if label is not None
    )


def labeled_messages(data_dir: str) -> list[dict]:
    return [
        row
        for row in read_stored_rows(data_dir, "messages")
        if row["body"] is not None and row["is_spam"] in (0, 1)
    ]


def get_received_timestamps(data_dir: str) -> list[datetime]:
    return [
        row["received_at"] for row in labeled_messages(data_dir) if row["received_at"]
    ]


def csv_labels(data_dir: str) -> dict[tuple, int]:
    records = collect_sorted_rows(
        run_sql(load_equivalent_sql(csv_dataset_rows), data_dir)
    )
    return {
        (upload_id, record_no): label
        for upload_id, record_no, _, _, label in records
        if label is not None
    }


def test_predict_from_lists(spark, odd_tables):
    weights = {
        row[1]: row[3] * row[4]
        for row in odd_rows.MODEL_WEIGHTS
        if row[0] == "models/spam_clf"
    }
    expected = []
    for key, (id_, text, _) in list_items(odd_tables).items():
        margin = -0.5 + sum(
            weights.get(brute_force.bucket(token, 1 << 14), 0)
            for token in brute_force.tokens(text)
        )
        expected.append(
            (*key, id_, int(margin > 0), math.exp(-np.logaddexp(0, -margin)))
        )
    assert_same_rows(predict_from_lists(spark, odd_tables).drop("ts"), expected)


def test_split_counts_per_list(spark, tables):
    rows = split_counts_per_list(spark, tables).collect()
    sizes = Counter(key for key, *_ in get_labeled_item_keys(tables))
    assert sorted(row[:2] for row in rows) == sorted(
        (key, size) for key, size in sizes.items() if size >= 10
    )
    for row in rows:
        assert row.rows_train + row.rows_test == row.rows_total + row.borrowed
        assert row.rows_test >= 1 and (row.rows_test == 1 or not row.borrowed)
        assert (
            abs(row.rows_test - row.rows_total / 5)
            <= 2.4 * math.sqrt(row.rows_total) + 1
        )
    assert sorted(split_counts_per_list(spark, tables).collect()) == sorted(rows)


def test_train_from_lists_matches_spark_ml(spark, tables):
    rows = sorted(queries.train_from_lists(spark, tables).collect())
    assert [row[:4] for row in rows] == get_labeled_item_keys(tables)
    assert all(row.pred == (row.prob > 0.5) for row in rows)
    assert np.mean([row.is_test for row in rows]) == pytest.approx(0.2, abs=0.02)
    assert compute_expected_auc(row for row in rows if row.is_test) >= 0.8

    spark_ml_probs = {
        row[:2]: row.prob
        for row in queries.spark_ml_model_scores(spark, tables).collect()
    }
    assert spark_ml_probs.keys() == list_items(tables).keys()
    assert [spark_ml_probs[row[:2]] for row in rows] == pytest.approx(
        [row.prob for row in rows], abs=1e-3
    )


def test_logged_train_report(spark, tables, empty_tables):
    (report,) = queries.logged_train_report(spark, tables).collect()
    assert report.ok and report.error is None
    assert (
        report.rows_train + report.rows_test
        == report.rows_total
        == len(get_labeled_item_keys(tables))
    )
    assert all(
        0.8 <= report[metric] == round(report[metric], 4)
        for metric in ("auc", "f1", "accuracy")
    )
    assert collect_sorted_rows(queries.logged_train_report(spark, empty_tables)) == [
        (False, "not_enough_rows", 0, *[None] * 6)
    ]


@pytest.mark.parametrize(
    ("query", "usable_rows", "least_auc"),
    [
        (queries.train_from_parquet, labeled_messages, 0.8),
        (queries.train_from_csv, csv_labels, 0.7),
    ],
)
def test_training_from_files(spark, tables, query, usable_rows, least_auc):
    (report,) = query(spark, tables).collect()
    assert (
        report.rows_train + report.rows_test
        == report.rows_total
        == len(usable_rows(tables))
    )
    assert report.rows_test == pytest.approx(report.rows_total / 4, rel=0.15)
    labels, preds = np.repeat(
        [[1, 0, 1, 0], [1, 1, 0, 0]],
        [report.tp, report.fp, report.fn, report.tn],
        axis=1,
    )
    assert len(labels) == report.rows_test
    assert report.f1 == pytest.approx(brute_force.weighted_f1(labels, preds))
    assert report.accuracy == pytest.approx(brute_force.accuracy(labels, preds))
    assert report.auc >= least_auc


def test_load_train_predict_cycle(spark, tables):
    rows = queries.load_train_predict_cycle(spark, tables).collect()
    labels_by_record = csv_labels(tables)
    unlabeled_upload_ids = {
        row["upload_id"]
        for row in read_stored_rows(tables, "csv_uploads")
        if not row["has_label"]
    }
    assert {row.upload_id for row in rows} <= unlabeled_upload_ids
    assert len({row[:2] for row in rows}) == len(rows)
    labels, probs = zip(
        *(
            (labels_by_record[row[:2]], row.prob)
            for row in rows
            if row[:2] in labels_by_record
        )
    )
    assert brute_force.auc(labels, probs) >= 0.7


def test_cycle_runs_stages_in_order_and_scores_valid_records(
    spark, odd_tables, journal, tmp_path, monkeypatch
):
    monkeypatch.setattr(inputs, "workspace", lambda _: (str(tmp_path), journal))
    actual_df = queries.load_train_predict_cycle(spark, odd_tables).select(
        "upload_id", "record_no", "id"
    )
    expected_ids = {
        3: ["1", "2", "3"],
        5: ["1"],
        7: ["1", "1"],
        1 << 45: ["2147483648", "1"],
    }
    assert_same_rows(
        actual_df,
        [
            (upload_id, *record)
            for upload_id, ids in expected_ids.items()
            for record in enumerate(ids, 1)
        ],
    )
    stages = [
        stage
        for stage, _ in groupby(stage for stage, _, _ in read_journal_events(journal))
    ]
    assert stages == ["push", "train", "push", "predict"]
    with zipfile.ZipFile(tmp_path / "dist" / "model.zip") as archive:
        assert {"spam_clf/metadata.json", "spam_clf/metadata/part-00000"} < set(
            archive.namelist()
        )


def test_train_ship_predict(spark, tables):
    rows = sorted(queries.train_ship_predict(spark, tables).collect())
    items = list_items(tables)
    assert [row[:3] for row in rows] == sorted(
        (*key, item[0]) for key, item in items.items()
    )
    assert all(
        abs(row.prob - row.prob_fitted) <= 1e-9 and row.pred == (row.prob > 0.5)
        for row in rows
    )
    labeled_scores = [
        (items[row[:2]][2], row.prob) for row in rows if items[row[:2]][2] is not None
    ]
    assert brute_force.auc(*zip(*labeled_scores)) >= 0.8


def test_model_save_reload(spark, odd_tables):
    rows = queries.model_save_reload(spark, odd_tables).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (m[0], m[5]) for m in odd_rows.MESSAGES if m[4] is not None
    )
    assert all(0 <= row.prob_fitted == row.prob_loaded <= 1 for row in rows)
    assert (
        brute_force.auc(
            [row.is_spam for row in rows], [row.prob_loaded for row in rows]
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    "query", [queries.ridge_logistic_fit, queries.warm_start_retrain]
)
def test_exported_coefficients_minimize_objective(spark, odd_tables, query):
    exported = query(spark, odd_tables).toPandas().set_index("bucket")
    weights = exported.drop(-1)
    messages = labeled_messages(odd_tables)
    counts = brute_force.count_matrix(
        [row["body"] for row in messages], weights.index, 1 << 14
    )
    if query is queries.ridge_logistic_fit:
        idf = np.log((len(counts) + 1) / ((counts > 0).sum(axis=0) + 1))
        prior_coef = 0.0
        assert weights.idf.to_numpy() == pytest.approx(idf)
        assert counts.sum() == sum(
            len(brute_force.tokens(row["body"])) for row in messages
        )
    else:
        idf, prior_coef = 2.0, weights.old_coef.to_numpy()
    training_data = counts * idf, np.array([row["is_spam"] for row in messages])
    loss = brute_force.logistic_objective(
        *training_data, np.append(weights.coef, exported.coef[-1]), 0.01, prior_coef
    )
    assert loss == pytest.approx(
        brute_force.logistic_minimum(*training_data, 0.01, prior_coef), rel=1e-3
    )


def test_training_loss_history(spark, tables):
    iterations, sizes, losses = zip(
        *sorted(queries.training_loss_history(spark, tables).collect())
    )
    labels = [row["is_spam"] for row in labeled_messages(tables)]
    assert iterations == tuple(range(len(losses))) and len(losses) <= 51
    assert set(sizes) == {len(labels)}
    assert losses[0] == pytest.approx(
        -sum(
            prior * math.log(prior) for prior in (np.mean(labels), 1 - np.mean(labels))
        )
    )
    assert list(losses) == sorted(losses, reverse=True)
    assert 0 <= losses[-1] < losses[0] / 2


def test_cross_validated_scores(spark, tables):
    rows = sorted(queries.cross_validated_scores(spark, tables).collect())
    assert [row[:4] for row in rows] == get_labeled_item_keys(tables)
    assert len({(row.list_key, row.id, row.fold) for row in rows}) == len(
        {(row.list_key, row.id) for row in rows}
    )
    assert np.bincount([row.fold for row in rows]) == pytest.approx(
        [len(rows) / 5] * 5, rel=0.15
    )
    assert compute_expected_auc(rows) >= 0.8


def test_parameter_search(spark, tables):
    rows = queries.parameter_search(spark, tables).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 6
    assert {row.rows_total for row in rows} == {len(labeled_messages(tables))}
    assert (
        [row.auc for row in rows if row.chosen]
        == [max(row.auc for row in rows)]
        >= [0.85]
    )


def test_train_per_list(spark, odd_tables):
    reports = {
        row.list_key: row for row in queries.train_per_list(spark, odd_tables).collect()
    }
    assert {key: report.outcome for key, report in reports.items()} == {
        **dict.fromkeys(["spam:input", "gaps"], "trained"),
        **dict.fromkeys(["Nine/Items=%", "", "scalars"], "not_enough_rows"),
        "one class": "one_class",
    }
    sizes = Counter(key for key, *_ in get_labeled_item_keys(odd_tables))
    for key, report in reports.items():
        assert report.rows_total == sizes[key]
        if report.outcome == "trained":
            assert (
                0
                < report.rows_test
                == report.rows_total - report.rows_train
                < report.rows_total
            )
        else:
            assert set(report[3:]) == {None}


def test_train_per_list_is_accurate_on_longest_list(spark, tables):
    longest = (
        queries.train_per_list(spark, tables)
        .orderBy("rows_total", ascending=False)
        .first()
    )
    assert longest.rows_test == pytest.approx(longest.rows_total / 5, rel=0.2)
    assert all(
        0.8 <= longest[metric] == round(longest[metric], 4)
        for metric in ("auc", "f1", "accuracy")
    )


def test_monthly_backtest(spark, tables):
    rows_by_month = defaultdict(list)
    dates = [ts.date() for ts in get_received_timestamps(tables)]
    for row in queries.monthly_backtest(spark, tables).collect():
        rows_by_month[row.month_start, row.rows_train].append(row)
    assert len(rows_by_month) == len({date.replace(day=1) for date in dates}) - 1
    for (month, rows_train), rows in rows_by_month.items():
        assert rows_train == sum(date < month for date in dates)
        assert len(rows) == sum(date.replace(day=1) == month for date in dates)
        assert rows_train < 500 or compute_expected_auc(rows) >= 0.75


def test_retrain_and_promote(spark, tables):
    (report,) = queries.retrain_and_promote(spark, tables).collect()
    assert report[:2] == tuple(
        np.bincount([ts >= APRIL for ts in get_received_timestamps(tables)])
    )
    assert report.promoted == (report.new_auc > report.old_auc)
    assert report.new_auc >= 0.75


def test_classify_unlabeled_documents(spark, odd_tables):
    rows = queries.classify_unlabeled_documents(spark, odd_tables).collect()
    labels_by_doc = {
        doc_id: label for doc_id, label in odd_rows.TABLES["labels"] if label in (0, 1)
    }
    expected = [
        (doc_id, labels_by_doc.get(doc_id))
        for doc_id, text in odd_rows.TABLES["documents"]
        if text is not None
    ]
    assert sorted(row[:2] for row in rows) == expected
    assert all((row.is_test is None) == (row.label is None) for row in rows)


def test_document_classification_meets_minimum_holdout_auc(spark, sample_tables):
    assert (
        compute_expected_auc(
            queries.classify_unlabeled_documents(spark, sample_tables)
            .where("is_test")
            .collect()
        )
        >= 0.7
    )


def test_stream_online_training(spark, tables):
    rows = stream_online_training(spark, tables).collect()
    train_count, test_count = np.bincount(
        [ts >= APRIL for ts in get_received_timestamps(tables)]
    )
    assert [row.rows_train for row in rows] == [train_count] * test_count
    assert compute_expected_auc(rows) >= 0.8


def test_stream_retrain_and_swap(spark, odd_tables):
    rows = stream_retrain_and_swap(spark, odd_tables).collect()
    valid_keys = {
        record[:2]
        for record in odd_rows.TOPIC_RECORDS
        if brute_force.decode(record[-1])[1]
    }
    assert sorted(row[:2] for row in rows) == sorted(valid_keys)
    assert {row.model_version for row in rows} == {1, 2}
    assert max(row.rows_train for row in rows) == len(get_labeled_item_keys(odd_tables))


@pytest.mark.parametrize(
    "query",
    [
        predict_from_lists,
        queries.train_from_lists,
        queries.spark_ml_model_scores,
        queries.load_train_predict_cycle,
        queries.model_save_reload,
        queries.ridge_logistic_fit,
        queries.warm_start_retrain,
        queries.training_loss_history,
        queries.cross_validated_scores,
        queries.train_per_list,
        queries.monthly_backtest,
        queries.classify_unlabeled_documents,
        stream_online_training,
        stream_retrain_and_swap,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []


@pytest.mark.parametrize(
    "query",
    [
        queries.train_from_parquet,
        queries.train_from_csv,
        queries.parameter_search,
        queries.train_ship_predict,
    ],
)
def test_training_on_empty_files_fails(spark, empty_tables, query):
    with pytest.raises(NotEnoughRows):
        query(spark, empty_tables)
