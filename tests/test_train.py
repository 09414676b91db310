from dataclasses import replace
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from siftline.errors import InvalidInput, NotEnoughRows
from siftline.jobs import selection
from siftline.jobs.train import TrainingSettings, train_from_files, train_from_lists
from siftline.jobs.train_per_list import train_each_list
from siftline.model import Model, Recipe
from siftline.operators import group_fitting
from siftline.operators.scoring import score_vectors
from siftline.session import configured
from siftline.sources import files
from siftline.sources.datasets import Columns
from siftline.sources.models import ModelRegistry, load_model
from tests import brute_force
from tests.helpers import read_journal_events, make_entries, collect_sorted_rows
from tests.odd_rows import at, make_labeled_items, make_labeled_texts

FAST_SETTINGS = TrainingSettings(Recipe(max_iter=5), test_share=0.3)


@pytest.fixture
def model_dir(tmp_path) -> str:
    return str(tmp_path / "model")


def test_report_matches_saved_model_metrics_on_test_set(spark, journal, model_dir):
    entries_df = make_entries(
        spark,
        "in",
        ["not json", {"id": "1", "text": "no label"}, *make_labeled_items(120)],
    )
    result = train_from_lists(entries_df, journal, model_dir, FAST_SETTINGS)

    scored_df = score_vectors(
        result.vectors.filter("is_test"), load_model(spark, model_dir)
    )
    labels, preds, margins = zip(
        *collect_sorted_rows(scored_df.select("label", "pred", "z"))
    )
    assert result.report == {
        "rows_total": 120,
        "rows_train": 120 - len(labels),
        "rows_test": len(labels),
        "metrics": {
            "auc": round(brute_force.auc(labels, margins), 4),
            "f1": round(brute_force.weighted_f1(labels, preds), 4),
            "accuracy": round(brute_force.accuracy(labels, preds), 4),
        },
        "model_dir": model_dir,
        "train_time_sec": round(result.report["train_time_sec"], 3),
    }
    failed_read = ("read", "0", {"key": "in", "error": "bad_json", "pos": 0})
    assert read_journal_events(journal) == [failed_read, ("train", "1", result.report)]
    assert collect_sorted_rows(
        journal.quarantine("list_items").read().select("reason")
    ) == [("bad_json",), ("no_label",)]


def test_training_fails_below_min_rows(spark, journal, model_dir, tmp_path):
    with pytest.raises(NotEnoughRows):
        train_from_lists(
            make_entries(spark, "in", make_labeled_items(9)), journal, model_dir
        )
    assert read_journal_events(journal) == [
        ("train", "0", {"error": "not_enough_rows", "rows": 9})
    ]
    assert not (tmp_path / "model").exists()


def test_trains_at_min_rows_and_reuses_training_row_for_empty_test_set(
    spark, journal, model_dir
):
    entries_df = make_entries(spark, "in", make_labeled_items(10))
    report = train_from_lists(
        entries_df, journal, model_dir, replace(FAST_SETTINGS, test_share=0)
    ).report
    assert (report["rows_total"], report["rows_train"], report["rows_test"]) == (
        10,
        10,
        1,
    )
    assert set(report["metrics"]) == {"f1", "accuracy"}


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_succeeds_and_omits_auc(spark, journal, model_dir, label):
    entries_df = make_entries(
        spark, "in", [item | {"label": label} for item in make_labeled_items(20)]
    )
    assert train_from_lists(entries_df, journal, model_dir, FAST_SETTINGS).report[
        "metrics"
    ] == {"f1": 1, "accuracy": 1}


def test_train_from_files_succeeds_without_ids_or_test_rows(
    spark, journal, model_dir, tmp_path
):
    path = tmp_path / "rows.csv"
    path.write_text("spam,body\n" + "1,win\n0,lunch\n" * 3 + "2,odd\n")
    settings = replace(FAST_SETTINGS, test_share=0)
    result = train_from_files(
        spark, str(path), "csv", journal, model_dir, Columns("body", "spam"), settings
    )
    assert result.report["metrics"] == {}
    assert result.evaluation == {
        "tp": 0,
        "fp": 0,
        "fn": 0,
        "tn": 0,
        "auc": None,
        "f1": None,
        "accuracy": None,
    }
    assert load_model(spark, model_dir).num_docs == 6
    assert collect_sorted_rows(
        journal.quarantine("csv_records").read().select("fields")
    ) == [(["2", "odd"],)]


def test_train_from_files_reports_unrounded_metrics(
    spark, table, journal, model_dir, tmp_path
):
    table("text string, label int", make_labeled_texts(110)).write.parquet(
        f"{tmp_path}/rows[1]"
    )
    result = train_from_files(
        spark,
        f"{tmp_path}/rows[1]",
        "parquet",
        journal,
        model_dir,
        settings=FAST_SETTINGS,
    )
    ((_, _, logged_report),) = read_journal_events(journal)
    assert logged_report["metrics"] == {
        name: result.evaluation[name] for name in ("auc", "f1", "accuracy")
    }
    assert logged_report["metrics"]["f1"] != round(logged_report["metrics"]["f1"], 4)


@pytest.mark.parametrize(
    ("content", "error"),
    [("text\nwin\n", InvalidInput), ("text,label\nwin,2\n", NotEnoughRows)],
)
def test_rejects_files_without_valid_labels(
    spark, journal, model_dir, tmp_path, content, error
):
    (tmp_path / "rows.csv").write_text(content)
    with pytest.raises(error):
        train_from_files(spark, str(tmp_path / "rows.csv"), "csv", journal, model_dir)


def test_single_task_and_sharded_training_produce_same_model_and_report(
    spark, journal, tmp_path, monkeypatch
):
    monkeypatch.setattr(group_fitting, "SHARDS_PER_BRANCH", 4)
    # Drop the mislabeled items so the weights never converge, which exposes any difference between the two fits.
    separable_items = [
        item for i, item in enumerate(make_labeled_items(230)) if i % 10 != 7
    ]
    items_by_key = {
        "long": separable_items[:90],
        "longer": separable_items[90:],
        "short": make_labeled_items(3),
    }
    entries_df = reduce(
        DataFrame.union,
        (make_entries(spark, key, items) for key, items in items_by_key.items()),
    )
    local_registry, sharded_registry = (
        ModelRegistry(spark, str(tmp_path / name)) for name in ("local", "distributed")
    )
    reports = collect_sorted_rows(train_each_list(entries_df, local_registry, journal))
    assert (
        collect_sorted_rows(
            train_each_list(
                entries_df, sharded_registry, journal, max_entries_in_one_task=80
            )
        )
        == reports
    )
    for key in ("long", "longer"):
        assert (
            local_registry.latest(key)[1].coef.tolist()
            == sharded_registry.latest(key)[1].coef.tolist()
        )
    assert local_registry.latest("short") is None
    assert (
        sorted(ok for _, ok, _ in read_journal_events(journal)) == ["0"] * 2 + ["1"] * 4
    )


def test_sharded_training_pass_uses_one_task_per_shard(
    spark, journal, model_dir, monkeypatch
):
    original_visit_shards = group_fitting._visit_shards
    shards_per_task = []

    def spy_visit_shards(*args) -> DataFrame:
        result_df = original_visit_shards(*args)
        if "sums" in result_df.columns:
            shards_per_task.append(result_df.rdd.glom().map(len).collect())
        return result_df

    monkeypatch.setattr(group_fitting, "_visit_shards", spy_visit_shards)
    monkeypatch.setattr(files, "SMALL_INPUT_BYTES", 0)
    # Each single-token item counts as two entries, so these items fill five shards.
    items = [
        {"id": i, "text": ("lunch", "win")[i % 2], "label": i % 2} for i in range(100)
    ]
    entries_df = make_entries(spark, "long", items)
    registry = ModelRegistry(spark, model_dir)
    with configured(spark, {"spark.sql.shuffle.partitions": "24"}):
        train_each_list(
            entries_df,
            registry,
            journal,
            Recipe(max_iter=1),
            max_entries_in_one_task=40,
        )
    assert shards_per_task == [[1] * 5] * 3


def test_cross_validation_has_no_leakage_between_folds(table):
    # Each ID has a unique token, which would reveal its label if the ID leaked into the training folds.
    df = table(
        "id int, text string, label int",
        [(i, f"word{i}", i % 2) for i in range(30)] * 2,
    )
    scored_df = selection.cross_validate(df, ["id"], FAST_SETTINGS.recipe, folds=3)
    assert scored_df.count() == 60
    assert len(set(collect_sorted_rows(scored_df.select("fold", "prob")))) == 3


def test_backtest_does_not_leak_current_or_future_month_labels(table):
    def run_backtest(flip_labels: int) -> list[tuple]:
        january = [(text, label, at(0)) for text, label in make_labeled_texts(20)]
        february = [
            (text, label ^ flip_labels, at(31 * 24 * 60))
            for text, label in make_labeled_texts(9, seed=1)
        ]
        df = table(
            "text string, label int, received_at timestamp",
            [*january, *february, ("undated", 1, None)],
        )
        return collect_sorted_rows(
            selection.backtest_by_month(df, FAST_SETTINGS.recipe).select(
                "rows_train", "prob"
            )
        )

    baseline_scores = run_backtest(flip_labels=0)
    assert [rows_train for rows_train, _ in baseline_scores] == [20] * 9
    assert run_backtest(flip_labels=1) == baseline_scores


@pytest.mark.parametrize("promoted", [True, False])
def test_challenger_is_promoted_only_if_auc_improves(
    spark, table, model, journal, model_dir, promoted
):
    champion = Model.untrained(FAST_SETTINGS.recipe) if promoted else model
    train_rows = [
        (text, label if promoted else 1 - label, False)
        for text, label in make_labeled_texts(40)
    ]
    test_rows = [(text, label, True) for text, label in make_labeled_texts(20, seed=1)]
    df = table("text string, label int, is_test boolean", train_rows + test_rows)
    report = selection.challenge(df, champion, model_dir, journal, max_iter=5)
    assert report["promoted"] == promoted == (report["new_auc"] > report["old_auc"])
    assert load_model(spark, model_dir).num_docs == (
        40 if promoted else champion.num_docs
    )
    assert read_journal_events(journal) == [("train", "1", report)]
