import json
import math
from datetime import UTC, datetime, timedelta

import pytest

from siftline.errors import EmptyInput
from siftline.jobs import predict
from siftline.sources.datasets import from_table
from siftline.sources.lists import ListStore
from siftline.sources.models import save_model
from tests.helpers import (
    read_journal_events,
    make_entries,
    read_payloads,
    collect_sorted_rows,
    list_staged_tables,
)
from tests.odd_rows import at, make_labeled_items


@pytest.fixture(scope="module")
def model_dir(spark, model, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("model"))
    save_model(spark, model, path)
    return path


def test_predictions_are_appended_as_json_items_in_input_order(
    spark, store, journal, model_dir
):
    entries_df = make_entries(
        spark,
        "in",
        [{"id": 9, "text": "WIN  prize"}, "not json", {"id": "1", "text": "lunch"}],
    )
    for write_id in ("first", "second", "second"):
        predict.predict_from_lists(
            entries_df, store, "out", journal, model_dir, write_id=write_id
        )

    items = [json.loads(payload) for payload in read_payloads(store, "out")]
    for item in items:
        written_at = datetime.strptime(item.pop("ts"), "%Y-%m-%dT%H:%M:%SZ").replace(
            tzinfo=UTC
        )
        assert timedelta(0) <= datetime.now(UTC) - written_at < timedelta(minutes=10)
    assert items == 2 * [
        {"id": "9", "pred": 1, "prob": pytest.approx(1 / (1 + math.exp(-1.5)))},
        {"id": "1", "pred": 0, "prob": pytest.approx(1 / (1 + math.exp(1.25)))},
    ]
    events = read_journal_events(journal)
    assert [(stage, ok) for stage, ok, _ in events] == [
        ("read", "0"),
        ("predict", "1"),
    ] * 2
    assert events[1][2].pop("predict_time_sec") > 0
    assert events[1][2] == {"rows": 2, "out_key": "out", "model_dir": model_dir}


@pytest.mark.parametrize("payloads", [[], ["not json"]])
def test_input_without_valid_json_raises_empty_input(
    spark, store, journal, model_dir, payloads
):
    entries_df = make_entries(spark, "in", payloads)
    for _ in range(2):
        with pytest.raises(EmptyInput):
            predict.predict_from_lists(
                entries_df,
                store,
                "out",
                journal,
                model_dir,
                in_key="in",
                write_id="one run",
            )
    assert read_journal_events(journal)[len(payloads) :] == [
        ("predict", "0", {"error": "empty_input", "in_key": "in"})
    ]
    assert journal.quarantine("list_items").read().count() == len(payloads)


def test_json_without_valid_items_scores_no_rows(spark, store, journal, model_dir):
    result = predict.predict_from_lists(
        make_entries(spark, "in", ["12"]), store, "out", journal, model_dir
    )
    assert result.report["rows"] == 0
    assert read_payloads(store, "out") == []


def test_interrupted_run_resumes_and_rerun_is_idempotent(
    spark, journal, model_dir, tmp_path
):
    mixed_df = make_entries(
        spark,
        "mixed",
        [payload for item in make_labeled_items(6) for payload in (item, "not json")],
    )
    entries_df = mixed_df.union(make_entries(spark, "broken", ["12"]))

    def make_job() -> predict.ResumablePrediction:
        return predict.ResumablePrediction(
            spark, str(tmp_path / "out"), "out", journal, model_dir
        )

    assert make_job().run(entries_df, portions=2, stop_after=1) is None
    first_run_payloads = read_payloads(make_job().output, "out")
    assert 0 < len(first_run_payloads) < 6
    assert [make_job().run(entries_df, portions=1)["rows"] for _ in range(2)] == [6, 6]

    payloads = read_payloads(make_job().output, "out")
    assert payloads[: len(first_run_payloads)] == first_run_payloads
    assert [json.loads(payload)["id"] for payload in payloads] == [*"012345"]
    assert [stage for stage, _, _ in read_journal_events(journal)] == ["read"] * 6 + [
        "predict"
    ]
    assert journal.quarantine("list_items").read().count() == 7


def test_flushed_and_reloaded_list_is_rescored(spark, journal, model_dir, tmp_path):
    job = predict.ResumablePrediction(
        spark, str(tmp_path / "out"), "out", journal, model_dir
    )
    staged_before = list_staged_tables(spark)
    for prefix in ("old", "new"):
        job.run(
            make_entries(
                spark, "in", [{"id": f"{prefix}{i}", "text": "win"} for i in range(2)]
            ),
            portions=1,
        )
    assert [
        json.loads(payload)["id"] for payload in read_payloads(job.output, "out")
    ] == ["old0", "old1", "new0", "new1"]
    assert list_staged_tables(spark) == staged_before


def test_whitespace_is_collapsed_when_enabled(spark, model, store, journal, tmp_path):
    save_model(
        spark,
        model.with_recipe(collapse_whitespace=False),
        model_dir := str(tmp_path / "model"),
    )
    entries_df = make_entries(spark, "in", [{"id": "1", "text": "lunch    report"}])
    for collapse in (False, True):
        predict.predict_from_lists(
            entries_df, store, "out", journal, model_dir, collapse_whitespace=collapse
        )
    assert [json.loads(payload)["pred"] for payload in read_payloads(store, "out")] == [
        1,
        0,
    ]


def test_score_dataset_overwrites_table_and_quarantines_null_texts(
    table, model, journal, tmp_path
):
    for rows in ([("older", "win")], [("1", "win"), (None, "lunch"), ("3", None)]):
        dataset = from_table(table("id string, text string", rows))
        scores_df = predict.score_dataset(
            dataset, model, journal, str(tmp_path / "scores")
        )
    assert collect_sorted_rows(scores_df.drop("prob")) == [("1", 1), (None, 0)]
    assert collect_sorted_rows(journal.quarantine("dataset_rows").read()) == [
        ("3", None, None, "null_text")
    ]


def test_score_backlog_scores_each_id_once(spark, table, model, tmp_path):
    store = ListStore(spark, str(tmp_path), predict.TYPED_PREDICTION_SCHEMA)
    rows = [
        ("1", at(0), "lunch"),
        ("1", at(1), "win"),
        ("1", None, "lunch"),
        (None, at(0), "win"),
    ]
    messages_df = table("id string, received_at timestamp, text string", rows)
    assert collect_sorted_rows(
        predict.score_backlog(messages_df, model, store, "out").select("id", "pred")
    ) == [("1", 1)]
    assert (
        collect_sorted_rows(predict.score_backlog(messages_df, model, store, "other"))
        == []
    )
