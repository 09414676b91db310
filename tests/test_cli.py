import csv
import json
import zipfile

import pytest
from pyspark.ml import PipelineModel

from siftline.cli import build_parser, main
from tests.helpers import write_rows
from tests.odd_rows import at, make_labeled_items


@pytest.fixture
def siftline(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and returns the JSON report, or stderr on failure."""

    def run(command: str, status: int = 0):
        args = f"{command} --lists @/lists --journal @/journal".split()
        assert main([arg.replace("@", str(tmp_path)) for arg in args], spark) == status
        captured = capsys.readouterr()
        return captured.err if status else json.loads(captured.out)

    with open(tmp_path / "train.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows(
            [
                ["id", "text", "label"],
                *(item.values() for item in make_labeled_items(7) * 5),
            ]
        )
    (tmp_path / "new.csv").write_text(
        "id,text\n101,win free prize click offer\n102,lunch report tomorrow train\n"
    )
    return run


def test_list_workflow_end_to_end(spark, siftline, tmp_path):
    assert siftline("push --csv @/train.csv --key spam:input --flush --has-label") == {
        "key": "spam:input",
        "rows": 35,
    }
    assert siftline("train --model-dir @/model")["metrics"]["accuracy"] == 1
    pack_report = siftline("pack --model-dir @/model --out @/dist/model.zip")
    assert pack_report["bytes"] == (tmp_path / "dist" / "model.zip").stat().st_size
    siftline("push --csv @/new.csv --key spam:input --flush")
    with zipfile.ZipFile(tmp_path / "dist" / "model.zip") as archive:
        archive.extractall(tmp_path / "unpacked")
    assert siftline("predict --model-dir @/unpacked/model")["rows"] == 2

    predictions = list(
        map(json.loads, siftline("show-list --key spam:predictions")["items"])
    )
    assert [(item["id"], item["pred"]) for item in predictions] == [
        ("101", 1),
        ("102", 0),
    ]
    assert [event["stage"] for event in siftline("show-status")["events"]] == [
        "predict",
        "push",
        "train",
        "push",
    ]

    new_items_df = spark.read.csv(f"{tmp_path}/new.csv", header=True)
    mllib_predictions_df = PipelineModel.load(f"{tmp_path}/unpacked/model").transform(
        new_items_df
    )
    assert [
        row.probability[1] for row in mllib_predictions_df.collect()
    ] == pytest.approx([item["prob"] for item in predictions])


def test_pack_has_default_output_path():
    assert build_parser().parse_args(["pack"]).out == "dist/spam_clf.zip"


def test_file_and_streaming_workflow_end_to_end(spark, siftline, tmp_path):
    assert (
        siftline("train-files --input @/train.csv --model-dir @/model --test-size 0.1")[
            "rows_total"
        ]
        == 35
    )
    assert (
        siftline("score-files --input @/new.csv --model-dir @/model --out @/scores")[
            "rows"
        ]
        == 2
    )
    write_rows(
        tmp_path / "topic" / "0.parquet",
        "topic_records",
        [(0, 0, at(0), None, '{"id": 5, "text": "win"}')],
    )
    output_path = siftline(
        "score-stream --input @/topic --model-dir @/model --out @/stream"
    )["out"]
    assert [row.id for row in spark.read.json(output_path).collect()] == ["5"]


def test_named_query_writes_output_table(siftline, odd_tables):
    report = siftline(f"query auc_exact --input {odd_tables} --out @/auc")
    assert (report["rows"], list(report["sample"][0])) == (
        1,
        ["n_spam", "n_wanted", "n_scores", "auc"],
    )


def test_every_named_query_has_description(siftline):
    descriptions = siftline("queries")
    assert (
        descriptions["auc_exact"]
        == "The exact ROC AUC of all stored predictions together."
    )
    assert all(description.endswith(".") for description in descriptions.values())


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("predict --model-dir @/nothing", "No model is saved"),
        ("push --csv @/nothing.csv --key in", "nothing.csv"),
    ],
)
def test_invalid_input_prints_error_and_exits_nonzero(siftline, line, message):
    assert message in siftline(line, status=1)
