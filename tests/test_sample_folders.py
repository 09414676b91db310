"""Tests for path-based jobs, using sample CSV files and Spark ML model directories written to disk."""

import csv
import io
import json
from collections import defaultdict

import pytest
from pyspark.ml import PipelineModel

from siftline.errors import InvalidInput, ModelNotFound
from siftline.jobs.push import push_csv
from siftline.operators.features import collapse_whitespace
from siftline.operators.scoring import score_with_pipeline
from siftline.plans import inputs
from siftline.sources.models import load_scorer
from tests.helpers import assert_same_rows, read_payloads, read_stored_rows


def parse_loadable_items(content: str) -> list[dict]:
    """Parse valid items with Python's CSV reader, appending a sentinel line to detect an unterminated quote."""
    *rows, last_row = filter(
        None,
        csv.reader(io.StringIO(content.removeprefix("\ufeff") + "\nend", newline="")),
    )
    if last_row != ["end"] or not rows or not {"id", "text"} <= set(rows[0]):
        return []
    header, *records = rows
    well_formed_records = (record for record in records if len(record) == len(header))
    items = (
        {name: record[header.index(name)] for name in ("id", "text")}
        for record in well_formed_records
    )
    return [item for item in items if all(item.values())]


def test_loads_all_valid_records_from_directory_in_order(
    spark, sample_tables, store, journal, tmp_path
):
    contents = defaultdict(str)
    for block in sorted(
        read_stored_rows(sample_tables, "csv_blocks"),
        key=lambda block: block["block_no"],
    ):
        contents[block["path"]] += block["content"]
    for path, content in contents.items():
        (tmp_path / "csv" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "csv" / path).write_bytes(content.encode())

    with pytest.raises(InvalidInput, match="rows of other files were loaded"):
        push_csv(spark, str(tmp_path / "csv"), "in", store, journal)
    csv.field_size_limit(max(csv.field_size_limit(), *map(len, contents.values())))
    expected = [
        item
        for path in sorted(contents)
        for item in parse_loadable_items(contents[path])
    ]
    assert list(map(json.loads, read_payloads(store, "in"))) == expected


def test_models_saved_by_older_spark_match_pipeline_scores(
    spark, sample_tables, tmp_path
):
    model_files = read_stored_rows(sample_tables, "portable_model_files")
    for file in model_files:
        path = tmp_path / file["model_dir"] / file["rel_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"])

    texts_df = inputs.read_message_texts(spark, sample_tables).selectExpr(
        "text", "text AS original"
    )
    for model_dir in {tmp_path / file["model_dir"] for file in model_files}:
        if (
            len(
                [
                    *model_dir.glob("**/metadata/part-*"),
                    *model_dir.glob("stages/*/data/part-*"),
                ]
            )
            < 7
        ):
            with pytest.raises(ModelNotFound):
                load_scorer(spark, str(model_dir))
        else:
            pipeline = PipelineModel.load(str(model_dir))
            normalized_df = texts_df.withColumn("text", collapse_whitespace("text"))
            scored_df = load_scorer(spark, str(model_dir))(texts_df).select(
                "original", "pred", "prob"
            )
            assert_same_rows(scored_df, score_with_pipeline(normalized_df, pipeline))
