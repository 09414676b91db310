"""Tests that overwriting an output never loses the previous version's data."""

import pytest
from pyspark.sql.functions import raise_error

from siftline.model import WIDE, Model
from siftline.sources import files
from siftline.sources.csv_files import export_csv, read_csv_records
from siftline.sources.models import load_model, save_model
from tests.helpers import collect_sorted_rows


def test_overwrite_can_read_from_target_table_and_keeps_backup(spark, table, tmp_path):
    path = str(tmp_path / "my table")
    old_df = files.overwrite_table(table("n int", [(1,), (2,)]), path).cache()
    assert collect_sorted_rows(
        files.overwrite_table(old_df.selectExpr("n * 10 AS n"), f"{path}/")
    ) == [(10,), (20,)]
    old_df.unpersist()
    (backup_dir,) = (tmp_path / files.REPLACED_DIR).iterdir()
    assert collect_sorted_rows(spark.read.parquet(str(backup_dir))) == [(1,), (2,)]
    assert {entry.name for entry in tmp_path.iterdir()} == {
        "my table",
        files.REPLACED_DIR,
    }


def test_failed_overwrite_preserves_existing_table(spark, table, tmp_path):
    path = str(tmp_path / "table")
    files.overwrite_table(table("n int", [(1,)]), path)
    with pytest.raises(Exception, match="lost"):
        files.overwrite_table(
            spark.range(1).select(raise_error("lost").cast("int").alias("n")), path
        )
    assert collect_sorted_rows(spark.read.parquet(path)) == [(1,)]
    assert not (tmp_path / files.REPLACED_DIR).exists()


def test_overwritten_model_loads_from_backup(spark, model, tmp_path):
    path = str(tmp_path / "model")
    save_model(spark, model, path)
    save_model(spark, Model.untrained(WIDE), path)
    (backup_dir,) = (tmp_path / files.REPLACED_DIR).iterdir()
    assert (
        load_model(spark, str(backup_dir)).intercept
        == model.intercept
        != load_model(spark, path).intercept
    )


def test_reading_parent_dir_skips_overwritten_exports(spark, table, tmp_path):
    for text in ("older", "newer"):
        export_csv(table("text string", [(text,)]), str(tmp_path / "export"))
    records_df = read_csv_records(spark, str(tmp_path)).filter("record_no IS NOT NULL")
    assert collect_sorted_rows(records_df.select("fields")) == [(["newer"],)]
