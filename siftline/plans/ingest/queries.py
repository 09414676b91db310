"""Queries for CSV uploads, datasets and exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from siftline.jobs.push import log_pushes, push_uploads
from siftline.operators import splits
from siftline.operators.csv_records import (
    infer_column_types,
    validate_uploads,
    build_upload_reports,
)
from siftline.operators.items import unpack_payload
from siftline.plans import inputs
from siftline.sources import datasets
from siftline.sources.csv_files import export_csv, read_export
from siftline.sources.lists import ListStore
from siftline.sources.scratch import create_scratch_dir, stage
from siftline.sources.tables import read_table


def _open_list_store(spark: SparkSession, data_dir: str, work_dir: str) -> ListStore:
    return ListStore(
        spark, f"{work_dir}/lists", base=read_table(spark, data_dir, "list_entries")
    )


def push_csv_to_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all uploads to the stored lists and return the new items not removed by a later flush."""
    work_dir, journal = inputs.workspace(spark)
    push_result = push_uploads(
        inputs.read_upload_records(spark, data_dir),
        _open_list_store(spark, data_dir, work_dir),
        journal,
    )
    items = unpack_payload(push_result.entries, "id string, text string, label int")
    return items.select("list_key", "pos", "upload_id", "id", "text", "label")


def list_lengths_after_push(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all uploads to the stored lists and return each list's length after its appends and flushes."""
    work_dir, journal = inputs.workspace(spark)
    store = _open_list_store(spark, data_dir, work_dir)
    push_uploads(inputs.read_upload_records(spark, data_dir), store, journal)
    return (
        store.read()
        .groupBy("list_key")
        .agg(
            count("*").alias("n_items"),
            F.min("pos").alias("first_pos"),
            F.max("pos").alias("last_pos"),
        )
    )


def push_status_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's validation status and its counts of loadable and skipped records."""
    _, journal = inputs.workspace(spark)
    reports = stage(
        build_upload_reports(
            validate_uploads(inputs.read_upload_records(spark, data_dir))
        )
    )
    log_pushes(journal, reports)
    return reports.select(
        "upload_id",
        "list_key",
        "ok",
        "problem",
        "missing",
        "rows_pushed",
        "rows_skipped",
    )


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid upload records and return them with their rejection reasons."""
    _, journal = inputs.workspace(spark)
    journal.reject_records(
        validate_uploads(inputs.read_upload_records(spark, data_dir))
    )
    rejected_df = journal.quarantine("csv_records").read()
    return rejected_df.selectExpr(
        "upload_id", "record_no", "reason", "size(fields) AS n_fields"
    )


def csv_dataset_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded files as one dataset, resolving columns from each file's header."""
    return datasets.from_csv_records(inputs.read_upload_records(spark, data_dir)).rows


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every column of every uploaded file."""
    return infer_column_types(inputs.read_upload_records(spark, data_dir))


def csv_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the messages in the jobs' CSV input format and read them back."""
    path = f"{create_scratch_dir(spark, 'export')}/messages"
    messages = read_table(spark, data_dir, "messages")
    export_csv(
        messages.selectExpr("msg_id AS id", "body AS text", "is_spam AS label"), path
    )
    return read_export(spark, path, "id string, text string, label bigint")


def parquet_dataset_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the messages to training rows, quarantining those that lack text or a label of 0 or 1."""
    _, journal = inputs.workspace(spark)
    dataset = datasets.from_table(
        read_table(spark, data_dir, "messages"), inputs.MESSAGE_COLUMNS
    )
    journal.quarantine(dataset.kind).append(dataset.rejected)
    return dataset.rows


def synthetic_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, unique ids to a dataset containing only the message text."""
    texts = read_table(spark, data_dir, "messages").select("body")
    return datasets.from_table(texts, datasets.Columns(text="body")).rows


def split_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 25% of the labeled messages by id. Assignment is deterministic and independent of other rows."""
    labeled_df = inputs.labeled(read_table(spark, data_dir, "messages")).filter(
        "id IS NOT NULL"
    )
    return labeled_df.select(
        "id",
        "label",
        splits.is_held_out_by_id("id", splits.FILE_TEST_FRACTION).alias("is_test"),
    )
