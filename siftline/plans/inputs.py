"""Input views shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from siftline.model import Model
from siftline.operators.csv_records import split_records
from siftline.operators.metrics import IS_PROBABILITY, join_labels
from siftline.sources.catalog import ModelCatalog
from siftline.sources.datasets import Columns
from siftline.sources.journal import Journal
from siftline.sources.scratch import create_scratch_dir
from siftline.sources.tables import read_table, read_text_table

SERVING_MODEL = "models/spam_clf"
PREVIOUS_MODEL = "models/spam_clf_prev"
WIDE_MODEL = "models/spam_clf_wide"
INPUT_LIST = "spam:input"
OUTPUT_LIST = "spam:predictions"
STATUS_STREAM = "spam:status"

MESSAGE_COLUMNS = Columns(text="body", label="is_spam", id="msg_id")
IS_RECENT = "received_at >= TIMESTAMP_LTZ '2025-04-01 00:00:00Z'"

_MESSAGE_METADATA_COLUMNS = ("received_at", "channel", "sender_id")


def workspace(spark: SparkSession) -> tuple[str, Journal]:
    """Return a new scratch directory for a job's outputs and a journal stored under it."""
    work_dir = create_scratch_dir(spark, "job")
    return work_dir, Journal(spark, f"{work_dir}/journal")


def load_serving_model(spark: SparkSession, data_dir: str) -> Model:
    return ModelCatalog(spark, data_dir).load(SERVING_MODEL)


def list_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "list_entries")


def read_upload_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_records(
        read_text_table(spark, data_dir, "csv_uploads").drop("submitted_at")
    )


def read_message_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all messages with non-null text, including unlabeled ones."""
    messages = read_text_table(spark, data_dir, "messages").filter("body IS NOT NULL")
    return messages.selectExpr(
        "msg_id AS id", "body AS text", "is_spam", *_MESSAGE_METADATA_COLUMNS
    )


def labeled(messages: DataFrame) -> DataFrame:
    """Filter batch or streaming messages to those with non-null text and a label of 0 or 1."""
    valid_df = messages.filter("body IS NOT NULL AND is_spam IN (0, 1)")
    return valid_df.selectExpr(
        "msg_id AS id",
        "body AS text",
        "CAST(is_spam AS int) AS label",
        *_MESSAGE_METADATA_COLUMNS,
    )


def read_labeled_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return labeled(read_text_table(spark, data_dir, "messages"))


def extract_labels(messages: DataFrame) -> DataFrame:
    """Return ``(id, label)`` for every message labeled 0 or 1, even if its text is null."""
    return messages.filter("is_spam IN (0, 1)").selectExpr(
        "msg_id AS id", "CAST(is_spam AS int) AS label"
    )


def read_labeled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored predictions that have a valid probability and a matching message label."""
    predictions = read_table(spark, data_dir, "predictions").filter(IS_PROBABILITY)
    return join_labels(
        predictions, extract_labels(read_table(spark, data_dir, "messages"))
    )
