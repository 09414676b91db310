"""Parquet input tables for the named queries, each stored as a ``<name>.parquet`` file or directory."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siftline.session import shuffle_partitions
from siftline.sources import files

SCHEMAS = {
    "list_entries": "list_key string, pos bigint, payload string",
    "csv_uploads": (
        "upload_id bigint, submitted_at timestamp, file_name string, list_key string, "
        "flush_first boolean, has_label boolean, content string"
    ),
    "messages": (
        "msg_id string, received_at timestamp, channel string, sender_id bigint, body string, is_spam bigint"
    ),
    "topic_records": "shard int, seq bigint, arrived_at timestamp, sent_at timestamp, payload string",
    "predictions": "out_key string, pos bigint, id string, pred int, prob double, ts timestamp",
    "status_events": "entry_id bigint, logged_at timestamp, stage string, ok string, msg string",
    "saved_models": (
        "model_dir string, created_at timestamp, num_features int, max_iter int, "
        "num_docs bigint, intercept double"
    ),
    "model_weights": "model_dir string, bucket int, doc_freq bigint, idf double, coef double",
    "model_files": "model_dir string, rel_path string, modified_at timestamp, content binary",
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, quality int",
}
MIN_TASK_BYTES = 256 << 10
BATCH_BYTES_PER_CORE = 256 << 20

# By default, the file stream source ignores files over a week older than the newest file it has read.
_MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning small inputs to parallelise parsing or tokenisation."""
    return repartition_small_input(read_table(spark, data_dir, name))


def choose_num_partitions(rows: DataFrame) -> int:
    """Choose a partition count for shuffles that adaptive query execution can't or shouldn't coalesce.

    Defaults to the session's shuffle partitions. Small inputs get at most one per core, with a minimum of two.
    """
    spark = rows.sparkSession
    size_bytes = files.get_small_input_size(rows)
    if size_bytes is None:
        return shuffle_partitions(spark)
    return max(
        2, min(size_bytes // MIN_TASK_BYTES, spark.sparkContext.defaultParallelism)
    )


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small input across cores if worthwhile. Large inputs have enough splits and are not shuffled."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        (files.get_small_input_size(rows) or 0) // MIN_TASK_BYTES, num_cores
    )
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and num_partitions > len(rows.inputFiles())
        else rows
    )


def stream_files(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Stream existing and new Parquet files from a directory or glob pattern.

    Micro-batch size is capped so that a large backlog does not overload the executors.
    """
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        spark.readStream.schema(schema)
        .options(maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE)
        .parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    # Use a glob pattern so that the path also matches single-file tables.
    return stream_files(spark, table_path(data_dir, "{" + name + "}"), SCHEMAS[name])


def create_local_df(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a local relation, which the optimiser can inspect, from small data such as a report or model weights."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)), spark_schema
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    return spark.sql(f"SELECT inline(array(CAST(NULL AS struct<{schema}>))) LIMIT 0")
