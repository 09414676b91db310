"""Queries that store, decode, validate and split keyed JSON lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr

from siftline.operators import splits
from siftline.operators.features import collapse_whitespace
from siftline.operators.items import (
    ITEM_FIELDS,
    decode_items,
    item_payload,
    filter_labeled_items,
    unpack_payload,
    filter_valid_items,
)
from siftline.operators.ordered import split_into_ranges
from siftline.plans import inputs
from siftline.session import configured
from siftline.sources.current import CurrentItems
from siftline.sources.lists import ListStore, create_keys_df, with_item_numbers
from siftline.sources.scratch import create_scratch_dir, stage
from siftline.sources.tables import read_table


def list_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the first and then the second half of every list to a new store, and read all lists back.

    The halves are staged in separate partitions, so each append reads only its own items.
    """
    store = ListStore(spark, create_scratch_dir(spark, "lists"))
    numbered_df = with_item_numbers(read_table(spark, data_dir, "list_entries")).drop(
        "pos"
    )
    split_df = numbered_df.selectExpr(
        "* EXCEPT (n_items)", "CAST(item_no >= n_items DIV 2 AS int) AS half"
    )
    # With more concurrent writers than output partitions, a task writes both files without sorting payloads by partition.
    with configured(spark, {"spark.sql.maxConcurrentOutputFileWriters": "4"}):
        staged_df = stage(split_df, partition_by="half")
    for half in (0, 1):
        store.append(
            staged_df.filter(f"half = {half}").drop("half"), order_by=["item_no"]
        )
    return store.read().withColumnRenamed("pos", "item_no")


def encode_list_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the messages, oldest first, to the JSON lists "train" (labeled) and "infer" (unlabeled)."""
    items = (
        read_table(spark, data_dir, "messages")
        .filter("msg_id IS NOT NULL AND body IS NOT NULL")
        .selectExpr("msg_id AS id", "body AS text", "is_spam AS label", "received_at")
        .selectExpr("*", "if(label IS NULL, 'infer', 'train') AS list_key")
    )
    appended_df = ListStore(spark, create_scratch_dir(spark, "lists")).append(
        items,
        order_by=["received_at IS NULL", "received_at", "id", "text", "label"],
        values=[item_payload()],
        flush=create_keys_df(spark, ["train", "infer"]),
    )
    return unpack_payload(appended_df, ITEM_FIELDS).select(
        "list_key", "pos", "id", "text", "label", "payload"
    )


def labeled_list_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labeled list items as typed training rows, with whitespace collapsed."""
    return filter_labeled_items(inputs.list_entries(spark, data_dir)).withColumn(
        "text", collapse_whitespace("text")
    )


def valid_list_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list items valid for scoring, labeled or not, with whitespace collapsed."""
    return filter_valid_items(inputs.list_entries(spark, data_dir)).withColumn(
        "text", collapse_whitespace("text")
    )


def list_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine list items that are invalid for training and return them with their rejection reasons."""
    _, journal = inputs.workspace(spark)
    journal.reject_items(
        decode_items(inputs.list_entries(spark, data_dir), labeled=True)
    )
    return journal.quarantine("list_items").read()


def list_guards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report item counts and training and scoring eligibility for each list stored or referenced by an upload."""
    counts = (
        decode_items(inputs.list_entries(spark, data_dir), labeled=True)
        .groupBy("list_key")
        .agg(
            count("*").alias("n_items"),
            expr("count_if(NOT reason <=> 'bad_json') AS n_decoded"),
            expr("count(id, text) AS n_valid"),
            expr("count(id, text, label) AS n_labeled"),
        )
    )
    upload_list_keys = (
        read_table(spark, data_dir, "csv_uploads").select("list_key").distinct()
    )
    return (
        counts.join(upload_list_keys, "list_key", "full")
        .fillna(0)
        .selectExpr(
            "*",
            f"n_labeled >= {splits.MIN_TRAINING_ROWS} AS can_train",
            "n_decoded > 0 AS can_predict",
        )
    )


def split_counts_per_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trainable list's seeded train/test split sizes. An empty test set reuses one training item."""
    is_test = splits.held_out(["list_key", "pos"], splits.LIST_TEST_FRACTION)
    return (
        filter_labeled_items(inputs.list_entries(spark, data_dir))
        .groupBy("list_key")
        .agg(count("*").alias("rows_total"), count_if(is_test).alias("held_out"))
        .filter(f"rows_total >= {splits.MIN_TRAINING_ROWS}")
        .selectExpr(
            "list_key",
            "rows_total",
            "rows_total - held_out AS rows_train",
            "greatest(held_out, 1) AS rows_test",
            "held_out = 0 AS borrowed",
        )
    )


def labeled_items_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the labeled items, in position order, into a table of the latest text and label per id."""
    table = CurrentItems(spark, create_scratch_dir(spark, "items"))
    for batch_id, batch_df in enumerate(
        split_into_ranges(inputs.list_entries(spark, data_dir), "pos", 2)
    ):
        table.merge_items(filter_labeled_items(batch_df), f"portion {batch_id}")
    return table.current()
