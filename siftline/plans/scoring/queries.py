"""Queries that score with saved models and compare and explain their predictions."""

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, desc, expr

from siftline.errors import EmptyInput
from siftline.functions.numeric import sigmoid
from siftline.jobs import predict
from siftline.operators import scoring
from siftline.operators.items import (
    PREDICTION_FIELDS,
    unpack_payload,
    filter_valid_items,
)
from siftline.operators.status_reports import extract_message_fields
from siftline.plans import inputs
from siftline.sources import datasets
from siftline.sources.catalog import ModelCatalog
from siftline.sources.journal import Journal
from siftline.sources.lists import ListStore
from siftline.sources.scratch import create_scratch_dir
from siftline.sources.tables import read_table, read_text_table

TOKENS_PER_EXPLANATION = 3
TOP_SENDERS = 100


def _predict_all_lists(spark: SparkSession, data_dir: str) -> tuple[ListStore, Journal]:
    """Run the scoring job and return its output store and journal. Empty input is logged instead of raising."""
    work_dir, journal = inputs.workspace(spark)
    entries = inputs.list_entries(spark, data_dir)
    catalog = ModelCatalog(spark, data_dir)
    output_store = ListStore(
        spark, f"{work_dir}/lists", predict.TRACED_PREDICTION_SCHEMA
    )
    with suppress(EmptyInput):
        predict.predict_from_lists(
            entries,
            output_store,
            inputs.OUTPUT_LIST,
            journal,
            inputs.SERVING_MODEL,
            catalog,
        )
    return output_store, journal


def predict_from_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all lists with the serving model and return the predictions appended to the output list."""
    output_store, _ = _predict_all_lists(spark, data_dir)
    predictions = unpack_payload(output_store.read(), PREDICTION_FIELDS)
    return predictions.selectExpr(
        "source_key AS list_key", "source_pos AS pos", "id", "pred", "prob", "ts"
    )


def predict_status_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all lists and summarize the logged events: read failures per input list and the run report."""
    _, journal = _predict_all_lists(spark, data_dir)
    return (
        extract_message_fields(journal.events(), "key", "out_key", "rows")
        .groupBy("stage", "ok", coalesce("key", "out_key").alias("list_key"))
        .agg(count("*").alias("n_events"), F.sum("rows").alias("rows_reported"))
    )


def predict_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a scoring job halfway, resume it in a second run, and summarize the output by input list."""
    work_dir, journal = inputs.workspace(spark)
    entries = inputs.list_entries(spark, data_dir)
    catalog = ModelCatalog(spark, data_dir)
    job = predict.ResumablePrediction(
        spark,
        f"{work_dir}/lists",
        inputs.OUTPUT_LIST,
        journal,
        inputs.SERVING_MODEL,
        catalog,
    )
    job.run(entries, portions=2, stop_after=1)
    job.run(entries, portions=1)
    return (
        unpack_payload(job.output.read(), PREDICTION_FIELDS)
        .groupBy(col("source_key").alias("list_key"))
        .agg(
            count("*").alias("n_written"),
            expr("count(DISTINCT source_pos) AS n_items"),
            expr("count_if(pred = 1) AS n_spam"),
            avg("prob").alias("mean_prob"),
        )
    )


def score_dataset_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all messages with the wide model, using its training-time tokenization, and write to a table."""
    work_dir, journal = inputs.workspace(spark)
    model = (
        ModelCatalog(spark, data_dir)
        .load(inputs.WIDE_MODEL)
        .with_recipe(collapse_whitespace=False)
    )
    unlabeled_df = read_text_table(spark, data_dir, "messages").drop(
        inputs.MESSAGE_COLUMNS.label
    )
    dataset = datasets.from_table(unlabeled_df, inputs.MESSAGE_COLUMNS)
    return predict.score_dataset(dataset, model, journal, f"{work_dir}/scores")


def score_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the messages that have no prediction yet, appending to a copy of the prediction store."""
    existing_predictions = read_table(spark, data_dir, "predictions").withColumnRenamed(
        "out_key", "list_key"
    )
    store = ListStore(
        spark,
        create_scratch_dir(spark, "predictions"),
        predict.TYPED_PREDICTION_SCHEMA,
        base=existing_predictions,
    )
    messages = read_table(spark, data_dir, "messages").selectExpr(
        "msg_id AS id", "received_at", "body AS text"
    )
    appended_df = predict.score_backlog(
        messages, inputs.load_serving_model(spark, data_dir), store, inputs.OUTPUT_LIST
    )
    return appended_df.select("id", "pred", "prob")


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing tokens for each list item flagged as spam."""
    items = filter_valid_items(inputs.list_entries(spark, data_dir))
    model = inputs.load_serving_model(spark, data_dir)
    top_tokens = scoring.get_top_contributing_tokens(
        items, model, ["list_key", "pos"], TOKENS_PER_EXPLANATION
    )
    return top_tokens.select("list_key", "pos", "place", "token", "contribution")


def model_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list items for which the previous and serving models predict different labels."""
    catalog = ModelCatalog(spark, data_dir)
    models_by_margin_col = {
        "old_z": catalog.load(inputs.PREVIOUS_MODEL),
        "new_z": catalog.load(inputs.SERVING_MODEL),
    }
    scored_df = scoring.with_margins(
        filter_valid_items(inputs.list_entries(spark, data_dir)), models_by_margin_col
    )
    return (
        scoring.with_prediction(scored_df, "new_z")
        .withColumn("old_prob", sigmoid("old_z"))
        .filter(f"CAST(old_prob > {scoring.SPAM_THRESHOLD} AS int) <> pred")
        .selectExpr(
            "list_key", "pos", "id", "pred AS new_pred", "old_prob", "prob AS new_prob"
        )
    )


def whitespace_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each saved model's message scores change when whitespace is not collapsed."""
    texts = inputs.read_message_texts(spark, data_dir)
    return ModelCatalog(spark, data_dir).for_every_model(
        partial(scoring.whitespace_effect, texts)
    )


def top_flagged_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 senders by number of messages flagged by the serving model."""
    messages = inputs.read_message_texts(spark, data_dir).filter(
        "sender_id IS NOT NULL"
    )
    top_senders = (
        scoring.score(messages, inputs.load_serving_model(spark, data_dir))
        .groupBy("sender_id")
        .agg(count("*").alias("n_messages"), expr("count_if(z > 0) AS n_flagged"))
        .filter("n_flagged > 0")
        .orderBy(desc("n_flagged"), "sender_id")
        .limit(TOP_SENDERS)
    )
    rank_expr = "row_number() OVER (ORDER BY n_flagged DESC, sender_id) AS place"
    return top_senders.selectExpr(
        rank_expr, "*", "n_flagged / n_messages AS flagged_share"
    )
