"""Queries that run the streaming jobs until all available input is processed."""

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from siftline.operators.scoring import score
from siftline.plans import inputs
from siftline.sources.models import ModelRegistry
from siftline.sources.scratch import create_scratch_dir
from siftline.sources.tables import read_table, stream_table
from siftline.streaming import learning, monitors, topic
from siftline.streaming.loader import UploadLoader
from siftline.streaming.replay import TableReplay


def _create_stream_dir(spark: SparkSession) -> str:
    return create_scratch_dir(spark, "stream")


def _read_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "topic_records")


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic with the serving model and return the published predictions."""
    job = topic.Scorer(
        spark, _create_stream_dir(spark), inputs.load_serving_model(spark, data_dir)
    )
    return job.catch_up(_read_topic_stream(spark, data_dir)).predictions().drop("ts")


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the topic's records and return the dead-letter records with their rejection reasons."""
    return (
        topic.DeadLetterRouter(spark, _create_stream_dir(spark))
        .catch_up(_read_topic_stream(spark, data_dir))
        .dead_letters.read()
    )


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic's messages, removing redeliveries and producer retries."""
    return (
        topic.Deduplicator(spark, _create_stream_dir(spark))
        .catch_up(_read_topic_stream(spark, data_dir))
        .messages()
    )


def stream_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic and upsert the results into a table of the latest prediction per id."""
    job = topic.LatestPredictions(
        spark, _create_stream_dir(spark), inputs.load_serving_model(spark, data_dir)
    )
    return (
        job.catch_up(_read_topic_stream(spark, data_dir)).table.read().drop("sent_at")
    )


def stream_spam_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the topic's hourly spam rate by event time (send time), for records less than an hour late."""
    job = topic.SpamRateMonitor(
        spark, _create_stream_dir(spark), inputs.load_serving_model(spark, data_dir)
    )
    return job.catch_up(_read_topic_stream(spark, data_dir)).hourly()


def stream_model_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each topic record with the latest saved model as of its arrival time."""
    job = topic.PointInTimeScorer(
        spark, _create_stream_dir(spark), catalog_dir=data_dir
    )
    return job.catch_up(_read_topic_stream(spark, data_dir)).predictions.read()


def stream_status_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hour sliding windows in which a stage failed at least three times."""
    events = stream_table(spark, data_dir, "status_events")
    return (
        monitors.FailureAlerts(spark, _create_stream_dir(spark))
        .catch_up(events)
        .alerts()
    )


def stream_running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each output list's daily accuracy from the prediction and label streams."""
    predictions, messages = (
        stream_table(spark, data_dir, name) for name in ("predictions", "messages")
    )
    return (
        monitors.RunningAccuracy(spark, _create_stream_dir(spark))
        .catch_up(predictions, inputs.extract_labels(messages))
        .daily()
    )


def stream_csv_push(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the upload stream into empty lists and summarize each list's final contents."""
    work_dir, journal = inputs.workspace(spark)
    return (
        UploadLoader(spark, work_dir, journal)
        .catch_up(stream_table(spark, data_dir, "csv_uploads"))
        .summary()
    )


def stream_online_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train incrementally on older messages in three chronological batches, then score the recent ones."""
    work_dir = _create_stream_dir(spark)
    messages = inputs.read_labeled_messages(spark, data_dir)
    train_df = messages.filter(f"NOT {inputs.IS_RECENT}").select(
        "text", "label", "received_at"
    )
    train_replay = TableReplay(train_df, "unix_micros(received_at)", portions=3)
    trainer = learning.OnlineTrainer(
        spark,
        work_dir,
        ModelRegistry(spark, f"{work_dir}/models"),
        inputs.SERVING_MODEL,
    )
    for _ in train_replay.deliveries():
        trainer.catch_up(train_replay.stream)
    model = trainer.model()
    scored_df = score(messages.filter(inputs.IS_RECENT), model)
    return scored_df.select(
        "id", "label", expr(f"{model.num_docs}L AS rows_train"), "prob", "pred"
    )


def stream_retrain_and_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the lists and the topic in lockstep, hot-swapping each retrained model into a running scorer.

    Returns each valid record with its prediction, and the version and training set size of the model used.
    """
    work_dir = _create_stream_dir(spark)
    registry = ModelRegistry(spark, f"{work_dir}/models")
    list_replay = TableReplay(inputs.list_entries(spark, data_dir), "pos", portions=2)
    topic_replay = TableReplay(
        read_table(spark, data_dir, "topic_records"),
        "unix_micros(arrived_at)",
        portions=2,
    )
    trainer = learning.Retrainer(
        spark, f"{work_dir}/trainer", registry, inputs.SERVING_MODEL
    )
    scorer = learning.HotSwapScorer(
        spark, f"{work_dir}/scorer", registry, inputs.SERVING_MODEL
    )
    scoring_query = scorer.start(topic_replay.stream, interval="100 milliseconds")
    try:
        training_runs = (
            trainer.catch_up(list_replay.stream) for _ in list_replay.deliveries()
        )
        for _ in zip_longest(training_runs, topic_replay.deliveries()):
            scoring_query.processAllAvailable()
    finally:
        scoring_query.stop()
    return scorer.predictions.read()
