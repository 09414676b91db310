"""Tests that streaming jobs match their reference SQL despite two out-of-order input batches and injected failures."""

import json
import os
from pathlib import Path

import pytest
from pyspark import SparkFiles
from pyspark.errors import StreamingQueryException

from siftline.plans import inputs
from siftline.plans.streams import queries
from siftline.session import configured
from siftline.sources import tables
from siftline.sources.batches import BatchCommitLog
from siftline.sources.models import ModelRegistry
from siftline.sources.tables import stream_table, table_path
from siftline.streaming import learning, monitors, topic
from siftline.streaming.loader import UploadLoader
from tests import odd_rows
from tests.helpers import (
    assert_matches_sql,
    read_journal_events,
    collect_sorted_rows,
    write_rows,
)
from tests.odd_rows import at


class StreamingHarness:
    """Appends input files to streaming source tables and injects job failures."""

    def __init__(self, spark, folder, monkeypatch):
        self.spark = spark
        self.folder = str(folder)
        self.monkeypatch = monkeypatch
        self.deliveries = 0

    def deliver(self, table_name: str, rows: list[tuple]):
        self.deliveries += 1
        write_rows(
            f"{table_path(self.folder, table_name)}/{self.deliveries}.parquet",
            table_name,
            rows,
        )
        return stream_table(self.spark, self.folder, table_name)

    def run_dying_once(self, job, *streams) -> None:
        """Fail the job mid-batch, restart it, then force it to replay a completed micro-batch.

        The failure occurs right after the first table commit, or during the read if the job uses Spark's file sink.
        """
        original_commit, (last_file,) = BatchCommitLog.commit, Path(self.folder).glob(
            f"*/{self.deliveries}.parquet"
        )
        content = last_file.read_bytes()
        has_file_sink = hasattr(job, "output")

        def commit_then_fail(*args, **kwargs):
            original_commit(*args, **kwargs)
            raise OSError("lost the cluster")

        if has_file_sink:
            last_file.write_bytes(bytes(len(content)))
        with self.monkeypatch.context() as patch:
            patch.setattr(BatchCommitLog, "commit", commit_then_fail)
            expected_error = "FAILED_READ_FILE" if has_file_sink else "lost the cluster"
            with pytest.raises(StreamingQueryException, match=expected_error):
                job.catch_up(*streams)
        last_file.write_bytes(content)
        job.catch_up(*streams)

        last_commit = max(Path(job.folder, "checkpoint", "commits").glob("[0-9]*"))
        for marker in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
            marker.unlink(missing_ok=True)
        job.catch_up(*streams)
        assert last_commit.exists()

    def run(self, job, table_name: str = "topic_records"):
        """Process every other row, then the rest with an injected failure, so older rows and duplicates arrive late."""
        rows = odd_rows.TABLES[table_name]
        job.catch_up(self.deliver(table_name, rows[1::2]))
        self.run_dying_once(job, self.deliver(table_name, rows[::2]))
        return job


@pytest.fixture
def feed(spark, tmp_path, monkeypatch) -> StreamingHarness:
    return StreamingHarness(spark, tmp_path / "feed", monkeypatch)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


def test_each_record_is_scored_exactly_once(spark, feed, folder, model, odd_tables):
    predictions_df = feed.run(topic.Scorer(spark, folder, model)).predictions()
    assert_matches_sql(
        predictions_df.filter("ts LIKE '____-__-__T__:__:__Z'").drop("ts"),
        queries.stream_score,
        odd_tables,
    )


def test_each_record_is_routed_to_valid_or_dead_letter_output(
    spark, feed, folder, odd_tables
):
    job = feed.run(topic.DeadLetterRouter(spark, folder))
    assert_matches_sql(job.dead_letters.read(), queries.stream_quarantine, odd_tables)
    offsets = [
        row[:2]
        for output in (job.good, job.dead_letters)
        for row in collect_sorted_rows(output.read())
    ]
    assert sorted(offsets) == sorted({record[:2] for record in odd_rows.TOPIC_RECORDS})


def test_backlog_is_processed_in_bounded_batches_regardless_of_file_age(
    spark, feed, folder, monkeypatch, odd_tables
):
    monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", 1)
    job = topic.DeadLetterRouter(spark, folder)
    records = odd_rows.TOPIC_RECORDS
    feed.deliver("topic_records", records[0::3])
    job.catch_up(feed.deliver("topic_records", records[1::3]))
    assert len(job.good.folder.current()) == 2

    stream_df = feed.deliver("topic_records", records[2::3])
    os.utime(f"{table_path(feed.folder, 'topic_records')}/3.parquet", (1, 1))
    assert_matches_sql(
        job.catch_up(stream_df).dead_letters.read(),
        queries.stream_quarantine,
        odd_tables,
    )


def test_removes_duplicates_regardless_of_lateness(spark, feed, folder, odd_tables):
    assert_matches_sql(
        feed.run(topic.Deduplicator(spark, folder)).messages(),
        queries.stream_dedup,
        odd_tables,
    )


@pytest.mark.parametrize(
    ("memory", "passed"),
    [("1 hour", ["a", "b", "late"]), ("1 millisecond", ["a", "a", "b", "late"])],
)
def test_dedup_state_ttl_expires_keys_without_dropping_late_records(
    spark, feed, folder, memory, passed
):
    job = topic.Deduplicator(spark, folder, forget_after=memory)
    for batch in ([(0, "a"), (1, "a")], [(100_000, "b")], [(2, "late"), (3, "a")]):
        records = [
            (0, minute, at(minute), None, json.dumps({"id": id_, "text": ""}))
            for minute, id_ in batch
        ]
        job.catch_up(feed.deliver("topic_records", records))
    assert collect_sorted_rows(job.messages().select("id")) == list(zip(passed))


@pytest.mark.parametrize("kind", [topic.Scorer, topic.SpamRateMonitor])
def test_scoring_streams_avoid_text_shuffles_and_python_udfs(
    spark, feed, folder, model, kind
):
    query = kind(spark, folder, model).start(
        feed.deliver("topic_records", odd_rows.TOPIC_RECORDS)
    )
    query.awaitTermination()
    node = query._jsq.streamingQuery().lastExecution().executedPlan()
    assert "Python" not in node.toString() and "Arrow" not in node.toString()
    while node.nodeName() != "Exchange":
        node = node.child()
    assert {"shard", "seq"} < set(node.schema().names()) and not {
        "text",
        "payload",
    } & set(node.schema().names())


def test_late_record_does_not_overwrite_newer_prediction(
    spark, feed, folder, model, odd_tables
):
    latest_df = feed.run(topic.LatestPredictions(spark, folder, model)).table.read()
    assert_matches_sql(
        latest_df.drop("sent_at"), queries.stream_latest_upsert, odd_tables
    )


def test_records_are_either_aggregated_or_quarantined(
    spark, feed, folder, model, odd_tables
):
    job = feed.run(topic.SpamRateMonitor(spark, folder, model))
    assert_matches_sql(job.hourly(), queries.stream_spam_rate, odd_tables)
    quarantined_rows = collect_sorted_rows(
        job.set_aside.read().select("shard", "seq", "reason")
    )
    assert len(quarantined_rows) == len(set(quarantined_rows))
    assert {reason for *_, reason in quarantined_rows} == {"late", "undated"}


def test_records_are_scored_with_model_as_of_arrival_time(
    spark, feed, folder, odd_tables
):
    predictions_df = feed.run(
        topic.PointInTimeScorer(spark, folder, odd_tables)
    ).predictions.read()
    assert_matches_sql(predictions_df, queries.stream_model_rollover, odd_tables)


def test_alerts_count_every_failure(spark, feed, folder, odd_tables):
    alerts_df = feed.run(
        monitors.FailureAlerts(spark, folder), "status_events"
    ).alerts()
    assert_matches_sql(alerts_df, queries.stream_status_alerts, odd_tables)


def test_running_accuracy_handles_early_late_and_updated_labels(
    spark, feed, folder, odd_tables
):
    job = monitors.RunningAccuracy(spark, folder)
    predictions_df = feed.deliver("predictions", odd_rows.PREDICTIONS[:50])
    labels_df = inputs.extract_labels(feed.deliver("messages", odd_rows.MESSAGES[:10]))
    job.catch_up(predictions_df, labels_df)
    feed.deliver("predictions", odd_rows.PREDICTIONS[50:])
    feed.deliver("messages", odd_rows.MESSAGES[5:])
    feed.run_dying_once(job, predictions_df, labels_df)
    assert_matches_sql(job.daily(), queries.stream_running_metrics, odd_tables)


def test_label_state_is_stored_only_for_salts_with_predictions(spark, feed, folder):
    ids = [f"m{i}" for i in range(100)]
    predictions_df = feed.deliver(
        "predictions", [("out", pos, id_, 0, 0.1, at(0)) for pos, id_ in enumerate(ids)]
    )
    messages_df = feed.deliver(
        "messages", [(id_, None, None, None, None, 0) for id_ in ids]
    )
    job = monitors.RunningAccuracy(spark, folder)
    query = job.start(predictions_df, inputs.extract_labels(messages_df))
    query.awaitTermination()
    state_operators = query.recentProgress[0].stateOperators
    assert sum(op.numRowsUpdated for op in state_operators) <= 6 * len(ids)
    assert (
        sum(op.numStateStoreInstances for op in state_operators)
        <= 4 * state_operators[0].numShufflePartitions
    )
    assert_matches_sql(job.daily(), queries.stream_running_metrics, feed.folder)


@pytest.mark.parametrize(
    "provider", ["RocksDBStateStoreProvider", "HDFSBackedStateStoreProvider"]
)
def test_labels_join_to_later_lists_and_days_with_nulls_and_duplicates(
    spark, feed, folder, provider
):
    def append_batch(days: range, labels: list[tuple]):
        predictions = [
            (key, day, "hot", day % 2, 0.5, at(24 * 60 * day))
            for key in "ab"
            for day in days
        ] * 2
        predictions += [
            ("a", 0, id_, 1, prob, at(0))
            for id_ in (None, "", "late", "never")
            for prob in (1.0, 1.5, None)
        ]
        predictions += [
            (None, 0, "hot", None, 0.5, None),
            ("a", 0, "hot", 2, 0.5, at(0)),
        ]
        messages = [(id_, None, None, None, None, label) for id_, label in labels * 2]
        return feed.deliver("predictions", predictions), inputs.extract_labels(
            feed.deliver("messages", messages)
        )

    job = monitors.RunningAccuracy(spark, folder)
    provider_class = f"org.apache.spark.sql.execution.streaming.state.{provider}"
    with configured(
        spark, {"spark.sql.streaming.stateStore.providerClass": provider_class}
    ):
        for days, labels in [
            (range(1), [("hot", 0), ("", 1), (None, 1), ("late", None)]),
            (range(20), [("", 0), ("late", 2)]),
            (range(15, 25), [("hot", 1), ("late", 0)]),
        ]:
            job.catch_up(*append_batch(days, labels))
            assert_matches_sql(job.daily(), queries.stream_running_metrics, feed.folder)


def test_state_stores_do_not_preallocate_disk_space(spark, feed, folder):
    local_dir = Path(SparkFiles.getRootDirectory()).parent
    old_manifests = set(local_dir.rglob("MANIFEST-*"))
    monitors.FailureAlerts(spark, folder).catch_up(
        feed.deliver("status_events", odd_rows.TABLES["status_events"])
    )
    allocated_bytes = [
        512 * manifest.stat().st_blocks
        for manifest in set(local_dir.rglob("MANIFEST-*")) - old_manifests
    ]
    assert allocated_bytes and max(allocated_bytes) < 1 << 20


def test_uploads_are_applied_in_upload_order(spark, feed, folder, journal, odd_tables):
    job = feed.run(UploadLoader(spark, folder, journal), "csv_uploads")
    assert_matches_sql(job.summary(), queries.stream_csv_push, odd_tables)
    entries = sorted(job.entries().filter("list_key = 'spam:input'").collect())
    assert [json.loads(entry.payload)["id"] for entry in entries] == [
        *"77777",
        *"123",
        " ",
    ]
    assert len(read_journal_events(journal)) == sum(
        row.n_uploads - row.n_refused for row in job.summary().collect()
    )


def test_online_trainer_trains_on_each_batch_exactly_once(spark, feed, folder):
    trainer = learning.OnlineTrainer(
        spark, folder, ModelRegistry(spark, f"{folder}/models"), "online"
    )
    trainer.catch_up(inputs.labeled(feed.deliver("messages", odd_rows.MESSAGES[:40])))
    feed.run_dying_once(
        trainer, inputs.labeled(feed.deliver("messages", odd_rows.MESSAGES[40:60]))
    )
    version, model = trainer.registry.latest("online")
    assert (version, model.num_docs) == (2, 60)


def test_retraining_includes_every_item(spark, feed, folder):
    trainer = learning.Retrainer(
        spark, folder, ModelRegistry(spark, f"{folder}/models"), "serving"
    )
    entries = [
        ("in", pos, json.dumps(item))
        for pos, item in enumerate(odd_rows.make_labeled_items(24))
    ]
    trainer.catch_up(feed.deliver("list_entries", entries[:9]))
    assert trainer.registry.latest("serving") is None
    feed.run_dying_once(trainer, feed.deliver("list_entries", entries[9:23]))
    assert trainer.registry.latest("serving")[1].num_docs == 23

    query = trainer.start(
        feed.deliver("list_entries", entries[23:]), interval="100 milliseconds"
    )
    query.processAllAvailable()
    query.stop()
    version, latest_model = trainer.registry.latest("serving")
    assert (version, latest_model.num_docs) == (2, 24)


@pytest.mark.parametrize("early", [4, len(odd_rows.TOPIC_RECORDS)])
def test_early_records_are_buffered_and_scored_with_first_model(
    spark, feed, folder, model, odd_tables, early
):
    job = learning.HotSwapScorer(
        spark, folder, ModelRegistry(spark, f"{folder}/models"), "serving"
    )
    job.catch_up(feed.deliver("topic_records", odd_rows.TOPIC_RECORDS[:early]))
    assert job.predictions.read().isEmpty() and not job.waiting.read().isEmpty()
    job.registry.publish(model, "serving")
    job.catch_up(feed.deliver("topic_records", odd_rows.TOPIC_RECORDS[early:]))
    assert_matches_sql(
        job.predictions.read().drop("model_version", "rows_train"),
        queries.stream_score,
        odd_tables,
    )


def test_converts_kafka_rows_to_topic_records(table):
    kafka_df = table(
        "partition int, offset bigint, timestamp timestamp, value binary",
        [(1, 2, at(0), "é".encode())],
    )
    assert collect_sorted_rows(topic.from_kafka(kafka_df)) == [
        (1, 2, at(0), at(0), "é")
    ]
