"""Jobs that consume an at-least-once topic of JSON items: ``(shard, seq, arrived_at, sent_at, payload)``."""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.streaming import DataStreamWriter

from siftline.functions.utc import MICROS_PER_MINUTE, utc_floor, format_utc
from siftline.model import Model
from siftline.operators.items import validate_items, filter_valid_items
from siftline.operators.scoring import score
from siftline.operators.skew import deduplicate_within_batches
from siftline.sources.batches import AppendTable, MergeTable
from siftline.sources.catalog import ModelCatalog
from siftline.streaming.job import StreamJob, for_each_batch

OFFSET_COLUMNS = ("shard", "seq")


def from_kafka(records: DataFrame) -> DataFrame:
    """Map Kafka source rows to the topic schema. Kafka's single timestamp is used as both arrival and send time."""
    return records.selectExpr(
        "partition AS shard",
        "offset AS seq",
        "timestamp AS arrived_at",
        "timestamp AS sent_at",
        "CAST(value AS string) AS payload",
    )


class TopicJob(StreamJob):
    """A streaming job that uses stateful deduplication to process each record once.

    By default keys never expire: duplicates are detected however late they arrive, but state grows by one
    key per record. ``forget_after`` (e.g. "7 days") sets a TTL measured from when a key was read; a duplicate
    that arrives after expiry is treated as new. Records are never dropped for being late.
    """

    def __init__(
        self, spark: SparkSession, folder: str, forget_after: str | None = None
    ):
        super().__init__(spark, folder)
        self.forget_after = forget_after

    def first_arrivals(
        self, records: DataFrame, key: Sequence[str] = OFFSET_COLUMNS
    ) -> DataFrame:
        """Deduplicate by ``key``, keeping the first row. Only the keys are stored in state."""
        if self.forget_after is None:
            return records.dropDuplicates(list(key))
        # Watermark on processing time so that no record can be considered late.
        watermarked_df = records.withColumn(
            "_read_at", current_timestamp()
        ).withWatermark("_read_at", self.forget_after)
        return watermarked_df.dropDuplicatesWithinWatermark(list(key)).drop("_read_at")


class Scorer(TopicJob):
    """Scores every valid record and appends ``{shard, seq, id, pred, prob, ts}`` to a JSON Lines directory.

    Records are scored before deduplication, so only the scores are shuffled, not the text.
    """

    SCHEMA = "shard int, seq bigint, id string, pred int, prob double, ts string"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Model,
        forget_after: str | None = None,
    ):
        super().__init__(spark, folder, forget_after)
        self.model = model
        self.output = f"{folder}/predictions"

    def writer(self, records: DataFrame) -> DataStreamWriter:
        scored_df = self.first_arrivals(
            score(filter_valid_items(records), self.model).select(
                *OFFSET_COLUMNS, "id", "pred", "prob"
            )
        )
        output_df = scored_df.withColumn("ts", format_utc("current_timestamp()"))
        return output_df.writeStream.format("json").option("path", self.output)

    def predictions(self) -> DataFrame:
        return self.spark.read.json(self.output, self.SCHEMA)


class DeadLetterRouter(TopicJob):
    """Routes valid, decoded records to ``good`` and invalid ones to ``dead_letters`` with the rejection reason."""

    def __init__(
        self, spark: SparkSession, folder: str, forget_after: str | None = None
    ):
        super().__init__(spark, folder, forget_after)
        self.good = AppendTable(
            spark, f"{folder}/good", "shard int, seq bigint, id string, text string"
        )
        self.dead_letters = AppendTable(
            spark,
            f"{folder}/dead_letters",
            "shard int, seq bigint, reason string, payload string",
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return for_each_batch(
            validate_items(
                self.first_arrivals(records).select(*OFFSET_COLUMNS, "payload")
            ),
            self._route,
        )

    def _route(self, batch_df: DataFrame, write_id: str) -> None:
        self.good.append(
            batch_df.filter("reason IS NULL").select(*OFFSET_COLUMNS, "id", "text"),
            write_id,
        )
        self.dead_letters.append(
            batch_df.filter("reason IS NOT NULL").select(
                *OFFSET_COLUMNS, "reason", "payload"
            ),
            write_id,
        )


class Deduplicator(TopicJob):
    """Deduplicates messages by id, text and send time.

    State stores a 32-byte digest per message instead of its text. A sender may retry a message indefinitely,
    so rows are partially deduplicated by digest before the shuffle to limit skew.
    """

    SCHEMA = "id string, sent_at timestamp, text string"

    def __init__(
        self, spark: SparkSession, folder: str, forget_after: str | None = None
    ):
        super().__init__(spark, folder, forget_after)
        self.output = f"{folder}/messages"

    def writer(self, records: DataFrame) -> DataStreamWriter:
        digest_expr = "unhex(sha2(to_json(struct(id, unix_micros(sent_at) AS sent, text)), 256)) AS digest"
        messages = filter_valid_items(records).selectExpr(
            "id", "sent_at", "text", digest_expr
        )
        deduplicated_df = self.first_arrivals(
            deduplicate_within_batches(messages, ["digest"]), ["digest"]
        )
        return (
            deduplicated_df.select("id", "sent_at", "text")
            .writeStream.format("parquet")
            .option("path", self.output)
        )

    def messages(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(self.output)


class LatestPredictions(StreamJob):
    """Upserts the prediction for each id's most recently sent record into ``table``.

    The upsert is idempotent for redelivered records, so the job needs no state besides the table.
    """

    _RECENCY = "struct(sent_at, shard, seq)"

    def __init__(self, spark: SparkSession, folder: str, model: Model):
        super().__init__(spark, folder)
        self.model = model
        self.table = MergeTable(
            spark,
            f"{folder}/latest",
            "id string, sent_at timestamp, shard int, seq bigint, pred int, prob double",
            keys=["id"],
            rules={
                name: f"max_by({name}, {self._RECENCY})"
                for name in ("sent_at", *OFFSET_COLUMNS, "pred", "prob")
            },
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        scored_df = score(filter_valid_items(records), self.model)
        return for_each_batch(
            scored_df.select("id", *self.table.rules), self.table.merge
        )


class SpamRateMonitor(TopicJob):
    """Counts records and spam per UTC hour of ``sent_at``. Late and undated records are quarantined in ``set_aside``.

    Lateness is computed from each record's own ``arrived_at`` and ``sent_at``. A watermark would depend on the
    other records read so far, so replaying in a different order would change the counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Model,
        max_delay_minutes: int = 60,
        forget_after: str | None = None,
    ):
        super().__init__(spark, folder, forget_after)
        self.model = model
        self.max_delay_minutes = max_delay_minutes
        self.set_aside = AppendTable(
            spark,
            f"{folder}/set_aside",
            "shard int, seq bigint, arrived_at timestamp, sent_at timestamp, id string, is_spam boolean, reason string",
        )
        self._hours = MergeTable(
            spark,
            f"{folder}/hours",
            "hour_start timestamp, n_records bigint, n_spam bigint",
            keys=["hour_start"],
            rules={"n_records": "sum(n_records)", "n_spam": "sum(n_spam)"},
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        is_late = f"unix_micros(arrived_at) - unix_micros(sent_at) > {self.max_delay_minutes * MICROS_PER_MINUTE}"
        reason_expr = f"CASE WHEN sent_at IS NULL THEN 'undated' WHEN {is_late} THEN 'late' END AS reason"
        scored_df = score(filter_valid_items(records), self.model)
        flagged_df = scored_df.selectExpr(
            *OFFSET_COLUMNS,
            "arrived_at",
            "sent_at",
            "id",
            "z > 0 AS is_spam",
            reason_expr,
        )
        return for_each_batch(self.first_arrivals(flagged_df), self._count)

    def _count(self, batch_df: DataFrame, write_id: str) -> None:
        self.set_aside.append(batch_df.filter("reason IS NOT NULL"), write_id)
        on_time_df = batch_df.filter("reason IS NULL").withColumn(
            "hour_start", utc_floor("sent_at", 60)
        )
        self._hours.merge(
            on_time_df.selectExpr(
                "*", "1L AS n_records", "CAST(is_spam AS bigint) AS n_spam"
            ),
            write_id,
        )

    def hourly(self) -> DataFrame:
        return self._hours.read().selectExpr("*", "n_spam / n_records AS spam_share")


class PointInTimeScorer(TopicJob):
    """Scores each record with the latest saved model as of its arrival time, so replays are reproducible.

    The catalog in ``catalog_dir`` is reloaded for every batch, and only the models that the batch needs are
    loaded. Records that arrived before the first model have null scores.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog_dir: str,
        forget_after: str | None = None,
    ):
        super().__init__(spark, folder, forget_after)
        self.catalog_dir = catalog_dir
        self.predictions = AppendTable(
            spark,
            f"{folder}/predictions",
            "shard int, seq bigint, id string, model_dir string, pred int, prob double",
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        items = filter_valid_items(records).selectExpr(
            *OFFSET_COLUMNS, "id", "text", "unix_micros(arrived_at) AS arrived"
        )
        return for_each_batch(self.first_arrivals(items), self._score)

    def _score(self, items: DataFrame, write_id: str) -> None:
        catalog = ModelCatalog(self.spark, self.catalog_dir)
        min_arrival, max_arrival = items.agg(F.min("arrived"), F.max("arrived")).first()

        def score_interval(model_dir: str | None, start: int, end: int) -> DataFrame:
            interval_df = items.filter(f"arrived >= {start} AND arrived < {end}")
            if model_dir is None:
                return interval_df.select(*OFFSET_COLUMNS, "id")
            scored_df = score(interval_df, catalog.load(model_dir))
            return scored_df.select(
                *OFFSET_COLUMNS, "id", lit(model_dir).alias("model_dir"), "pred", "prob"
            )

        model_timeline = [
            (min_arrival, None),
            *catalog.history(),
            (max_arrival + 1, None),
        ]
        interval_scorers = [
            partial(score_interval, model_dir, start, end)
            for (start, model_dir), (end, _) in pairwise(model_timeline)
            if max(start, min_arrival) < min(end, max_arrival + 1)
        ]
        self.predictions.append_parts(interval_scorers, write_id)
