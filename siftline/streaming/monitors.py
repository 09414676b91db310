"""Streaming health monitors: failure alerts and running accuracy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, window
from pyspark.sql.streaming import DataStreamWriter

from siftline.functions.utc import utc_date
from siftline.operators.metrics import IS_PROBABILITY, CONFUSION_CONDITIONS
from siftline.operators.skew import (
    count_duplicates_within_batches,
    deduplicate_within_batches,
)
from siftline.sources.batches import MergeTable
from siftline.streaming.job import StreamJob, for_each_batch


class FailureAlerts(StreamJob):
    """Monitors the status log for stages that fail repeatedly within a sliding window.

    State is only two counters per window and stage, so it needs no watermark and late events are never dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_failures: int = 3,
        length: str = "60 minutes",
        slide: str = "15 minutes",
    ):
        super().__init__(spark, folder)
        self.min_failures = min_failures
        self.length = length
        self.slide = slide
        self._alerts = MergeTable(
            spark,
            f"{folder}/alerts",
            "window_start timestamp, stage string, n_events bigint, n_failed bigint",
            keys=["window_start", "stage"],
            rules={"n_events": "max(n_events)", "n_failed": "max(n_failed)"},
        )

    def writer(self, events: DataFrame) -> DataStreamWriter:
        alerts = (
            events.groupBy(window("logged_at", self.length, self.slide), "stage")
            .agg(count("*").alias("n_events"), expr("count_if(ok <> '1') AS n_failed"))
            .filter(f"n_failed >= {self.min_failures}")
            .selectExpr("window.start AS window_start", "stage", "n_events", "n_failed")
        )
        return for_each_batch(alerts, self._alerts.merge).outputMode("update")

    def alerts(self) -> DataFrame:
        return self._alerts.read().selectExpr(
            "*", "n_failed / n_events AS failed_share"
        )


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``id`` and emit each remaining distinct row on its first occurrence."""
    return deduplicate_within_batches(
        df.filter("id IS NOT NULL"), df.columns
    ).dropDuplicates()


class RunningAccuracy(StreamJob):
    """Joins prediction and ``(id, label)`` streams to maintain a daily confusion matrix per output list.

    An id's label is the maximum it has received, so a pair may count first as non-spam and later as spam.
    To keep the join append-only, labels become two events (``fact``), each emitted at most once per id. The first
    label of any kind counts the id's pairs as non-spam; the first spam label reclassifies them as spam.

    To mitigate skew in the join state, each id's predictions are salted into ``salts`` buckets by list, day and
    ``pred``. State rows are expensive, so label events are replicated only to the salts an id uses, on first use.
    ``salts`` must not change once the job has run.
    """

    def __init__(self, spark: SparkSession, folder: str, salts: int = 8):
        super().__init__(spark, folder)
        self.salts = salts
        count_cols = ("n_pairs", *CONFUSION_CONDITIONS)
        self._days = MergeTable(
            spark,
            f"{folder}/days",
            "out_key string, score_date date, "
            + ", ".join(f"{name} bigint" for name in count_cols),
            keys=["out_key", "score_date"],
            rules={name: f"sum({name})" for name in count_cols},
        )

    def writer(self, predictions: DataFrame, labels: DataFrame) -> DataStreamWriter:
        valid_predictions = predictions.filter(IS_PROBABILITY).select(
            "id", "out_key", utc_date("ts").alias("score_date"), "pred"
        )
        label_events = labels.selectExpr("id", "explode(sequence(0, label)) AS fact")
        salt_expr = f"pmod(hash(out_key, score_date, pred), {self.salts}) AS salt"
        salted_events = _deduplicate_stream(
            valid_predictions.selectExpr("id", salt_expr)
        ).join(_deduplicate_stream(label_events), "id")
        pairs = (
            count_duplicates_within_batches(valid_predictions)
            .selectExpr("*", salt_expr)
            .join(salted_events, ["id", "salt"])
        )
        return for_each_batch(pairs.drop("id", "salt"), self._count)

    def _count(self, pairs: DataFrame, write_id: str) -> None:
        deltas = pairs.selectExpr(
            "*", "stack(2, 0, if(fact = 0, n, -n), 1, fact * n) AS (label, change)"
        )
        confusion_exprs = (
            f"if({condition}, change, 0) AS {name}"
            for name, condition in CONFUSION_CONDITIONS.items()
        )
        self._days.merge(
            deltas.selectExpr("*", "change AS n_pairs", *confusion_exprs), write_id
        )

    def daily(self) -> DataFrame:
        return self._days.read().selectExpr("*", "(tp + tn) / n_pairs AS accuracy")
