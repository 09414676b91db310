"""The job status log and the quarantine tables for rejected input."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from siftline.operators.ordered import RunningAggregate, with_running_aggregates
from siftline.sources.batches import AppendTable

QUARANTINE_SCHEMAS = {
    "csv_records": "upload_id bigint, file_name string, record_no bigint, reason string, fields array<string>",
    "list_items": "list_key string, pos bigint, reason string, payload string",
    "dataset_rows": "id string, text string, label string, reason string",
}
_EVENT_BITS = 40


class Journal:
    """A directory containing an append-only status log and one quarantine table per input type."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._log = AppendTable(
            spark,
            f"{path}/status",
            "line bigint, logged_at timestamp, stage string, ok string, msg string",
        )

    def log(
        self, stage: str, ok: bool, message: Mapping, write_id: str | None = None
    ) -> None:
        """Append a single event. ``message`` must be serializable as strict JSON (no NaN or infinity)."""
        message_json = json.dumps(message, ensure_ascii=False, allow_nan=False)
        event_df = self.spark.range(1, numPartitions=1).select(
            lit(ok).alias("ok"), lit(message_json).alias("msg")
        )
        self.log_all(stage, event_df, write_id)

    def log_all(
        self,
        stage: str,
        events_df: DataFrame,
        write_id: str | None = None,
        order: str = "",
    ) -> None:
        """Append a DataFrame of ``(ok, msg)`` events, ordered by the unique integer column ``order`` if given."""
        log_df = events_df.select(
            expr(f"CAST({order or 'monotonically_increasing_id()'} AS bigint) AS line"),
            expr("timestamp_millis(unix_millis(current_timestamp())) AS logged_at"),
            lit(stage).alias("stage"),
            expr("if(ok, '1', '0') AS ok"),
            "msg",
        )
        self._store(log_df, write_id)

    def _store(self, log_df: DataFrame, write_id: str | None) -> None:
        self._log.append(log_df, write_id)

    def events(self) -> DataFrame:
        """Return the log in the ``status_events`` schema. ``entry_id`` defines the event order."""
        log_df = with_running_aggregates(
            self._log.read_with_batch(),
            ["batch"],
            "line",
            [RunningAggregate("sum", "1", "line_no")],
        )
        entry_id = f"shiftleft(batch, {_EVENT_BITS}) + line_no AS entry_id"
        return log_df.selectExpr(entry_id, "logged_at", "stage", "ok", "msg")

    def quarantine(self, kind: str) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.path}/quarantine/{kind}", QUARANTINE_SCHEMAS[kind]
        )

    def reject_records(
        self, records_df: DataFrame, write_id: str | None = None
    ) -> None:
        """Quarantine the CSV records that failed validation (non-null ``reason``)."""
        columns = ["upload_id", "file_name", "record_no", "reason", "fields"]
        self.quarantine("csv_records").append(
            records_df.filter("reason IS NOT NULL").select(*columns), write_id
        )

    def reject_items(self, items_df: DataFrame, write_id: str | None = None) -> None:
        """Quarantine decoded list items with a non-null ``reason``; log a read failure per invalid JSON payload."""
        rejected_df = items_df.filter("reason IS NOT NULL").select(
            "list_key", "pos", "reason", "payload"
        )
        quarantined_df = self.quarantine("list_items").append(rejected_df, write_id)
        failures_df = quarantined_df.filter("reason = 'bad_json'").selectExpr(
            "false AS ok",
            "to_json(named_struct('key', list_key, 'error', reason, 'pos', pos)) AS msg",
        )
        self.log_all("read", failures_df, write_id and f"read {write_id}")
