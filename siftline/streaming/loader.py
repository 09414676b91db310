"""Streaming ingestion of CSV uploads into lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import DataStreamWriter

from siftline.jobs.push import filter_after_last_flush, get_last_flushes, log_pushes
from siftline.operators.csv_records import (
    validate_uploads,
    split_records,
    build_upload_reports,
)
from siftline.operators.items import item_payload
from siftline.operators.ordered import RunningAggregate, with_running_aggregates
from siftline.operators.skew import salted_join
from siftline.session import run_concurrently
from siftline.sources.batches import AppendTable
from siftline.sources.journal import Journal
from siftline.streaming.job import StreamJob, for_each_batch


class UploadLoader(StreamJob):
    """Loads each upload exactly once, as if applied in ``upload_id`` order regardless of arrival order.

    An upload may arrive out of order, even after the flush that removes it. Items are therefore keyed by
    upload id and record number, and flushes and positions are resolved at read time.
    """

    def __init__(self, spark: SparkSession, folder: str, journal: Journal):
        super().__init__(spark, folder)
        self.journal = journal
        self._items = AppendTable(
            spark,
            f"{folder}/items",
            "list_key string, upload_id bigint, record_no bigint, payload string",
        )
        self._uploads = AppendTable(
            spark,
            f"{folder}/uploads",
            "list_key string, upload_id bigint, flush_first boolean, "
            "ok boolean, rows_pushed bigint, rows_skipped bigint",
        )

    def writer(self, uploads: DataFrame) -> DataStreamWriter:
        return for_each_batch(validate_uploads(split_records(uploads)), self._load)

    def _load(self, validated_df: DataFrame, batch_id: str) -> None:
        write_id = f"{self.folder} {batch_id}"
        items = validated_df.filter("accepted").select(
            "list_key", "upload_id", "record_no", item_payload()
        )
        run_concurrently(
            self.spark,
            [
                lambda: self._items.append(items, write_id),
                lambda: self.journal.reject_records(validated_df, write_id),
            ],
        )
        log_pushes(
            self.journal,
            self._uploads.append(build_upload_reports(validated_df), write_id),
            write_id,
        )

    def _surviving(self) -> DataFrame:
        return filter_after_last_flush(
            self._items.read(), get_last_flushes(self._uploads.read())
        )

    def entries(self) -> DataFrame:
        """Return list entries as ``(list_key, pos, payload)``. Skipped records leave gaps in ``pos``."""
        uploads = filter_after_last_flush(
            self._uploads.read(), get_last_flushes(self._uploads.read())
        )
        running_total = RunningAggregate(
            "sum", "rows_pushed + rows_skipped", "records_before"
        )
        offsets = with_running_aggregates(
            uploads, ["list_key"], "upload_id", [running_total]
        ).select("upload_id", "records_before")
        items_with_offsets = salted_join(self._items.read(), offsets, "upload_id")
        return items_with_offsets.selectExpr(
            "list_key", "records_before + record_no - 1 AS pos", "payload"
        )

    def summary(self) -> DataFrame:
        """Return each list's total and rejected upload counts, last flush id and remaining item count."""
        upload_stats = (
            self._uploads.read()
            .groupBy("list_key")
            .agg(
                count("*").alias("n_uploads"),
                expr("count_if(NOT ok) AS n_refused"),
                expr("max(if(flush_first, upload_id, NULL)) AS last_flush_id"),
            )
        )
        item_counts = (
            self._surviving().groupBy("list_key").agg(count("*").alias("n_items"))
        )
        return upload_stats.join(item_counts, "list_key", "left").fillna(0, ["n_items"])
