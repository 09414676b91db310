"""Load CSV files into keyed JSON lists."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from siftline.errors import InvalidInput
from siftline.operators.csv_records import validate_uploads, build_upload_reports
from siftline.operators.items import item_payload
from siftline.operators.skew import lookup_join
from siftline.session import run_concurrently
from siftline.sources.csv_files import read_csv_records
from siftline.sources.journal import Journal
from siftline.sources.lists import Lists, create_keys_df
from siftline.sources.scratch import frees_scratch, stage, stage_with_counts


@dataclass(frozen=True)
class PushResult:
    """Per-file reports and the appended entries, with lineage columns ``upload_id`` and ``record_no``."""

    reports: DataFrame
    entries: DataFrame


def get_last_flushes(uploads: DataFrame) -> DataFrame:
    """Return the ``upload_id`` of the latest flush for each flushed list, as ``last_flush_id``."""
    return (
        uploads.filter("flush_first")
        .groupBy("list_key")
        .agg(F.max("upload_id").alias("last_flush_id"))
    )


def filter_after_last_flush(items: DataFrame, flushes: DataFrame) -> DataFrame:
    """Drop items whose list is flushed by an upload with a greater ``upload_id``."""
    joined = lookup_join(items, flushes, "list_key", "left")
    return joined.filter("last_flush_id IS NULL OR upload_id >= last_flush_id").drop(
        "last_flush_id"
    )


def log_pushes(
    journal: Journal, reports: DataFrame, write_id: str | None = None
) -> None:
    """Log one event for each accepted file."""
    message = "to_json(named_struct('key', list_key, 'rows', rows_pushed)) AS msg"
    journal.log_all(
        "push",
        reports.filter("ok").selectExpr("upload_id", "ok", message),
        write_id,
        "upload_id",
    )


@frees_scratch
def push_uploads(
    records: DataFrame,
    store: Lists,
    journal: Journal,
    write_id: str | None = None,
    flush: Sequence[str] = (),
) -> PushResult:
    """Load uploads in one pass and one atomic write, as if applied sequentially in ``upload_id`` order.

    Takes CSV records with per-file ``list_key``, ``flush_first`` and ``has_label`` values. Records that
    precede a list's last flush are never written. A flush applies even if its file is
    rejected, and the lists in ``flush`` are truncated even if no file targets them. Skipped records are
    quarantined.
    """
    spark, write_id = records.sparkSession, write_id and f"push {write_id}"
    validated, counts = stage_with_counts(
        validate_uploads(records), flushing="flush_first", skipped="reason IS NOT NULL"
    )
    reports = build_upload_reports(validated)

    def append_accepted() -> DataFrame:
        lineage_cols = ["upload_id", "record_no"]
        items = validated.filter("accepted").select(
            "list_key", *lineage_cols, "id", "text", "label"
        )
        flush_keys = create_keys_df(spark, flush) if flush else None
        if counts["flushing"]:
            flushes = stage(get_last_flushes(validated))
            items = filter_after_last_flush(items, flushes)
            flush_keys = flushes.select("list_key").union(create_keys_df(spark, flush))
        return store.append(
            items, lineage_cols, [item_payload(), *lineage_cols], flush_keys, write_id
        )

    def quarantine_skipped() -> None:
        if counts["skipped"]:
            journal.reject_records(validated, write_id)

    entries, _ = run_concurrently(spark, [append_accepted, quarantine_skipped])
    log_pushes(journal, reports, write_id)
    return PushResult(reports, entries)


@frees_scratch
def push_csv(
    spark: SparkSession,
    path: str,
    key: str,
    store: Lists,
    journal: Journal,
    flush: bool = False,
    has_label: bool = False,
    write_id: str | None = None,
) -> dict:
    """Load a CSV file or directory, in file name order, into the list ``key``. Returns the key and row count.

    Raises ``InvalidInput`` if a file is truncated or missing a required column, after loading the other
    files. A path with no files is rejected before the list is modified.
    """
    records = read_csv_records(spark, path).withColumns(
        {"list_key": lit(key), "flush_first": lit(False), "has_label": lit(has_label)}
    )
    first_rejected_sql = "min(if(ok, NULL, struct(upload_id, file_name, missing)))"
    reports = push_uploads(
        records, store, journal, write_id, flush=[key] if flush else []
    ).reports
    num_rows, rejected_file = reports.agg(
        expr("coalesce(sum(rows_pushed), 0)"), expr(first_rejected_sql)
    ).first()
    if rejected_file:
        reason = (
            f"lacks the columns {rejected_file.missing}"
            if rejected_file.missing
            else "ends inside quotes"
        )
        raise InvalidInput(
            f"{rejected_file.file_name} {reason}; {num_rows} rows of other files were loaded"
        )
    return {"key": key, "rows": num_rows}
