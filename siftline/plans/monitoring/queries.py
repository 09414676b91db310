"""Monitoring queries over the status log and stored predictions. No labels are required."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from siftline.functions.utc import utc_month
from siftline.operators import monitoring, status_reports
from siftline.sources.current import CurrentPredictions
from siftline.sources.scratch import frees_scratch, create_scratch_dir, stage
from siftline.sources.tables import read_table

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


@frees_scratch
def latest_predictions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the output lists, one UTC month at a time, into a table of the latest prediction per id."""
    predictions = read_table(spark, data_dir, "predictions").withColumn(
        "month", utc_month("ts")
    )
    staged_df = stage(predictions, partition_by="month")
    table = CurrentPredictions(spark, create_scratch_dir(spark, "latest"))
    for (month,) in sorted(staged_df.select("month").distinct().collect()):
        table.merge_predictions(
            staged_df.filter(col("month") == month), f"month {month}"
        )
    return table.read()


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week score drift for each output list."""
    return monitoring.compute_weekly_drift(read_table(spark, data_dir, "predictions"))


def score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate score quantiles by output list and month."""
    return monitoring.compute_monthly_quantiles(
        read_table(spark, data_dir, "predictions"), QUANTILES
    )


def prediction_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ids whose predicted label changed on rescoring."""
    return monitoring.find_label_flips(read_table(spark, data_dir, "predictions"))


def status_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize runs, failures, row counts and durations by day and stage."""
    return status_reports.build_daily_summary(
        read_table(spark, data_dir, "status_events")
    )


def train_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged training reports, flagging runs that overwrote a model with a worse one."""
    return status_reports.build_training_history(
        read_table(spark, data_dir, "status_events")
    )


def failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize failure events into incidents using a 30-minute inactivity gap."""
    return status_reports.sessionize_failures(
        read_table(spark, data_dir, "status_events")
    )


def predict_run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each scoring run to the training run that produced its model."""
    return status_reports.build_scoring_lineage(
        read_table(spark, data_dir, "status_events")
    )


def prediction_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile output lists with the status log to find interrupted runs, duplicate appends and missing lists."""
    events, predictions = (
        read_table(spark, data_dir, name) for name in ("status_events", "predictions")
    )
    return status_reports.audit_prediction_counts(events, predictions)
