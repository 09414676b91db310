"""Reports over the status log: ``(entry_id, logged_at, stage, ok, msg)`` with a JSON message.

A message field is null if it is missing or has the wrong JSON type, or if the message is not a JSON object.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from siftline.functions.numeric import score_sort_key
from siftline.functions.strict_json import (
    as_integer,
    as_number,
    as_string,
    extract_object,
    parse_object,
)
from siftline.functions.utc import MICROS_PER_MINUTE, utc_date, utc_floor
from siftline.operators.fence import with_pushdown_barrier
from siftline.operators.ordered import (
    RunningAggregate,
    build_window_sql,
    with_running_aggregates,
)
from siftline.sources.scratch import stage

_FIELDS_BY_PARSER = {
    as_string: ("key", "in_key", "out_key", "model_dir", "error"),
    as_integer: ("rows", "rows_total", "rows_train", "rows_test"),
    as_number: ("train_time_sec", "predict_time_sec"),
}
_FIELDS = {
    name: parser(f"_message.{name}")
    for parser, names in _FIELDS_BY_PARSER.items()
    for name in names
}
_METRICS = {
    name: as_number(f"_message.metrics.{name}") for name in ("auc", "f1", "accuracy")
}
_METRICS_FIELD = f"metrics struct<{', '.join(f'{name} variant' for name in _METRICS)}>"


def extract_message_fields(events: DataFrame, *field_names: str) -> DataFrame:
    """Replace ``msg`` with the named fields, taken from its top level or its nested ``metrics`` object."""
    schema_fields = dict.fromkeys(
        _METRICS_FIELD if name in _METRICS else f"{name} variant"
        for name in field_names
    )
    parse_sql = parse_object("msg", ", ".join(schema_fields))
    extracted = (
        events.selectExpr("*", f"{parse_sql} AS _parsed")
        .selectExpr(
            "* EXCEPT (msg, _parsed)", f"{extract_object('_parsed', 'msg')} AS _message"
        )
        .selectExpr(
            "* EXCEPT (_message)",
            *(f"{(_FIELDS | _METRICS)[name]} AS {name}" for name in field_names),
        )
    )
    return with_pushdown_barrier(extracted, *field_names)


def build_daily_summary(events: DataFrame) -> DataFrame:
    """Summarize successes, failures, rows processed and the exact median and max duration by UTC day and stage.

    The median comes from cumulative counts of distinct durations, to avoid holding a day's durations in memory.
    """
    keys = ["log_date", "stage"]
    duration_sql = """CASE WHEN ok <> '1' THEN NULL
                      WHEN stage = 'train' THEN train_time_sec
                      WHEN stage = 'predict' THEN predict_time_sec END"""
    duration_counts = (
        extract_message_fields(
            events, "rows", "rows_total", "train_time_sec", "predict_time_sec"
        )
        .groupBy(
            utc_date("logged_at").alias("log_date"),
            "stage",
            F.expr(f"{duration_sql} AS seconds"),
        )
        .agg(
            F.expr("count_if(ok = '1') AS n_ok"),
            F.expr("count_if(ok <> '1') AS n_failed"),
            F.expr(
                "sum(if(stage = 'train', rows_total, rows)) FILTER (WHERE ok = '1') AS rows_done"
            ),
        )
        .withColumn("position", score_sort_key("coalesce(seconds, 0)"))
    )
    cumulative_count = RunningAggregate(
        "sum", "if(seconds IS NULL, 0, n_ok)", "faster", total="n_timed"
    )

    def duration_at_rank(rank: str) -> str:
        return f"max(seconds) FILTER (WHERE faster <= {rank})"

    return (
        with_running_aggregates(
            stage(duration_counts),
            keys,
            "position",
            [cumulative_count],
            tie_break=["seconds"],
        )
        .groupBy(*keys)
        .agg(
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("n_ok", "n_failed", "rows_done")
            ),
            F.expr(
                f"({duration_at_rank('(n_timed - 1) DIV 2')} + {duration_at_rank('n_timed DIV 2')}) / 2 AS median_sec"
            ),
            F.max("seconds").alias("max_sec"),
        )
    )


def _with_prior_max_by_model(events: DataFrame, **exprs: str) -> DataFrame:
    """Add the maximum of each expression over the preceding events with the same non-null ``model_dir``."""
    keyed_events = events.selectExpr(
        "*", "coalesce(model_dir, '') AS _model", "model_dir IS NULL AS _unnamed"
    )
    aggregates = [
        RunningAggregate("max", f"if(_unnamed, NULL, {expr})", name)
        for name, expr in exprs.items()
    ]
    return with_running_aggregates(
        stage(keyed_events), ["_model", "_unnamed"], "entry_id", aggregates
    )


def build_training_history(events: DataFrame) -> DataFrame:
    """Return each training run with its model's previous and best prior AUC, and whether it ``regressed``."""
    report_fields = (
        "model_dir",
        "rows_total",
        "rows_train",
        "rows_test",
        "auc",
        "f1",
        "accuracy",
    )
    runs = extract_message_fields(
        events.filter("stage = 'train' AND ok = '1'"), *report_fields
    )
    history = _with_prior_max_by_model(
        runs, previous="if(auc IS NULL, NULL, struct(entry_id, auc))", best_auc="auc"
    )
    return history.selectExpr(
        "entry_id",
        *report_fields,
        "previous.auc AS prev_auc",
        "best_auc",
        "auc < previous.auc AS regressed",
    )


def build_scoring_lineage(events: DataFrame) -> DataFrame:
    """Match each scoring run to the latest preceding training run with the same ``model_dir``."""
    runs = extract_message_fields(
        events.filter("stage IN ('train', 'predict') AND ok = '1'"),
        "model_dir",
        "out_key",
        "auc",
    )
    return (
        _with_prior_max_by_model(
            runs, trained="if(stage = 'train', struct(entry_id, auc, logged_at), NULL)"
        )
        .filter("stage = 'predict'")
        .selectExpr(
            *("entry_id", "model_dir", "out_key"),
            "trained.entry_id AS train_entry_id",
            "trained.auc AS train_auc",
            "(unix_micros(logged_at) - unix_micros(trained.logged_at)) / 1000000 AS model_age_sec",
        )
    )


def sessionize_failures(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Group failures into sessions per stage and list, splitting on gaps longer than ``gap_minutes``.

    Events are pre-aggregated into time buckets as long as the gap, so a bucket can't contain two sessions.
    The window then sees one row per bucket, regardless of burst size.
    """
    keys = ["stage", "list_key"]
    window_sql = build_window_sql(keys, ["span"])
    gap_sql = f"unix_micros(opening.logged_at) - unix_micros(lag(ended_at) OVER ({window_sql}))"
    return (
        extract_message_fields(events.filter("ok <> '1'"), "key", "in_key", "error")
        .withColumns(
            {
                "list_key": coalesce("key", "in_key"),
                "span": utc_floor("logged_at", gap_minutes),
            }
        )
        .groupBy(*keys, "span")
        .agg(
            F.expr("min(struct(logged_at, entry_id, error)) AS opening"),
            F.max("logged_at").alias("ended_at"),
            count("*").alias("n_events"),
        )
        .selectExpr("*", f"{gap_sql} > {gap_minutes * MICROS_PER_MINUTE} AS after_gap")
        .selectExpr("*", f"count_if(after_gap) OVER ({window_sql}) AS episode")
        .groupBy(*keys, "episode")
        .agg(
            F.min("opening").alias("opening"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_events").alias("n_events"),
        )
        .selectExpr(
            "opening.entry_id AS first_entry_id",
            *keys,
            "opening.logged_at AS started_at",
            "ended_at",
            "n_events",
            "opening.error AS first_error",
        )
    )


def audit_prediction_counts(events: DataFrame, predictions: DataFrame) -> DataFrame:
    """Reconcile the row counts reported by scoring runs with the rows stored in each output list."""
    reported = (
        extract_message_fields(
            events.filter("stage = 'predict' AND ok = '1'"), "out_key", "rows"
        )
        .filter("out_key IS NOT NULL")
        .groupBy("out_key")
        .agg(count("*").alias("n_reports"), F.sum("rows").alias("rows_reported"))
    )
    stored = predictions.groupBy("out_key").agg(
        count("*").alias("rows_stored"),
        F.expr("count(*) - count(DISTINCT id) AS rows_repeated"),
    )
    verdict_sql = """CASE WHEN rows_stored = rows_reported THEN 'match'
                      WHEN rows_stored > rows_reported THEN 'unreported' ELSE 'missing' END AS verdict"""
    return (
        reported.join(stored, "out_key", "full").fillna(0).selectExpr("*", verdict_sql)
    )
