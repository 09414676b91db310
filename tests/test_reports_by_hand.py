"""Tests that check reports on small inputs against hand-computed values."""

import json
import math
from datetime import date

from siftline.operators import metrics, monitoring, scoring, status_reports
from siftline.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows
from tests.odd_rows import at

MINUTES_PER_DAY = 24 * 60


def build_event_log(table, *events: tuple[float, str, bool, dict | str]):
    """Build a status events DataFrame from (minute, stage, ok, message) tuples, with entry IDs starting at 1."""
    rows = [
        (
            entry_id,
            at(minute),
            stage,
            str(int(ok)),
            message if isinstance(message, str) else json.dumps(message),
        )
        for entry_id, (minute, stage, ok, message) in enumerate(events, 1)
    ]
    return table(SCHEMAS["status_events"], rows)


def test_score_drift(table):
    """Moving five scores from the lowest bin to the highest swaps the bins' smoothed proportions (0.55 and 0.05)."""
    scores = [(0, 0.05, at(0))] * 5 + [(1, 0.95, at(14 * MINUTES_PER_DAY))] * 5
    rows = [("out", pos, "x", *score) for pos, score in enumerate(scores)]
    expected = [
        ("out", date(2024, 12, 30), 5, 0.0, None),
        ("out", date(2025, 1, 13), 5, 1.0, math.log(11)),
    ]
    assert_same_rows(
        monitoring.compute_weekly_drift(table(SCHEMAS["predictions"], rows)), expected
    )


def test_prediction_flips(table):
    predictions = [("a", 0), ("b", 1), ("a", 1), ("a", 1), ("b", 1), ("a", 0), ("a", 0)]
    rows = [
        ("out", 50_000 * i, id_, pred, 0.5, at(-i))
        for i, (id_, pred) in enumerate(predictions)
    ]
    assert_same_rows(
        monitoring.find_label_flips(table(SCHEMAS["predictions"], rows)),
        [("out", "a", 5, 2, 0, 0, 250_000)],
    )


def test_failure_sessionization(table):
    failures = [
        (minute, "read", False, {"key": "in", "error": f"at {minute}"})
        for minute in (0, 30, 60, 91)
    ]
    events_df = build_event_log(
        table,
        *failures,
        (75, "read", True, {"key": "in"}),
        (5, "predict", False, {"in_key": "in"}),
    )
    expected = [
        (1, "read", "in", at(0), at(60), 3, "at 0"),
        (4, "read", "in", at(91), at(91), 1, "at 91"),
        (6, "predict", "in", at(5), at(5), 1, None),
    ]
    assert_same_rows(status_reports.sessionize_failures(events_df), expected)


def test_daily_summary(table):
    runs = [
        (0, "predict", True, {"rows": 10, "predict_time_sec": seconds})
        for seconds in (8, 1, 2.5, 3.5, None)
    ]
    events_df = build_event_log(
        table,
        *runs,
        (1, "predict", False, {"rows": 99}),
        (MINUTES_PER_DAY, "train", True, {"rows_total": 7}),
    )
    expected = [
        (date(2025, 1, 1), "predict", 5, 1, 50, 3.0, 8.0),
        (date(2025, 1, 2), "train", 1, 0, 7, None, None),
    ]
    assert_same_rows(status_reports.build_daily_summary(events_df), expected)


def test_training_history_and_lineage(table):
    events_df = build_event_log(
        table,
        (0, "predict", True, {"model_dir": "m", "out_key": "out"}),
        (
            1,
            "train",
            True,
            '{"model_dir": "m", "metrics": {"auc": 0.1, "auc": 0.9, "f1": 0.5}}',
        ),
        (2, "train", True, {"metrics": [{"model_dir": "other"}], "model_dir": "m"}),
        (3, "train", True, {"model_dir": "m", "metrics": {"auc": 0.7, "f1": "0.6"}}),
        (4, "train", True, {"model_dir": "m", "metrics": {"auc": 0.8}}),
        (5, "train", False, {"model_dir": "m"}),
        (6, "predict", True, {"model_dir": "m", "out_key": "out"}),
    )
    columns = "entry_id", "auc", "f1", "prev_auc", "best_auc", "regressed"
    history_df = status_reports.build_training_history(events_df).select(*columns)
    expected_history = [
        (2, 0.9, 0.5, None, None, None),
        (3, None, None, 0.9, 0.9, None),
        (4, 0.7, None, 0.9, 0.9, True),
        (5, 0.8, None, 0.7, 0.9, False),
    ]
    assert_same_rows(history_df, expected_history)
    expected_lineage = [
        (1, "m", "out", None, None, None),
        (7, "m", "out", 5, 0.8, 120.0),
    ]
    assert_same_rows(status_reports.build_scoring_lineage(events_df), expected_lineage)


def test_thresholds_at_false_positive_rates(table):
    """With ten non-spam messages, an FPR limit of 100 per mille allows one false positive: the one scored 0.8."""
    labeled_scores = [(0, 0.1)] * 8 + [
        (0, 0.4),
        (0, 0.8),
        (1, 0.4),
        (1, 0.6),
        (1, 0.7),
        (1, 0.9),
    ]
    thresholds_df = metrics.find_thresholds_at_fpr(
        table("label int, prob double", labeled_scores), [], [0, 100]
    )
    assert_same_rows(thresholds_df, [(0, 0.8, 1, 0, 0.25), (100, 0.4, 3, 1, 0.75)])


def test_top_contributing_tokens(table, model):
    texts_df = table(
        "pos int, text string",
        [(0, "WIN prize lunch win offer free the"), (1, "win lunch report")],
    )
    top_tokens_df = scoring.get_top_contributing_tokens(texts_df, model, ["pos"], 3)
    assert_same_rows(
        top_tokens_df, [(0, "win", 2.0, 1), (0, "free", 1.0, 2), (0, "offer", 1.0, 3)]
    )
