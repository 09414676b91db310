"""Exact classification metrics, per group, with spam (label 1) as the positive class."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, nanvl

from siftline.functions.numeric import score_sort_key
from siftline.operators.ordered import (
    PRECEDING_ROWS_FRAME,
    RunningAggregate,
    reduce_ordered,
    build_window_sql,
    with_running_aggregates,
)
from siftline.operators.skew import salted_join

CONFUSION_CONDITIONS = {
    "tp": "label = 1 AND pred = 1",
    "fp": "label = 0 AND pred = 1",
    "fn": "label = 1 AND pred = 0",
    "tn": "label = 0 AND pred = 0",
}
CLASS_CONDITIONS = {"n_spam": "label = 1", "n_wanted": "label = 0"}
IS_PROBABILITY = "prob BETWEEN 0 AND 1"

# Applied to a ``score_sort_key``, these shifts split each power of two into 4096 blocks, and then into 16.
WIDE_BLOCK_BITS = (32, 8)

# Metrics derived from the counts above and ``wins``, the number of (spam, non-spam) pairs where spam scores higher.
METRICS = {
    "auc": "try_divide(wins, CAST(n_spam AS double) * n_wanted)",
    "f1": """try_divide(n_spam * coalesce(try_divide(2 * tp, n_spam + tp + fp), 0)
                        + n_wanted * coalesce(try_divide(2 * tn, n_wanted + tn + fn), 0), n_spam + n_wanted)""",
    "accuracy": "try_divide(tp + tn, n_spam + n_wanted)",
}


def build_count_exprs(conditions: dict[str, str]) -> list:
    return [
        expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]


def join_labels(
    predictions: DataFrame, labels: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each prediction to the maximum ``label`` for its ``id``."""
    return salted_join(
        predictions, labels.groupBy("id").agg(F.max("label").alias("label")), "id", how
    )


def count_by_score(df: DataFrame, keys: Sequence[str], score: str) -> DataFrame:
    """Count classes and outcomes per distinct ``score``; tied scores are combined before the shuffle."""
    conditions = {
        "n_rows": "true",
        **CLASS_CONDITIONS,
        **(CONFUSION_CONDITIONS if "pred" in df.columns else {}),
    }
    counts = df.groupBy(*keys, col(score).alias("score")).agg(
        *build_count_exprs(conditions)
    )
    return counts.withColumn("position", score_sort_key("score"))


def add_earlier_wins(window: str) -> dict[str, str]:
    """Return SQL that adds to ``wins`` the pairs of a score range's spam rows with lower ranges' non-spam rows."""
    return {
        "wins": f"wins + CAST(n_spam AS double) * coalesce(sum(n_wanted) OVER ({window} {PRECEDING_ROWS_FRAME}), 0)"
    }


def _with_centered_position(counts: DataFrame, centre: Column) -> DataFrame:
    """Derive ``position`` from each score's offset from ``centre``, so even a narrow range spans many blocks."""
    # Preserve the rank that ``score_sort_key`` gives NaN without centering, just above 2.
    nan_filled = counts.withColumn("score", nanvl("score", lit(2 + 1e-13)))
    return nan_filled.withColumn("distance", col("score") - centre).withColumn(
        "position", score_sort_key("distance")
    )


def evaluate(
    df: DataFrame,
    keys: Sequence[str] = (),
    score: str = "z",
    centre: Column | None = None,
) -> DataFrame:
    """Compute counts, ``n_scores``, ROC ``auc``, support-weighted ``f1`` and ``accuracy`` per group.

    Reads ``label``, ``pred`` and the score column in a single pass. The AUC is exact, with ties counting half.
    An undefined metric is null and doesn't affect the others. Rows with a null label count toward
    ``n_rows`` only.

    If a group's scores are centered on one value, as margins are on the model's intercept, pass it as ``centre``
    to use wider blocks and aggregate the scores one shuffle earlier. Omit it for scores that may be null or cluster
    elsewhere, as probabilities do just below 1, since all distinct scores in a block go to one task.
    """
    score_counts = count_by_score(df, keys, score).selectExpr(
        "*", "n_spam / 2 * n_wanted AS wins", "1L AS n_scores"
    )
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in (
            "n_rows",
            "n_scores",
            *CLASS_CONDITIONS,
            *CONFUSION_CONDITIONS,
            "wins",
        )
    }
    if centre is None:
        totals = reduce_ordered(
            score_counts,
            keys,
            "position",
            add_earlier_wins,
            sum_exprs,
            ["position", "score"],
        )
    else:
        centered = _with_centered_position(score_counts, centre)
        totals = reduce_ordered(
            centered,
            keys,
            "position",
            add_earlier_wins,
            sum_exprs,
            ["score"],
            WIDE_BLOCK_BITS,
        )
    return totals.selectExpr(
        "*", *(f"{formula} AS {name}" for name, formula in METRICS.items())
    ).drop("wins")


def compute_confusion_matrix(labeled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all four confusion matrix cells per group, with row- and column-normalized shares."""
    cells_sql = """stack(4, 0, 0, tn, tn + fp, tn + fn,
                        0, 1, fp, tn + fp, tp + fp,
                        1, 0, fn, tp + fn, tn + fn,
                        1, 1, tp, tp + fn, tp + fp) AS (label, pred, n, n_label, n_pred)"""
    share_exprs = [
        "try_divide(n, n_label) AS share_of_label",
        "try_divide(n, n_pred) AS share_of_pred",
    ]
    counts = (
        labeled.filter("pred IN (0, 1)")
        .groupBy(*keys)
        .agg(*build_count_exprs(CONFUSION_CONDITIONS))
    )
    return counts.selectExpr(*keys, cells_sql).selectExpr(
        *keys, "label", "pred", "n", *share_exprs
    )


def count_by_threshold(labeled: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count ``tp`` and ``fp`` at or above each ``threshold``, using every distinct ``prob`` as a threshold.

    ``n_spam`` and ``n_wanted`` count rows exactly at the threshold; ``all_spam`` and ``all_wanted`` are group totals.
    """
    aggregates = [
        RunningAggregate("sum", f"n_{name}", f"{name}_below", f"all_{name}")
        for name in ("spam", "wanted")
    ]
    counts = count_by_score(labeled.drop("pred"), keys, "prob")
    return with_running_aggregates(
        counts, keys, "position", aggregates, tie_break=["score"]
    ).selectExpr(
        *keys,
        "score AS threshold",
        "all_spam - spam_below AS tp",
        "all_wanted - wanted_below AS fp",
        *CLASS_CONDITIONS,
        "all_spam",
        "all_wanted",
    )


def find_thresholds_at_fpr(
    labeled: DataFrame, keys: Sequence[str], fpr_per_mille: Sequence[int]
) -> DataFrame:
    """Find each group's lowest exclusive threshold that meets each false positive rate budget (per mille)."""
    return (
        count_by_threshold(labeled, keys)
        .filter("all_spam > 0 AND all_wanted > 0")
        .withColumns({"tp": expr("tp - n_spam"), "fp": expr("fp - n_wanted")})
        .withColumn("budget_per_mille", explode(lit(list(fpr_per_mille))))
        .filter("1000 * fp <= budget_per_mille * all_wanted")
        .groupBy(*keys, "budget_per_mille")
        .agg(
            F.min("threshold").alias("threshold"),
            F.max("tp").alias("tp"),
            F.max("fp").alias("fp"),
            expr("max(tp) / max(all_spam) AS recall"),
        )
    )


def approximate_auc(
    labeled: DataFrame, keys: Sequence[str], segments: int = 1000
) -> DataFrame:
    """Estimate ROC AUC in one pass without a sort, using ``segments / 2`` approximate quantiles per class.

    The error in each class's distribution is at most ``1 / segments`` plus the sketch error, so the
    AUC error is less than ``3 / segments``.
    """
    num_quantiles = segments // 2
    percentiles = ", ".join(
        f"{(i + 0.5) / num_quantiles}D" for i in range(num_quantiles)
    )
    quantiles = expr(
        f"percentile_approx(prob, array({percentiles}), {10 * segments}) AS quantiles"
    )
    score_counts = (
        labeled.groupBy(*keys, "label")
        .agg(quantiles, count("*").alias("n"))
        .selectExpr(*keys, "label", "n", "explode(quantiles) AS score")
        .repartition(*keys)
        .groupBy(*keys, "score")
        .agg(
            *build_count_exprs(CLASS_CONDITIONS),
            *(
                expr(f"max(if({c}, n, 0)) AS true_{name}")
                for name, c in CLASS_CONDITIONS.items()
            ),
        )
        .selectExpr("*", "n_spam / 2 * n_wanted AS wins")
    )
    return (
        score_counts.withColumn(
            "wins", expr(add_earlier_wins(build_window_sql(keys, ["score"]))["wins"])
        )
        .groupBy(*keys)
        .agg(
            *(expr(f"max(true_{name}) AS {name}") for name in CLASS_CONDITIONS),
            expr("try_divide(sum(wins), sum(n_spam) * sum(n_wanted)) AS auc"),
        )
    )
