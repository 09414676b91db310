"""Queries that evaluate predictions against ground-truth labels."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, map_from_arrays, max_by

from siftline.functions.numeric import probability_bin
from siftline.functions.utc import utc_week
from siftline.model import Model
from siftline.operators import metrics
from siftline.operators.bootstrap import bootstrap_intervals
from siftline.operators.calibration import fit_calibrations
from siftline.operators.ordered import top_n_per_group
from siftline.operators.scoring import margins_by_model, score
from siftline.operators.skew import lookup_join
from siftline.plans import inputs
from siftline.sources.catalog import ModelCatalog
from siftline.sources.scratch import stage
from siftline.sources.tables import read_table

TARGET_FPR_PER_MILLE = (1, 10, 50)
CALIBRATION_BINS = 10
LOG_LOSS_EPSILON = 1e-15
MAX_ERRORS_PER_TYPE = 20


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, with recall and precision, for each output list."""
    return metrics.compute_confusion_matrix(
        inputs.read_labeled_predictions(spark, data_dir), ["out_key"]
    )


def auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact ROC AUC of all stored predictions together."""
    metrics_df = metrics.evaluate(
        inputs.read_labeled_predictions(spark, data_dir), score="prob"
    )
    return metrics_df.select("n_spam", "n_wanted", "n_scores", "auc")


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC, weighted F1 and accuracy for each output list. Undefined metrics are null."""
    labels = inputs.extract_labels(read_table(spark, data_dir, "messages"))
    predictions = metrics.join_labels(
        read_table(spark, data_dir, "predictions"), labels, "left"
    )
    masked_df = predictions.withColumn(
        "label", expr(f"if({metrics.IS_PROBABILITY}, label, NULL)")
    )
    metrics_df = metrics.evaluate(
        masked_df.withColumn("prob", expr("nvl2(label, prob, 0D)")), ["out_key"], "prob"
    )
    return metrics_df.selectExpr(
        "out_key",
        "n_rows AS n_predictions",
        "n_spam + n_wanted AS n_pairs",
        *metrics.METRICS,
    )


def saved_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved model in a single pass over the labeled messages."""
    catalog = ModelCatalog(spark, data_dir)
    labeled_df = inputs.read_labeled_messages(spark, data_dir).select("text", "label")

    def evaluate_models(models: Mapping[str, Model]) -> DataFrame:
        predictions = margins_by_model(labeled_df, models).selectExpr(
            "*", "CAST(z > 0 AS int) AS pred"
        )
        intercepts = map_from_arrays(
            lit(list(models)), lit([model.intercept for model in models.values()])
        )
        return metrics.evaluate(
            predictions, ["model_dir"], centre=intercepts[col("model_dir")]
        )

    leaderboard = catalog.models.join(
        catalog.for_every_model(evaluate_models), "model_dir", "left"
    )
    return leaderboard.selectExpr(
        "model_dir", "coalesce(n_rows, 0) AS n_rows", *metrics.METRICS
    )


def roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC and precision-recall curves across all stored predictions, one point per distinct score."""
    return metrics.count_by_threshold(
        inputs.read_labeled_predictions(spark, data_dir)
    ).selectExpr(
        "threshold",
        "tp",
        "fp",
        "try_divide(tp, all_spam) AS tpr",
        "try_divide(fp, all_wanted) AS fpr",
        "tp / (tp + fp) AS ppv",
    )


def threshold_for_false_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each output list's thresholds that maximize recall at false positive rates of 0.1%, 1% and 5%."""
    labeled_predictions = inputs.read_labeled_predictions(spark, data_dir)
    return metrics.find_thresholds_at_fpr(
        labeled_predictions, ["out_key"], TARGET_FPR_PER_MILLE
    )


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute predicted and observed spam rates and log loss in ten score bins per output list."""
    return (
        inputs.read_labeled_predictions(spark, data_dir)
        .groupBy("out_key", probability_bin("prob", CALIBRATION_BINS).alias("bin"))
        .agg(
            count("*").alias("n_pairs"),
            avg("prob").alias("mean_prob"),
            avg("label").alias("spam_rate"),
            expr(
                f"avg(-ln(greatest(if(label = 1, prob, 1 - prob), {LOG_LOSS_EPSILON}D))) AS log_loss"
            ),
        )
    )


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid that maps scores to calibrated probabilities for each output list."""
    return fit_calibrations(inputs.read_labeled_predictions(spark, data_dir))


def metrics_by_channel_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving model's confusion counts by channel and UTC week, with all subtotals."""
    scope_expr = "element_at(array('channel_week', 'channel', 'week', 'all'), CAST(grouping_id() AS int) + 1) AS scope"
    scored_df = score(
        inputs.read_labeled_messages(spark, data_dir),
        inputs.load_serving_model(spark, data_dir),
    )
    return (
        scored_df.withColumn("pred", expr("CAST(z > 0 AS int)"))
        .groupBy(
            expr("lower(trim(channel)) AS channel"),
            utc_week("received_at").alias("week_start"),
        )
        .agg(*metrics.build_count_exprs(metrics.CONFUSION_CONDITIONS))
        .cube("channel", "week_start")
        .agg(
            expr(scope_expr),
            *(F.sum(name).alias(name) for name in metrics.CONFUSION_CONDITIONS),
        )
        .selectExpr(
            "scope",
            "channel",
            "week_start",
            *metrics.CONFUSION_CONDITIONS,
            "(tp + tn) / (tp + fp + fn + tn) AS accuracy",
        )
    )


def worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each output list's most confident false positives and false negatives, with message text.

    Text is looked up only for the reported ids to avoid shuffling the other message bodies.
    """
    misclassified_df = (
        inputs.read_labeled_predictions(spark, data_dir)
        .groupBy("out_key", "id", "label")
        .agg(
            F.max("pos").alias("pos"),
            max_by("pred", "pos").alias("pred"),
            max_by("prob", "pos").alias("prob"),
        )
        .filter("pred = 1 - label")
        .selectExpr("*", "if(label = 0, 'false_alarm', 'missed_spam') AS kind")
    )
    top_errors = stage(
        top_n_per_group(
            misclassified_df,
            ["out_key", "kind"],
            ["if(label = 0, -prob, prob)", "pos"],
            MAX_ERRORS_PER_TYPE,
        )
    )
    messages = read_table(spark, data_dir, "messages").selectExpr(
        "msg_id AS id", "body"
    )
    texts = (
        lookup_join(messages, top_errors.select("id").distinct(), "id")
        .groupBy("id")
        .agg(F.min("body").alias("text"))
    )
    return top_errors.join(texts, "id", "left").select(
        "out_key", "kind", "place", "id", "prob", "text"
    )


def auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each output list's ROC AUC using a curve of at most 1,000 segments."""
    return metrics.approximate_auc(
        inputs.read_labeled_predictions(spark, data_dir), ["out_key"]
    )


def metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for AUC, F1 and accuracy across all stored predictions."""
    return bootstrap_intervals(inputs.read_labeled_predictions(spark, data_dir))
