"""Train one model per list in a single job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, expr, size

from siftline.functions.numeric import deterministic_uniform
from siftline.jobs.reports import METRIC_DECIMALS
from siftline.model import STANDARD, Recipe
from siftline.operators import features, splits
from siftline.operators.group_fitting import ENTRIES_PER_SHARD, fit_groups
from siftline.operators.items import filter_labeled_items
from siftline.operators.metrics import METRICS, evaluate
from siftline.operators.scoring import with_prediction
from siftline.operators.skew import lookup_join
from siftline.sources.journal import Journal
from siftline.sources.models import ModelRegistry
from siftline.sources.scratch import frees_scratch, stage


@frees_scratch
def train_each_list(
    entries: DataFrame,
    registry: ModelRegistry,
    journal: Journal,
    recipe: Recipe = STANDARD,
    seed: int = splits.SEED,
    max_entries_in_one_task: int = ENTRIES_PER_SHARD,
) -> DataFrame:
    """Train, evaluate and publish a model for each ``list_key``. Logs and returns one report per list.

    Lists with fewer than ten labelled items or only one class are reported and skipped without failing the job.
    If a list's train or test split would be empty, the item whose random ``draw`` is closest to the split
    threshold is reassigned to it.
    """
    items = filter_labeled_items(entries).withColumn(
        "draw", deterministic_uniform(["list_key", "pos"], seed)
    )
    vectors = stage(features.vectorize(items.drop("id", "pos"), recipe))
    outcome_expr = f"""CASE WHEN count(*) < {splits.MIN_TRAINING_ROWS} THEN 'not_enough_rows'
                       WHEN min(label) = max(label) THEN 'one_class' ELSE 'trained' END"""
    list_stats = stage(
        vectors.groupBy("list_key").agg(
            count("*").alias("rows_total"),
            expr(f"{outcome_expr} AS outcome"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
            ceil(
                F.sum(size(features.sparse_indices()) + 1) / max_entries_in_one_task
            ).alias("n_shards"),
        )
    )
    trainable_lists = list_stats.filter("outcome = 'trained'").select(
        "list_key", "lowest", "highest", "n_shards"
    )
    is_test_expr = f"draw = lowest OR draw < {splits.LIST_TEST_FRACTION} AND draw < highest AS is_test"
    split_df = lookup_join(vectors, trainable_lists, "list_key").selectExpr(
        "*", is_test_expr
    )

    fit_inputs = (
        df.withColumnRenamed("list_key", "model_dir")
        for df in (split_df, trainable_lists)
    )
    fit_results = fit_groups(*fit_inputs, recipe)
    registry.publish_all(fit_results.models)
    scores = fit_results.scores.withColumnRenamed("model_dir", "list_key")
    reports = stage(
        entries.select("list_key")
        .distinct()
        .join(list_stats, "list_key", "left")
        .join(evaluate(with_prediction(scores), ["list_key"]), "list_key", "left")
        .selectExpr(
            "list_key",
            "coalesce(rows_total, 0) AS rows_total",
            "coalesce(outcome, 'not_enough_rows') AS outcome",
            "rows_total - n_rows AS rows_train",
            "n_rows AS rows_test",
            *(f"round({name}, {METRIC_DECIMALS}) AS {name}" for name in METRICS),
        )
    )
    metrics_expr = f"struct({', '.join(METRICS)}) AS metrics"
    success_expr = f"struct(rows_total, rows_train, rows_test, {metrics_expr}, list_key AS model_dir)"
    failure_expr = "struct(outcome AS error, rows_total AS rows, list_key AS key)"
    message_expr = f"if(outcome = 'trained', to_json({success_expr}), to_json({failure_expr})) AS msg"
    journal.log_all(
        "train", reports.selectExpr("outcome = 'trained' AS ok", message_expr)
    )
    return reports
