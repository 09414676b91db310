"""Model selection: cross-validation, backtesting, hyperparameter search and model promotion.

Texts are tokenised and hashed once; models are then fitted concurrently on the staged term frequencies.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from siftline.errors import NotEnoughRows
from siftline.functions.utc import utc_month
from siftline.model import STANDARD, Model, Recipe
from siftline.operators import splits
from siftline.operators.features import vectorize, with_vectors_for
from siftline.operators.fitting import fit, fit_concurrently
from siftline.operators.metrics import evaluate
from siftline.operators.scoring import (
    explode_by_model,
    score_vectors,
    with_margin,
    with_prediction,
)
from siftline.sources.journal import Journal
from siftline.sources.models import save_model
from siftline.sources.scratch import frees_scratch, stage, stage_with_counts


def _score_splits(
    vectors: DataFrame, test_splits: Sequence[tuple[DataFrame, Model]]
) -> DataFrame:
    """Score each split with its own model and union the results. Returns an empty DataFrame if there are no splits."""
    empty_df = with_prediction(vectors.drop("tf").withColumn("z", lit(0.0))).filter(
        "false"
    )
    return reduce(
        DataFrame.unionByName,
        (score_vectors(*split) for split in test_splits),
        empty_df,
    )


def _compare_models(
    test_df: DataFrame, models: Mapping[str, tuple[Model, str]]
) -> dict[str, dict]:
    """Compute AUC and accuracy for each (model, vector column) pair in a single pass over the test set."""
    for i, (model, vector_col) in enumerate(models.values()):
        test_df = with_margin(test_df, model, f"z{i}", vector_col)
    margins_df = test_df.select(
        "label",
        explode_by_model({name: {"z": f"z{i}"} for i, name in enumerate(models)}),
    )
    metrics = {
        row.model_dir: row
        for row in evaluate(with_prediction(margins_df), ["model_dir"]).collect()
    }
    return {
        name: {
            metric: metrics[name][metric] if metrics else None
            for metric in ("auc", "accuracy")
        }
        for name in models
    }


def cross_validate(
    rows: DataFrame,
    key_cols: Sequence[str],
    recipe: Recipe = STANDARD,
    folds: int = 5,
    seed: int = splits.SEED,
) -> DataFrame:
    """Return out-of-fold predictions for the labelled rows. Each model and its IDF are fitted on the other folds only.

    Rows with the same ``key_cols`` values share a ``fold``. The result is empty if there are fewer than ten rows.
    """
    folds_df = rows.withColumn("fold", splits.assign_fold(key_cols, folds, seed))
    vectors, counts = stage_with_counts(
        vectorize(folds_df, recipe), **{f"fold{k}": f"fold = {k}" for k in range(folds)}
    )
    total_rows = sum(counts.values())
    active_folds = (
        [k for k in range(folds) if counts[f"fold{k}"]]
        if total_rows >= splits.MIN_TRAINING_ROWS
        else []
    )
    if len(active_folds) == 1:
        return score_vectors(vectors, Model.untrained(recipe))
    models = fit_concurrently(
        {k: (vectors.filter(f"fold <> {k}"), recipe) for k in active_folds}
    )
    return _score_splits(
        vectors, [(vectors.filter(f"fold = {k}"), model) for k, model in models.items()]
    )


def backtest_by_month(rows: DataFrame, recipe: Recipe = STANDARD) -> DataFrame:
    """Score each UTC month of ``received_at`` with a model fitted on the ``rows_train`` rows from earlier months.

    A month is skipped unless its training set has at least ten rows and contains both classes.
    """
    dated_df = rows.filter("received_at IS NOT NULL").withColumn(
        "month_start", utc_month("received_at")
    )
    vectors = stage(vectorize(dated_df, recipe), partition_by="month_start")
    monthly_counts = vectors.groupBy("month_start").agg(count("*"), F.sum("label"))
    train_sizes, prior_rows, prior_spam = {}, 0, 0
    for month, n_rows, n_spam in sorted(monthly_counts.collect()):
        if prior_rows >= splits.MIN_TRAINING_ROWS and 0 < prior_spam < prior_rows:
            train_sizes[month] = prior_rows
        prior_rows = prior_rows + n_rows
        prior_spam = prior_spam + n_spam

    def with_train_size(df: DataFrame, train_size: int) -> DataFrame:
        return df.selectExpr("*", f"{train_size}L AS rows_train")

    models = fit_concurrently(
        {
            month: (vectors.filter(col("month_start") < month), recipe)
            for month in train_sizes
        }
    )
    test_splits = [
        (
            with_train_size(vectors.filter(col("month_start") == m), train_sizes[m]),
            model,
        )
        for m, model in models.items()
    ]
    return _score_splits(with_train_size(vectors, 0), test_splits)


@frees_scratch
def search_recipes(
    rows: DataFrame, recipes: Sequence[Recipe], model_dir: str
) -> list[dict]:
    """Fit every recipe on the rows that are not ``is_test``, save the best model, and return one result per recipe.

    The best model has the highest test AUC; ties are broken by fewer features, then by the higher penalty.
    """
    candidates = {str(i): recipe for i, recipe in enumerate(recipes)}
    hashed_df, vector_cols = with_vectors_for(rows, candidates)
    columns = sorted(set(vector_cols.values()))
    vectors, counts = stage_with_counts(
        hashed_df.select("label", "is_test", *columns),
        rows_total="true",
        rows_test="is_test",
    )
    if counts["rows_total"] == counts["rows_test"]:
        raise NotEnoughRows(
            f"None of the {counts['rows_total']} labelled rows is left to train on"
        )
    train_df = vectors.filter("NOT is_test")
    models = fit_concurrently(
        {
            name: (train_df.withColumnRenamed(vector_cols[name], "tf"), recipe)
            for name, recipe in candidates.items()
        }
    )
    metrics = _compare_models(
        vectors.filter("is_test"),
        {name: (models[name], vector_cols[name]) for name in candidates},
    )

    def ranking_key(name: str) -> tuple:
        auc = metrics[name]["auc"]
        recipe = candidates[name]
        return -1 if auc is None else auc, -recipe.num_features, recipe.penalty

    best = max(candidates, key=ranking_key)
    save_model(rows.sparkSession, models[best], model_dir)
    return [
        {**vars(recipe), **counts, **metrics[name], "chosen": name == best}
        for name, recipe in candidates.items()
    ]


@frees_scratch
def challenge(
    rows: DataFrame,
    incumbent: Model,
    serving_dir: str,
    journal: Journal,
    max_iter: int = 50,
) -> dict:
    """Fit a challenger on the rows that are not ``is_test``, and save either it or the incumbent to ``serving_dir``.

    The challenger uses the incumbent's number of features and is promoted only if its test AUC is strictly higher.
    Returns the logged report.
    """
    recipe = incumbent.with_recipe(max_iter=max_iter).recipe
    vectors, counts = stage_with_counts(
        vectorize(rows, recipe), rows_train="NOT is_test", rows_test="is_test"
    )
    models = {"old_auc": incumbent}
    if counts["rows_train"]:
        models["new_auc"] = fit(vectors.filter("NOT is_test"), recipe).model
    metrics = _compare_models(
        vectors.filter("is_test"),
        {name: (model, "tf") for name, model in models.items()},
    )
    old_auc, new_auc = (
        metrics.get(name, {}).get("auc") for name in ("old_auc", "new_auc")
    )
    promoted = new_auc is not None and new_auc > old_auc
    save_model(
        rows.sparkSession, models["new_auc" if promoted else "old_auc"], serving_dir
    )
    report = {
        **counts,
        "old_auc": old_auc,
        "new_auc": new_auc,
        "promoted": promoted,
        "metrics": {"auc": new_auc if promoted else old_auc},
        "model_dir": serving_dir,
    }
    journal.log("train", True, report)
    return report
