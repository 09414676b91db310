"""Train a classifier from lists or files: split, fit, evaluate, save and report."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from siftline.errors import InvalidInput, NotEnoughRows
from siftline.jobs.reports import METRIC_DECIMALS, Stopwatch
from siftline.model import STANDARD, WIDE, Model, Recipe
from siftline.operators import splits
from siftline.operators.features import vectorize
from siftline.operators.fitting import fit
from siftline.operators.items import validate_items
from siftline.operators.metrics import METRICS, CONFUSION_CONDITIONS, evaluate
from siftline.operators.scoring import score_vectors
from siftline.session import run_concurrently
from siftline.sources.datasets import Columns, Dataset, read_dataset
from siftline.sources.journal import Journal
from siftline.sources.models import save_model
from siftline.sources.scratch import frees_scratch, stage_with_counts


@dataclass(frozen=True)
class TrainingSettings:
    """Model hyperparameters and train/test split settings."""

    recipe: Recipe
    test_share: float
    seed: int = splits.SEED


LIST_TRAINING_SETTINGS = TrainingSettings(STANDARD, splits.LIST_TEST_FRACTION)
FILE_TRAINING_SETTINGS = TrainingSettings(WIDE, splits.FILE_TEST_FRACTION)


@dataclass(frozen=True)
class Training:
    """The result of a training run.

    ``vectors`` are the labelled rows with ``tf`` and ``is_test``. ``evaluation`` has the test set's
    confusion matrix counts and unrounded metrics, None where undefined. ``report`` is the logged job report.
    """

    model: Model
    vectors: DataFrame
    evaluation: dict
    report: dict


def _fit_and_save(
    vectors: DataFrame,
    test: DataFrame,
    rows_total: int,
    model_dir: str,
    settings: TrainingSettings,
) -> Training:
    """Fit on the staged vectors that are not ``is_test``, then evaluate on ``test`` and save the model concurrently."""
    spark = vectors.sparkSession
    train_df = vectors.filter("NOT is_test")
    stopwatch = Stopwatch()
    model = fit(train_df, settings.recipe).model
    fit_seconds = stopwatch.seconds()

    save_task = partial(save_model, spark, model, model_dir)
    evaluation, _ = run_concurrently(
        spark, [evaluate(score_vectors(test, model)).first, save_task]
    )
    report = {
        "rows_total": rows_total,
        "rows_train": model.num_docs,
        "rows_test": evaluation.n_rows,
        "metrics": {
            name: evaluation[name] for name in METRICS if evaluation[name] is not None
        },
        "model_dir": model_dir,
        "train_time_sec": fit_seconds,
    }
    return Training(
        model,
        vectors,
        {name: evaluation[name] for name in (*CONFUSION_CONDITIONS, *METRICS)},
        report,
    )


def _not_enough_rows_error(
    journal: Journal, row_count: int, message: str
) -> NotEnoughRows:
    journal.log("train", False, {"error": "not_enough_rows", "rows": row_count})
    return NotEnoughRows(message)


@frees_scratch
def train_from_lists(
    entries: DataFrame,
    journal: Journal,
    model_dir: str,
    settings: TrainingSettings = LIST_TRAINING_SETTINGS,
) -> Training:
    """Train on the valid labelled items in ``entries`` and quarantine the rest.

    Payloads are parsed and hashed once. With fewer than ten labelled items the job logs
    ``not_enough_rows`` and raises ``NotEnoughRows``. If the test split is empty, one training item is used as
    the test set. The report contains rounded metrics and the fit duration.
    """
    is_test = splits.held_out(["list_key", "pos"], settings.test_share, settings.seed)
    validated_df = validate_items(entries, labeled=True).withColumn("is_test", is_test)
    items, counts = stage_with_counts(
        vectorize(validated_df, settings.recipe),
        total="reason IS NULL",
        test="reason IS NULL AND is_test",
        unusable="reason IS NOT NULL",
    )
    if counts["total"] < splits.MIN_TRAINING_ROWS or counts["total"] == counts["test"]:
        journal.reject_items(items)
        message = f"Training takes {splits.MIN_TRAINING_ROWS} labelled items, not all held out; there are {counts['total']}"
        raise _not_enough_rows_error(journal, counts["total"], message)

    vectors = items.filter("reason IS NULL").drop("reason", "payload")
    test_df = (
        vectors.filter("is_test")
        if counts["test"]
        else vectors.orderBy(xxhash64("list_key", "pos")).limit(1)
    )
    tasks = [
        partial(_fit_and_save, vectors, test_df, counts["total"], model_dir, settings)
    ]
    if counts["unusable"]:
        tasks.append(partial(journal.reject_items, items))
    training, *_ = run_concurrently(entries.sparkSession, tasks)
    rounded_metrics = {
        name: round(value, METRIC_DECIMALS)
        for name, value in training.report["metrics"].items()
    }
    report = training.report | {"metrics": rounded_metrics}
    journal.log("train", True, report)
    return replace(training, report=report)


@frees_scratch
def train_from_dataset(
    dataset: Dataset,
    journal: Journal,
    model_dir: str,
    settings: TrainingSettings = FILE_TRAINING_SETTINGS,
) -> Training:
    """Train on a labelled dataset and quarantine its rejected rows.

    Raises ``NotEnoughRows`` if the training split is empty. The report contains unrounded metrics and the elapsed
    time from reading the data to saving the model.
    """
    stopwatch = Stopwatch()
    split_df = dataset.split(settings.test_share, settings.seed)
    (vectors, counts), rejected_df = run_concurrently(
        split_df.sparkSession,
        [
            lambda: stage_with_counts(
                vectorize(split_df, settings.recipe), total="true", test="is_test"
            ),
            lambda: journal.quarantine(dataset.kind).append(dataset.rejected),
        ],
    )
    if not counts["total"] and (
        rejected_row := rejected_df.filter("reason = 'missing_columns'").first()
    ):
        raise InvalidInput(
            f"The text or label column is missing; {rejected_row.file_name} has {rejected_row.fields}"
        )
    if counts["total"] == counts["test"]:
        raise _not_enough_rows_error(
            journal,
            counts["total"],
            f"None of the dataset's {counts['total']} usable rows is left to train on",
        )

    training = _fit_and_save(
        vectors, vectors.filter("is_test"), counts["total"], model_dir, settings
    )
    report = training.report | {"train_time_sec": stopwatch.seconds()}
    journal.log("train", True, report)
    return replace(training, report=report)


@frees_scratch
def train_from_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    journal: Journal,
    model_dir: str,
    columns: Columns = Columns(),
    settings: TrainingSettings = FILE_TRAINING_SETTINGS,
) -> Training:
    """Train directly from a "csv" or "parquet" file or directory, using the given column mapping."""
    dataset = read_dataset(spark, path, file_format, columns, labeled=True)
    return train_from_dataset(dataset, journal, model_dir, settings)
