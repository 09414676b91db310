"""Queries for model training, selection, persistence and packaging."""

from contextlib import suppress

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from siftline.errors import EmptyInput, NotEnoughRows
from siftline.functions.numeric import sigmoid
from siftline.jobs import cycle, predict, selection, train
from siftline.jobs.pack import DEFAULT_BUNDLE, pack_folders, pack_model, unpack_model
from siftline.jobs.train_per_list import train_each_list
from siftline.model import STANDARD, WIDE, Model, Recipe
from siftline.operators import fitting, splits
from siftline.operators.features import vectorize
from siftline.operators.items import (
    PREDICTION_FIELDS,
    filter_labeled_items,
    unpack_payload,
    filter_valid_items,
)
from siftline.operators.metrics import METRICS
from siftline.operators.scoring import score_vectors, score_with_pipeline, with_margins
from siftline.operators.status_reports import extract_message_fields
from siftline.plans import inputs
from siftline.sources import datasets
from siftline.sources.lists import ListStore
from siftline.sources.models import ModelRegistry, load_model, save_model, make_scorer
from siftline.sources.scratch import (
    frees_scratch,
    create_scratch_dir,
    stage_with_counts,
)
from siftline.sources.tables import (
    create_empty_df,
    read_table,
    read_text_table,
    create_local_df,
    table_path,
)

INTERCEPT_BUCKET = -1
RIDGE_CONFIG = Recipe(max_iter=500, penalty=0.01)
CANDIDATE_CONFIGS = [
    Recipe(base.num_features, base.max_iter, penalty=penalty)
    for base in (STANDARD, WIDE)
    for penalty in (0.0, 0.01, 0.1)
]


def _new_model_dir(spark: SparkSession) -> str:
    return f"{create_scratch_dir(spark, 'model')}/{inputs.SERVING_MODEL}"


def _stage_message_vectors(
    spark: SparkSession, data_dir: str, config: Recipe
) -> DataFrame | None:
    """Stage and return term-frequency vectors for the labeled messages, or None if either class is missing."""
    messages_df = inputs.read_labeled_messages(spark, data_dir).select("text", "label")
    vectors_df, counts = stage_with_counts(
        vectorize(messages_df, config), wanted="label = 0", spam="label = 1"
    )
    return vectors_df if all(counts.values()) else None


def _build_test_report(spark: SparkSession, training: train.Training) -> DataFrame:
    count_cols = ("rows_total", "rows_train", "rows_test", "tp", "fp", "fn", "tn")
    schema = (
        ", ".join(f"{name} bigint" for name in count_cols)
        + ", auc double, f1 double, accuracy double"
    )
    return create_local_df(spark, [training.report | training.evaluation], schema)


def _build_bucket_table(
    spark: SparkSession, model: Model, **columns: tuple[np.ndarray, float | None]
) -> DataFrame:
    """Build one row per hash bucket plus an intercept row. Each column is a (bucket values, intercept value) pair."""
    arrays = {"bucket": pa.array([*model.bucket, INTERCEPT_BUCKET], pa.int32())}
    arrays |= {
        name: pa.array([*values, intercept], pa.float64())
        for name, (values, intercept) in columns.items()
    }
    return spark.createDataFrame(pa.table(arrays))


def train_from_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labeled items from all lists and score them with the saved model."""
    work_dir, journal = inputs.workspace(spark)
    model_dir = f"{work_dir}/{inputs.SERVING_MODEL}"
    empty_df = create_empty_df(
        spark,
        "list_key string, pos bigint, id string, label int, is_test boolean, prob double, pred int",
    )
    try:
        training = train.train_from_lists(
            inputs.list_entries(spark, data_dir), journal, model_dir
        )
    except NotEnoughRows:
        return empty_df
    return score_vectors(training.vectors, load_model(spark, model_dir)).select(
        empty_df.columns
    )


@frees_scratch
def logged_train_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all lists and read the run's metrics or failure reason from the status log."""
    work_dir, journal = inputs.workspace(spark)
    with suppress(NotEnoughRows):
        train.train_from_lists(
            inputs.list_entries(spark, data_dir),
            journal,
            f"{work_dir}/{inputs.SERVING_MODEL}",
        )
    metrics = ("rows_train", "rows_test", *METRICS, "train_time_sec")
    report = extract_message_fields(
        journal.events().filter("stage = 'train'"),
        "error",
        "rows",
        "rows_total",
        *metrics,
    )
    return report.selectExpr(
        "ok = '1' AS ok", "error", "coalesce(rows_total, rows) AS rows_total", *metrics
    )


@frees_scratch
def train_from_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the wide model directly from the message Parquet files and return test set metrics."""
    work_dir, journal = inputs.workspace(spark)
    path = table_path(data_dir, "messages")
    model_dir = f"{work_dir}/{inputs.WIDE_MODEL}"
    training = train.train_from_files(
        spark, path, "parquet", journal, model_dir, inputs.MESSAGE_COLUMNS
    )
    return _build_test_report(spark, training)


@frees_scratch
def train_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the wide model on all labeled CSV uploads and return test set metrics."""
    work_dir, journal = inputs.workspace(spark)
    dataset = datasets.from_csv_records(
        inputs.read_upload_records(spark, data_dir), labeled=True
    )
    return _build_test_report(
        spark,
        train.train_from_dataset(dataset, journal, f"{work_dir}/{inputs.WIDE_MODEL}"),
    )


def load_train_predict_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labeled uploads, train and package a model, then load and score the remaining uploads."""
    work_dir, journal = inputs.workspace(spark)
    empty_df = create_empty_df(
        spark, "upload_id bigint, record_no bigint, id string, prob double, pred int"
    )
    try:
        predictions_df = cycle.load_train_predict(
            inputs.read_upload_records(spark, data_dir),
            ListStore(spark, f"{work_dir}/lists"),
            journal,
            in_key=inputs.INPUT_LIST,
            out_key=inputs.OUTPUT_LIST,
            model_dir=f"{work_dir}/{inputs.SERVING_MODEL}",
            bundle_path=f"{work_dir}/dist/model.zip",
        )
    except (NotEnoughRows, EmptyInput):
        return empty_df
    return predictions_df.select(empty_df.columns)


@frees_scratch
def train_ship_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the messages, package the model, and score the lists using only the unpacked bundle.

    Each prediction includes ``prob_fitted``, the probability from the in-memory model before serialization.
    """
    work_dir, journal = inputs.workspace(spark)
    path = table_path(data_dir, "messages")
    model_dir = f"{work_dir}/{inputs.SERVING_MODEL}"
    fitted_model = train.train_from_files(
        spark, path, "parquet", journal, model_dir, inputs.MESSAGE_COLUMNS
    ).model
    bundle = pack_model(spark, model_dir, f"{work_dir}/{DEFAULT_BUNDLE}")
    unpacked_dir = unpack_model(spark, bundle.path, f"{work_dir}/shipped")

    entries_df = inputs.list_entries(spark, data_dir)
    output_store = ListStore(spark, f"{work_dir}/lists")
    prediction_result = predict.predict_from_lists(
        entries_df,
        output_store,
        inputs.OUTPUT_LIST,
        journal,
        unpacked_dir,
        collapse_whitespace=True,
    )
    scores_df = unpack_payload(prediction_result.entries, PREDICTION_FIELDS).selectExpr(
        "source_key AS list_key", "source_pos AS pos", "id", "pred", "prob"
    )
    fitted_scores_df = make_scorer(fitted_model, collapse_whitespace=True)(
        filter_valid_items(entries_df)
    )
    return scores_df.join(
        fitted_scores_df.selectExpr("list_key", "pos", "prob AS prob_fitted"),
        ["list_key", "pos"],
    )


def pack_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Package each stored model directory as a zip archive and return a manifest of the archived files."""
    manifest_df = pack_folders(
        read_table(spark, data_dir, "model_files"), create_scratch_dir(spark, "bundles")
    )
    return manifest_df.drop("archive")


@frees_scratch
def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a saved model with a newly fitted one and score every message before and after reloading it."""
    model_dir = _new_model_dir(spark)
    save_model(spark, Model.untrained(WIDE), model_dir)
    messages_df = inputs.read_labeled_messages(spark, data_dir).select("text", "label")
    vectors_df, counts = stage_with_counts(
        vectorize(messages_df, STANDARD), rows="true"
    )
    fitted_model = (
        fitting.fit(vectors_df, STANDARD).model
        if counts["rows"]
        else Model.untrained(STANDARD)
    )
    save_model(spark, fitted_model, model_dir)
    models = {"fitted": fitted_model, "loaded": load_model(spark, model_dir)}
    scored_df = with_margins(inputs.read_message_texts(spark, data_dir), models)
    return scored_df.select(
        "id", "is_spam", *(sigmoid(name).alias(f"prob_{name}") for name in models)
    )


@frees_scratch
def spark_ml_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the lists, load the saved model as a plain Spark ML pipeline, and score every valid item."""
    work_dir, journal = inputs.workspace(spark)
    entries_df = inputs.list_entries(spark, data_dir)
    model_dir = f"{work_dir}/{inputs.SERVING_MODEL}"
    try:
        train.train_from_lists(entries_df, journal, model_dir)
    except NotEnoughRows:
        return create_empty_df(
            spark, "list_key string, pos bigint, id string, pred int, prob double"
        )
    return score_with_pipeline(
        filter_valid_items(entries_df), PipelineModel.load(model_dir)
    )


@frees_scratch
def ridge_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an L2-regularized model to convergence on the labeled messages, save it, and return its coefficients."""
    vectors_df = _stage_message_vectors(spark, data_dir, RIDGE_CONFIG)
    if vectors_df is None:
        return create_empty_df(spark, "bucket int, idf double, coef double")
    model = fitting.fit_ridge(vectors_df, RIDGE_CONFIG)
    save_model(spark, model, _new_model_dir(spark))
    return _build_bucket_table(
        spark, model, idf=(model.idf, None), coef=(model.coef, model.intercept)
    )


@frees_scratch
def warm_start_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the labeled messages, regularizing toward the serving model's weights, and save a new model."""
    prior = inputs.load_serving_model(spark, data_dir)
    vectors_df = _stage_message_vectors(spark, data_dir, prior.recipe)
    if vectors_df is None:
        return create_empty_df(spark, "bucket int, old_coef double, coef double")
    model = fitting.fit_with_prior(
        vectors_df, prior, RIDGE_CONFIG.penalty, RIDGE_CONFIG.max_iter
    )
    save_model(spark, model, _new_model_dir(spark))
    return _build_bucket_table(
        spark,
        model,
        old_coef=(prior.coef, prior.intercept),
        coef=(model.coef, model.intercept),
    )


@frees_scratch
def training_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean training loss on the labeled messages at initialization and after each iteration."""
    history = []
    if (vectors_df := _stage_message_vectors(spark, data_dir, STANDARD)) is not None:
        fit_result = fitting.fit(vectors_df, STANDARD)
        n_rows = fit_result.model.num_docs
        history = [
            {"iteration": i, "n_rows": n_rows, "loss": loss}
            for i, loss in enumerate(fit_result.losses)
        ]
    return create_local_df(spark, history, "iteration int, n_rows bigint, loss double")


def cross_validated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold scores for labeled list items, with folds grouped by list key and id to avoid leakage."""
    scored_df = selection.cross_validate(
        filter_labeled_items(inputs.list_entries(spark, data_dir)), ["list_key", "id"]
    )
    return scored_df.select("list_key", "pos", "id", "label", "fold", "prob")


def parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search two feature dimensions and three penalties on held-out messages and save the best model."""
    dataset = datasets.read_dataset(
        spark, table_path(data_dir, "messages"), "parquet", inputs.MESSAGE_COLUMNS
    )
    split_df = dataset.split(splits.FILE_TEST_FRACTION)
    schema = (
        "num_features int, penalty double, max_iter int, rows_total bigint, rows_test bigint, "
        "auc double, accuracy double, chosen boolean"
    )
    return create_local_df(
        spark,
        selection.search_recipes(split_df, CANDIDATE_CONFIGS, _new_model_dir(spark)),
        schema,
    )


def train_per_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a separate model for each list and return the per-list reports."""
    work_dir, journal = inputs.workspace(spark)
    return train_each_list(
        inputs.list_entries(spark, data_dir),
        ModelRegistry(spark, f"{work_dir}/models"),
        journal,
    )


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining by scoring each month's messages with a model trained on earlier months."""
    messages_df = inputs.read_labeled_messages(spark, data_dir).select(
        "id", "text", "label", "received_at"
    )
    return selection.backtest_by_month(messages_df).select(
        "month_start", "id", "label", "rows_train", "prob", "pred"
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a challenger on older messages and promote it if it outperforms the serving model on recent ones."""
    work_dir, journal = inputs.workspace(spark)
    messages_df = inputs.read_labeled_messages(spark, data_dir).filter(
        "received_at IS NOT NULL"
    )
    split_df = messages_df.selectExpr("text", "label", f"{inputs.IS_RECENT} AS is_test")
    serving_model = inputs.load_serving_model(spark, data_dir)
    report = selection.challenge(
        split_df, serving_model, f"{work_dir}/{inputs.SERVING_MODEL}", journal
    )
    schema = "rows_train bigint, rows_test bigint, old_auc double, new_auc double, promoted boolean"
    return create_local_df(spark, [report], schema)


def classify_unlabeled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on labeled documents and score all documents with non-null text."""
    labels_df = (
        read_table(spark, data_dir, "labels")
        .filter("quality IN (0, 1)")
        .withColumnRenamed("quality", "label")
    )
    split_df = labels_df.withColumn(
        "is_test", splits.held_out(["doc_id"], splits.LIST_TEST_FRACTION)
    )
    documents_df = vectorize(
        read_text_table(spark, data_dir, "documents").filter("text IS NOT NULL"),
        STANDARD,
    )
    vectors_df, counts = stage_with_counts(
        documents_df.join(split_df, "doc_id", "left"), labeled="label IS NOT NULL"
    )
    empty_df = create_empty_df(
        spark, "doc_id bigint, label int, is_test boolean, prob double, pred int"
    )
    if counts["labeled"] < splits.MIN_TRAINING_ROWS:
        return empty_df
    model = fitting.fit(vectors_df.filter("NOT is_test"), STANDARD).model
    save_model(spark, model, _new_model_dir(spark))
    return score_vectors(vectors_df, model).select(empty_df.columns)
