from dataclasses import asdict
from functools import partial

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, Tokenizer

from siftline.errors import InvalidInput, ModelNotFound, UnsupportedPipeline
from siftline.model import WIDE, Model
from siftline.operators.features import collapse_whitespace
from siftline.operators.scoring import margins_by_model, score, score_with_pipeline
from siftline.sources.catalog import ModelCatalog
from siftline.sources.models import ModelRegistry, load_model, load_scorer, save_model
from siftline.sources.scratch import stage_with_counts
from tests.helpers import assert_same_rows, write_tables
from tests.odd_rows import EDGE_CASE_TEXTS, make_labeled_texts


def test_save_model_overwrites_existing_model_and_round_trips(spark, model, tmp_path):
    save_model(spark, Model.untrained(WIDE), str(tmp_path))
    (stale_stage_dir := tmp_path / "stages" / "4_older").mkdir()
    save_model(spark, model, str(tmp_path))
    np.testing.assert_equal(asdict(load_model(spark, str(tmp_path))), asdict(model))
    assert not stale_stage_dir.exists()


def test_save_model_does_not_overwrite_unrelated_files(spark, model, tmp_path):
    (tmp_path / "thesis.tex").touch()
    with pytest.raises(InvalidInput, match="thesis.tex"):
        save_model(spark, model, str(tmp_path))
    assert (tmp_path / "thesis.tex").exists()


def test_loading_missing_model_raises(spark, odd_tables, tmp_path):
    with pytest.raises(ModelNotFound):
        load_model(spark, str(tmp_path / "nothing"))
    with pytest.raises(ModelNotFound):
        ModelCatalog(spark, odd_tables).load("models/unknown")


def test_pipeline_saved_by_spark_ml_loads_with_matching_scores(spark, table, tmp_path):
    stages = [
        Tokenizer(inputCol="text", outputCol="words"),
        HashingTF(inputCol="words", outputCol="counts", numFeatures=1000),
        IDF(inputCol="counts", outputCol="features"),
        LogisticRegression(maxIter=3),
    ]
    pipeline = Pipeline(stages=stages).fit(
        table("text string, label int", [*make_labeled_texts(30), (" win", 1)])
    )
    pipeline.save(str(tmp_path / "model"))
    df = table("number int, text string", enumerate(EDGE_CASE_TEXTS))
    assert_same_rows(
        score(df, load_model(spark, str(tmp_path / "model"))).select(
            "number", "pred", "prob"
        ),
        score_with_pipeline(
            df.withColumn("text", collapse_whitespace("text")), pipeline
        ),
    )


@pytest.mark.parametrize("collapse", [True, False])
def test_saved_model_loads_in_spark_ml_with_matching_scores(
    spark, table, model, tmp_path, collapse
):
    model = model.with_recipe(collapse_whitespace=collapse)
    df = table("number int, text string", enumerate(EDGE_CASE_TEXTS))
    save_model(spark, model, str(tmp_path))
    expected_df = score(df, model).select("number", "pred", "prob")
    assert_same_rows(
        score_with_pipeline(df, PipelineModel.load(str(tmp_path))), expected_df
    )


def test_load_scorer_falls_back_to_spark_ml_for_unsupported_params(
    spark, table, tmp_path
):
    stages = [
        RegexTokenizer(
            inputCol="text",
            outputCol="words",
            pattern=r"\w+",
            gaps=False,
            toLowercase=False,
        ),
        HashingTF(inputCol="words", outputCol="counts", numFeatures=64, binary=True),
        IDF(inputCol="counts", outputCol="features"),
        LogisticRegression(maxIter=3, threshold=0.9),
    ]
    # Stage the data first to verify that the session can still be serialized into a fitted model's tasks.
    train_df, _ = stage_with_counts(
        table("text string, label int", make_labeled_texts(30)), rows="true"
    )
    pipeline = Pipeline(stages=stages).fit(train_df)
    pipeline.save(path := str(tmp_path / "model"))
    with pytest.raises(
        UnsupportedPipeline,
        match="toLowercase, minTokenLength, gaps, binary, threshold, pattern",
    ):
        load_model(spark, path)
    df = table("number int, text string", enumerate(EDGE_CASE_TEXTS))
    assert_same_rows(load_scorer(spark, path)(df), score_with_pipeline(df, pipeline))


def test_load_model_rejects_unsupported_pipeline(spark, tmp_path):
    PipelineModel([Tokenizer()]).save(str(tmp_path / "model"))
    with pytest.raises(UnsupportedPipeline):
        load_model(spark, str(tmp_path / "model"))


def test_registry_returns_latest_model_per_name_and_compacts_old_versions(
    spark, model, tmp_path
):
    registry = ModelRegistry(spark, str(tmp_path), max_pending=3)
    assert registry.latest("a") is None
    registry.publish(Model.untrained(WIDE), "a")
    registry.publish(model, "a")
    registry.publish(Model.untrained(WIDE), "b")
    version, latest = registry.latest("a")
    np.testing.assert_equal((version, asdict(latest)), (2, asdict(model)))
    assert registry.latest("c") is None
    assert registry.table.read().count() == 2


def test_for_every_model_handles_multiple_passes_and_empty_catalog(
    spark, table, odd_tables, tmp_path
):
    report_fn = partial(
        margins_by_model, table("text string, label int", make_labeled_texts(5))
    )
    catalog = ModelCatalog(spark, odd_tables)
    assert_same_rows(
        catalog.for_every_model(report_fn, models_per_pass=3),
        catalog.for_every_model(report_fn),
    )
    empty_catalog = ModelCatalog(
        spark, write_tables(tmp_path, {"saved_models": [], "model_weights": []})
    )
    assert empty_catalog.for_every_model(report_fn).collect() == []
