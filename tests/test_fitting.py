import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, Tokenizer

from siftline.model import Recipe
from siftline.operators import fitting
from siftline.operators.features import vectorize
from siftline.operators.scoring import score
from tests import brute_force
from tests.odd_rows import make_labeled_texts

LABELED_SCHEMA = "text string, label int"
ROWS = [*make_labeled_texts(200), ("", 0), (" ", 1), ("  win  lunch", 1)]
RIDGE_PARAMS = Recipe(max_iter=500, penalty=0.01)


def predict_probabilities(df, model) -> list[float]:
    return [row.prob for row in score(df, model).collect()]


@pytest.mark.parametrize(
    ("width", "penalty", "in_every_text"),
    [
        pytest.param(1 << 14, 0.0, "", id="few buckets used"),
        pytest.param(1 << 18, 0.0, "", id="few of very many buckets used"),
        pytest.param(16, 0.1, "", id="most buckets used"),
        pytest.param(16, 0.0, "always ", id="a bucket with an idf of zero"),
    ],
)
def test_fit_matches_spark_ml_pipeline(
    table, many_tasks, monkeypatch, width, penalty, in_every_text
):
    monkeypatch.setattr(fitting, "ENTRIES_PER_TASK", 500)
    df = table(
        LABELED_SCHEMA,
        [(in_every_text * (1 + label) + text, label) for text, label in ROWS],
    )
    stages = [
        Tokenizer(inputCol="text", outputCol="words"),
        HashingTF(inputCol="words", outputCol="counts", numFeatures=width),
        IDF(inputCol="counts", outputCol="features"),
        LogisticRegression(maxIter=8, regParam=penalty),
    ]
    reference_model = Pipeline(stages=stages).fit(df)
    expected = [row.probability[1] for row in reference_model.transform(df).collect()]

    params = Recipe(width, max_iter=8, collapse_whitespace=False, penalty=penalty)
    fitted = fitting.fit(vectorize(df, params), params)
    assert predict_probabilities(df, fitted.model) == pytest.approx(expected, abs=1e-9)
    assert fitted.losses == pytest.approx(
        reference_model.stages[-1].summary.objectiveHistory
    )
    assert fitted.model.dense(fitted.model.coef) == pytest.approx(
        reference_model.stages[-1].coefficients.toArray(), abs=1e-8
    )


@pytest.mark.parametrize(
    ("rows", "prob"),
    [
        pytest.param([("win", 1), ("prize", 1)], 1.0, id="spam only"),
        pytest.param([("lunch", 0)], 0.0, id="one row"),
        pytest.param([(" ", 1), (" ", 0)], 0.5, id="no tokens"),
        pytest.param([("same", 1)] + [("same", 0)] * 3, 0.25, id="equal texts"),
    ],
)
def test_fit_on_degenerate_data_predicts_base_rate(table, rows, prob):
    df = table(LABELED_SCHEMA, rows)
    model = fitting.fit(vectorize(df, Recipe()), Recipe()).model
    assert predict_probabilities(df, model) == pytest.approx([prob] * len(rows))


def assert_loss_near_minimum(model, rows, centre=0.0) -> None:
    texts, labels = zip(*rows)
    features = (
        brute_force.count_matrix(texts, model.bucket, model.recipe.num_features)
        * model.idf
    )
    training_data = features, np.array(labels)
    loss = brute_force.logistic_objective(
        *training_data,
        np.append(model.coef, model.intercept),
        RIDGE_PARAMS.penalty,
        centre
    )
    assert loss == pytest.approx(
        brute_force.logistic_minimum(*training_data, RIDGE_PARAMS.penalty, centre),
        rel=1e-3,
    )


@pytest.fixture(scope="module")
def ridge_model(table):
    return fitting.fit_ridge(
        vectorize(table(LABELED_SCHEMA, ROWS), RIDGE_PARAMS), RIDGE_PARAMS
    )


def test_ridge_fit_minimizes_loss(ridge_model):
    assert_loss_near_minimum(ridge_model, ROWS)


def test_warm_start_minimizes_loss_and_updates_only_observed_buckets(
    table, many_tasks, ridge_model
):
    rows = [
        ("win lunch unheard-of", 0),
        ("report " * 40, 1),
        ("free train", 1),
        ("win", 0),
    ] * 5
    model = fitting.fit_with_prior(
        vectorize(table(LABELED_SCHEMA, rows), RIDGE_PARAMS),
        ridge_model,
        RIDGE_PARAMS.penalty,
        RIDGE_PARAMS.max_iter,
    )
    assert_loss_near_minimum(model, rows, centre=ridge_model.coef)
    observed_buckets = {
        brute_force.bucket(word, RIDGE_PARAMS.num_features)
        for word in ("win", "lunch", "report", "free", "train")
    }
    assert set(model.bucket[model.coef != ridge_model.coef]) == observed_buckets


def test_updating_document_frequencies_preserves_scores(table, ridge_model):
    df = table(LABELED_SCHEMA, [*make_labeled_texts(20, seed=9), ("new words", 1)])
    updated_model = fitting.update_document_frequencies(
        ridge_model, vectorize(df, RIDGE_PARAMS)
    )
    assert updated_model.num_docs == len(ROWS) + 21
    assert predict_probabilities(df, updated_model) == pytest.approx(
        predict_probabilities(df, ridge_model)
    )
