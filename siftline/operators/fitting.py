"""Distributed model training on DataFrames with term counts ``tf`` and a ``label`` of 0 or 1.

Every pass over the data runs on the executors and is combined by tree aggregation. The driver receives
only model-sized vectors, never rows. Training reads its input more than once, so stage it first.
"""

import math
import pickle
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from siftline.model import Model, Recipe
from siftline.operators import features
from siftline.operators.logistic import Examples, Search
from siftline.session import run_concurrently
from siftline.sources.scratch import broadcasting, cached

ENTRIES_PER_TASK = 1_000_000
MAX_UNCOMPACTED_FEATURES = 1 << 15
TREE_FAN_IN = 32
RELATIVE_TOLERANCE = 1e-4


@dataclass(frozen=True)
class FitResult:
    """A fitted model and its training objective at the start and after each iteration."""

    model: Model
    losses: list[float]


def update_document_frequencies(model: Model, vectors: DataFrame) -> Model:
    """Add the vectors to a model's document frequencies, rescaling its coefficients to preserve its scores."""
    idf_model = features.fit_idf(vectors)
    doc_freq = np.array(idf_model.docFreq, np.int64) + model.dense(model.doc_freq)
    updated = Model.from_dense(
        model.recipe,
        model.num_docs + idf_model.numDocs,
        doc_freq,
        np.zeros(len(doc_freq)),
        0.0,
    )
    return updated.with_weights(model.weights(), model.intercept)


def _coalesce_for_training(vectors: DataFrame, doc_freq: np.ndarray) -> DataFrame:
    """Coalesce small partitions to amortise the cost of returning a full gradient from each task on every pass."""
    return vectors.coalesce(max(1, math.ceil(doc_freq.sum() / ENTRIES_PER_TASK)))


def _tree_depth(num_tasks: int) -> int:
    return max(1, math.ceil(math.log(max(num_tasks, 1), TREE_FAN_IN)))


def _fit_logistic_regression(
    rows: DataFrame, features_col: str, recipe: Recipe, standardize: bool = True
) -> LogisticRegressionModel:
    estimator = LogisticRegression(
        featuresCol=features_col,
        maxIter=recipe.max_iter,
        regParam=recipe.penalty,
        standardization=standardize,
        aggregationDepth=max(2, _tree_depth(rows.rdd.getNumPartitions())),
    )
    return estimator.fit(rows)


def _fit_tfidf(
    rows: DataFrame, base_model: Model, standardize: bool = True
) -> FitResult:
    """Fit the coefficients on the uncompacted TF-IDF features, entirely in the JVM."""
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(base_model.dense(base_model.idf)),
        inputCol="tf",
        outputCol="features",
    )
    lr_model = _fit_logistic_regression(
        scaler.transform(rows), "features", base_model.recipe, standardize
    )
    model = replace(
        base_model,
        coef=lr_model.coefficients.toArray()[base_model.bucket],
        intercept=lr_model.intercept,
    )
    return FitResult(model, list(lr_model.summary.objectiveHistory))


def _compact_tfidf(
    seen: Broadcast[tuple], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert ``tf`` to TF-IDF vectors over only the buckets seen in training.

    ``seen`` holds the bucket-to-column mapping and the IDF of each column.
    """
    bucket_to_column, idf = seen.value
    for batch in batches:
        vector_type, _, buckets, counts = batch["tf"].flatten()
        columns = bucket_to_column[np.asarray(buckets.values)]
        field_arrays = [
            vector_type,
            pa.repeat(np.int32(max(len(idf), 1)), batch.num_rows),
            pa.ListArray.from_arrays(buckets.offsets, columns, buckets.type),
            pa.ListArray.from_arrays(
                counts.offsets, np.asarray(counts.values) * idf[columns], counts.type
            ),
        ]
        vectors = pa.StructArray.from_arrays(
            field_arrays, fields=list(batch["tf"].type)
        )
        yield pa.record_batch({"label": batch["label"], "tf": vectors})


def fit(vectors: DataFrame, recipe: Recipe) -> FitResult:
    """Fit the IDF, then a Spark ML logistic regression on the TF-IDF features. Requires at least one row.

    Feature standardisation cancels any non-zero IDF, so the regression can run on raw term counts, with
    the IDF divided out of its weights afterwards. High-dimensional vectors with mostly unused buckets are
    first compacted to the used ones, since every iteration transfers and updates all dimensions.
    """
    base_model = update_document_frequencies(Model.untrained(recipe), vectors)
    train_df = _coalesce_for_training(
        vectors.select("label", "tf"), base_model.doc_freq
    )
    if recipe.num_features <= max(2 * len(base_model.bucket), MAX_UNCOMPACTED_FEATURES):
        if not base_model.idf.all():
            return _fit_tfidf(train_df, base_model)
        lr_model = _fit_logistic_regression(train_df, "tf", recipe)
        model = base_model.with_weights(
            lr_model.coefficients.toArray(), lr_model.intercept
        )
    else:
        schema_without_metadata = StructType(
            [StructField(field.name, field.dataType) for field in train_df.schema]
        )
        bucket_to_column = base_model.dense(
            np.arange(len(base_model.bucket), dtype=np.int32)
        )
        with broadcasting(
            vectors.sparkSession, (bucket_to_column, base_model.idf)
        ) as lookup:
            lr_model = _fit_logistic_regression(
                train_df.mapInArrow(
                    partial(_compact_tfidf, lookup), schema_without_metadata
                ),
                "tf",
                recipe,
            )
        model = replace(
            base_model,
            coef=lr_model.coefficients.toArray()[: len(base_model.bucket)],
            intercept=lr_model.intercept,
        )
    return FitResult(model, list(lr_model.summary.objectiveHistory))


def fit_concurrently[Key](
    fit_inputs: Mapping[Key, tuple[DataFrame, Recipe]],
) -> dict[Key, Model]:
    """Run several distributed fits concurrently and return the models by key."""
    if not fit_inputs:
        return {}
    spark = next(iter(fit_inputs.values()))[0].sparkSession
    results = run_concurrently(
        spark, [partial(fit, *args) for args in fit_inputs.values()]
    )
    return {key: result.model for key, result in zip(fit_inputs, results)}


def with_arrays(vectors: DataFrame) -> DataFrame:
    """Replace ``tf`` with the ``indices`` and ``values`` arrays used to build ``Examples``."""
    return vectors.withColumns(
        {"indices": features.sparse_indices(), "values": features.sparse_values()}
    ).drop("tf")


def _serialize_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {"examples": [pickle.dumps(tuple(Examples.from_arrow(batch)))]}
        )


def _partition_loss_sums(
    weights: Broadcast[np.ndarray], blocks: Iterator[tuple]
) -> Iterator[np.ndarray]:
    zero_value = np.zeros(2 + len(weights.value))
    yield sum(
        (Examples(*block).loss_sums(weights.value) for block in blocks), zero_value
    )


def fit_with_prior(
    vectors: DataFrame, prior: Model, penalty: float, max_iter: int
) -> Model:
    """Minimise the mean logistic loss plus ``penalty / 2`` times the squared distance to the prior's coefficients.

    Features use the prior's IDF and are not standardised; the intercept is not penalised. Spark ML can only
    regularise toward zero, so this runs its own training loop over a cached RDD of row blocks, which avoids
    query planning on each pass. The penalty makes the objective strongly convex, so the gradient bounds the
    optimality gap: optimisation stops once the relative gap is below ``RELATIVE_TOLERANCE``.
    """
    arrays_df = with_arrays(vectors.select("label", "tf"))
    blocks = arrays_df.mapInArrow(_serialize_examples, "examples binary").rdd.map(
        lambda row: pickle.loads(row.examples)
    )
    depth = _tree_depth(blocks.getNumPartitions())

    def compute_loss_sums(weights: np.ndarray) -> np.ndarray:
        with broadcasting(vectors.sparkSession, weights) as broadcast_weights:
            return blocks.mapPartitions(
                partial(_partition_loss_sums, broadcast_weights)
            ).treeReduce(np.add, depth)

    def has_converged(objective: float, gradient: np.ndarray) -> bool:
        return np.square(gradient).sum() <= 2 * penalty * RELATIVE_TOLERANCE * objective

    start = np.append(
        prior.dense(prior.coef),
        prior.intercept if math.isfinite(prior.intercept) else 0.0,
    )
    with cached(blocks):
        solution = (
            Search(start, prior.dense(prior.idf), penalty, max_iter, has_converged)
            .run(compute_loss_sums)
            .point
        )
    model = replace(prior, coef=solution[prior.bucket], intercept=float(solution[-1]))
    return model.with_recipe(penalty=penalty, max_iter=max_iter)


def fit_ridge(vectors: DataFrame, recipe: Recipe) -> Model:
    """Fit the IDF, then a Spark ML logistic regression with the recipe's L2 penalty and no standardisation."""
    base_model = update_document_frequencies(Model.untrained(recipe), vectors)
    train_df = _coalesce_for_training(
        vectors.select("label", "tf"), base_model.doc_freq
    )
    return _fit_tfidf(train_df, base_model, standardize=False).model
