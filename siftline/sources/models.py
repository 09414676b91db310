"""Save and load models, either as Spark ML model directories or in a model registry."""

from collections.abc import Callable
from dataclasses import asdict, fields

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from siftline.errors import ModelNotFound, UnsupportedPipeline
from siftline.model import ARRAYS, Model, Recipe
from siftline.operators import features
from siftline.operators.scoring import score, score_with_pipeline
from siftline.sources import files, pipelines
from siftline.sources.batches import MAX_UNCOMPACTED_BATCHES, AppendTable

_ARROW_SCHEMA = pa.schema(
    {
        "model_dir": pa.string(),
        "num_features": pa.int32(),
        "max_iter": pa.int32(),
        "collapse_whitespace": pa.bool_(),
        "penalty": pa.float64(),
        "num_docs": pa.int64(),
        "intercept": pa.float64(),
        "bucket": pa.list_(pa.int32()),
        "doc_freq": pa.list_(pa.int64()),
        "idf": pa.list_(pa.float64()),
        "coef": pa.list_(pa.float64()),
    }
)
MODEL_SCHEMA = ", ".join(
    f"{field.name} {field.dataType.simpleString()}"
    for field in from_arrow_schema(_ARROW_SCHEMA)
)


def model_to_row(model: Model, model_dir: str) -> pa.Table:
    """Serialize the model's text settings, IDF weights and coefficients to a single ``MODEL_SCHEMA`` row."""
    values = {name: getattr(model, name) for name in ("num_docs", "intercept", *ARRAYS)}
    return pa.Table.from_pylist(
        [{"model_dir": model_dir, **asdict(model.recipe), **values}], _ARROW_SCHEMA
    )


def _model_from_row(row: pa.Table) -> Model:
    scalars = row.drop_columns(list(ARRAYS)).to_pylist()[0]
    recipe = Recipe(**{field.name: scalars[field.name] for field in fields(Recipe)})
    arrays = [np.array(row[name][0].values) for name in ARRAYS]
    return Model(recipe, scalars["num_docs"], scalars["intercept"], *arrays)


def save_model(spark: SparkSession, model: Model, model_dir: str) -> None:
    """Save the model in a format ``PipelineModel.load`` can read, replacing any existing model in ``model_dir``."""
    with files.replacing(spark, model_dir, pipelines.PIPELINE_SUBDIRS) as output_dir:
        pipelines.write_model(spark, model, output_dir)


def load_model(spark: SparkSession, model_dir: str) -> Model:
    """Load a model saved by ``save_model`` or Spark ML. Raises ``UnsupportedPipeline`` for other model types."""
    try:
        return pipelines.to_model(spark, pipelines.read_stages(spark, model_dir))
    except FileNotFoundError as error:
        raise ModelNotFound(f"No model is saved in {model_dir}: {error}") from error


def make_scorer(
    model: Model, collapse_whitespace: bool = False
) -> Callable[[DataFrame], DataFrame]:
    """Return a scoring function that replaces the ``text`` column with ``pred`` and ``prob``.

    If ``collapse_whitespace`` is set, consecutive whitespace is collapsed even if it wasn't during training.
    """
    model = (
        model.with_recipe(collapse_whitespace=True) if collapse_whitespace else model
    )
    return lambda df: score(df, model).drop("z")


def load_scorer(
    spark: SparkSession, model_dir: str, collapse_whitespace: bool = False
) -> Callable[[DataFrame], DataFrame]:
    """Call ``make_scorer`` on a saved model, falling back to Spark ML for other pipelines that classify ``text``."""
    try:
        return make_scorer(load_model(spark, model_dir), collapse_whitespace)
    except UnsupportedPipeline:
        pipeline = PipelineModel.load(model_dir)
    should_collapse = collapse_whitespace or pipelines.expects_collapsed_text(
        pipelines.read_stages(spark, model_dir)
    )
    text_col = features.collapse_whitespace("text") if should_collapse else col("text")
    return lambda df: score_with_pipeline(df.withColumn("text", text_col), pipeline)


def _get_latest_versions(models: DataFrame) -> DataFrame:
    return models.join(
        models.groupBy("model_dir").agg(F.max("batch").alias("batch")),
        ["model_dir", "batch"],
        "semi",
    )


class ModelRegistry:
    """A table of named models. Publishing to an existing name atomically replaces its model."""

    def __init__(
        self, spark: SparkSession, path: str, max_pending: int = MAX_UNCOMPACTED_BATCHES
    ):
        self.spark = spark
        self.table = AppendTable(
            spark, path, MODEL_SCHEMA, _get_latest_versions, max_pending
        )

    def publish(
        self, model: Model, model_dir: str, write_id: str | None = None
    ) -> None:
        self.publish_all(
            self.spark.createDataFrame(model_to_row(model, model_dir)), write_id
        )

    def publish_all(self, models: DataFrame, write_id: str | None = None) -> None:
        """Publish a DataFrame of ``MODEL_SCHEMA`` rows."""
        self.table.append(models.select(*_ARROW_SCHEMA.names), write_id)

    def has(self, write_id: str) -> bool:
        return self.table.folder.has(write_id)

    def latest(self, model_dir: str) -> tuple[int, Model] | None:
        """Return the latest ``(version, model)`` for ``model_dir``, or None. Checks the most recent batch first."""
        batches = self.table.folder.current()
        name_filter = col("model_dir") == model_dir
        if not batches:
            return None
        model_row = (
            self.table.folder.scan(batches[-1:], MODEL_SCHEMA)
            .where(name_filter)
            .limit(1)
            .toArrow()
        )
        if not model_row.num_rows:
            versions_df = self.table.read_with_batch().where(name_filter)
            (latest_version,) = versions_df.agg(F.max("batch")).first()
            model_row = (
                versions_df.where(col("batch") == latest_version).limit(1).toArrow()
            )
        return (
            (model_row["batch"][0].as_py(), _model_from_row(model_row))
            if model_row.num_rows
            else None
        )
