"""Streaming jobs for model training and for scoring with the latest model."""

from typing import Self

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from siftline.model import Model, Recipe
from siftline.operators.features import vectorize
from siftline.operators.fitting import (
    update_document_frequencies,
    fit_with_prior,
    fit_ridge,
)
from siftline.operators.items import filter_labeled_items, filter_valid_items
from siftline.operators.scoring import score
from siftline.operators.splits import MIN_TRAINING_ROWS
from siftline.sources.batches import AppendTable, MergeTable
from siftline.sources.models import ModelRegistry
from siftline.streaming.job import StreamJob, for_each_batch
from siftline.streaming.topic import OFFSET_COLUMNS, TopicJob

L2_PENALTY = 0.01


class OnlineTrainer(StreamJob):
    """Incrementally updates a model from each batch of ``(text, label)`` without rereading earlier batches.

    Each update is regularised towards the current weights, with a penalty that grows with the number of rows
    already trained on. Versions are published under their batch id, so no batch is applied twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        registry: ModelRegistry,
        model_dir: str,
        recipe: Recipe = Recipe(max_iter=20, penalty=L2_PENALTY),
    ):
        super().__init__(spark, folder)
        self.registry = registry
        self.model_dir = model_dir
        self.recipe = recipe

    def writer(self, labeled_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(
            vectorize(labeled_df.select("text", "label"), self.recipe), self._learn
        )

    def model(self) -> Model:
        """Return the current model. Its ``num_docs`` is the number of rows it has been trained on."""
        _, model = self.registry.latest(self.model_dir) or (
            None,
            Model.untrained(self.recipe),
        )
        return model

    def _learn(self, features_df: DataFrame, batch_id: str) -> None:
        write_id = f"{self.folder} {batch_id}"
        if self.registry.has(write_id):
            return
        current_model = self.model()
        prior = update_document_frequencies(current_model, features_df)
        penalty = (
            self.recipe.penalty
            * prior.num_docs
            / (prior.num_docs - current_model.num_docs)
        )
        self.registry.publish(
            fit_with_prior(features_df, prior, penalty, self.recipe.max_iter),
            self.model_dir,
            write_id,
        )


class Retrainer(StreamJob):
    """Accumulates labelled items from a stream of list entries and periodically retrains on all of them.

    Retraining follows the trigger ``interval``: each batch containing labelled items produces a new model.
    ``catch_up`` retrains only once, after processing the backlog. Texts are hashed once, on ingestion.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        registry: ModelRegistry,
        model_dir: str,
        recipe: Recipe = Recipe(penalty=L2_PENALTY),
    ):
        super().__init__(spark, folder)
        self.registry = registry
        self.model_dir = model_dir
        self.recipe = recipe
        examples_schema = StructType().add("label", "integer").add("tf", VectorUDT())
        self.examples = AppendTable(spark, f"{folder}/examples", examples_schema)
        self._counts = MergeTable(
            spark, f"{folder}/counts", "label int, n bigint", ["label"], {"n": "sum(n)"}
        )
        self._catching_up = False

    def writer(self, entries: DataFrame) -> DataStreamWriter:
        return for_each_batch(
            vectorize(
                filter_labeled_items(entries).select("text", "label"), self.recipe
            ),
            self._collect,
        )

    def catch_up(self, entries: DataFrame) -> Self:
        self._catching_up = True
        try:
            super().catch_up(entries)
        finally:
            self._catching_up = False
        self._refit()
        return self

    def _collect(self, features_df: DataFrame, batch_id: str) -> None:
        self.examples.append(features_df, batch_id)
        self._counts.merge(features_df.selectExpr("label", "1L AS n"), batch_id)
        if not self._catching_up:
            self._refit()

    def _refit(self) -> None:
        """Retrain on all examples and publish. Skip if already published, or with too few rows or only one class."""
        label_counts = dict(self._counts.read().collect())
        write_id = f"{self.folder} {sum(label_counts.values())} items"
        if (
            len(label_counts) == 2
            and sum(label_counts.values()) >= MIN_TRAINING_ROWS
            and not self.registry.has(write_id)
        ):
            self.registry.publish(
                fit_ridge(self.examples.read(), self.recipe), self.model_dir, write_id
            )


class HotSwapScorer(TopicJob):
    """Scores a topic with the latest model in a registry, looked up on every batch.

    Each prediction includes its ``model_version``. Records read before any model exists are buffered in
    ``waiting`` and scored by the first batch or ``catch_up`` after one is published.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        registry: ModelRegistry,
        model_dir: str,
        forget_after: str | None = None,
    ):
        super().__init__(spark, folder, forget_after)
        self.registry = registry
        self.model_dir = model_dir
        self.waiting = AppendTable(
            spark, f"{folder}/waiting", "shard int, seq bigint, id string, text string"
        )
        self.predictions = AppendTable(
            spark,
            f"{folder}/predictions",
            "shard int, seq bigint, id string, model_version bigint, rows_train bigint, pred int, prob double",
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return for_each_batch(
            self.first_arrivals(
                filter_valid_items(records).select(*OFFSET_COLUMNS, "id", "text")
            ),
            self._handle,
        )

    def catch_up(self, records: DataFrame) -> Self:
        super().catch_up(records)
        if latest := self.registry.latest(self.model_dir):
            self._score_waiting(*latest)
        return self

    def _handle(self, items: DataFrame, write_id: str) -> None:
        if latest := self.registry.latest(self.model_dir):
            self._score_waiting(*latest)
            # A retried batch may already have been buffered by its first attempt.
            if not self.waiting.folder.has(write_id):
                self._score(items, write_id, *latest)
        else:
            self.waiting.append(items, write_id)

    def _score_waiting(self, version: int, model: Model) -> None:
        """Score the buffered records. One write is enough, since nothing is buffered once a model exists."""
        if self.waiting.folder.current() and not self.predictions.folder.has("waiting"):
            self._score(self.waiting.read(), "waiting", version, model)

    def _score(
        self, items: DataFrame, write_id: str, version: int, model: Model
    ) -> None:
        provenance_cols = expr(f"{version}L AS model_version"), expr(
            f"{model.num_docs}L AS rows_train"
        )
        self.predictions.append(
            score(items, model).select(
                *OFFSET_COLUMNS, "id", *provenance_cols, "pred", "prob"
            ),
            write_id,
        )
