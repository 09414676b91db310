"""Model catalog backed by two tables: ``saved_models`` (one row per model) and ``model_weights``."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from siftline.errors import InvalidInput, ModelNotFound
from siftline.model import ARRAYS, MAX_FEATURES, STANDARD, Model, Recipe
from siftline.sources.scratch import stage
from siftline.sources.tables import read_table

MODELS_PER_PASS = 16


class ModelCatalog:
    """Catalog of the saved models in a data directory. Weights are loaded on demand."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.models = read_table(spark, data_dir, "saved_models")
        self.weights = read_table(spark, data_dir, "model_weights")

    def load(self, model_dir: str) -> Model:
        """Load a model by name, raising ``ModelNotFound`` if it doesn't exist."""
        headers = (
            self.models.filter(col("model_dir") == model_dir).drop("created_at").take(1)
        )
        if not headers:
            raise ModelNotFound(f"The catalog has no model {model_dir}")
        return self._load(headers)[model_dir]

    def history(self) -> list[tuple[int, str]]:
        """Return (creation time in epoch microseconds, name) for each model, oldest first."""
        return sorted(
            map(
                tuple,
                self.models.selectExpr(
                    "unix_micros(created_at)", "model_dir"
                ).collect(),
            )
        )

    def for_every_model(
        self,
        report_fn: Callable[[Mapping[str, Model]], DataFrame],
        models_per_pass: int = MODELS_PER_PASS,
    ) -> DataFrame:
        """Apply ``report_fn`` to all catalog models, keyed by name, and union the results.

        Tasks receive a full copy of every model in a pass, so each pass is limited by model count and total
        feature count. Larger catalogs are processed in multiple passes.
        """
        passes = list(
            _group_into_passes(
                self.models.drop("created_at").collect(), models_per_pass
            )
        )
        if not passes:
            return report_fn({"": Model.untrained(STANDARD)}).filter("false")
        if len(passes) == 1:
            return report_fn(self._load(passes[0]))
        return reduce(
            DataFrame.unionByName,
            (stage(report_fn(self._load(headers))) for headers in passes),
        )

    def _load(self, headers: Sequence[Row]) -> dict[str, Model]:
        configs = {header.model_dir: _config_from_header(header) for header in headers}
        max_num_features = max(config.num_features for config in configs.values())
        # A model has at most one row per bucket, so the validated feature counts bound the rows sent to the driver.
        predicate = col("model_dir").isin(list(configs)) & col("bucket").between(
            0, max_num_features - 1
        )
        weights = self.weights.filter(predicate).toArrow()
        return {
            header.model_dir: _model(header, configs[header.model_dir], weights)
            for header in headers
        }


def _group_into_passes(
    headers: Sequence[Row], models_per_pass: int
) -> Iterator[list[Row]]:
    current_pass: list[Row] = []
    for header in sorted(headers):
        total_features = header.num_features + sum(
            other.num_features for other in current_pass
        )
        if current_pass and (
            len(current_pass) == models_per_pass or total_features > MAX_FEATURES
        ):
            yield current_pass
            current_pass = []
        current_pass.append(header)
    if current_pass:
        yield current_pass


def _config_from_header(header: Row) -> Recipe:
    # The catalog uses an unsigned hash and Spark a signed one; buckets match only if num_features is a power of two.
    if header.num_features.bit_count() != 1:
        raise InvalidInput(f"The width of {header.model_dir} is not a power of two")
    return Recipe(header.num_features, header.max_iter)


def _model(header: Row, config: Recipe, all_weights: pa.Table) -> Model:
    weights = all_weights.filter(
        (pc.field("model_dir") == header.model_dir)
        & (pc.field("bucket") < config.num_features)
    )
    arrays = map(np.array, weights.sort_by("bucket").select(ARRAYS).columns)
    return Model(config, header.num_docs, header.intercept, *arrays)
