"""Read and write models in Spark ML's persistence format, loadable by ``PipelineModel.load`` without this library.

A saved pipeline has four stages: tokenizer, HashingTF, IDF and logistic regression. Each stores its params as one
line of JSON, and the last two store their weights as one Parquet row. The files are no larger than the model, so they
are read and written directly instead of launching a Spark job for each.
"""

import json
import time
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml.linalg import MatrixUDT, VectorUDT
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from siftline.errors import UnsupportedPipeline
from siftline.model import Model, Recipe, inverse_document_frequency
from siftline.operators.features import WHITESPACE, WHITESPACE_RUN
from siftline.sources import files

PIPELINE_SUBDIRS = ("metadata", "stages")

_SPARK_ML_PREFIX = "org.apache.spark.ml."
_PLAIN_TOKENIZER = "feature.Tokenizer"
_REGEX_TOKENIZER = "feature.RegexTokenizer"
_POST_TOKENIZER_STAGES = (
    "feature.HashingTF",
    "feature.IDFModel",
    "classification.LogisticRegressionModel",
)
# Spark ML params that ``Model`` does not store, mapped to the values it assumes.
_EXPECTED_PARAMS = {
    "toLowercase": True,
    "minTokenLength": 0,
    "gaps": True,
    "binary": False,
    "threshold": 0.5,
    "thresholds": None,
}


class Stage(NamedTuple):
    kind: str
    settings: dict
    folder: str


def _serialize_parquet_row(**fields: tuple[DataType, object]) -> bytes:
    """Serialize one row to Parquet, with the schema metadata Spark needs to recognize vector and matrix columns."""
    schema = StructType(
        [StructField(name, data_type) for name, (data_type, _) in fields.items()]
    )
    arrow_schema = to_arrow_schema(schema).with_metadata(
        {"org.apache.spark.sql.parquet.row.metadata": schema.json()}
    )
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table({name: [value] for name, (_, value) in fields.items()}, arrow_schema),
        sink,
    )
    return sink.getvalue().to_pybytes()


def _encode_dense_vector(values: np.ndarray | list[float]) -> tuple[DataType, dict]:
    return VectorUDT(), {"type": 1, "values": values}


def _serialize_stages(model: Model) -> list[tuple[dict, bytes | None]]:
    """Return the params and the serialized data file, if any, for each stage."""
    recipe = model.recipe
    doc_freq = model.dense(model.doc_freq)
    idf = inverse_document_frequency(doc_freq, model.num_docs)
    idf[model.bucket] = model.idf
    coef_matrix = {
        "type": 1,
        "numRows": 1,
        "numCols": len(idf),
        "values": model.dense(model.coef),
        "isTransposed": True,
    }
    idf_data = _serialize_parquet_row(
        idf=_encode_dense_vector(idf),
        docFreq=(ArrayType(LongType(), False), doc_freq),
        numDocs=(LongType(), model.num_docs),
    )
    lr_data = _serialize_parquet_row(
        numClasses=(IntegerType(), 2),
        numFeatures=(IntegerType(), recipe.num_features),
        interceptVector=_encode_dense_vector([model.intercept]),
        coefficientMatrix=(MatrixUDT(), coef_matrix),
        isMultinomial=(BooleanType(), False),
    )
    pattern = WHITESPACE_RUN if recipe.collapse_whitespace else WHITESPACE
    return [
        (
            {
                "inputCol": "text",
                "outputCol": "tokens",
                "pattern": pattern,
                "minTokenLength": 0,
            },
            None,
        ),
        (
            {
                "inputCol": "tokens",
                "outputCol": "tf",
                "numFeatures": recipe.num_features,
            },
            None,
        ),
        ({"inputCol": "tf", "outputCol": "features"}, idf_data),
        (
            {
                "featuresCol": "features",
                "maxIter": recipe.max_iter,
                "regParam": float(recipe.penalty),
            },
            lr_data,
        ),
    ]


def _write_metadata(
    spark: SparkSession, path: str, class_name: str, uid: str, params: dict
) -> None:
    metadata = {
        "class": _SPARK_ML_PREFIX + class_name,
        "timestamp": int(1000 * time.time()),
        "sparkVersion": spark.version,
        "uid": uid,
        "paramMap": params,
        "defaultParamMap": {},
    }
    files.write_bytes(
        spark, f"{path}/metadata/part-00000", f"{json.dumps(metadata)}\n".encode()
    )


def write_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write the model to a new or empty directory. Pipeline metadata is written last so a partial save won't load."""
    class_names = _REGEX_TOKENIZER, *_POST_TOKENIZER_STAGES
    uids = [class_name.partition(".")[2] for class_name in class_names]
    for index, (class_name, uid, (params, data)) in enumerate(
        zip(class_names, uids, _serialize_stages(model))
    ):
        _write_metadata(
            spark, stage_dir := f"{path}/stages/{index}_{uid}", class_name, uid, params
        )
        if data:
            files.write_bytes(spark, f"{stage_dir}/data/part-00000.parquet", data)
    _write_metadata(spark, path, "PipelineModel", "PipelineModel", {"stageUids": uids})


def _read_part_files(spark: SparkSession, path: str) -> list[bytes]:
    names = [name for name in files.names_in(spark, path) if name.startswith("part-")]
    if not names:
        raise FileNotFoundError(f"{path} is missing or empty")
    return [files.read_bytes(spark, f"{path}/{name}") for name in names]


def read_stages(spark: SparkSession, model_dir: str) -> list[Stage]:
    """Read the stages of a saved pipeline. Raises ``FileNotFoundError`` if it is missing or incomplete."""

    def read_metadata(path: str) -> Stage:
        metadata = json.loads(b"".join(_read_part_files(spark, f"{path}/metadata")))
        params = metadata.get("defaultParamMap", {}) | metadata["paramMap"]
        return Stage(metadata["class"].removeprefix(_SPARK_ML_PREFIX), params, path)

    uids = read_metadata(model_dir).settings.get("stageUids", [])
    return [
        read_metadata(f"{model_dir}/stages/{index:0{len(str(len(uids)))}}_{uid}")
        for index, uid in enumerate(uids)
    ]


def expects_collapsed_text(stages: list[Stage]) -> bool:
    """Return whether the pipeline uses a plain ``Tokenizer``, whose input is assumed to have collapsed whitespace."""
    return any(stage.kind == _PLAIN_TOKENIZER for stage in stages)


def _read_stage_data(spark: SparkSession, stage: Stage) -> dict:
    table = pa.concat_tables(
        pq.read_table(pa.BufferReader(part))
        for part in _read_part_files(spark, f"{stage.folder}/data")
    )
    return table.to_pandas().iloc[0].to_dict()


def _as_array(udt: VectorUDT | MatrixUDT, serialized: dict) -> np.ndarray:
    return np.array(
        udt.deserialize([serialized[name] for name in udt.sqlType().names]).toArray()
    ).ravel()


def to_model(spark: SparkSession, stages: list[Stage]) -> Model:
    """Convert pipeline stages to a ``Model``. Raises ``UnsupportedPipeline`` unless both would score identically."""
    class_names = tuple(stage.kind for stage in stages)
    if class_names not in (
        (_PLAIN_TOKENIZER, *_POST_TOKENIZER_STAGES),
        (_REGEX_TOKENIZER, *_POST_TOKENIZER_STAGES),
    ):
        raise UnsupportedPipeline(
            f"Not a hashed TF-IDF logistic regression: {class_names}"
        )
    params = {"pattern": WHITESPACE_RUN} | {
        name: value for stage in stages for name, value in stage.settings.items()
    }
    idf_data = _read_stage_data(spark, stages[2])
    lr_data = _read_stage_data(spark, stages[3])
    unsupported_params = [
        name
        for name, value in _EXPECTED_PARAMS.items()
        if params.get(name, value) != value
    ]
    unsupported_params += ["pattern"] * (
        params["pattern"] not in (WHITESPACE, WHITESPACE_RUN)
    )
    unsupported_params += ["family"] * bool(lr_data["isMultinomial"])
    if unsupported_params:
        raise UnsupportedPipeline(
            f"Only Spark ML itself can score with this pipeline's {', '.join(unsupported_params)}"
        )

    recipe = Recipe(
        params["numFeatures"],
        params.get("maxIter", 100),
        params["pattern"] == WHITESPACE_RUN,
        params.get("regParam", 0.0),
    )
    idf = _as_array(VectorUDT(), idf_data["idf"])
    coef = _as_array(MatrixUDT(), lr_data["coefficientMatrix"])
    (intercept,) = _as_array(VectorUDT(), lr_data["interceptVector"])
    active_buckets = np.flatnonzero((idf_data["docFreq"] > 0) | (coef != 0))
    return Model(
        recipe,
        int(idf_data["numDocs"]),
        float(intercept),
        active_buckets,
        idf_data["docFreq"][active_buckets],
        idf[active_buckets],
        coef[active_buckets],
    )
