"""Input loaders and production settings shared by the corpus queries and the pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from siftline.errors import InvalidInput
from siftline.llm.bpe_vocabulary import Vocabulary, load_vocabulary
from siftline.llm.labels import held_out
from siftline.llm.mixing import Mixture
from siftline.llm.url_filter import ALLOW, BLOCK
from siftline.sources.tables import repartition_small_input, table_path

TOKENIZER = "byte_bpe_50k"
MIXTURE = Mixture(weights=(5, 2, 1), budget_share=1.0, max_epochs=3)
QUALITY_PASS_MARK = 0.3
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read(spark, data_dir, "documents"))


def labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    return labels(spark, data_dir, label_col).filter(~held_out())


def load_production_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the production vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR`` on the driver."""
    if tokenizer_dir is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise InvalidInput(
                f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER}.json"
            )
        tokenizer_dir = os.environ["TOKENIZER_DIR"]
        tokenizer_dir = (
            tokenizer_dir
            if "://" in tokenizer_dir
            else f"file://{os.path.abspath(tokenizer_dir)}"
        )
    return load_vocabulary(spark, f"{tokenizer_dir}/{TOKENIZER}.json")
