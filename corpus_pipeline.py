"""Convert raw documents to token ids for training: filter, deduplicate, mix and encode.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from siftline.errors import InvalidInput
from siftline.llm import bpe, inputs
from siftline.llm.frames import materialize
from siftline.llm.mixing import mix
from siftline.llm.simhash import drop_near_duplicates
from siftline.llm.substring_dedup import remove_repeats
from siftline.llm.toxicity import drop_toxic, fit_toxicity
from siftline.session import build_session
from siftline.sources import files
from siftline.sources.scratch import drop_staged
from siftline.sources.tables import repartition_small_input


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with significant toxic passages. Null and empty texts are kept."""
    docs = repartition_small_input(docs)
    return drop_toxic(
        docs, fit_toxicity(docs, inputs.load_training_labels(spark, sf_dir, "toxic"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster. Identical rows count as duplicates, as do all texts with no words."""
    return drop_near_duplicates(repartition_small_input(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents and update ``n_chars``. Keeps all rows; null texts stay null."""
    return remove_repeats(repartition_small_input(docs)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times according to the source mixture. Texts with no words are dropped."""
    return mix(repartition_small_input(docs), inputs.MIXTURE)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed token ids per row, with hashes of the ids and decoded text. Null text is treated as empty."""
    return bpe.round_trip(
        repartition_small_input(docs), inputs.load_production_vocabulary(spark)
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded_text, 256) AS decoded_sha256",
        "source",
        "lang",
        "token_ids",
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe_round_trip", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = raw_docs = inputs.read(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        result = materialize(apply_stage(spark, docs, sf_dir))
        if docs is not raw_docs:
            drop_staged(docs)
        docs = result
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Write the pipeline output to a new directory. Fails fast if the path exists or the vocabulary is missing."""
    parser = ArgumentParser(
        description="Filter, de-duplicate, mix and encode a corpus."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--out", required=True, help="new folder for the table of token ids"
    )
    args = parser.parse_args(argv)
    spark = spark or build_session("siftline-corpus")
    if files.exists(spark, args.out):
        raise InvalidInput(f"Won't write to {args.out}: it exists")
    inputs.load_production_vocabulary(spark)
    run(spark, args.input).write.parquet(args.out)


if __name__ == "__main__":
    main()
