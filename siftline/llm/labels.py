"""Selection of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, crc32, lit, xxhash64

from siftline.llm.frames import materialize, with_join_hint

MAX_LABELS = 200_000


def held_out() -> Column:
    """Return a predicate for the 20% of documents held out for evaluation. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping other values, null ids and ids with conflicting labels."""
    valid_df = labels.select("doc_id", col("label").cast("double")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    consistent_df = (
        valid_df.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    return consistent_df.withColumn("label", col("label").cast("int"))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_labels`` labelled ids, sampled by id hash."""
    sampled_labels = (
        clean_labels(labels).orderBy(xxhash64("doc_id"), "doc_id").limit(max_labels)
    )
    return docs.select("doc_id", "text").join(
        with_join_hint(materialize(sampled_labels)), "doc_id"
    )
