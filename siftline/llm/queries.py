"""Queries that run each corpus operator on a full table in a data directory, with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2

from siftline.llm import bpe, inputs
from siftline.llm.embedding_dedup import near_duplicate_vectors
from siftline.llm.labels import held_out
from siftline.llm.mixing import mixing_plan
from siftline.llm.quality_ranking import rank_by_labels
from siftline.llm.quality_rules import judge_quality
from siftline.llm.simhash import near_duplicate_groups
from siftline.llm.substring_dedup import bytes_outside_spans, mark_repeats
from siftline.llm.toxicity import fit_toxicity, score_toxicity
from siftline.llm.url_filter import RULE_SCHEMA, judge_urls
from siftline.sources.tables import create_local_df


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates an earlier one, and a digest of the remaining bytes."""
    return mark_repeats(inputs.documents(spark, data_dir)).select(
        "doc_id",
        expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
        expr(
            "aggregate(repeated_spans, 0L, (n, span) -> n + span.end - span.start) AS n_removed"
        ),
        expr("bigint(size(repeated_spans)) AS n_spans"),
        sha2(bytes_outside_spans(), 256).alias("kept_sha256"),
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether it is kept as the group's representative."""
    return near_duplicate_vectors(inputs.read(spark, data_dir, "embeddings"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a quality score and prediction for each document, from a model trained without the held-out labels."""
    labels = inputs.load_training_labels(spark, data_dir, "quality")
    ranked = rank_by_labels(
        inputs.documents(spark, data_dir), labels, inputs.QUALITY_PASS_MARK
    )
    predicted = col("kept").cast("int").alias("predicted")
    return ranked.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, "strength"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text signals and filter result, with cutoffs calibrated per language on quality labels."""
    results = judge_quality(
        inputs.documents(spark, data_dir), inputs.labels(spark, data_dir, "quality")
    )
    signals = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.selectExpr(
        "doc_id",
        *signals,
        "base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules"
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict from the rule matching its URL, falling back to the rules matching its aliases."""
    rules = create_local_df(
        spark,
        [dict(zip(("action", "host", "path"), rule)) for rule in inputs.URL_RULES],
        RULE_SCHEMA,
    )
    results = judge_urls(inputs.read(spark, data_dir, "pages"), rules)
    return results.select(
        "page_id", "host", "path", "rule", "verdict", "alias_group", "alias_rule"
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(inputs.documents(spark, data_dir))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.round_trip(
        inputs.documents(spark, data_dir), inputs.load_production_vocabulary(spark)
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded_text, 256) AS decoded_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a toxicity score and prediction for each document, from a model trained without the held-out labels."""
    docs = inputs.documents(spark, data_dir)
    scored = score_toxicity(
        docs, fit_toxicity(docs, inputs.load_training_labels(spark, data_dir, "toxic"))
    )
    return scored.select(
        "doc_id", held_out().alias("held_out"), "toxicity.*"
    ).selectExpr(
        "doc_id",
        "held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "size(passages) AS n_passages",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, and the target for its source."""
    plan = mixing_plan(inputs.documents(spark, data_dir), inputs.MIXTURE)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")
