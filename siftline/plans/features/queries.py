"""Queries for tokenization, feature hashing, TF-IDF and vocabulary statistics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from siftline.functions.utc import utc_date
from siftline.model import STANDARD, WIDE
from siftline.operators import features, vocabulary
from siftline.operators.items import filter_labeled_items, filter_valid_items
from siftline.plans import inputs
from siftline.sources.catalog import ModelCatalog
from siftline.sources.files import overwrite_table
from siftline.sources.scratch import create_scratch_dir, stage
from siftline.sources.tables import read_table

CANDIDATE_NUM_FEATURES = (1 << 14, 1 << 16, 1 << 18, 1 << 20)
TOP_TOKENS_PER_CLASS = 50
INVERSE_MIN_SUPPORT = 1000


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each message as the file training job does, without collapsing whitespace."""
    tokens = features.with_tokens(
        inputs.read_message_texts(spark, data_dir), WIDE.collapse_whitespace
    )
    return tokens.selectExpr("id", "tokens", "size(tokens) AS n_tokens")


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each message's term frequencies over the wide model's hash buckets."""
    return features.vectorize(inputs.read_message_texts(spark, data_dir), WIDE).select(
        "id",
        features.sparse_indices().alias("buckets"),
        features.sparse_values().cast("array<int>").alias("counts"),
    )


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the IDF of each of the wide model's hash buckets over the labeled messages."""
    vectors = features.vectorize(inputs.read_labeled_messages(spark, data_dir), WIDE)
    return features.document_frequencies(vectors).drop("num_docs")


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF features for the labeled list items, one row per item and hash bucket."""
    items = filter_labeled_items(inputs.list_entries(spark, data_dir)).select(
        "list_key", "pos", "text"
    )
    return features.tfidf_table(
        stage(features.vectorize(items, STANDARD)), ["list_key", "pos"]
    )


def idf_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic's document frequencies with the serving model's and write them to a new table."""
    catalog = ModelCatalog(spark, data_dir)
    model = catalog.load(inputs.SERVING_MODEL)
    records = (
        read_table(spark, data_dir, "topic_records")
        .select("shard", "seq", "payload")
        .distinct()
    )
    serving_weights = catalog.weights.filter(col("model_dir") == inputs.SERVING_MODEL)
    vectors = features.vectorize(filter_valid_items(records), model.recipe)
    merged_frequencies = features.document_frequencies(
        vectors, serving_weights, model.num_docs
    )
    return overwrite_table(
        merged_frequencies, f"{create_scratch_dir(spark, 'idf')}/frequencies"
    )


def bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hash collisions among distinct message tokens for each candidate number of features."""
    return vocabulary.count_hash_collisions(
        inputs.read_message_texts(spark, data_dir), CANDIDATE_NUM_FEATURES
    )


def unseen_token_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's daily fraction of incoming tokens in hash buckets unseen during training."""
    texts = inputs.read_message_texts(spark, data_dir).withColumn(
        "received_date", utc_date("received_at")
    )
    return ModelCatalog(spark, data_dir).for_every_model(
        partial(vocabulary.unseen_shares, texts, key="received_date")
    )


def model_top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message tokens with the strongest spam and non-spam weights in each saved model."""
    get_top_tokens = partial(
        vocabulary.heaviest_tokens,
        inputs.read_message_texts(spark, data_dir),
        limit=TOP_TOKENS_PER_CLASS,
    )
    top_tokens = ModelCatalog(spark, data_dir).for_every_model(get_top_tokens)
    return top_tokens.select(
        "model_dir", "side", "place", "token", "bucket", "weight", "occurrences"
    )


def vocabulary_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct token count per list, with the overall estimate under a null key."""
    return vocabulary.estimate_vocabulary_sizes(
        filter_valid_items(inputs.list_entries(spark, data_dir)), "list_key"
    )


def frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tokens that account for at least 0.1% of token occurrences in spam or in non-spam text."""
    return vocabulary.find_heavy_hitters(
        inputs.read_labeled_messages(spark, data_dir), "label", INVERSE_MIN_SUPPORT
    )
