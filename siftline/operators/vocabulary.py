"""Vocabulary diagnostics for hashed features: token statistics, hash collisions and coverage."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit, size

from siftline.model import Model
from siftline.operators import features
from siftline.operators.ordered import top_n_per_group
from siftline.operators.scoring import explode_by_model

SKETCH_BITS = 14
SKETCHES_PER_MERGE = 256


def count_tokens(texts: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each distinct ``token`` in ``text``."""
    tokens = features.with_tokens(texts).selectExpr("explode(tokens) AS token")
    return tokens.groupBy("token").agg(count("*").alias("occurrences"))


def count_hash_collisions(texts: DataFrame, feature_sizes: Sequence[int]) -> DataFrame:
    """Count hash collisions between distinct tokens for each feature size (number of hash buckets).

    Tokens are hashed once, modulo a common multiple of the sizes, and each size's bucket is derived from that.
    """
    explode_sizes_sql = (
        f"explode(array({', '.join(map(str, feature_sizes))})) AS num_features"
    )
    bucket_loads = (
        features.with_bucket(count_tokens(texts), math.lcm(*feature_sizes))
        .selectExpr("*", explode_sizes_sql)
        .groupBy("num_features", expr("pmod(bucket, num_features)"))
        .agg(count("*").alias("load"), F.sum("occurrences").alias("occurrences"))
        .select("num_features", "load", "occurrences")
    )
    empty_buckets = texts.sparkSession.sql(
        f"SELECT {explode_sizes_sql}, 0L AS load, 0L AS occurrences"
    )
    return (
        bucket_loads.unionByName(empty_buckets)
        .groupBy("num_features")
        .agg(
            F.sum("load").alias("n_tokens"),
            expr("count_if(load > 0) AS buckets_used"),
            expr("count_if(load > 1) AS buckets_shared"),
            F.max("load").alias("max_load"),
            expr("sum(if(load > 1, occurrences, 0)) AS shared_occurrences"),
        )
    )


def unseen_shares(texts: DataFrame, models: Mapping[str, Model], key: str) -> DataFrame:
    """Compute the fraction of token occurrences in buckets unseen during training, per model and ``key``."""
    df, vector_cols = features.with_vectors_for(
        texts, {name: model.recipe for name, model in models.items()}
    )
    columns_by_model = {}
    for i, (name, model) in enumerate(models.items()):
        df = features.with_dot_product(
            df, vector_cols[name], 1 - model.dense(1.0), f"unseen{i}"
        )
        columns_by_model[name] = {
            "n_unseen": col(f"unseen{i}").cast("bigint"),
            "n_tokens": size(features.tokens_column(model.recipe)),
        }
    return (
        df.select(key, explode_by_model(columns_by_model))
        .groupBy("model_dir", key)
        .agg(
            count("*").alias("n_messages"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_unseen").alias("n_unseen"),
        )
        .selectExpr("*", "try_divide(n_unseen, n_tokens) AS unseen_share")
    )


def heaviest_tokens(
    texts: DataFrame, models: Mapping[str, Model], limit: int
) -> DataFrame:
    """Return the top tokens in ``texts`` by absolute weight, per model and ``side`` ("spam" or "wanted")."""
    df, columns_by_model = count_tokens(texts), {}
    for num_features in {model.recipe.num_features for model in models.values()}:
        df = features.with_token_vector(df, num_features, f"tf{num_features}")
    for i, (name, model) in enumerate(models.items()):
        vector_col = f"tf{model.recipe.num_features}"
        df = features.with_dot_product(df, vector_col, model.weights(), f"weight{i}")
        columns_by_model[name] = {
            "bucket": features.sparse_indices(vector_col)[0],
            "weight": f"weight{i}",
        }
    token_weights = (
        df.select("token", "occurrences", explode_by_model(columns_by_model))
        .filter("weight <> 0")
        .selectExpr("*", "if(weight > 0, 'spam', 'wanted') AS side")
    )
    return top_n_per_group(
        token_weights,
        ["model_dir", "side"],
        ["abs(weight) DESC", "occurrences DESC", "token"],
        limit,
    )


def estimate_vocabulary_sizes(texts: DataFrame, key: str) -> DataFrame:
    """Count texts, tokens and distinct tokens (within about 1%) per ``key``, with a grand total under a null key.

    The overall estimate merges the groups' HyperLogLog sketches, so the texts are read once.
    """
    tokens = features.with_tokens(texts).selectExpr(
        key, "posexplode_outer(tokens) AS (place, token)"
    )
    # Hash tokens first, because the sketch ignores empty strings.
    sketch_sql = f"hll_sketch_agg(if(token IS NULL, NULL, xxhash64(token)), {SKETCH_BITS}) AS sketch"
    group_stats = tokens.groupBy(key).agg(
        expr("count_if(coalesce(place, 0) = 0) AS n_items"),
        count("token").alias("n_tokens"),
        expr(sketch_sql),
    )
    zero_totals = texts.sparkSession.sql("SELECT 0L AS n_items, 0L AS n_tokens")
    return (
        group_stats.withColumn(key, explode(array(key, lit(None))))
        .unionByName(zero_totals, allowMissingColumns=True)
        .groupBy(key)
        .agg(
            F.sum("n_items").alias("n_items"),
            F.sum("n_tokens").alias("n_tokens"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_tokens"),
        )
    )


def find_heavy_hitters(texts: DataFrame, key: str, k: int) -> DataFrame:
    """Find all tokens with a relative frequency of at least ``1 / k`` per ``key``, using a fixed-size sketch.

    The sketch never undercounts, and overcounts by less than a fifth of that threshold. Per-task sketches
    are merged in two stages to avoid sending all of a key's sketches to one task.
    """
    max_items_tracked = 20 * k
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {2 * k}) AS top"
    return (
        features.with_tokens(texts)
        .selectExpr("*", f"spark_partition_id() DIV {SKETCHES_PER_MERGE} AS _merge")
        .selectExpr(key, "_merge", "explode(tokens) AS token")
        .groupBy(key, "_merge")
        .agg(
            count("*").alias("n_tokens"),
            expr(f"approx_top_k_accumulate(token, {max_items_tracked}) AS sketch"),
        )
        .groupBy(key)
        .agg(F.sum("n_tokens").alias("total_tokens"), expr(top_k_sql))
        .selectExpr(key, "inline(top) AS (token, occurrences)", "total_tokens")
        .filter(f"occurrences * {k} >= total_tokens")
    )
