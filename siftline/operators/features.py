"""Tokenisation, feature hashing and TF-IDF weighting. All per-row processing runs in the JVM."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import (
    IDF,
    ElementwiseProduct,
    HashingTF,
    IDFModel,
    RegexTokenizer,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    explode,
    expr,
    regexp_replace,
    unwrap_udt,
)

from siftline.model import Recipe
from siftline.operators.fence import with_pushdown_barrier
from siftline.sources.scratch import stage

# Matches the space and U+0009 to U+000D, but not non-breaking or other Unicode spaces.
WHITESPACE = r"\s"
WHITESPACE_RUN = r"\s+"

_ALL_DOCS_BUCKET = -1


def collapse_whitespace(text_col: str) -> Column:
    """Replace each run of whitespace with a single space, without trimming."""
    # The pattern skips single spaces, which saves a replacement for nearly every word.
    return regexp_replace(text_col, r"\s{2,}|[\t-\r]", " ")


def tokenizer(collapse: bool, output_col: str = "tokens") -> RegexTokenizer:
    pattern = WHITESPACE_RUN if collapse else WHITESPACE
    return RegexTokenizer(
        inputCol="text", outputCol=output_col, pattern=pattern, minTokenLength=0
    )


def make_hashing_tf(
    num_features: int, tokens_col: str = "tokens", output_col: str = "tf"
) -> HashingTF:
    """Create a ``HashingTF`` that buckets tokens by MurmurHash3 x86_32 (UTF-8, seed 42) modulo ``num_features``."""
    return HashingTF(
        inputCol=tokens_col, outputCol=output_col, numFeatures=num_features
    )


def with_tokens(
    df: DataFrame, collapse: bool = True, output_col: str = "tokens"
) -> DataFrame:
    """Lowercase ``text``, which must be non-null, and split it on whitespace.

    Only trailing empty tokens are dropped, and an empty string produces one empty token.
    """
    return tokenizer(collapse, output_col).transform(df)


def vectorize(df: DataFrame, recipe: Recipe) -> DataFrame:
    """Replace ``text`` with ``tf``, a sparse vector of term counts."""
    tokenized_df = with_tokens(df, recipe.collapse_whitespace)
    return (
        make_hashing_tf(recipe.num_features)
        .transform(tokenized_df)
        .drop("text", "tokens")
    )


def tokens_column(recipe: Recipe) -> str:
    """Return the name of the tokens column that ``with_vectors_for`` adds for a recipe."""
    return "tokens" if recipe.collapse_whitespace else "raw_tokens"


def with_vectors_for(
    df: DataFrame, recipes: Mapping[str, Recipe]
) -> tuple[DataFrame, dict[str, str]]:
    """Tokenise and hash ``text`` once per distinct setting; return the result and each recipe's vector column."""
    vector_cols, added_cols = {}, set()
    for name, recipe in recipes.items():
        tokens_col = tokens_column(recipe)
        vector_cols[name] = vector_col = f"{tokens_col}_{recipe.num_features}"
        if tokens_col not in added_cols:
            df = with_tokens(df, recipe.collapse_whitespace, tokens_col)
        if vector_col not in added_cols:
            df = make_hashing_tf(recipe.num_features, tokens_col, vector_col).transform(
                df
            )
        added_cols |= {tokens_col, vector_col}
    return df, vector_cols


def sparse_indices(vector_col: str = "tf") -> Column:
    """Return the indices (hash buckets) of a sparse vector, in ascending order."""
    return unwrap_udt(vector_col)["indices"]


def sparse_values(vector_col: str = "tf") -> Column:
    """Return the values of a sparse vector, aligned with ``sparse_indices``."""
    return unwrap_udt(vector_col)["values"]


def with_dot_product(
    df: DataFrame, vector_col: str, weights: np.ndarray, output_col: str
) -> DataFrame:
    """Add the dot product of a sparse vector column with fixed weights, without a join or a shuffle.

    Terms are summed in bucket order, so equal vectors give bitwise-identical results.
    """
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(weights), inputCol=vector_col, outputCol="_terms"
    )
    # The sum is interpreted; the barrier keeps the upstream operators in whole-stage codegen.
    products = with_pushdown_barrier(
        scaler.transform(df).withColumn("_terms", sparse_values("_terms")), "_terms"
    )
    sum_expr = f"aggregate(_terms, 0D, (total, term) -> total + term) AS {output_col}"
    return with_pushdown_barrier(
        products.selectExpr("* EXCEPT (_terms)", sum_expr), output_col
    )


def with_token_vector(
    df: DataFrame, num_features: int, output_col: str = "tf"
) -> DataFrame:
    """Add a one-hot vector for each row's ``token``."""
    return (
        make_hashing_tf(num_features, "_alone", output_col)
        .transform(df.withColumn("_alone", array("token")))
        .drop("_alone")
    )


def with_bucket(
    df: DataFrame, num_features: int, output_col: str = "bucket"
) -> DataFrame:
    """Add the hash bucket of each row's ``token``."""
    return (
        with_token_vector(df, num_features, "_hot")
        .withColumn(output_col, sparse_indices("_hot")[0])
        .drop("_hot")
    )


def fit_idf(vectors: DataFrame) -> IDFModel:
    """Fit an IDF model that transforms ``tf`` into TF-IDF ``features``."""
    return IDF(inputCol="tf", outputCol="features").fit(vectors)


def document_frequencies(
    vectors: DataFrame, known_freqs: DataFrame | None = None, known_docs: int = 0
) -> DataFrame:
    """Compute ``(bucket, doc_freq, num_docs, idf)`` for each bucket that occurs in ``tf``.

    Frequencies are additive, so ``known_docs`` earlier documents can be included without their text by
    passing their ``(bucket, doc_freq)`` counts as ``known_freqs``.
    """
    buckets = explode(array_append(sparse_indices(), _ALL_DOCS_BUCKET))
    occurrences = vectors.select(buckets.alias("bucket"), expr("1L AS doc_freq"))
    if known_freqs is not None:
        occurrences = occurrences.unionByName(known_freqs.select("bucket", "doc_freq"))
    counts = stage(
        occurrences.groupBy("bucket").agg(F.sum("doc_freq").alias("doc_freq"))
    )
    num_new_docs = (
        counts.filter(f"bucket = {_ALL_DOCS_BUCKET}")
        .agg(expr("coalesce(sum(doc_freq), 0)"))
        .scalar()
    )
    return (
        counts.filter(f"bucket <> {_ALL_DOCS_BUCKET}")
        .withColumn("num_docs", num_new_docs + known_docs)
        .selectExpr("*", "ln((num_docs + 1) / (doc_freq + 1)) AS idf")
    )


def tfidf_table(vectors: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one ``(bucket, tf, weight)`` row per document and non-zero bucket. Reads the vectors twice."""
    tfidf_df = (
        vectors.withColumn("features", col("tf"))
        if vectors.isEmpty()
        else fit_idf(vectors).transform(vectors)
    )
    arrays_df = tfidf_df.select(
        *key_cols,
        sparse_indices().alias("bucket"),
        sparse_values().cast("array<int>").alias("tf"),
        sparse_values("features").alias("weight"),
    )
    return arrays_df.selectExpr(*key_cols, "inline(arrays_zip(bucket, tf, weight))")
