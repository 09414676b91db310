"""A quality classifier trained on pairwise preferences with the Bradley-Terry model.

A document's strength is a weighted sum of its text features, and one document is preferred to another with
probability sigmoid(difference in strength). The weights therefore minimise a logistic loss on the feature differences
of preferred and rejected documents. The model only gives a ranking; the cutoff is a corpus-wide strength quantile.
"""

from math import log

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    expr,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    when,
    xxhash64,
)

from siftline.errors import InvalidInput
from siftline.llm.frames import materialize
from siftline.llm.labels import clean_labels
from siftline.llm.quality_features import FEATURES, quality_features
from siftline.llm.texts import sanitize_text
from siftline.sources.scratch import frees_scratch

MAX_PAIRS = 100_000
OPPONENTS_PER_DOC = 4
L2_PENALTY = 1.0
# Strengths are clipped and binned to bound the size of their histogram.
MAX_STRENGTH = 100
BINS_PER_UNIT = 100

_HAS_WORDS = f"features[{FEATURES.index('log_words')}] > 0"


def extract_features(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id`` and ``features`` for every row. This is the only pass over the texts."""
    return materialize(
        docs.select("doc_id", quality_features(sanitize_text()).alias("features"))
    )


def preferences_from_labels(
    labels: DataFrame, opponents: int = OPPONENTS_PER_DOC
) -> DataFrame:
    """Sample preference pairs of ``winner_id`` (``label`` 1) and ``loser_id`` (``label`` 0).

    Each round hashes the ids into buckets and pairs each document with one of the opposite class in its bucket, so
    the pair count is linear in the label count. Returns no pairs if only one class is present.
    """
    labels = materialize(clean_labels(labels))
    minority_count = min(
        labels.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    )
    bucketed = labels.selectExpr(
        "*", f"explode(sequence(1, {int(opponents)})) AS round"
    ).withColumn(
        "seat", pmod(xxhash64("round", "doc_id"), lit(max(1, minority_count // 2)))
    )
    bucket_opponents = bucketed.groupBy(
        "round", "seat", (1 - col("label")).alias("label")
    ).agg(min_by("doc_id", xxhash64("doc_id", "round")).alias("opponent"))
    return bucketed.join(bucket_opponents, ["round", "seat", "label"]).selectExpr(
        "if(label = 1, doc_id, opponent) AS winner_id",
        "if(label = 1, opponent, doc_id) AS loser_id",
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _fit_pairwise_logistic(
    differences: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise the L2-regularised logistic loss with damped Newton steps, treating every row as a positive example."""

    def loss(weights: np.ndarray) -> float:
        return (
            counts @ np.logaddexp(0, -differences @ weights)
            + penalty * weights @ weights / 2
        )

    weights = np.zeros(differences.shape[1])
    for _ in range(100):
        residuals = _sigmoid(-differences @ weights)
        gradient = penalty * weights - (counts * residuals) @ differences
        hessian = (
            differences.T * (counts * residuals * (1 - residuals))
        ) @ differences + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        if gradient @ step < 1e-10 * (1 + current_loss):
            break
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


def fit_weights(
    doc_features: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> list[float]:
    """Fit one weight per feature on a hash-based sample of up to ``max_pairs`` (``winner_id``, ``loser_id``) pairs.

    Pairs with a null or unknown id or a text without words are ignored. If no pairs remain, all weights are 0.
    """
    sort_keys = [xxhash64("winner_id", "loser_id"), "winner_id", "loser_id"]
    pairs = (
        preferences.select("winner_id", "loser_id")
        .dropna()
        .orderBy(*sort_keys)
        .limit(max_pairs)
        .toArrow()
    )
    sampled_ids = doc_features.sparkSession.createDataFrame(pairs).selectExpr(
        "explode(array(winner_id, loser_id)) AS doc_id"
    )
    sampled_docs = (
        doc_features.filter(_HAS_WORDS)
        .join(broadcast(sampled_ids), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
    )
    features = (
        pc.list_flatten(sampled_docs["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    known_ids = sampled_docs["doc_id"].combine_chunks()
    winner_idx, loser_idx = (
        pc.index_in(ids, known_ids).fill_null(-1).to_numpy() for ids in pairs.columns
    )
    is_known = (winner_idx >= 0) & (loser_idx >= 0)
    differences = features[winner_idx[is_known]] - features[loser_idx[is_known]]

    # The lower bound on the scale prevents huge weights for features that are nearly constant in the sample.
    scale = np.maximum(
        np.sqrt((differences**2).sum(axis=0) / max(len(differences), 1)), 0.05
    )
    return (
        _fit_pairwise_logistic(
            differences / scale, np.ones(len(differences)), L2_PENALTY
        )
        / scale
    ).tolist()


def _strength(weights: list[float]) -> Column:
    """Compute the clipped weighted sum of the features. Texts without words get the minimum strength."""
    weighted_sum = sum(col("features")[i] * weight for i, weight in enumerate(weights))
    return greatest(
        when(expr(_HAS_WORDS), least(weighted_sum, lit(MAX_STRENGTH))),
        lit(-MAX_STRENGTH),
    )


def _strength_histogram(
    doc_features: DataFrame, weights: list[float], *keys: str
) -> list[np.ndarray]:
    """Return arrays of midpoints, grouping keys and row counts for the non-empty strength bins, in ascending order."""
    midpoint = (floor(_strength(weights) * BINS_PER_UNIT) + 0.5) / BINS_PER_UNIT
    histogram = doc_features.groupBy(midpoint.alias("middle"), *keys).count().toArrow()
    return [
        column.to_numpy()
        for column in histogram.sort_by(
            [(key, "ascending") for key in ("middle", *keys)]
        ).columns
    ]


def estimate_low_quality_fraction(
    doc_features: DataFrame, weights: list[float], labels: DataFrame
) -> float:
    """Estimate the fraction of all documents that would be labelled 0, by logistic regression of label on strength."""
    labelled = doc_features.filter(_HAS_WORDS).join(clean_labels(labels), "doc_id")
    strengths, bin_labels, counts = _strength_histogram(labelled, weights, "label")
    if not len(counts):
        return 0.0
    signed_features = np.stack([strengths, np.ones(len(strengths))], axis=1) * (
        2 * bin_labels[:, None] - 1
    )
    slope, intercept = _fit_pairwise_logistic(signed_features, counts, penalty=1e-2)
    strengths, counts = _strength_histogram(doc_features, weights)
    return float(np.average(_sigmoid(-slope * strengths - intercept), weights=counts))


def strength_quantile(
    doc_features: DataFrame, weights: list[float], fraction: float
) -> float:
    """Return a strength between two bins with ``fraction`` of all documents below it, as closely as ties allow."""
    strengths, counts = _strength_histogram(doc_features, weights)
    cumulative_counts = np.concatenate([[0], np.cumsum(counts)])
    idx = np.abs(cumulative_counts - fraction * cumulative_counts[-1]).argmin()
    return float(
        np.concatenate([[-MAX_STRENGTH - 1], strengths, [MAX_STRENGTH + 1]])[
            idx : idx + 2
        ].mean()
    )


def rank(
    doc_features: DataFrame,
    weights: list[float],
    reject_share: float,
    pass_mark: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``strength``, ``score`` and ``kept`` per row, rejecting the bottom ``reject_share``.

    ``score`` is the probability of being preferred to a document at the cutoff, with the odds shifted so that the
    cutoff scores ``pass_mark``. Identical texts and duplicate rows always get the same result. Null and empty texts
    get the minimum strength and a score of 0.
    """
    if not (0 <= reject_share <= 1 and 0 < pass_mark < 1):
        raise InvalidInput(
            f"reject_share and pass_mark must lie between 0 and 1, got {reject_share} and {pass_mark}"
        )
    shift = log(pass_mark / (1 - pass_mark)) - strength_quantile(
        doc_features, weights, reject_share
    )
    score = when(
        col("strength") > -MAX_STRENGTH, 1 / (1 + exp(-col("strength") - shift))
    ).otherwise(0.0)
    scored = doc_features.select(
        "doc_id", _strength(weights).alias("strength")
    ).withColumn("score", score)
    return scored.withColumn("kept", col("score") >= pass_mark)


@frees_scratch
def rank_by_labels(
    docs: DataFrame,
    labels: DataFrame,
    pass_mark: float = 0.5,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Rank all documents using preferences derived from 0/1 labels, rejecting the estimated low-quality fraction."""
    doc_features = extract_features(docs)
    weights = fit_weights(doc_features, preferences_from_labels(labels), max_pairs)
    return rank(
        doc_features,
        weights,
        estimate_low_quality_fraction(doc_features, weights, labels),
        pass_mark,
    )
