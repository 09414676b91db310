"""Confidence intervals for evaluation metrics using the Poisson bootstrap.

Each resample gives every row a Poisson(1) weight, which needs no coordination between tasks. Scores are
sorted once; each task then aggregates its range partition for all resamples together, and only those
per-resample sums are shuffled. Draws depend on the data and the seed, not on the partitioning.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from siftline.operators.metrics import (
    CLASS_CONDITIONS,
    METRICS,
    CONFUSION_CONDITIONS,
    add_earlier_wins,
    count_by_score,
)
from siftline.operators.ordered import build_window_sql

SCORES_PER_STEP = 512

_DRAW_BITS = 16
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(2**_DRAW_BITS) + 0.5) / 2**_DRAW_BITS
).astype(np.uint8)
_CONFUSION_CELLS = {
    "n_spam": ("tp", "fn", "other_spam"),
    "n_wanted": ("tn", "fp", "other_wanted"),
}
_SUM_COLUMNS = (*CLASS_CONDITIONS, *CONFUSION_CONDITIONS, "wins")


def _splitmix64_bits(state: np.ndarray) -> np.ndarray:
    """Return the top ``_DRAW_BITS`` bits of the SplitMix64 output function."""
    state = (state ^ (state >> 30)) * 0xBF58476D1CE4E5B9
    return ((state ^ (state >> 27)) * 0x94D049BB133111EB) >> (64 - _DRAW_BITS)


def _resample_counts(
    counts: np.ndarray, seeds: np.ndarray, n_resamples: int
) -> np.ndarray:
    """Return one row per positive count: the original count, then one Poisson(count) draw per resample."""
    seed_offsets = np.arange(1 + n_resamples, dtype=np.uint64) * 0x9E3779B97F4A7C15
    draws = _POISSON_LOOKUP[_splitmix64_bits(seeds[:, None] + seed_offsets)].astype(
        float
    )
    for i in np.flatnonzero(counts > 1):
        draws[i] = np.random.default_rng(seeds[i]).poisson(counts[i], 1 + n_resamples)
    draws[:, 0] = counts
    return draws


def _accumulate_scores(
    sums: dict[str, np.ndarray], scores: pa.RecordBatch, n_resamples: int
) -> None:
    """Update the per-resample sums in place. Scores must be ascending and greater than all previous scores."""
    seeds = np.asarray(scores["seed"]).view(np.uint64)
    class_counts = {
        label: np.zeros((scores.num_rows, 1 + n_resamples))
        for label in _CONFUSION_CELLS
    }
    for label, cells in _CONFUSION_CELLS.items():
        for cell in cells:
            counts = np.asarray(scores[cell])
            seeds = seeds + np.uint64(1)
            draws = _resample_counts(counts[counts > 0], seeds[counts > 0], n_resamples)
            class_counts[label][counts > 0] += draws
            sums[cell] += draws.sum(axis=0)
    n_spam = class_counts["n_spam"]
    n_wanted = class_counts["n_wanted"]
    sums["wins"] += (
        n_spam * (sums["n_wanted"] + n_wanted.cumsum(axis=0) - n_wanted / 2)
    ).sum(axis=0)
    for label, draws in class_counts.items():
        sums[label] += draws.sum(axis=0)


def _reduce_range(
    batches: Iterator[pa.RecordBatch], n_resamples: int
) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(lambda: np.zeros(1 + n_resamples))
    min_score = None
    for batch in batches:
        min_score = batch["score"][0].as_py() if min_score is None else min_score
        for start in range(0, batch.num_rows, SCORES_PER_STEP):
            _accumulate_scores(sums, batch.slice(start, SCORES_PER_STEP), n_resamples)
    if min_score is not None:
        key_columns = {
            "resample": np.arange(1 + n_resamples),
            "score": [min_score] * (1 + n_resamples),
        }
        yield pa.record_batch(key_columns | {name: sums[name] for name in _SUM_COLUMNS})


def bootstrap_intervals(
    predictions: DataFrame, n_resamples: int = 200, level: float = 0.95, seed: int = 42
) -> DataFrame:
    """Compute ``(metric, estimate, low, high)`` from ``label``, ``pred`` and ``prob``. Empty for single-class input."""
    scores = count_by_score(predictions, [], "prob").selectExpr(
        "score",
        *CONFUSION_CONDITIONS,
        "n_spam - tp - fn AS other_spam",
        "n_wanted - tn - fp AS other_wanted",
        f"xxhash64({int(seed)}L, score) AS seed",
    )
    schema = "resample bigint, score double, " + ", ".join(
        f"{name} double" for name in _SUM_COLUMNS
    )
    tail_prob = (1 - level) / 2
    return (
        scores.orderBy("score")
        .mapInArrow(lambda batches: _reduce_range(batches, n_resamples), schema)
        .withColumn(
            "wins",
            expr(add_earlier_wins(build_window_sql(["resample"], ["score"]))["wins"]),
        )
        .groupBy("resample")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .filter("n_spam > 0 AND n_wanted > 0")
        .selectExpr(
            "resample", *(f"{formula} AS {name}" for name, formula in METRICS.items())
        )
        .unpivot("resample", list(METRICS), "metric", "value")
        .groupBy("metric")
        .agg(
            expr("max(value) FILTER (WHERE resample = 0) AS estimate"),
            expr(f"percentile(value, {tail_prob}D) FILTER (WHERE resample > 0) AS low"),
            expr(
                f"percentile(value, {1 - tail_prob}D) FILTER (WHERE resample > 0) AS high"
            ),
        )
    )
