"""Platt scaling for any number of groups of any size.

Each pass aggregates a group into a bounded histogram and fits it in a single task. Bins are narrow in both
the input log-odds and the current fit's output, and store their mean and variance, so the histogram loss
approximates the exact loss near that fit. Iteration stops when no group's fit improves, usually after two passes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, stddev_pop

from siftline.operators.logistic import sigmoid
from siftline.operators.skew import lookup_join
from siftline.sources.scratch import stage, stage_with_counts

PROB_EPSILON = 1e-6
BINS_PER_UNIT = 128
RELATIVE_TOLERANCE = 1e-7
MAX_PASSES = 20
MAX_NEWTON_STEPS = 100

_FIT_FIELDS = "n_spam bigint, n_wanted bigint, slope double, intercept double, loss double, settled boolean"


def _cross_entropy(
    margin: np.ndarray, target: np.ndarray, weights: np.ndarray
) -> float:
    return float((weights * (np.logaddexp(0.0, margin) - target * margin)).sum())


def _fit_sigmoid(
    x: np.ndarray, target: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept using damped Newton steps on the standardised input."""
    mean = (weights * x).sum()
    std = np.sqrt((weights * (x - mean) ** 2).sum())
    design = np.stack([(x - mean) / std, np.ones_like(x)])
    params = np.zeros(2)
    for _ in range(MAX_NEWTON_STEPS):
        probs = sigmoid(params @ design)
        loss = _cross_entropy(params @ design, target, weights)
        gradient = design @ (weights * (probs - target))
        step = np.linalg.lstsq(
            design * (weights * probs * (1 - probs)) @ design.T, gradient
        )[0]
        if gradient @ step <= RELATIVE_TOLERANCE**2 * loss:
            break
        while _cross_entropy((params - step) @ design, target, weights) > loss:
            step /= 2
        params -= step
    return params[0] / std, params[1] - params[0] * mean / std


def _refit(key: tuple, cells: pa.Table) -> pa.Table:
    """Refit a group on its histogram. If the loss doesn't improve, return the current fit with its exact loss."""
    columns = {name: np.asarray(cells[name]) for name in cells.column_names}
    n, is_spam = columns["n"], columns["label"] == 1
    n_spam = n[is_spam].sum()
    n_wanted = n[~is_spam].sum()
    target = np.where(is_spam, (n_spam + 1) / (n_spam + 2), 1 / (n_wanted + 2))
    slope = columns["slope"][0]
    intercept = columns["intercept"][0]
    converged = True
    loss = (
        (columns["softplus"] - target * n * (slope * columns["mean"] + intercept)).sum()
    ) / n.sum()
    can_fit = bool(n_spam and n_wanted and columns["low"].min() < columns["high"].max())
    if can_fit:
        x = np.concatenate(
            [
                columns["mean"] - columns["deviation"],
                columns["mean"] + columns["deviation"],
            ]
        )
        loss_args = np.tile(target, 2), np.tile(n, 2) / (2 * n.sum())
        best = _fit_sigmoid(x, *loss_args)
        gain = _cross_entropy(slope * x + intercept, *loss_args) - _cross_entropy(
            best[0] * x + best[1], *loss_args
        )
        if gain > RELATIVE_TOLERANCE * loss:
            (slope, intercept), converged = best, False
    row = {
        "n_spam": n_spam,
        "n_wanted": n_wanted,
        "slope": slope,
        "intercept": intercept,
        "loss": loss,
    }
    return pa.Table.from_pylist(
        [{"out_key": key[0].as_py(), **row, "settled": converged}]
    ).slice(0, int(can_fit))


def _build_histograms(df: DataFrame) -> DataFrame:
    return (
        df.selectExpr("*", "slope * x + intercept AS z")
        .selectExpr(
            "*",
            f"floor(x * {BINS_PER_UNIT}) AS x_cell",
            f"floor(asinh(z) * {BINS_PER_UNIT}) AS z_cell",
        )
        .groupBy("out_key", "slope", "intercept", "label", "x_cell", "z_cell")
        .agg(
            count("*").alias("n"),
            avg("x").alias("mean"),
            stddev_pop("x").alias("deviation"),
            F.min("x").alias("low"),
            F.max("x").alias("high"),
            expr("sum(greatest(z, 0) + log1p(exp(-abs(z)))) AS softplus"),
        )
    )


def fit_calibrations(predictions: DataFrame) -> DataFrame:
    """Fit a sigmoid per ``out_key`` that predicts the smoothed ``label`` from the log-odds of ``prob``.

    Groups with only one class or one distinct score are omitted.
    """
    clipped = f"least(greatest(prob, {PROB_EPSILON}D), 1 - {PROB_EPSILON}D)"
    logits = stage(
        predictions.selectExpr(
            "out_key", "label", f"ln({clipped} / (1 - {clipped})) AS x"
        )
    )
    with_fits = logits.selectExpr("*", "1D AS slope", "0D AS intercept")
    for _ in range(MAX_PASSES):
        refitted = (
            _build_histograms(with_fits)
            .groupBy("out_key")
            .applyInArrow(_refit, f"out_key string, {_FIT_FIELDS}")
        )
        fits, counts = stage_with_counts(refitted, moved="NOT settled")
        if not counts["moved"]:
            return fits.drop("settled")
        with_fits = lookup_join(
            logits, fits.select("out_key", "slope", "intercept"), "out_key"
        )
    raise ArithmeticError(f"Calibration did not settle in {MAX_PASSES} passes")
