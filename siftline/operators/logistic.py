"""Logistic regression numerics for cases Spark ML lacks: regularisation toward a prior, and per-group training."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

HISTORY = 10
MAX_BACKTRACKS = 40
ARMIJO_TOLERANCE = 1e-4
QUANTIZATION_STEP = 2.0**-30


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -margin))


class Examples(NamedTuple):
    """Labelled examples in sparse COO format: one ``row``, ``column`` and ``value`` per non-zero entry."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    label: np.ndarray

    @classmethod
    def from_arrow(cls, batch: pa.Table | pa.RecordBatch) -> "Examples":
        """Build examples from the ``indices``, ``values`` and ``label`` columns."""
        lengths = np.asarray(pc.list_value_length(batch["indices"]))
        return cls(
            np.repeat(np.arange(len(lengths), dtype=np.int32), lengths),
            np.array(pc.list_flatten(batch["indices"])),
            np.array(pc.list_flatten(batch["values"])),
            np.array(batch["label"], dtype=float),
        )

    def margins(self, weights: np.ndarray, intercept: float) -> np.ndarray:
        return (
            np.bincount(self.row, self.value * weights[self.column], len(self.label))
            + intercept
        )

    def loss_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the row count, total logistic loss and its gradient as one vector that is additive over rows.

        The last element of ``weights`` is the intercept. Each row's terms are rounded to multiples of
        ``QUANTIZATION_STEP``, which sum exactly, so the sums and the fitted model don't depend on partitioning.
        """
        margins = self.margins(weights[:-1], weights[-1])
        residuals = (
            np.rint((sigmoid(margins) - self.label) / QUANTIZATION_STEP)
            * QUANTIZATION_STEP
        )
        loss = (
            np.rint(
                np.logaddexp(0.0, np.where(self.label == 1, -margins, margins))
                / QUANTIZATION_STEP
            ).sum()
            * QUANTIZATION_STEP
        )
        coef_gradient = np.bincount(
            self.column, self.value * residuals[self.row], len(weights) - 1
        )
        return np.concatenate(
            [[len(self.label), loss], coef_gradient, [residuals.sum()]]
        )


class Search:
    """An optimiser for the mean logistic loss plus ``penalty / 2`` times the squared distance to ``start``.

    Uses L-BFGS (Liu and Nocedal, 1989) with a backtracking line search and never accesses the data itself:
    the caller evaluates ``loss_sums`` at ``trial_weights`` and passes the result to ``advance``. Features
    are multiplied by ``scale``. The last element of a point is the intercept, which is not penalised.
    """

    def __init__(
        self,
        start: np.ndarray,
        scale: np.ndarray,
        penalty: float,
        max_iter: int,
        converged: Callable[[float, np.ndarray], bool],
    ):
        self.start = start
        self.scale = np.append(scale, 1.0)
        self.penalty = penalty
        self.converged = converged
        self.point = start
        self.value = np.inf
        self.gradient = np.zeros(len(start))
        self.step = np.zeros(len(start))
        self.steps_left = max_iter
        self.backtracks = 0
        self.history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
            maxlen=HISTORY
        )
        self.done = False

    def weights(self) -> np.ndarray:
        """Return the best point so far, as weights for the unscaled features."""
        return self.point * self.scale

    def trial_weights(self) -> np.ndarray:
        return (self.point + self.step) * self.scale

    def advance(self, sums: np.ndarray) -> None:
        """Accept the trial point if it satisfies the Armijo condition; otherwise backtrack to a shorter step."""
        offset = np.append((self.point + self.step - self.start)[:-1], 0.0)
        objective = sums[1] / sums[0] + self.penalty / 2 * _dot(offset, offset)
        slope = _dot(self.gradient, self.step)
        if objective > self.value + ARMIJO_TOLERANCE * slope:
            shrink_factor = -slope / (2 * (objective - self.value - slope))
            self.step, self.backtracks = (
                self.step * min(max(shrink_factor, 0.1), 0.5),
                self.backtracks + 1,
            )
            self.done = self.backtracks == MAX_BACKTRACKS
            return
        gradient = sums[2:] / sums[0] * self.scale + self.penalty * offset
        if (
            curvature := _dot(self.step, gradient_delta := gradient - self.gradient)
        ) > 0:
            self.history.append((self.step, gradient_delta, curvature))
        self.point, self.value, self.gradient = (
            self.point + self.step,
            objective,
            gradient,
        )
        self.done = bool(self.steps_left == 0 or self.converged(objective, gradient))
        self.step, self.steps_left, self.backtracks = (
            self._direction(),
            self.steps_left - 1,
            0,
        )

    def run(self, compute_loss_sums: Callable[[np.ndarray], np.ndarray]) -> "Search":
        while not self.done:
            self.advance(compute_loss_sums(self.trial_weights()))
        return self

    def _direction(self) -> np.ndarray:
        direction, alphas = -self.gradient, []
        for step, gradient_delta, curvature in reversed(self.history):
            alphas.append(_dot(step, direction) / curvature)
            direction = direction - alphas[-1] * gradient_delta
        if self.history:
            _, gradient_delta, curvature = self.history[-1]
            direction *= curvature / _dot(gradient_delta, gradient_delta)
        for (step, gradient_delta, curvature), alpha in zip(
            self.history, reversed(alphas)
        ):
            direction += (alpha - _dot(gradient_delta, direction) / curvature) * step
        return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    # Avoid BLAS, whose threads would compete with the other tasks on the executor.
    return float(np.einsum("i,i", left, right))
