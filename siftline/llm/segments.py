"""Find the high-scoring segments of a sequence and estimate their statistical significance."""

from collections.abc import Sequence
from math import exp, lgamma, log
from typing import NamedTuple


class Segment(NamedTuple):
    """A half-open range of items, ``[start, end)``, and the sum of their scores."""

    start: int
    end: int
    score: float


def maximal_segments(
    positions: Sequence[int], prefix_sums: Sequence[float], scores: Sequence[float]
) -> list[Segment]:
    """Find all maximal-scoring segments in linear time (Ruzzo and Tompa, 1999).

    The inputs cover only the items with a positive score: their positions, the exclusive prefix sums of all scores
    at those positions, and their own scores.
    """
    # Each candidate holds start, end, the prefix sums at both, and the index of the nearest one with a lower start sum.
    candidates: list[tuple[int, int, float, float, int]] = []
    for position, start_sum, score in zip(positions, prefix_sums, scores):
        start, end_sum, prev_idx = position, start_sum + score, len(candidates) - 1
        while True:
            while prev_idx >= 0 and candidates[prev_idx][2] >= start_sum:
                prev_idx = candidates[prev_idx][4]
            if prev_idx < 0 or candidates[prev_idx][3] >= end_sum:
                break
            merge_idx = prev_idx
            start, _, start_sum, _, prev_idx = candidates[merge_idx]
            del candidates[merge_idx:]
        candidates.append((start, position + 1, start_sum, end_sum, prev_idx))
    return [
        Segment(start, end, end_sum - start_sum)
        for start, end, start_sum, end_sum, _ in candidates
    ]


class ExtremeValues(NamedTuple):
    """The null distribution of segment scores (Karlin and Altschul, 1990).

    Among n items, ``n * rate * exp(-decay * (score - floor))`` segments are expected to reach a given score, so
    the maximum score follows a Gumbel distribution.
    """

    rate: float
    decay: float
    floor: float

    @classmethod
    def fit(
        cls, n_items: int, n_segments: int, total_excess: float, floor: float
    ) -> "ExtremeValues":
        """Fit from the number of background segments among ``n_items`` and their total score excess over ``floor``.

        Smooths with one pseudo-segment of excess 1, which matches the theoretical decay for log-odds scores.
        """
        return cls(
            (n_segments + 1) / (n_items + 1),
            (n_segments + 1) / (total_excess + 1),
            floor,
        )

    def surprise(self, score: float, n_items: int) -> float:
        """Return the negative log of the E-value, the number of segments expected to reach ``score`` by chance."""
        return self.decay * (score - self.floor) - log(self.rate * n_items)


def combined_p_value(normalized_scores: Sequence[float]) -> float:
    """Return the combined p-value of segments given their ``ExtremeValues.surprise`` scores, or 1 if there are none.

    Tests the top r scores by the tail probability of their sum (Karlin and Altschul, 1993), with a multiple-testing
    correction of 2^r for the choice of r.
    """
    min_log_p, total = 0.0, 0.0
    for r, score in enumerate(
        sorted((value for value in normalized_scores if value > 0), reverse=True), 1
    ):
        total += score
        adjusted = total + lgamma(r + 1)
        min_log_p = min(
            min_log_p,
            -adjusted
            + (r - 1) * log(adjusted + r)
            - lgamma(r + 1)
            - lgamma(r)
            + r * log(2),
        )
    return exp(min_log_p)
