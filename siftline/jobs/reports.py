"""Rounding precision and timing utilities for job reports."""

import time

METRIC_DECIMALS = 4
SECOND_DECIMALS = 3


class Stopwatch:
    """Measures elapsed time since construction."""

    def __init__(self):
        self._started = time.perf_counter()

    def seconds(self) -> float:
        return round(time.perf_counter() - self._started, SECOND_DECIMALS)
