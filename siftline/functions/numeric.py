"""Numeric expressions. Arguments are column names or SQL expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def sigmoid(margin: str) -> Column:
    """Apply the logistic function. Saturates at 0 and 1 instead of producing NaN."""
    return expr(f"1 / (1 + exp(-({margin})))")


def deterministic_uniform(key_cols: Sequence[str], seed: int) -> Column:
    """Return a pseudorandom number in [0, 1) determined only by the key columns and seed."""
    return expr(
        f"shiftrightunsigned(xxhash64({int(seed)}L, {', '.join(key_cols)}), 11) / pow(2, 53)"
    )


def score_sort_key(score: str) -> Column:
    """Map a score to a monotonically non-decreasing integer key. Only nearly equal doubles collide.

    The key encodes the score's sign, exponent and leading 44 mantissa bits, so scores can be partitioned
    into buckets of bounded size without knowing their distribution.
    """
    exponent = f"least(greatest(floor(log2(abs({score}))), -1022), 1023)"
    mantissa = f"floor(least(abs({score}) / pow(2, {exponent}), 2) * pow(2, 44))"
    return expr(
        f"if({score} < 0, -1, 1) * (shiftleft({exponent} + 1022, 44) + {mantissa})"
    )


def probability_bin(prob: str, num_bins: int) -> Column:
    """Return the equal-width bin index for a probability. A value of 1 falls in the last bin."""
    return expr(f"CAST(least(floor({num_bins} * {prob}), {num_bins - 1}) AS int)")
