"""Deterministic train/test splits based on each row's key, independent of partitioning and row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from siftline.errors import InvalidInput
from siftline.functions.numeric import deterministic_uniform
from siftline.operators.skew import number_duplicates

SEED = 42
LIST_TEST_FRACTION = 0.2
FILE_TEST_FRACTION = 0.25
MIN_TRAINING_ROWS = 10


def _validate_test_fraction(test_fraction: float) -> float:
    if not 0 <= test_fraction < 1:
        raise InvalidInput(f"The test share must be in [0, 1), got {test_fraction}")
    return test_fraction


def held_out(key_cols: Sequence[str], test_fraction: float, seed: int = SEED) -> Column:
    """Return whether the row identified by ``key_cols`` belongs to the test set."""
    return deterministic_uniform(key_cols, seed) < _validate_test_fraction(
        test_fraction
    )


def is_held_out_by_id(id_col: str, test_fraction: float, seed: int = SEED) -> Column:
    """Like ``held_out``, but based on the MD5 of ``id|seed`` so that other tools can reproduce the split."""
    hash_sql = (
        f"CAST(conv(left(md5(concat({id_col}, '|{int(seed)}')), 8), 16, 10) AS bigint)"
    )
    return expr(hash_sql) < _validate_test_fraction(test_fraction) * 2**32


def split_unkeyed(df: DataFrame, test_fraction: float, seed: int = SEED) -> DataFrame:
    """Add ``is_test`` to rows without a key. Duplicates are assigned independently to preserve the test fraction."""
    is_test = held_out([*df.columns, "copy_no"], test_fraction, seed)
    return number_duplicates(df).withColumn("is_test", is_test).drop("copy_no")


def assign_fold(key_cols: Sequence[str], num_folds: int, seed: int = SEED) -> Column:
    """Return the 0-based cross-validation fold for the rows identified by ``key_cols``."""
    return (deterministic_uniform(key_cols, seed) * num_folds).cast("int")
