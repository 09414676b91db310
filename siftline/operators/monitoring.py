"""Monitoring of stored predictions without ground truth: drift, label flips and score distributions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, percentile_approx

from siftline.functions.numeric import probability_bin
from siftline.functions.utc import utc_month, utc_week
from siftline.operators.metrics import IS_PROBABILITY
from siftline.operators.ordered import reduce_ordered


def compute_weekly_drift(predictions: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the population stability index of scores per list and UTC week against the previous week with data.

    Bin counts are smoothed by adding 0.5, so that an empty bin doesn't make the index infinite.
    """
    shares_sql = ", ".join(
        f"(count_if(bin = {i}) + 0.5D) / (count(*) + {num_bins / 2}D)"
        for i in range(num_bins)
    )
    psi_sql = " + ".join(
        f"(shares[{i}] - earlier[{i}]) * ln(shares[{i}] / earlier[{i}])"
        for i in range(num_bins)
    )
    return (
        predictions.filter(IS_PROBABILITY)
        .withColumn("bin", probability_bin("prob", num_bins))
        .groupBy("out_key", utc_week("ts").alias("week_start"))
        .agg(
            count("*").alias("n"),
            expr("count_if(pred = 1) / count(*) AS spam_share"),
            expr(f"array({shares_sql}) AS shares"),
        )
        .selectExpr(
            "*",
            "lag(shares) OVER (PARTITION BY out_key ORDER BY week_start) AS earlier",
        )
        .selectExpr("out_key", "week_start", "n", "spam_share", f"{psi_sql} AS psi")
    )


def find_label_flips(predictions: DataFrame) -> DataFrame:
    """Find ids whose successive ``pred`` values in a list differ, with the flip count and last flip position."""

    def add_boundary_flips(window: str) -> dict[str, str]:
        is_flip = f"lag(last_pred) OVER ({window}) <> first_pred"
        return {
            "n_flips": f"n_flips + if({is_flip}, 1, 0)",
            "last_flip_pos": f"coalesce(last_flip_pos, if({is_flip}, first_pos, NULL))",
        }

    merge_exprs = {
        "n_scored": "sum(n_scored)",
        "n_flips": "sum(n_flips)",
        "first_pred": "min_by(first_pred, first_pos)",
        "last_pred": "max_by(last_pred, first_pos)",
        "last_flip_pos": "max(last_flip_pos)",
        "first_pos": "min(first_pos)",
    }
    initial_segments = predictions.selectExpr(
        *(
            "out_key",
            "id",
            "pos AS first_pos",
            "pred AS first_pred",
            "pred AS last_pred",
        ),
        *("1L AS n_scored", "0L AS n_flips", "CAST(NULL AS bigint) AS last_flip_pos"),
    )
    return (
        reduce_ordered(
            initial_segments,
            ["out_key", "id"],
            "first_pos",
            add_boundary_flips,
            merge_exprs,
        )
        .filter("n_flips > 0")
        .drop("first_pos")
    )


def compute_monthly_quantiles(
    predictions: DataFrame, quantiles: Mapping[str, float], accuracy: int = 10_000
) -> DataFrame:
    """Compute named score quantiles per list and UTC month, with a rank error of at most ``1 / accuracy``."""
    approx_quantiles = percentile_approx("prob", list(quantiles.values()), accuracy)
    return (
        predictions.filter(IS_PROBABILITY)
        .groupBy("out_key", utc_month("ts").alias("month_start"))
        .agg(count("*").alias("n"), approx_quantiles.alias("quantiles"))
        .selectExpr(
            "out_key",
            "month_start",
            "n",
            *(f"quantiles[{i}] AS {name}" for i, name in enumerate(quantiles)),
        )
    )
