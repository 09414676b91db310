"""Train one model per group, for any number of groups of any size.

Input rows have the group key ``model_dir``, term counts ``tf``, a ``label``, ``is_test``, a uniform random
``draw`` from [0, 1), and ``n_shards``, the number of shards their group needs for each to fit in a task.
Every group uses the same optimiser; its size determines only where the sums over its rows are aggregated:

* Single-shard groups, the common case, are fitted within a task. A distributed fit would be mostly overhead.
* Multi-shard groups are trained together, one step per pass over their shards, so more groups add no jobs.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftline.model import Model, Recipe
from siftline.operators.fitting import with_arrays
from siftline.operators.logistic import Examples, Search
from siftline.session import run_concurrently
from siftline.sources.models import MODEL_SCHEMA, model_to_row
from siftline.sources.scratch import cached, drop_staged, stage, stage_with_counts
from siftline.sources.tables import choose_num_partitions

ENTRIES_PER_SHARD = 4_000_000
SHARDS_PER_BRANCH = 256
GRADIENT_TOLERANCE = 1e-6

_SHARD_KEY = ("model_dir", "shard", "task")
_SUMS_SCHEMA = "model_dir string, branch bigint, sums binary"
_PROGRESS_SCHEMA = (
    "model_dir string, n_shards bigint, state binary, weights binary, done boolean"
)


class GroupFits(NamedTuple):
    """The fitted ``models`` as rows of ``MODEL_SCHEMA``, and the test ``scores`` as ``(model_dir, label, z)``."""

    models: DataFrame
    scores: DataFrame


class _Fit(NamedTuple):
    """A group's training state: its document frequencies and the optimiser for its active buckets' weights."""

    counted: Model
    search: Search

    @classmethod
    def begin(cls, moments: np.ndarray, recipe: Recipe) -> "_Fit":
        """Initialise the state, standardising features as Spark ML does, which cancels any non-zero IDF."""
        n, (doc_freq, tf_sum, tf_sum_squares) = int(moments[0]), moments[1:].reshape(
            3, -1
        )
        base_model = Model.from_dense(
            recipe, n, doc_freq.astype(np.int64), np.zeros(len(doc_freq)), 0.0
        )
        variance = np.maximum(tf_sum_squares - tf_sum**2 / n, 0)[
            base_model.bucket
        ] / max(n - 1, 1)
        scale = np.divide(
            1,
            np.sqrt(variance),
            out=np.zeros(len(variance)),
            where=variance * base_model.idf > 0,
        )

        def has_converged(_: float, gradient: np.ndarray) -> bool:
            return np.sqrt(np.square(gradient).sum()) <= GRADIENT_TOLERANCE

        return cls(
            base_model,
            Search(
                np.zeros(len(scale) + 1),
                scale,
                recipe.penalty,
                recipe.max_iter,
                has_converged,
            ),
        )

    def model(self) -> Model:
        weights = self.search.weights()
        return self.counted.with_weights(self.counted.dense(weights[:-1]), weights[-1])


def _compute_moments(examples: Examples, recipe: Recipe) -> np.ndarray:
    """Return the row count, then per-bucket document frequencies, term count sums and sums of squares."""
    per_bucket = (
        np.bincount(examples.column, examples.value**power, recipe.num_features)
        for power in range(3)
    )
    return np.concatenate([[float(len(examples.label))], *per_bucket])


def _fit_in_tasks(rows: DataFrame, recipe: Recipe) -> GroupFits:
    def fit_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("draw")
        train, test = (
            Examples.from_arrow(group.filter(pc.field("is_test") == is_test))
            for is_test in (False, True)
        )
        state = _Fit.begin(_compute_moments(train, recipe), recipe)
        bucket_to_column = state.counted.dense(np.arange(len(state.counted.bucket)))
        state.search.run(
            train._replace(column=bucket_to_column[train.column]).loss_sums
        )
        model = state.model()
        return (
            model_to_row(model, group["model_dir"][0].as_py())
            .append_column("label", pa.array([test.label.astype(np.int32)]))
            .append_column(
                "z", pa.array([test.margins(model.weights(), model.intercept)])
            )
        )

    arrays_df = with_arrays(rows.select("model_dir", "label", "draw", "is_test", "tf"))
    groups = arrays_df.repartition(choose_num_partitions(rows), "model_dir").groupBy(
        "model_dir"
    )
    results = stage(
        groups.applyInArrow(
            fit_group, f"{MODEL_SCHEMA}, label array<int>, z array<double>"
        )
    )
    return GroupFits(
        results.drop("label", "z"),
        results.selectExpr("model_dir", "inline(arrays_zip(label, z))"),
    )


def _assign_shards_round_robin(rows: DataFrame, tasks: int) -> DataFrame:
    """Assign each group's shards to consecutive partitions. With so few, hash partitioning would cause skew."""
    task_expr = f"CAST(pmod(hash(model_dir) + shard, {tasks}) AS int) AS task"
    return rows.selectExpr("*", task_expr).repartitionById(tasks, "task")


def _visit_shards(
    shards: DataFrame, tasks: int, progress: DataFrame, visit: Callable, schema: str
) -> DataFrame:
    """Cogroup each shard with its group's weights and apply ``visit``, without reshuffling the shards.

    ``tasks`` is the shards' partition count. ``visit`` receives a shard's rows and a table with its group's
    row, if any. The weights are replicated in two steps, first to each ``branch`` of shards, so that no
    single task creates all the replicas for a large group.
    """
    start = f"branch * {SHARDS_PER_BRANCH}"
    replicated_weights = (
        progress.selectExpr("model_dir", "n_shards", "weights")
        .selectExpr(
            "*",
            f"explode(sequence(0L, (n_shards - 1) DIV {SHARDS_PER_BRANCH})) AS branch",
        )
        .repartition("model_dir", "branch")
        .selectExpr(
            "*",
            f"explode(sequence({start}, least({start} + {SHARDS_PER_BRANCH}, n_shards) - 1)) AS shard",
        )
    )
    weights_by_shard = _assign_shards_round_robin(replicated_weights, tasks).groupBy(
        *_SHARD_KEY
    )
    return (
        shards.groupBy(*_SHARD_KEY)
        .cogroup(weights_by_shard)
        .applyInArrow(visit, schema)
    )


def _total(sums: pa.Table) -> np.ndarray:
    """Add the partial sums in a deterministic order, so that training is bitwise reproducible."""
    return reduce(np.add, map(np.frombuffer, sorted(sums["sums"].to_pylist())))


def _run_iteration(
    train_df: DataFrame, tasks: int, progress: DataFrame, recipe: Recipe
) -> DataFrame:
    """Aggregate each unfinished group's shards and take one optimiser step. The first pass computes moments."""

    def sum_shard(shard: pa.Table, group: pa.Table) -> pa.Table:
        examples = Examples.from_arrow(shard)
        sums = [
            (
                _compute_moments(examples, recipe)
                if weights is None
                else examples.loss_sums(np.frombuffer(weights))
            ).tobytes()
            for weights in group["weights"].to_pylist()
        ]
        return group.select(["model_dir", "branch"]).append_column(
            "sums", pa.array(sums, pa.binary())
        )

    def sum_branch(sums: pa.Table) -> pa.Table:
        return (
            sums.slice(0, 1)
            .drop_columns("sums")
            .append_column("sums", pa.array([_total(sums).tobytes()]))
        )

    def update_state(group: pa.Table, sums: pa.Table) -> pa.Table:
        (row,) = group.to_pylist()
        if row["done"]:
            return group
        if row["state"] is None:
            base_model, optimizer = state = _Fit.begin(_total(sums), recipe)
        else:
            base_model, optimizer = state = cloudpickle.loads(row["state"])
            optimizer.advance(
                _total(sums)[np.concatenate([[0, 1], 2 + base_model.bucket, [-1]])]
            )
        compact_weights = (
            optimizer.weights() if optimizer.done else optimizer.trial_weights()
        )
        weights = np.append(base_model.dense(compact_weights[:-1]), compact_weights[-1])
        row |= {
            "state": cloudpickle.dumps(state),
            "weights": weights.tobytes(),
            "done": optimizer.done,
        }
        return pa.Table.from_pylist([row])

    shard_sums = _visit_shards(
        train_df, tasks, progress.filter("NOT done"), sum_shard, _SUMS_SCHEMA
    )
    branch_sums = shard_sums.groupBy("model_dir", "branch").applyInArrow(
        sum_branch, _SUMS_SCHEMA
    )
    return (
        progress.groupBy("model_dir")
        .cogroup(branch_sums.groupBy("model_dir"))
        .applyInArrow(update_state, _PROGRESS_SCHEMA)
    )


def _score_shard(shard: pa.Table, group: pa.Table) -> pa.Table:
    weights = np.frombuffer(group["weights"][0].as_py())
    margins = Examples.from_arrow(shard).margins(weights[:-1], weights[-1])
    return shard.select(["model_dir", "label"]).append_column("z", pa.array(margins))


def _extract_models(progress: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in progress for row in batch.to_pylist()):
        yield from model_to_row(
            cloudpickle.loads(row["state"]).model(), row["model_dir"]
        ).to_batches()


def _fit_in_shards(rows: DataFrame, total_shards: int, recipe: Recipe) -> GroupFits:
    """Fit multi-shard groups, shuffling the rows once and staging the state after each pass to avoid recomputation.

    The task count is capped at the shard count, since even empty tasks are launched and report metrics on every pass.
    """
    tasks = min(total_shards, choose_num_partitions(rows))
    sharded_df = rows.selectExpr(
        "model_dir", "floor(draw * n_shards) AS shard", "draw", "is_test", "label", "tf"
    )
    shards = _assign_shards_round_robin(
        with_arrays(sharded_df), tasks
    ).sortWithinPartitions(*_SHARD_KEY, "draw")
    initial_state_exprs = [
        "CAST(NULL AS binary) AS state",
        "CAST(NULL AS binary) AS weights",
        "false AS done",
    ]
    groups = (
        rows.select("model_dir", "n_shards")
        .distinct()
        .selectExpr("*", *initial_state_exprs)
    )
    with cached(shards):
        train_df = shards.filter("NOT is_test")
        test_df = shards.filter("is_test")
        progress, counts = stage_with_counts(groups, unfinished="NOT done")
        while counts["unfinished"]:
            previous = progress
            progress, counts = stage_with_counts(
                _run_iteration(train_df, tasks, previous, recipe), unfinished="NOT done"
            )
            drop_staged(previous)
        scores = _visit_shards(
            test_df,
            tasks,
            progress,
            _score_shard,
            "model_dir string, label int, z double",
        )
        return GroupFits(
            progress.select("model_dir", "state").mapInArrow(
                _extract_models, MODEL_SCHEMA
            ),
            stage(scores),
        )


def fit_groups(rows: DataFrame, groups: DataFrame, recipe: Recipe) -> GroupFits:
    """Fit a model on each group's training rows and score its ``is_test`` rows.

    Each group needs at least one training row. ``groups`` has one row per group, with ``model_dir`` and ``n_shards``.
    """
    fit_jobs = [partial(_fit_in_tasks, rows.filter("n_shards = 1"), recipe)]
    (total_shards,) = groups.filter("n_shards > 1").agg(F.sum("n_shards")).first()
    if total_shards:
        fit_jobs.append(
            partial(_fit_in_shards, rows.filter("n_shards > 1"), total_shards, recipe)
        )
    return GroupFits(
        *(
            reduce(DataFrame.unionByName, dfs)
            for dfs in zip(*run_concurrently(rows.sparkSession, fit_jobs))
        )
    )
