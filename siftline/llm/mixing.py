"""Mix sources to target weights by weighted fair queueing, using only DataFrame operations.

Each source is a queue of its shuffled documents, repeated for a few epochs. An entry's virtual finish time is its
source's cumulative word count through that entry, divided by the source's target. Sorting all entries by that time
interleaves the sources so that every prefix of the stream has the target proportions, and the stream is truncated at
the word budget. Only ids and sizes are sorted, and no window ever spans a whole source.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    sort_array,
    when,
    xxhash64,
)

from siftline.errors import InvalidInput
from siftline.llm.frames import (
    left_join_null_safe,
    alias_passthrough_columns,
    document_keys,
    alias_columns,
    materialize,
    with_join_hint,
    restore_columns,
    with_prefix_sum,
)
from siftline.llm.texts import word_count
from siftline.sources.scratch import frees_scratch


@dataclass(frozen=True)
class Mixture:
    """Source weights and word budget for a data mixture.

    ``weights`` maps sources to weights; unlisted sources get weight 0. A sequence is instead assigned round-robin
    to the sources in code-point order, nulls last. The budget is ``budget_share`` of the total word count. Each
    source is capped at ``max_epochs`` times its word count; the excess is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 42

    def __post_init__(self) -> None:
        values = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not values
            or min(values) < 0
            or self.budget_share < 0
            or self.max_epochs < 1
        ):
            raise InvalidInput(
                f"A mixture needs weights and a budget of 0 or more and at least one epoch, got {self}"
            )


def _join_keys() -> dict[str, Column]:
    return document_keys() | {"source": col("source")}


def _assign_source_weights(
    entries: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    sources = entries.groupBy("source").agg(
        F.sum("words").alias("source_size"), F.min("ahead").alias("source_start")
    )
    if isinstance(weights, Mapping):
        weight_exprs = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))
    ranked_df = with_prefix_sum(sources, [asc_nulls_last("source")], lit(1), "rank")
    return ranked_df.withColumn(
        "weight", lit([float(w) for w in weights])[col("rank") % len(weights)]
    ).drop("rank")


def _target_word_count(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources fill the budget."""
    cap = max_epochs * col("source_size").cast("double")
    weight = col("weight")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * words_per_weight
        num_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return least(cap, weight * words_per_weight)
        words_per_weight = (budget - (capped_words or 0)) / uncapped_weight
        prev_num_capped = num_capped


def _build_schedule(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return one row per distinct document, with its input row count (``rows``) and its ``offsets`` in the stream."""
    keys = list(_join_keys())
    distinct_df = docs.groupBy(
        *alias_columns(_join_keys()), word_count().alias("size")
    ).agg(count("*").alias("rows"))
    entries = materialize(distinct_df.withColumn("words", col("size") * col("rows")))
    shuffle_order = [
        col("source"),
        xxhash64(lit(mixture.seed), "doc_id", "text_key"),
        "doc_id",
        "text_key",
    ]
    entries = materialize(
        with_prefix_sum(entries, shuffle_order, col("words"), "ahead")
    )

    sources = materialize(_assign_source_weights(entries, mixture.weights))
    budget = mixture.budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    sources = sources.withColumn(
        "target", _target_word_count(sources, budget, mixture.max_epochs)
    )
    entries = left_join_null_safe(
        entries, with_join_hint(sources), {"source": col("source")}
    )

    # Enqueue entries only while their source is below its target, so a source overshoots by at most one entry.
    queue = (
        entries.selectExpr(
            "*", f"explode(sequence(0, {mixture.max_epochs - 1})) AS epoch"
        )
        .withColumn("served", expr("epoch * source_size + ahead - source_start"))
        .filter("words > 0 AND served < target")
        .selectExpr(*keys, "epoch", "words", "(served + words) / target AS finish")
    )
    stream = with_prefix_sum(queue, ["finish", *keys, "epoch"], col("words"), "offset")
    doc_offsets = (
        stream.filter(col("offset") + col("words") <= budget)
        .groupBy(*keys)
        .agg(sort_array(collect_list("offset")).alias("offsets"))
    )
    schedule = left_join_null_safe(
        entries, doc_offsets, {name: col(name) for name in keys}
    )
    return schedule.selectExpr(
        *keys,
        "rows",
        "size",
        "source_size",
        "target",
        "coalesce(offsets, array()) AS offsets",
    )


@frees_scratch
def mixing_plan(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return a deterministic sampling plan, in words, for each row of ``doc_id``, ``text`` and ``source``.

    The columns are ``doc_id``, ``source``, ``size``, the source's ``source_size`` and ``target``, ``taken`` (words
    sampled, including repeats), and the document's start ``offsets`` in the stream. Documents are never split, so a
    source misses its target by less than its longest document, and the budget is never exceeded. Null is treated as
    a regular source. Texts without words are never sampled. Duplicate rows are each counted and are scheduled
    consecutively.
    """
    return (
        _build_schedule(docs, mixture)
        .selectExpr("*", "explode(sequence(0, rows - 1)) AS row")
        .selectExpr(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "size * size(offsets) AS taken",
            "transform(offsets, start -> start + row * size) AS offsets",
        )
    )


@frees_scratch
def mix(
    docs: DataFrame, mixture: Mixture, offset_column: str | None = None
) -> DataFrame:
    """Return each row as many times as ``mixing_plan`` samples it.

    If ``offset_column`` is given, the row's stream offset is added under that name. Sort by it to read the
    sources evenly interleaved.
    """
    doc_offsets = (
        _build_schedule(docs, mixture)
        .filter("size(offsets) > 0")
        .select(*_join_keys(), "offsets")
    )
    base_df = docs.withColumn(offset_column, lit(0)) if offset_column else docs
    aliased_df = alias_passthrough_columns(base_df, "doc_id", "text", "source")
    offset_alias = (
        aliased_df.columns[base_df.columns.index(offset_column)]
        if offset_column
        else "offset"
    )
    return restore_columns(
        left_join_null_safe(
            aliased_df, materialize(doc_offsets), _join_keys()
        ).withColumn(offset_alias, explode("offsets")),
        base_df,
    )
