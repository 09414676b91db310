"""Batch scoring of lists, datasets and message backlogs with a saved model."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, xxhash64

from siftline.errors import EmptyInput
from siftline.functions.utc import format_utc_now
from siftline.jobs.reports import Stopwatch
from siftline.model import Model
from siftline.operators.items import prediction_payload, validate_items
from siftline.operators.ordered import compute_range_bounds
from siftline.operators.scoring import score
from siftline.session import run_concurrently
from siftline.sources import files
from siftline.sources.catalog import ModelCatalog
from siftline.sources.datasets import Dataset
from siftline.sources.journal import Journal
from siftline.sources.lists import Lists, ListStore
from siftline.sources.models import load_scorer, make_scorer
from siftline.sources.scratch import frees_scratch, stage, stage_with_counts

# Item schemas for output stores: JSON predictions with source lineage, or typed prediction columns.
TRACED_PREDICTION_SCHEMA = "payload string, source_key string, source_pos bigint"
TYPED_PREDICTION_SCHEMA = "id string, pred int, prob double, ts timestamp"


@dataclass(frozen=True)
class PredictionResult:
    """The logged report and the appended entries, with lineage columns ``source_key`` and ``source_pos``."""

    report: dict
    entries: DataFrame


def _load_saved_scorer(
    spark: SparkSession,
    model_dir: str,
    catalog: ModelCatalog | None,
    collapse_whitespace: bool = False,
) -> Callable[[DataFrame], DataFrame]:
    if catalog:
        return make_scorer(catalog.load(model_dir), collapse_whitespace)
    return load_scorer(spark, model_dir, collapse_whitespace)


def _score_entries(
    entries: DataFrame, scorer: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, dict[str, int]]:
    """Parse and score entries in one pass. Invalid items are kept with their rejection reason and payload."""
    return stage_with_counts(
        scorer(validate_items(entries)),
        valid="reason IS NULL",
        invalid="reason IS NOT NULL",
        decoded="NOT reason <=> 'bad_json'",
    )


def _append_predictions(
    scored: DataFrame,
    output: Lists,
    out_key: str,
    write_id: str | None = None,
    also_store: tuple[str, ...] = (),
) -> DataFrame:
    predictions = scored.filter("reason IS NULL").select(
        lit(out_key).alias("list_key"),
        col("list_key").alias("source_key"),
        col("pos").alias("source_pos"),
        "id",
        "pred",
        "prob",
        lit(format_utc_now()).alias("ts"),
        *also_store,
    )
    lineage_cols = ["source_key", "source_pos"]
    return output.append(
        predictions,
        lineage_cols,
        [prediction_payload(), *lineage_cols, *also_store],
        write_id=write_id,
    )


def _build_report(
    num_rows: int, out_key: str, model_dir: str, stopwatch: Stopwatch
) -> dict:
    return {
        "rows": num_rows,
        "out_key": out_key,
        "model_dir": model_dir,
        "predict_time_sec": stopwatch.seconds(),
    }


@frees_scratch
def predict_from_lists(
    entries: DataFrame,
    output: Lists,
    out_key: str,
    journal: Journal,
    model_dir: str,
    catalog: ModelCatalog | None = None,
    in_key: str | None = None,
    write_id: str | None = None,
    collapse_whitespace: bool = False,
) -> PredictionResult:
    """Score the valid list entries and append ``{id, pred, prob, ts}`` items to ``out_key``, in input order.

    Loads the model from ``catalog`` if provided, otherwise from the directory ``model_dir``. Invalid items
    are quarantined. If no entry is valid JSON, the job logs ``empty_input`` with the input name
    ``in_key`` and raises ``EmptyInput``. Reruns with the same ``write_id`` are idempotent.
    Tokenisation matches training, unless ``collapse_whitespace`` is set to force whitespace collapsing.
    """
    spark = entries.sparkSession
    stopwatch = Stopwatch()
    write_id = write_id and f"predict {write_id}"
    scored, counts = _score_entries(
        entries, _load_saved_scorer(spark, model_dir, catalog, collapse_whitespace)
    )
    if not counts["decoded"]:
        # Use a separate write id so that a retry can still succeed once input is available.
        write_id = write_id and f"empty {write_id}"
        journal.reject_items(scored, write_id)
        journal.log(
            "predict", False, {"error": "empty_input", "in_key": in_key}, write_id
        )
        raise EmptyInput(f"There is nothing to score in {in_key or 'the input lists'}")
    writes = [partial(_append_predictions, scored, output, out_key, write_id)]
    if counts["invalid"]:
        writes.append(partial(journal.reject_items, scored, write_id))
    appended, *_ = run_concurrently(spark, writes)
    report = _build_report(counts["valid"], out_key, model_dir, stopwatch)
    journal.log("predict", True, report, write_id)
    return PredictionResult(report, appended)


class ResumablePrediction:
    """A scoring job that commits in batches, so it can resume after a failure at any point.

    Each prediction is stored with its source list key, position and payload hash, so ``output`` also serves
    as the checkpoint. Later runs process newly appended entries, as well as new items in a list
    that was flushed and reloaded. Batches (``portions``) are ascending ``pos`` ranges, which preserves list order.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        out_key: str,
        journal: Journal,
        model_dir: str,
        catalog: ModelCatalog | None = None,
    ):
        self.output = ListStore(
            spark, output_path, f"{TRACED_PREDICTION_SCHEMA}, source_digest bigint"
        )
        self.out_key = out_key
        self.journal = journal
        self.model_dir = model_dir
        self.scorer = _load_saved_scorer(spark, model_dir, catalog)

    def pending(self, entries: DataFrame, portions: int) -> DataFrame:
        """Stage the unscored entries, partitioned by the batch id column ``portion``."""
        predictions = self.output.read([self.out_key])
        scored_keys = predictions.selectExpr(
            "source_key AS list_key", "source_pos AS pos", "source_digest"
        )
        unscored = entries.withColumn("source_digest", xxhash64("payload")).join(
            scored_keys, scored_keys.columns, "left_anti"
        )
        batch_id = sum(
            (
                (col("pos") > bound).cast("int")
                for bound in compute_range_bounds(entries, "pos", portions)
            ),
            lit(0),
        )
        return stage(unscored.withColumn("portion", batch_id), partition_by="portion")

    @frees_scratch
    def run(
        self, entries: DataFrame, portions: int = 8, stop_after: int | None = None
    ) -> dict | None:
        """Score the pending entries. Returns the report, or None if ``stop_after`` left batches unprocessed."""
        stopwatch = Stopwatch()
        pending = self.pending(entries, portions)
        batch_ids = sorted(
            row.portion for row in pending.select("portion").distinct().collect()
        )
        for batch_id in batch_ids[:stop_after]:
            self._commit(pending.filter(col("portion") == batch_id).drop("portion"))
        if stop_after is not None and stop_after < len(batch_ids):
            return None
        num_rows = self.output.read([self.out_key]).count()
        report = _build_report(num_rows, self.out_key, self.model_dir, stopwatch)
        self.journal.log(
            "predict",
            True,
            report,
            write_id=f"{self.output.folder.path} {self.out_key} {num_rows}",
        )
        return report

    @frees_scratch
    def _commit(self, batch: DataFrame) -> None:
        """Score and commit one batch. Predictions are written last because they mark the batch as complete."""
        scored, counts = _score_entries(batch, self.scorer)
        if counts["invalid"]:
            quarantined = self.journal.quarantine("list_items").read()
            self.journal.reject_items(
                scored.join(quarantined, ["list_key", "pos", "payload"], "left_anti")
            )
        if counts["valid"]:
            _append_predictions(
                scored, self.output, self.out_key, also_store=("source_digest",)
            )


def score_dataset(
    dataset: Dataset, model: Model, journal: Journal, path: str
) -> DataFrame:
    """Score a dataset, overwrite the table at ``path`` with ``(id, pred, prob)`` rows, and return the table."""
    scores, _ = run_concurrently(
        dataset.rows.sparkSession,
        [
            lambda: files.overwrite_table(
                score(dataset.rows, model).select("id", "pred", "prob"), path
            ),
            lambda: journal.quarantine(dataset.kind).append(dataset.rejected),
        ],
    )
    return scores


@frees_scratch
def score_backlog(
    messages: DataFrame, model: Model, store: ListStore, out_key: str
) -> DataFrame:
    """Score the ids that have no prediction in any list of ``store``, which uses ``TYPED_PREDICTION_SCHEMA``.

    Takes ``(id, received_at, text)`` rows and uses the latest text per id. New predictions are appended to
    ``out_key`` and returned, so reruns are idempotent.
    """
    valid_messages = messages.filter("id IS NOT NULL AND text IS NOT NULL")
    latest = valid_messages.groupBy("id").agg(
        expr("max(struct(received_at, text)).text AS text")
    )
    unscored = latest.join(store.read().select("id").distinct(), "id", "left_anti")
    scored = stage(
        score(unscored, model).select(
            lit(out_key).alias("list_key"), "id", "pred", "prob"
        )
    )
    now = lit(format_utc_now()).cast("timestamp").alias("ts")
    return store.append(scored, ["id"], ["id", "pred", "prob", now])
