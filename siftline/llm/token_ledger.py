"""Token totals by source, language and tokenizer version, maintained incrementally with signed deltas.

Each batch of changes produces ledger entries that reverse the recorded counts of the affected documents and add
their new counts. The aggregated entries are added to the previous totals, so unchanged documents are never
recounted. Entries and totals are committed atomically, once per batch id.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    grouping,
    inline,
    lit,
    struct,
)

from siftline.llm.bpe import encode
from siftline.llm.bpe_vocabulary import Vocabulary
from siftline.llm.frames import materialize
from siftline.llm.texts import word_count
from siftline.sources.batches import MAX_UNCOMPACTED_BATCHES, BatchCommitLog
from siftline.sources.scratch import frees_scratch
from siftline.sources.tables import create_empty_df

WORD_TOKENIZER = "words"
DIMENSIONS = ("source", "lang", "tokenizer")
COUNTS_SCHEMA = (
    "doc_id bigint, source string, lang string, tokenizer string, n_tokens bigint"
)
TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint"
)
ENTRIES_SCHEMA = f"doc_id bigint, {TOTALS_SCHEMA}"


def count_tokens(docs: DataFrame, vocabularies: Mapping[str, Vocabulary]) -> DataFrame:
    """Count the tokens in each full text, with one row per named vocabulary and one for ``WORD_TOKENIZER``.

    The result follows ``COUNTS_SCHEMA``. Null and empty texts have a count of 0.
    """
    counts = docs.select(
        "doc_id", "source", "lang", "text", word_count().alias("count0")
    )
    for index, vocabulary in enumerate(vocabularies.values(), 1):
        counts = encode(counts, vocabulary).withColumnRenamed(
            "n_tokens", f"count{index}"
        )
    structs = (
        struct(lit(name), col(f"count{i}").alias("n"))
        for i, name in enumerate([WORD_TOKENIZER, *vocabularies])
    )
    return counts.select(
        "doc_id",
        "source",
        "lang",
        inline(array(*structs)).alias("tokenizer", "n_tokens"),
    )


def _sum_deltas(deltas: DataFrame, *keys: str) -> DataFrame:
    """Sum signed deltas by ``keys`` and drop groups that net to zero."""
    summed = deltas.groupBy(*keys).agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    return summed.filter("n_docs != 0 OR n_tokens != 0")


class TokenLedger:
    """A single-writer token ledger stored in a directory. A concurrent writer fails without changing anything.

    Entries are compacted every ``max_pending`` batches to limit the number of directories a commit reads.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_pending: int = MAX_UNCOMPACTED_BATCHES
    ):
        self.spark = spark
        self.folder = BatchCommitLog(spark, path, max_pending)

    def totals(self) -> DataFrame:
        """Return current totals (``TOTALS_SCHEMA``). Null is a valid source or language; empty groups are omitted."""
        return self.folder.scan(
            self.folder.current()[-1:], TOTALS_SCHEMA, "totals"
        ).drop("batch")

    def rollup(self) -> DataFrame:
        """Return the totals plus per-tokenizer subtotals over ``all_sources``, ``all_langs`` or both."""
        grouping_sets = [
            ["tokenizer", *dims]
            for dims in (["source", "lang"], ["source"], ["lang"], [])
        ]
        return (
            self.totals()
            .groupingSets(grouping_sets, *DIMENSIONS)
            .agg(
                (grouping("source") == 1).alias("all_sources"),
                (grouping("lang") == 1).alias("all_langs"),
                F.sum("n_docs").alias("n_docs"),
                F.sum("n_tokens").alias("n_tokens"),
            )
        )

    def _entries_from(self, first_batch: int) -> DataFrame:
        batches = [
            batch for batch in self.folder.current() if batch.number >= first_batch
        ]
        return self.folder.scan(batches, ENTRIES_SCHEMA, "entries").drop("batch")

    def _withdrawn(self, counts: DataFrame, deleted: DataFrame) -> DataFrame:
        """Return the entries a batch supersedes. Files outside its id range are skipped, e.g. when all ids are new."""
        changes = counts.selectExpr("doc_id", "tokenizer", "false AS gone").union(
            deleted.selectExpr("doc_id", "NULL", "true")
        )
        changed_docs = materialize(
            changes.groupBy("doc_id").agg(
                collect_set("tokenizer").alias("revised"), bool_or("gone").alias("gone")
            )
        )
        min_id, max_id = changed_docs.agg(F.min("doc_id"), F.max("doc_id")).first()
        existing_entries = self._entries_from(0).filter(
            col("doc_id").between(min_id, max_id)
        )
        return existing_entries.join(changed_docs, "doc_id").filter(
            "gone OR array_contains(revised, tokenizer)"
        )

    def _deltas(self, counts: DataFrame, deleted: DataFrame) -> DataFrame:
        additions = counts.selectExpr("doc_id", *DIMENSIONS, "1L AS n_docs", "n_tokens")
        retractions = self._withdrawn(counts, deleted).selectExpr(
            "doc_id", *DIMENSIONS, "-n_docs", "-n_tokens"
        )
        return _sum_deltas(additions.union(retractions), "doc_id", *DIMENSIONS)

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> None:
        """Apply a batch atomically. Committing the same ``batch_id`` again is a no-op.

        The ``doc_id`` values in ``deleted`` are removed from the totals of all tokenizers; unknown ids are ignored.
        The rows of ``counts`` (``COUNTS_SCHEMA``) are then upserted by document and tokenizer, so an update may also
        change the source or language. Rows within a batch are not deduplicated. A null count is treated as 0, and
        a row with a null id or tokenizer can't be updated.
        """
        compact_from = self.folder.fold_from()
        empty_df = create_empty_df(self.spark, COUNTS_SCHEMA)

        @frees_scratch
        def write(path: str) -> None:
            upserts = materialize(
                (empty_df if counts is None else counts)
                .to(empty_df.schema)
                .fillna(0, "n_tokens")
            )
            deltas = materialize(
                self._deltas(
                    upserts, (empty_df if deleted is None else deleted).select("doc_id")
                )
            )
            entries = deltas
            if compact_from:
                entries = _sum_deltas(
                    deltas.unionByName(self._entries_from(compact_from)),
                    "doc_id",
                    *DIMENSIONS,
                )
            entries.write.parquet(f"{path}/entries")
            _sum_deltas(
                self.totals().unionByName(deltas.drop("doc_id")), *DIMENSIONS
            ).write.parquet(f"{path}/totals")

        self.folder.commit(write, batch_id, exclusive=True, replace_from=compact_from)
