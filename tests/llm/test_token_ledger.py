import os
import random
from collections import Counter

import pytest
from pyspark.sql.functions import raise_error
from tokenizers import Tokenizer

from siftline.llm.token_ledger import COUNTS_SCHEMA, TokenLedger, count_tokens
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, words_of


def reference_totals(counts: list[tuple]) -> list[tuple]:
    doc_counts, token_counts = Counter(), Counter()
    for _, *group_key, n_tokens in counts:
        doc_counts[tuple(group_key)] += 1
        token_counts[tuple(group_key)] += n_tokens or 0
    return [
        (*group_key, doc_counts[group_key], token_counts[group_key])
        for group_key in doc_counts
    ]


def test_counts_edge_case_documents_with_every_tokenizer(
    spark, odd_documents, vocabulary, tmp_path
):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizers_by_name = {
        "words": words_of,
        "v1": lambda text: reference_tokenizer.encode(text or "").ids,
    }
    counts = [
        (doc_id, source, lang, name, len(tokenize(text)))
        for doc_id, text, lang, source in EDGE_CASE_DOCUMENTS
        for name, tokenize in tokenizers_by_name.items()
    ]
    ledger = TokenLedger(spark, str(tmp_path))
    ledger.commit("load", count_tokens(odd_documents, {"v1": vocabulary}))
    assert_same_rows(ledger.totals(), reference_totals(counts))
    grand_totals_df = (
        ledger.rollup()
        .filter("all_sources AND all_langs")
        .select("tokenizer", "n_docs", "n_tokens")
    )
    assert_same_rows(
        grand_totals_df, reference_totals([(row[0], *row[3:]) for row in counts])
    )


def test_totals_match_full_recount_after_upserts_deletes_and_compaction(
    spark, table, tmp_path
):
    rng, ledger, current_rows = (
        random.Random(0),
        TokenLedger(spark, str(tmp_path), max_pending=2),
        [],
    )
    for batch in range(5):
        counts = [
            tuple(
                map(
                    rng.choice,
                    (
                        [None, *range(25)],
                        ["a", "b", None],
                        ["en"],
                        ["v1", "v2"],
                        [None, 0, 7, 2**40],
                    ),
                )
            )
            for _ in range(20)
        ]
        deleted_ids, upserted_keys = rng.choices(range(30), k=6), {
            (row[0], row[3]) for row in counts if row[0] is not None
        }
        current_rows = [
            row
            for row in current_rows
            if row[0] not in deleted_ids and (row[0], row[3]) not in upserted_keys
        ] + counts
        ledger.commit(
            f"batch {batch}",
            table(COUNTS_SCHEMA, counts),
            table("doc_id bigint", zip([*deleted_ids, None])),
        )
        assert_same_rows(ledger.totals(), reference_totals(current_rows))
    assert len(ledger.folder.current()) == 2


def test_commits_are_atomic_and_idempotent(spark, table, no_documents, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    first_batch_df = table(COUNTS_SCHEMA, [(1, "a", "en", "v1", 10)])
    with pytest.raises(Exception, match="lost"):
        ledger.commit(
            "first",
            first_batch_df.repartition(2).withColumn(
                "lang", raise_error("lost").cast("string")
            ),
        )
    ledger.commit("nothing", count_tokens(no_documents, {}))
    assert ledger.totals().isEmpty()
    ledger.commit("first", first_batch_df)
    assert_same_rows(ledger.totals(), [("a", "en", "v1", 1, 10)])
    ledger.commit("second", deleted=first_batch_df)
    TokenLedger(spark, str(tmp_path)).commit("first", first_batch_df)
    assert ledger.totals().isEmpty()
