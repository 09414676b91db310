import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from siftline.llm import queries
from siftline.llm.quality_rules import (
    RULES,
    RiskBound,
    apply_cutoffs,
    binomial_tail,
    calibrate,
    judge_quality,
)
from tests.helpers import assert_same_rows, read_stored_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    as_documents,
    words_of,
)

LABEL_SCHEMA = "doc_id bigint, label int"
BASE_SIGNAL_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_signals(doc_id: int | None, text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = sum(char in "#*$%&|<>" for char in text or ""), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def exact_binomial_cdf(successes: int, trials: int, p: Fraction) -> float:
    return float(
        sum(
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
            for k in range(successes + 1)
        )
    )


def test_query_matches_brute_force(spark, sample_tables):
    result_df = queries.quality_rules(spark, sample_tables)
    expected = [
        reference_signals(row["doc_id"], row["text"])
        for row in read_stored_rows(sample_tables, "documents")
    ]
    assert_same_rows(result_df.select(*BASE_SIGNAL_COLUMNS), expected)
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_edge_case_rows_without_valid_labels_use_only_base_rules(
    odd_documents, table, as_if_large
):
    rng = random.Random(0)
    rows = as_documents(
        ["".join(rng.choices("ab😀 \n\r", k=rng.randrange(400))) for _ in range(200)],
        first_id=100,
    )
    docs_df = odd_documents.unionByName(
        table(DOCUMENT_SCHEMA, rows), allowMissingColumns=True
    )
    result_df = judge_quality(
        docs_df, table(LABEL_SCHEMA, [(None, 1), (7, None), (8, 1), (8, 0), (12, 5)])
    )
    expected = [reference_signals(*row[:2]) for row in [*EDGE_CASE_DOCUMENTS, *rows]]
    assert_same_rows(
        result_df.select(*BASE_SIGNAL_COLUMNS, "kept"),
        [(*row, not row[-1]) for row in expected],
    )


def test_handles_empty_input(no_documents, table):
    assert judge_quality(no_documents, table(LABEL_SCHEMA, [])).isEmpty()


def test_binomial_tail_matches_exact_cdf_even_when_terms_underflow(table):
    cases = [(0, 0), (0, 10), (3, 10), (10, 10), (700, 3000)]
    result_df = table("hits bigint, trials bigint", cases).select(
        binomial_tail(col("hits"), col("trials"), 0.25)
    )
    assert [row[0] for row in result_df.collect()] == pytest.approx(
        [exact_binomial_cdf(*case, Fraction(1, 4)) for case in cases]
    )


def signals_with_symbols(df):
    return df.selectExpr(
        *(
            "doc_id",
            "stratum",
            "n_symbols",
            "1000 AS n_words",
            "5000 AS word_chars",
            "10 AS n_lines",
        ),
        *("0 AS n_dup_lines", "0 AS n_repeat_words", "false AS base_failed"),
    )


def test_calibrates_cutoff_per_stratum_within_risk_bound(table):
    """In "mixed", a stricter cutoff would reject more bad documents than good ones, but fails the risk bound."""
    groups = [
        *((None, 0, 1, 1000), (None, 100, 0, 50)),
        *(("code", 200, 1, 1000), ("code", 900, 1, 2), ("code", 900, 0, 50)),
        *(("few", 0, 1, 30), ("few", 900, 0, 50)),
        *(("mixed", 0, 1, 990), ("mixed", 100, 1, 10), ("mixed", 100, 0, 500)),
    ]
    samples = [
        (stratum, n_symbols, label)
        for stratum, n_symbols, label, count in groups
        for _ in range(count)
    ]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(samples)]
    samples = table(
        "doc_id bigint, stratum string, n_symbols bigint, label int", rows_with_ids
    )
    cutoffs_df = calibrate(signals_with_symbols(samples), samples)
    expected = [
        (
            None,
            "symbols",
            2**-3.5,
            1000,
            0,
            50,
            exact_binomial_cdf(0, 1000, Fraction(1, 80)),
        ),
        (
            "code",
            "symbols",
            2**-0.25,
            1002,
            2,
            50,
            exact_binomial_cdf(2, 1002, Fraction(1, 80)),
        ),
    ]
    assert_same_rows(cutoffs_df, expected)
    rejected_df = apply_cutoffs(signals_with_symbols(samples), cutoffs_df).filter(
        "NOT kept"
    )
    rejection_counts_df = rejected_df.groupBy("stratum", "failed_rules").count()
    assert_same_rows(
        rejection_counts_df, [(None, ["symbols"], 50), ("code", ["symbols"], 52)]
    )


def test_false_rejection_bound_holds_simultaneously_across_strata(spark):
    """Good documents have exponentially distributed values, so the true rejection rate of a cutoff is known."""
    labeled_df = spark.range(0, 200_000, numPartitions=4).selectExpr(
        "id AS doc_id",
        "id DIV 1000 AS stratum",
        "int(id % 2) AS label",
        "-ln(rand(1)) * if(id % 2 = 1, 50, 150) AS n_symbols",
    )
    cutoffs = calibrate(
        signals_with_symbols(labeled_df), labeled_df, RiskBound(false_rejection=0.2)
    ).collect()
    assert len(cutoffs) == 200 and max(
        math.exp(-row.cutoff / 0.05) for row in cutoffs
    ) <= 0.2 / len(RULES)
