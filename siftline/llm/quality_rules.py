"""Rule-based quality filtering with risk-controlled cutoffs, using only DataFrame operations.

Fixed base rules reject very short and very repetitive texts. Four more rules have their cutoffs calibrated per stratum
on labelled documents, using "learn then test" (Angelopoulos et al., 2021). A candidate cutoff is certified if an exact
binomial test shows that it stays within its rule's share of the false rejection budget. Each rule's candidates are
tested in a fixed sequence from loose to strict, with a Bonferroni correction across all strata and rules. With the
stated confidence, the bound therefore holds in all strata simultaneously, whichever certified cutoffs are chosen.
"""

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    create_map,
    exp,
    explode,
    greatest,
    least,
    lit,
    ln,
    log1p,
    max_by,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    when,
)

from siftline.errors import InvalidInput
from siftline.llm.frames import left_join_null_safe, materialize, with_join_hint
from siftline.llm.labels import clean_labels
from siftline.llm.texts import WORD_PATTERN
from siftline.sources.scratch import frees_scratch

FAILS_BASE_RULES = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
SYMBOL = "[#*$%&|<>]"
# Each rule rejects a document whose value is above the rule's cutoff.
RULES = {
    "symbols": "n_symbols / n_words",
    "duplicate_lines": "n_dup_lines / n_lines",
    "repeated_phrases": "n_repeat_words / n_words",
    "odd_word_length": "abs(ln(word_chars / n_words / 5))",
}
# A log-spaced grid from 1/256 to 4, four steps per doubling. The hypothesis tests require it to be fixed in advance.
CANDIDATE_CUTOFFS = [2 ** (step / 4) for step in range(-32, 9)]


@dataclass(frozen=True)
class RiskBound:
    """With this ``confidence``, the learnt rules reject at most ``false_rejection`` of each stratum's good texts."""

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise InvalidInput(f"Both rates must lie between 0 and 1, got {self}")


def _filter_adjacent_duplicates(items: str, key_template: str) -> str:
    """Build SQL that keeps the items of a sorted array whose key, given by ``key_template``, equals a neighbour's."""
    key, prev_key, next_key = (
        key_template.format(item)
        for item in ("item", f"get({items}, i - 1)", f"get({items}, i + 1)")
    )
    return f"filter({items}, (item, i) -> {key} <=> {prev_key} OR {key} <=> {next_key})"


def compute_text_signals(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return ``doc_id``, ``stratum``, ``base_failed`` and full-text counts, which are 0 for null or empty texts.

    Counts: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (lines containing a word),
    ``n_dup_lines`` (those that duplicate an earlier line) and ``n_repeat_words`` (words in any repeated trigram).
    """
    text = coalesce("text", lit(""))
    tokenized = docs.select(
        "doc_id",
        col(stratum).alias("stratum"),
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count(text, lit(SYMBOL)).alias("n_symbols"),
    )
    # Sorting packed (hash, position) integers is cheap. Only trigrams with a duplicate hash are then sorted by text.
    to_key = (
        "(word, i) -> shiftleft(xxhash64(word, words[i + 1], words[i + 2]), 32) | i"
    )
    positions = f"transform({_filter_adjacent_duplicates('keys', 'shiftright({}, 32)')}, key -> int(key & 2147483647))"
    to_trigram = "at -> named_struct('phrase', concat_ws(' ', words[at], words[at + 1], words[at + 2]), 'at', at)"
    repeated_positions = f"transform({_filter_adjacent_duplicates('runs', '{}.phrase')}, run -> array(run.at, run.at + 1, run.at + 2))"
    return (
        tokenized.selectExpr(
            "*",
            f"sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)), {to_key})) AS keys",
        )
        .selectExpr("*", f"sort_array(transform({positions}, {to_trigram})) AS runs")
        .selectExpr(
            "doc_id",
            "stratum",
            "bigint(size(words)) AS n_words",
            "bigint(length(concat_ws('', words))) AS word_chars",
            "bigint(n_symbols) AS n_symbols",
            "bigint(size(lines)) AS n_lines",
            "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
            f"bigint(size(array_distinct(flatten({repeated_positions})))) AS n_repeat_words",
        )
        .selectExpr("*", f"{FAILS_BASE_RULES} AS base_failed")
    )


def binomial_tail(successes: Column, trials: Column, rate: float) -> Column:
    """Compute the exact binomial CDF, P(X <= ``successes``). Terms are summed in log space to avoid underflow."""

    def add_term(acc: Column, i: Column) -> Column:
        term = acc["term"] + ln((trials - i + 1) / i) + log(rate / (1 - rate))
        total = greatest(acc["total"], term) + log1p(exp(-F.abs(acc["total"] - term)))
        return when(i == 0, acc).otherwise(
            struct(term.alias("term"), total.alias("total"))
        )

    log_p_zero = trials * log(1 - rate)
    initial = struct(log_p_zero.alias("term"), log_p_zero.alias("total"))
    return aggregate(
        sequence(lit(0), successes), initial, add_term, lambda acc: exp(acc["total"])
    )


def _rule_values() -> Column:
    return create_map(
        *(
            column
            for name, expr in RULES.items()
            for column in (lit(name), F.expr(expr))
        )
    )


def calibrate(
    signals: DataFrame, labels: DataFrame, risk: RiskBound = RiskBound()
) -> DataFrame:
    """Choose a ``cutoff`` per ``stratum`` and ``rule`` from all documents with a ``label`` of 1 (good) or 0 (bad).

    Only documents that pass the base rules are used. Selects the certified cutoff that maximises bad minus good
    rejections, breaking ties by the loosest cutoff. A rule has no row for a stratum if no cutoff is certified (e.g.
    with too few labels) or none gives a net gain. The remaining columns hold the supporting statistics.
    """
    holdout = signals.filter("NOT base_failed").join(clean_labels(labels), "doc_id")
    cutoffs = lit(CANDIDATE_CUTOFFS)
    histograms = materialize(
        holdout.select(
            "stratum", "label", explode(_rule_values()).alias("rule", "value")
        )
        .groupBy(
            "stratum",
            "rule",
            size(F.filter(cutoffs, lambda cutoff: cutoff < col("value"))).alias(
                "exceeded"
            ),
        )
        .agg(
            F.expr("count_if(label = 1) AS good"), F.expr("count_if(label = 0) AS bad")
        )
        .groupBy("stratum", "rule")
        .agg(
            F.sum("good").alias("n_good"),
            collect_list(struct("exceeded", "good", "bad")).alias("bins"),
        )
    )
    alpha = (1 - risk.confidence) / max(histograms.count(), 1)
    max_rate = risk.false_rejection / len(RULES)
    rejected_sql = "aggregate(bins, 0L, (n, bin) -> n + if(bin.exceeded > step, bin.{0}, 0)) AS {0}_rejected"
    # The p-value never decreases as the cutoff gets stricter, so fixed-sequence testing reduces to p_value <= alpha.
    certified = (
        histograms.select("*", posexplode(cutoffs).alias("step", "cutoff"))
        .selectExpr(
            "stratum",
            "rule",
            "cutoff",
            "n_good",
            rejected_sql.format("good"),
            rejected_sql.format("bad"),
        )
        .filter(col("good_rejected") < least(col("n_good") * max_rate, "bad_rejected"))
        .withColumn(
            "p_value", binomial_tail(col("good_rejected"), col("n_good"), max_rate)
        )
        .filter(col("p_value") <= alpha)
    )
    cutoff_stats = struct(
        "cutoff", "n_good", "good_rejected", "bad_rejected", "p_value"
    )
    best = max_by(
        cutoff_stats, struct(col("bad_rejected") - col("good_rejected"), "cutoff")
    )
    return (
        certified.groupBy("stratum", "rule")
        .agg(best.alias("best"))
        .select("stratum", "rule", "best.*")
    )


def apply_cutoffs(signals: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``failed_rules`` and ``kept``. The learnt rules aren't applied to a document that fails the base rules."""
    stratum_cutoffs = (
        cutoffs.groupBy("stratum").pivot("rule", list(RULES)).max("cutoff")
    )
    violations = [
        when(~col("base_failed") & (F.expr(expr) > col(name)), name)
        for name, expr in RULES.items()
    ]
    return (
        left_join_null_safe(
            signals,
            with_join_hint(materialize(stratum_cutoffs)),
            {"stratum": col("stratum")},
        )
        .select(
            *signals.columns, array_compact(array(*violations)).alias("failed_rules")
        )
        .withColumn("kept", F.expr("NOT base_failed AND size(failed_rules) = 0"))
    )


@frees_scratch
def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskBound = RiskBound(),
) -> DataFrame:
    """Return each row's text signals and filter result, with cutoffs calibrated on ``labels``. Texts are read once.

    Null is treated as its own stratum. Without labels, only the base rules apply. Duplicate rows get the same
    result and count once towards the calibration.
    """
    signals = materialize(compute_text_signals(docs, stratum))
    labelled = signals.join(labels, "doc_id", "semi").distinct()
    return apply_cutoffs(signals, calibrate(labelled, labels, risk))
