"""Toxic passage detection using maximum-scoring segments of token log-odds.

Each token's toxic-versus-clean log-odds are estimated from labelled documents under a Dirichlet prior. A word uses
the higher of its own odds and its stem's, and all words without enough evidence share one slightly negative
background score. A linear scan finds every maximal segment of a text, and extreme-value statistics estimate how
often clean text of the same length has a segment that scores as high. As a result, a short toxic passage isn't
diluted by a long document, and a long clean document isn't flagged because of multiple comparisons.
"""

from collections.abc import Callable, Iterator
from math import log
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, expr, ln, xxhash64

from siftline.llm.frames import materialize, with_join_hint
from siftline.llm.labels import MAX_LABELS, sample_labelled_docs
from siftline.llm.segments import (
    ExtremeValues,
    Segment,
    combined_p_value,
    maximal_segments,
)
from siftline.llm.texts import (
    Texts,
    byte_classes,
    iter_chunk_slices,
    run_offsets,
    split_words,
    make_text_udf,
    sanitize_text,
)
from siftline.sources.scratch import frees_scratch

STEM_LENGTHS = range(3, 9)
STEM_WILDCARD = "*"
MIN_DOC_FREQ = 5
PRIOR_WEIGHT = 1.0
MIN_LOG_ODDS = 1.0
EXPECTED_FALSE_TERMS = 0.05
MAX_TERMS = 100_000
FALSE_ALARM_RATE = 0.005

_COUNT_CHUNK_BYTES = 4 << 20
_PASSAGES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "log_odds": pa.float64(),
            "e_value": pa.float64(),
        }
    )
)
_RESULT_SCHEMA = "struct<score: double, passages: array<struct<start: int, end: int, log_odds: double, e_value: double>>>"


class Lexicon(NamedTuple):
    """Toxic-versus-clean log-odds per term (a word, or a stem plus ``STEM_WILDCARD``). The first match is used."""

    terms: dict[str, float]
    background: float


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    chance: ExtremeValues


def _tokenize(values: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into lowercase alphanumeric tokens. Return the vocabulary, token ids and per-text offsets."""
    texts = Texts.of(pc.utf8_lower(values))
    words, offsets = split_words(
        texts, byte_classes(texts.data, str.isalnum).view(bool)
    )
    encoded = words.to_arrow().dictionary_encode()
    return encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), offsets


def _minhash(values: pa.Array) -> pa.Array:
    """Compute a MinHash of 3-token shingles, which near-duplicates usually share. Null for texts under 3 tokens."""
    words, token_ids, offsets = _tokenize(values)
    hashes = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)[
        token_ids
    ]
    shingles = pd.util.hash_array(hashes[:-2] + 3 * hashes[1:-1] + 5 * hashes[2:]).view(
        np.int64
    )
    spans = zip(offsets[:-1], offsets[1:] - 2)
    return pa.array(
        [shingles[start:end].min() if start < end else None for start, end in spans],
        pa.int64(),
    )


def _deduplicate_by_minhash(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates, which would make their neutral words look predictive of the label."""
    minhash = make_text_udf(_minhash, "bigint", _COUNT_CHUNK_BYTES)(sanitize_text())
    signatures = examples.select(
        "doc_id", "label", coalesce(minhash, xxhash64("text")).alias("family")
    )
    canonical_ids = (
        signatures.groupBy("family", "label")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id")
    )
    return examples.join(with_join_hint(materialize(canonical_ids)), "doc_id", "semi")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each word's document frequency in toxic and clean texts. Repeats within a text add no evidence."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], _COUNT_CHUNK_BYTES):
            words, token_ids, offsets = _tokenize(batch["text"][chunk])
            doc_word_keys = np.sort(
                np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) << 32
                | token_ids
            )
            doc_word_keys = doc_word_keys[run_offsets(doc_word_keys)[:-1]]
            word_label_keys = (
                2 * (doc_word_keys & 0xFFFFFFFF)
                + batch["label"][chunk].to_numpy()[doc_word_keys >> 32]
            )
            clean, toxic = (
                np.bincount(word_label_keys, minlength=2 * len(words)).reshape(-1, 2).T
            )
            yield pa.record_batch({"word": words, "toxic": toxic, "clean": clean})


def _learn_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    sums = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    partial_counts = examples.select(sanitize_text().alias("text"), "label").mapInArrow(
        _count_words, "word string, toxic bigint, clean bigint"
    )
    counts = materialize(partial_counts.groupBy("word").agg(*sums))
    total_toxic, total_clean = counts.agg(*sums).first()
    if not total_toxic or not total_clean:
        return Lexicon({}, 0.0)
    stems = (
        f"if(length(word) > {n}, left(word, {n}) || '{STEM_WILDCARD}', NULL)"
        for n in STEM_LENGTHS
    )
    word_terms = counts.selectExpr(
        "*", f"explode(array(word, {', '.join(stems)})) AS term"
    ).dropna()
    frequent_terms = materialize(
        word_terms.groupBy("term").agg(*sums).where(f"toxic + clean >= {MIN_DOC_FREQ}")
    )
    # By the Chernoff bound, at most EXPECTED_FALSE_TERMS tested terms are expected to pass this threshold by chance.
    min_evidence = log(max(frequent_terms.count(), 1) / EXPECTED_FALSE_TERMS)
    toxic_share = total_toxic / (total_toxic + total_clean)

    def compute_odds[Count: (Column, int)](toxic: Count, clean: Count) -> Count:
        """Return odds smoothed with one pseudocount per term, split between the classes so it favours neither."""
        return (toxic / toxic_share + PRIOR_WEIGHT) / (
            clean / (1 - toxic_share) + PRIOR_WEIGHT
        )

    def filter_significant(terms: DataFrame) -> DataFrame:
        evidence = sum(
            expr(
                f"if({name} = 0, 0, {name} * ln({name} / ((toxic + clean) * {share!r}D)))"
            )
            for name, share in (("toxic", toxic_share), ("clean", 1 - toxic_share))
        )
        scored = terms.withColumns(
            {
                "evidence": evidence,
                "log_odds": ln(compute_odds(col("toxic"), col("clean"))),
            }
        )
        return scored.where(
            (col("evidence") > min_evidence) & (col("log_odds") >= MIN_LOG_ODDS)
        )

    # Assign each word to its most toxic term, then retest each stem using only the words assigned to it.
    candidates = (
        filter_significant(frequent_terms)
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
    )
    candidates = broadcast(
        candidates.selectExpr(
            "term", "struct(log_odds, length(term), term) AS precedence"
        )
    )
    assigned = (
        word_terms.join(candidates, "term")
        .groupBy(*counts.columns)
        .agg(F.max("precedence").alias("precedence"))
    )
    selected = sorted(
        filter_significant(assigned.groupBy("precedence").agg(*sums)).collect(),
        reverse=True,
    )
    background_odds = compute_odds(
        total_toxic - sum(row.toxic for row in selected),
        total_clean - sum(row.clean for row in selected),
    )
    return Lexicon(
        {row.precedence.term: row.log_odds for row in selected},
        min(log(background_odds), 0.0),
    )


def _make_scanner(
    lexicon: Lexicon,
) -> Callable[[pa.Array], Iterator[tuple[int, list[Segment]]]]:
    """Build a function that yields the token count and maximal segments of each text in a batch."""
    terms = pa.array(lexicon.terms.keys(), pa.string())
    log_odds = np.array([*lexicon.terms.values(), lexicon.background])
    stem_lengths = {
        len(term) - 1 for term in lexicon.terms if term.endswith(STEM_WILDCARD)
    }

    def find_first_matching_term(words: pa.Array) -> np.ndarray:
        term_indices = [pc.index_in(words, terms)]
        lengths = pc.utf8_length(words)
        for n in stem_lengths:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, n), "", STEM_WILDCARD
            )
            term_indices.append(
                pc.if_else(pc.greater(lengths, n), pc.index_in(stems, terms), None)
            )
        return pc.min_element_wise(*term_indices).fill_null(len(terms)).to_numpy()

    def scan(values: pa.Array) -> Iterator[tuple[int, list[Segment]]]:
        words, token_ids, offsets = _tokenize(values)
        scores = log_odds[find_first_matching_term(words)][token_ids]
        hits = np.flatnonzero(scores > 0)
        for start, end, doc_hits in zip(
            offsets[:-1],
            offsets[1:],
            np.split(hits, np.searchsorted(hits, offsets[1:-1])),
        ):
            if len(doc_hits):
                prefix_sums = (
                    np.cumsum(scores[start:end])[doc_hits - start] - scores[doc_hits]
                )
                yield end - start, maximal_segments(
                    (doc_hits - start).tolist(),
                    prefix_sums.tolist(),
                    scores[doc_hits].tolist(),
                )
            else:
                yield end - start, []

    return scan


def _calibrate(clean_docs: DataFrame, lexicon: Lexicon) -> ExtremeValues:
    scan = _make_scanner(lexicon)

    def compute_segment_stats(values: pa.Array) -> pa.Array:
        rows = [
            (n, len(segments), sum(s.score - MIN_LOG_ODDS for s in segments))
            for n, segments in scan(values)
        ]
        return pa.array(
            rows,
            pa.struct(
                {"tokens": pa.int64(), "segments": pa.int64(), "excess": pa.float64()}
            ),
        )

    stats_udf = make_text_udf(
        compute_segment_stats,
        "struct<tokens: bigint, segments: bigint, excess: double>",
    )
    stats = clean_docs.select(stats_udf(sanitize_text()).alias("peaks")).select(
        "peaks.*"
    )
    # Sum as decimals so the result doesn't depend on row order.
    totals = stats.selectExpr(
        "sum(tokens)", "sum(segments)", "double(sum(CAST(excess AS decimal(24, 6))))"
    ).first()
    return ExtremeValues.fit(*(total or 0 for total in totals), MIN_LOG_ODDS)


@frees_scratch
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = MAX_LABELS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit on the full texts of up to ``max_labels`` documents with a ``label`` of 1 (toxic) or 0 in ``labels``.

    The lexicon is limited to the ``max_terms`` words and stems with the most evidence, which bounds the data sent
    to each task. If either class has no words, the lexicon is empty and the model flags nothing.
    """
    examples = _deduplicate_by_minhash(sample_labelled_docs(docs, labels, max_labels))
    lexicon = _learn_lexicon(examples, max_terms)
    return ToxicityModel(lexicon, _calibrate(examples.where("label = 0"), lexicon))


def toxicity(
    model: ToxicityModel, false_alarm_rate: float = FALSE_ALARM_RATE
) -> Column:
    """Return a struct column scoring ``text``. It needs no shuffle and depends on no other row or column.

    ``passages`` lists every maximal segment with an ``e_value`` below 1, along with its ``log_odds`` and its token
    range from ``start`` up to ``end``. The E-value is the expected number of segments scoring at least as high in
    clean text of the same length. ``score`` ranges from 0 to 1 and reaches 0.5 when at most ``false_alarm_rate`` of
    such clean texts would have passages scoring as high. Null and empty texts get no passages and the lowest score.
    """
    scan = _make_scanner(model.lexicon)
    null_model = model.chance

    def score_texts(values: pa.Array) -> pa.Array:
        scores, passages = [], []
        for n_tokens, segments in scan(values):
            surprises = [
                null_model.surprise(segment.score, n_tokens) for segment in segments
            ]
            scores.append(
                false_alarm_rate / (false_alarm_rate + combined_p_value(surprises))
            )
            passages.append(
                [
                    (*segment, np.exp(-value))
                    for segment, value in zip(segments, surprises)
                    if value > 0
                ]
            )
        return pc.make_struct(
            pa.array(scores),
            pa.array(passages, _PASSAGES_TYPE),
            field_names=["score", "passages"],
        )

    return make_text_udf(score_texts, _RESULT_SCHEMA)(sanitize_text())


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, false_alarm_rate: float = FALSE_ALARM_RATE
) -> DataFrame:
    """Add a ``toxicity`` struct column."""
    return docs.withColumn("toxicity", toxicity(model, false_alarm_rate))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, false_alarm_rate: float = FALSE_ALARM_RATE
) -> DataFrame:
    """Return the rows with a toxicity score below 0.5."""
    return docs.where(toxicity(model, false_alarm_rate)["score"] < 0.5)
