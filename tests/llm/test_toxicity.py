import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from siftline.llm import inputs, queries
from siftline.llm.segments import ExtremeValues, combined_p_value, maximal_segments
from siftline.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    as_documents,
    apply_random_edits,
    generate_text,
)

LABEL_SCHEMA = "doc_id bigint, label int"
# Synthetic insults. "grum" always has a suffix and, like "grub", shares a prefix with the non-toxic word "gruel".
INSULTS = ("blorp", "Snarg!", "grub", "GRUM{}")


def segments_of(scores) -> list:
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    prefix_sums = np.cumsum([0, *scores])
    return maximal_segments(
        positive_indices,
        prefix_sums[positive_indices],
        [scores[i] for i in positive_indices],
    )


def reference_maximal_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find maximal segments by brute force: take the shortest top-scoring segment, then recurse on both sides."""
    spans = [
        (sum(scores[i:j]), i - j, i, j)
        for i in range(start, end)
        for j in range(i + 1, end + 1)
    ]
    score, _, i, j = max(spans, default=(0, 0, 0, 0))
    return (
        [
            *reference_maximal_segments(scores, start, i),
            (i, j, score),
            *reference_maximal_segments(scores, j, end),
        ]
        if score > 0
        else []
    )


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert segments_of(scores) == reference_maximal_segments(scores, 0, len(scores))


@pytest.mark.parametrize("length", [300, 6000])
def test_false_positive_rate_is_bounded_across_text_lengths(length):
    rng = np.random.default_rng(0)
    samples = (
        np.where(rng.random(length) < 0.003, 1 + rng.exponential(size=length), -0.3)
        for _ in range(600)
    )
    segments_per_text = list(map(segments_of, samples))
    scores = [segment.score for segments in segments_per_text for segment in segments]
    null_distribution = ExtremeValues.fit(
        600 * length, len(scores), sum(scores) - len(scores), 1.0
    )
    p_values = [
        combined_p_value(
            [null_distribution.surprise(s.score, length) for s in segments]
        )
        for segments in segments_per_text
    ]
    assert 0 < np.mean(np.array(p_values) <= 0.05) <= 0.05


@pytest.fixture(scope="module")
def model(table):
    """Fit a model on data with 60 near-duplicates of one toxic text, whose neutral words must not enter the lexicon."""
    rng = random.Random(0)

    def generate_toxic_text(seed: int) -> str:
        insults = (
            insult.format(rng.getrandbits(30)) for insult in rng.choices(INSULTS, k=3)
        )
        return " ".join(
            f"{generate_text(seed + 1000 * i, 30)} {insult}"
            for i, insult in enumerate(insults)
        )

    toxic = [generate_toxic_text(seed) for seed in range(500, 560)]
    clean = [
        generate_text(seed, 100) + " gruel" * (seed % 50 == 0)
        for seed in range(100, 400)
    ]
    texts = [
        *clean,
        *toxic,
        *(apply_random_edits(toxic[0], seed) for seed in range(60)),
    ]
    labels = [(doc_id, int(doc_id >= 300)) for doc_id in range(len(texts))]
    return fit_toxicity(
        table(DOCUMENT_SCHEMA, as_documents(texts)),
        table(LABEL_SCHEMA, [*labels, (0, None), (1, 2), (None, 1)]),
    )


def test_lexicon_contains_only_toxic_words_and_stems(model):
    assert set(model.lexicon.terms) == {"blorp", "snarg", "grub", "grum*"}
    assert model.lexicon.background < 0


def test_finds_all_toxic_passages_in_long_text(table, model):
    filler = "fine " * 50_000
    texts = [f"{filler}Blorp, you grumble snarg! {filler}blorp blorp blorp", filler * 2]
    toxic, clean = (
        row.toxicity
        for row in score_toxicity(
            table(DOCUMENT_SCHEMA, as_documents(texts)), model
        ).collect()
    )
    assert [(passage.start, passage.end) for passage in toxic.passages] == [
        (50_000, 50_004),
        (100_004, 100_007),
    ]
    assert toxic.score > 0.99 and clean.score < 0.01 and clean.passages == []


def test_retains_non_toxic_edge_case_rows(odd_documents, model, many_tasks):
    assert_same_rows(drop_toxic(odd_documents, model), odd_documents)


@pytest.mark.parametrize(
    "labels",
    [[], [(7, 1), (8, 1)], [(1, 1), (2, 0)], [(7, 1), (7, 1), (8, 0), (6, 0), (6, 1)]],
)
def test_drops_no_rows_when_labels_are_insufficient(odd_documents, table, labels):
    model = fit_toxicity(odd_documents, table(LABEL_SCHEMA, labels))
    assert drop_toxic(odd_documents, model).count() == odd_documents.count()


def test_handles_empty_input(no_documents, table):
    assert (
        score_toxicity(
            no_documents, fit_toxicity(no_documents, table(LABEL_SCHEMA, [(1, 1)]))
        ).collect()
        == []
    )


def test_query_is_accurate_on_held_out_labels(spark, sample_tables):
    scores_df = queries.toxicity_scores(spark, sample_tables).join(
        inputs.labels(spark, sample_tables, "toxic"), "doc_id"
    )
    held_out_rows = scores_df.filter("held_out").collect()
    assert np.mean([row.predicted for row in held_out_rows if row.label]) >= 0.8
    assert np.mean([row.predicted for row in held_out_rows if not row.label]) <= 0.02
