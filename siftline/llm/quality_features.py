"""Language-agnostic, document-level features for distinguishing prose from low-quality text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from siftline.llm.texts import (
    Texts,
    byte_classes,
    is_space,
    run_offsets,
    split_words,
    make_text_udf,
)

RATIO_FEATURES = (
    "upper_case",
    "digits",
    "punctuation",
    "symbols",
    "short_words",
    "repeated_words",
    "commonest_word",
    "stutters",
    "repeated_triples",
    "repeated_lines",
)
# Include the square root of each ratio so that a linear model can be more sensitive near zero.
FEATURES = (
    "log_words",
    "log_word_length",
    "log_line_length",
    *RATIO_FEATURES,
    *(f"root_{name}" for name in RATIO_FEATURES),
)

_UPPER, _DIGIT, _PUNCTUATION, _SYMBOL, _ORDINARY = range(5)


def _classify_character(char: str) -> int:
    if char.isalnum() or char.isspace():
        return _UPPER if char.isupper() else _DIGIT if char.isdigit() else _ORDINARY
    return _PUNCTUATION if char in ".,;:'\"()-" else _SYMBOL


def _encode_runs(
    texts: Texts, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, dictionary-encoded id and length of each run of bytes selected by ``mask``."""
    runs, offsets = split_words(texts, mask)
    token_ids = runs.to_arrow().dictionary_encode().indices.to_numpy().astype(np.int64)
    return (
        np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)),
        token_ids,
        runs.lengths,
    )


def _count_per_text(
    text_idx: np.ndarray, token_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and frequency of each distinct (text index, token id) pair."""
    keys = np.sort(text_idx << 40 | token_ids)
    run_bounds = run_offsets(keys)
    return keys[run_bounds[:-1]] >> 40, np.diff(run_bounds)


def _compute_features(values: pa.Array) -> pa.Array:
    texts, n_texts = Texts.of(values), len(values)

    def sum_by_text(
        text_idx: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_idx, weights, n_texts)

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    classes = byte_classes(texts.data, _classify_character)
    class_bytes = [
        np.diff(np.searchsorted(np.flatnonzero(classes == c), texts.offsets))
        for c in range(_ORDINARY)
    ]

    text_idx, word_ids, word_lengths = _encode_runs(texts, ~is_space(texts.data))
    n_words, (term_text_idx, term_counts) = sum_by_text(text_idx), _count_per_text(
        text_idx, word_ids
    )
    max_word_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_word_repeats, term_text_idx, term_counts - 1)
    is_consecutive_repeat = (word_ids[1:] == word_ids[:-1]) & (
        text_idx[1:] == text_idx[:-1]
    )
    bigrams = np.unique(word_ids[:-2] << 32 | word_ids[1:-1], return_inverse=True)[1]
    trigrams = np.unique(bigrams << 32 | word_ids[2:], return_inverse=True)[1]
    in_same_text = text_idx[:-2] == text_idx[2:]
    trigram_text_idx, trigram_counts = _count_per_text(
        text_idx[2:][in_same_text], trigrams[in_same_text]
    )
    line_text_idx, line_ids, _ = _encode_runs(texts, texts.data != 0x0A)
    n_lines = sum_by_text(line_text_idx)

    ratios = [
        *(safe_divide(byte_counts, texts.lengths) for byte_counts in class_bytes),
        safe_divide(sum_by_text(text_idx, word_lengths <= 3), n_words),
        safe_divide(sum_by_text(term_text_idx, term_counts - 1), n_words),
        safe_divide(max_word_repeats, n_words),
        safe_divide(sum_by_text(text_idx[1:], is_consecutive_repeat), n_words),
        safe_divide(sum_by_text(trigram_text_idx, trigram_counts - 1), n_words),
        safe_divide(
            n_lines - sum_by_text(_count_per_text(line_text_idx, line_ids)[0]), n_lines
        ),
    ]
    log_sizes = np.log1p(
        [
            n_words,
            safe_divide(sum_by_text(text_idx, word_lengths), n_words),
            safe_divide(n_words, n_lines),
        ]
    )
    features = np.vstack([log_sizes, ratios, np.sqrt(ratios)]).T
    return pa.ListArray.from_arrays(
        np.arange(n_texts + 1, dtype=np.int32) * len(FEATURES), features.ravel()
    )


def quality_features(text: Column) -> Column:
    """Return the ``FEATURES`` of a valid UTF-8 text as an array. All features are 0 for an empty text."""
    return make_text_udf(_compute_features, "array<double>")(text)
