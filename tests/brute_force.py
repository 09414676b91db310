"""Brute-force reference implementations used to verify the library's results."""

import json
import re
from collections import Counter
from collections.abc import Sequence

import numpy as np

_UINT32_MASK = 0xFFFFFFFF


def tokens(text: str, collapse_whitespace: bool = True) -> list[str]:
    parts = re.split("[ \t-\r]+" if collapse_whitespace else "[ \t-\r]", text.lower())
    while text and parts and not parts[-1]:
        parts.pop()
    return parts


def _rotate_left(word: int, bits: int) -> int:
    return (word << bits | word >> 32 - bits) & _UINT32_MASK


def bucket(token: str, num_features: int) -> int:
    """Return the MurmurHash3 x86_32 hash (seed 42) of the token's UTF-8 bytes, modulo ``num_features``."""
    data, state = token.encode(), 42
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            _rotate_left(
                int.from_bytes(block, "little") * 0xCC9E2D51 & _UINT32_MASK, 15
            )
            * 0x1B873593
            & _UINT32_MASK
        )
        if len(block) == 4:
            state = _rotate_left(state, 13) * 5 + 0xE6546B64 & _UINT32_MASK
    state ^= len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B & _UINT32_MASK
    state = (state ^ state >> 13) * 0xC2B2AE35 & _UINT32_MASK
    return (state ^ state >> 16) % num_features


def count_matrix(
    texts: Sequence[str], buckets: Sequence[int], num_features: int
) -> np.ndarray:
    """Build a term-frequency matrix with one row per text and one column per given bucket."""
    term_frequencies = [
        Counter(bucket(token, num_features) for token in tokens(text)) for text in texts
    ]
    return np.array(
        [[counts[b] for b in buckets] for counts in term_frequencies], float
    )


def _reject_json_constant(name: str):
    raise ValueError(name)


def decode(payload: str | None) -> tuple[str | None, tuple | None]:
    """Parse a payload. Return its training rejection reason, if any, and ``(id, text, label)`` if it can be scored."""
    if payload is None:
        return "null_payload", None
    try:
        item = json.loads(payload, parse_constant=_reject_json_constant)
    except ValueError:
        return "bad_json", None
    if not isinstance(item, dict):
        return "not_object", None
    for name in ("id", "text"):
        if type(item.get(name)) not in (str, int):
            return f"bad_{name}", None
    label = item.get("label")
    if label in ("0", "1") or type(label) in (int, float) and -1 < label < 2:
        return None, (str(item["id"]), str(item["text"]), int(label))
    return "bad_label" if "label" in item else "no_label", (
        str(item["id"]),
        str(item["text"]),
        None,
    )


def auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    pos_scores = scores[labels == 1, None]
    neg_scores = scores[labels == 0]
    return (
        float(((pos_scores > neg_scores) + (pos_scores == neg_scores) / 2).mean())
        if pos_scores.size and neg_scores.size
        else None
    )


def weighted_f1(labels: Sequence[int], preds: Sequence[int]) -> float:
    labels = np.asarray(labels)
    preds = np.asarray(preds)
    total = 0.0
    for label in set(labels):
        actual = labels == label
        predicted = preds == label
        total += (
            actual.mean()
            * 2
            * (actual & predicted).sum()
            / (actual.sum() + predicted.sum())
        )
    return float(total)


def accuracy(labels: Sequence[int], preds: Sequence[int]) -> float:
    return float(np.equal(labels, preds).mean())


def logistic_objective(
    features: np.ndarray,
    targets: np.ndarray,
    params: np.ndarray,
    penalty=0.0,
    prior_mean=0.0,
) -> float:
    """Return mean cross-entropy plus the L2 penalty. The last element of ``params`` is the unpenalised intercept."""
    margins = features @ params[:-1] + params[-1]
    return (
        np.logaddexp(0, margins) - targets * margins
    ).mean() + penalty / 2 * np.square(params[:-1] - prior_mean).sum()


def logistic_minimum(
    features: np.ndarray, targets: np.ndarray, penalty=0.0, prior_mean=0.0
) -> float:
    """Return the minimum of ``logistic_objective``, found with the damped Newton method."""
    design = np.column_stack([features, np.ones(len(features))])
    params = np.zeros(design.shape[1])
    ridge = np.diag([penalty] * features.shape[1] + [0.0])
    for _ in range(200):
        probs = np.exp(-np.logaddexp(0, -design @ params))
        gradient = design.T @ (probs - targets) / len(design) + np.append(
            penalty * (params[:-1] - prior_mean), 0
        )
        params -= (
            np.linalg.solve(
                design.T * (probs * (1 - probs)) @ design / len(design) + ridge,
                gradient,
            )
            / 4
        )
    return logistic_objective(features, targets, params, penalty, prior_mean)
