import json
import random

import pytest

from siftline.operators import items
from tests import brute_force
from tests.helpers import assert_same_rows
from tests.odd_rows import EDGE_CASE_PAYLOADS, EDGE_CASE_TEXTS

# Synthetic payloads covering edge cases of the JSON grammar.
EXTRA_EDGE_CASE_PAYLOADS = [
    None,
    '{"id": 123456789012345678901234567890123456789012, "text": "big id", "label": 1}',
    '{"id": -0, "text": -12, "label": -0.0}',
    '{"id": 1e2, "text": "win"}',
    '{"id": "1", "text": 1e999}',
    '{"id": "1", "text": "\\"Infinity\\"", "label": 1e999}',
    '{"id": "1", "text": "win", "label": 1e-999}',
    '{"id": "1", "text": "win", "label": 100000000000000000000000000000000000000000}',
    '{"id": "1", "text": "win", "label": {"a": 1, "a": 2}}',
    '{"id": "1", "text": "win", "label": [1]}',
    '{"id": {"a": 1, "a": 2}, "text": "win"}',
    '{"\\u0069d": "escaped name", "text": "\\ud83d\\ude00 \\u0000", "label": "0"}',
    '{"id": "1", "text": "win", "label": 1, "_end": "a field of the sender"}',
    '{"id": "1", "text": "raw\ttab"}',
    '{"id": 01, "text": "win"}',
    '{"id": "1", "text": "win"}]',
    '{"id": "1", "text": "win"} // comment',
    '\ufeff{"id": "1", "text": "win"}',
    "1, 2",
]


def generate_corrupted_payloads(count: int) -> list[str]:
    """Generate synthetic payloads by randomly deleting, replacing or inserting a few characters in a valid item."""
    rng, corrupted = random.Random(1), []
    for _ in range(count):
        characters = list(
            '{"id": 17, "text": "a \\"b\\" [c]", "label": 1.0, "x": [{"y": null}]}'
        )
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(characters) + 1)
            characters[start : start + rng.randint(0, 2)] = rng.choice(
                ["", *"{}[]\",:\\ 0-.e'"]
            )
        corrupted.append("".join(characters))
    return corrupted


PAYLOADS = [
    *EDGE_CASE_PAYLOADS,
    *EXTRA_EDGE_CASE_PAYLOADS,
    *generate_corrupted_payloads(3000),
]
DECODED_PAYLOADS = [(payload, *brute_force.decode(payload)) for payload in PAYLOADS]


@pytest.fixture(scope="module")
def payloads(table):
    return table(
        "source string, payload string", [(payload, payload) for payload in PAYLOADS]
    )


def test_rejection_reasons_match_strict_parser(payloads):
    decoded_df = items.decode_items(payloads, labeled=True).select("payload", "reason")
    assert_same_rows(
        decoded_df, [(payload, reason) for payload, reason, _ in DECODED_PAYLOADS]
    )


def test_valid_items_do_not_require_label(payloads):
    assert_same_rows(
        items.filter_valid_items(payloads),
        [(payload, *item[:2]) for payload, _, item in DECODED_PAYLOADS if item],
    )


def test_labeled_items_have_truncated_labels(payloads):
    expected = [
        (payload, *item) for payload, reason, item in DECODED_PAYLOADS if reason is None
    ]
    assert_same_rows(items.filter_labeled_items(payloads), expected)


def test_item_payload_round_trips(table):
    rows = [(str(i), text, i % 2 or None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    encoded = [
        row.payload
        for row in table(items.ITEM_FIELDS, rows).select(items.item_payload()).collect()
    ]
    expected = [
        {"id": id_, "text": text} | ({"label": label} if label else {})
        for id_, text, label in rows
    ]
    assert list(map(json.loads, encoded)) == expected
    assert any("ДЕНЬГИ" in payload for payload in encoded)


def test_prediction_payload_rejects_nan_probability(table):
    df = table(
        "id string, pred int, prob double, ts string", [("1", 0, float("nan"), "")]
    )
    with pytest.raises(Exception, match="NaN"):
        df.select(items.prediction_payload()).collect()
