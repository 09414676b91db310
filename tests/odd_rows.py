"""Small tables full of edge cases. Every message, file and broken item here is made up for the tests."""

import csv
import io
import json
import math
import random
from datetime import UTC, datetime, timedelta

from tests.brute_force import bucket

SPAM_WORDS = ("win", "prize", "free", "click", "деньги", "offer")
HAM_WORDS = ("lunch", "report", "train", "tomorrow", "привет", "café")
NEUTRAL_WORDS = ("the", "a", "now", "you", "it's", '"ok"', "a,b")


def at(minutes: float) -> datetime:
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def make_labeled_texts(count: int, seed: int = 0) -> list[tuple[str, int]]:
    """Generate (text, label) pairs whose words predict the label, with 10% label noise."""
    rng = random.Random(seed)
    texts = []
    for i in range(count):
        label = int(i % 3 == 0)
        class_words = SPAM_WORDS if label != (i % 10 == 7) else HAM_WORDS
        texts.append(
            (
                " ".join(
                    rng.choices(class_words, k=3) + rng.choices(NEUTRAL_WORDS, k=3)
                ),
                label,
            )
        )
    return texts


def make_labeled_items(count: int, seed: int = 0) -> list[dict]:
    return [
        {"id": str(i), "text": text, "label": label}
        for i, (text, label) in enumerate(make_labeled_texts(count, seed))
    ]


EDGE_CASE_TEXTS = (
    "",
    " ",
    " \t\n",
    "NA",
    " WIN a Prize ",
    "  free",
    "free  ",
    "free  \t click\r\nnow",
    "lunch\x0btomorrow\x0creport",
    "free\N{NO-BREAK SPACE}offer\N{EM SPACE}win",
    'ДЕНЬГИ "quoted", back\\slash \N{GRINNING FACE}',
    "win " * 3000,
    "lunch " * 3000,
)

EDGE_CASE_PAYLOADS = (
    "",
    " ",
    "not json",
    "null",
    "12",
    '"text"',
    "[]",
    "{}",
    '[{"id": "1", "text": "win"}]',
    "{'id': '1', 'text': 'win'}",
    '{"id": "1", "text": "cut o',
    '{"id": "1", "text": "win"} trailing',
    '{"id": "1", "text": "win"}{"id": "2", "text": "win"}',
    '{"id": "1", "text": "win"}, {"id": "2", "text": "win"}',
    '{"id": "1", "text": "win",}',
    '{"id": "1", "text": "win", "label": NaN}',
    '{"text": "win"}',
    '{"ID": "1", "text": "win"}',
    '{"id": null, "text": "win"}',
    '{"id": 1.5, "text": "win"}',
    '{"id": true, "text": "win"}',
    '{"id": "1"}',
    '{"id": "1", "text": ["win"]}',
    '{"id": "1", "text": {"text": "win"}}',
    '{"item": {"id": "1", "text": "win"}}',
    ' {"id": 7, "text": 42, "label": 1}\n',
    '{"id": "007", "text": "true", "label": 0, "extra": [1, {"id": null}]}',
    '{"id": "1.5", "text": "[win] {prize}", "label": 1}',
    '{"id": "first", "text": null, "id": "last", "text": "win", "label": 0, "label": 1}',
    '{"id": "7", "text": "win", "text": false}',
    *(
        f'{{"id": "7", "text": "free lunch", "label": {label}}}'
        for label in (
            '"1"',
            '"1.0"',
            '" 1"',
            '"spam"',
            "1.0",
            "1.7",
            "0.5",
            "-0.5",
            "1e0",
            "2",
            "-1",
            "null",
            "true",
        )
    ),
    *(
        json.dumps({"id": f"odd{i}", "text": text, "label": i % 2})
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ),
)

LIST_ENTRIES = [
    *(
        ("spam:input", 3 * pos - 7, payload)
        for pos, payload in enumerate(EDGE_CASE_PAYLOADS)
    ),
    *(
        ("gaps", pos << 50, json.dumps(item))
        for pos, item in enumerate(make_labeled_items(30))
    ),
    *(
        ("one class", pos, '{"id": "same", "text": "win", "label": 1}')
        for pos in range(10)
    ),
    *(
        ("Nine/Items=%", pos, json.dumps(item))
        for pos, item in enumerate(make_labeled_items(9))
    ),
    ("", 5, "not json"),
    ("scalars", 0, "12"),
]

_LABELS = (" 1 ", "1.0", "0.5", "-.5", "2", "spam", "", "1e0", "3000000000")
CSV_UPLOADS = [
    (upload_id, at(0), "upload.csv", list_key, flush_first, has_label, content)
    for upload_id, list_key, flush_first, has_label, content in [
        (
            -2,
            "spam:input",
            False,
            True,
            "id,text,label\n" + "".join(f"7,win,{label}\n" for label in _LABELS),
        ),
        (
            3,
            "spam:input",
            False,
            False,
            '\ufefftext,id\r\n"two\r\n\r\nlines",1\r\n\r\n"say ""hi"", ok",2\r\nNA,3',
        ),
        (
            4,
            "spam:input",
            False,
            True,
            "id,text,label\n1,short\n2,too,many,1\n,no id,1\n3,,0\n , ,1\n",
        ),
        (5, "gaps", False, False, "id,text\n1,flushed by the next upload\n"),
        (6, "gaps", True, False, 'id,text\n1,fine\n2,"cut o'),
        (
            7,
            "gaps",
            False,
            False,
            "id,text,label,text\n1,first,spam,second\n1,first,spam,second\n",
        ),
        (8, "new", True, True, ""),
        (9, "new", False, True, "id;text;label\n1;win;1\n"),
        (10, "new", False, True, "id,text,label\n"),
        (11, "new", False, False, "ID,text\n1,no id column\n"),
        (
            12,
            "one class",
            True,
            True,
            "label,id,text\n" + "1,5,win prize\n0,6,lunch report\n" * 6,
        ),
        (
            13,
            "types",
            False,
            False,
            "a,b,c,d,e,f,g\n+1,1,1,2025-02-28T10:00:00Z,TRUE,2025-02-30T10:00:00Z,\n",
        ),
        (1 << 45, "types", False, False, "id,text,c\n2147483648,1e3, 1\n1,.5,2\n"),
    ]
]

MESSAGES = [
    *(
        (
            f"m{i}",
            at(2800 * i),
            ("sms", "SMS", "mail ", None)[i % 4],
            i % 7,
            text,
            label,
        )
        for i, (text, label) in enumerate(make_labeled_texts(60))
    ),
    *(
        (f"odd{i}", at(-i), "chat", -1, text, i % 2)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *[("copied", at(9), "form", 1, "free offer", 1)] * 5,
    *[(None, None, None, None, None, None)] * 2,
    (None, at(1), "sms", 2, "no id", 0),
    ("undated", None, "sms", None, "win", 1),
    ("undated", None, "sms", None, "win again", None),
    ("textless", at(2), "sms", 3, None, 1),
    ("two", at(3), "sms", 3, "label two", 2),
    ("wide", at(3), "sms", 3, "label beyond an int", (1 << 32) + 1),
    ("m1", at(4), "sms", 4, "another text and label", 1),
    ("m2", at(5), "sms", 4, "an invalid label", -1),
]

_DELAYS = (0, 60, 60.001, -5, 5000, None)
TOPIC_RECORDS = [
    (
        i % 3,
        i // 3,
        at(45 * i),
        None if _DELAYS[i % 6] is None else at(45 * i - _DELAYS[i % 6]),
        payload,
    )
    for i, payload in enumerate(
        [*map(json.dumps, make_labeled_items(12)), None, *EDGE_CASE_PAYLOADS]
    )
]
TOPIC_RECORDS += TOPIC_RECORDS[::5] + [
    (7, 0, at(0), at(0), '{"id": "retried", "text": "café"}'),
    (7, 1, at(90_000), at(0), '{"text":"caf\\u00e9","id":"retried"}'),
    (7, 2, at(1), None, '{"id": 0, "text": "win"}'),
    (7, 3, at(2), None, '{"id": "0", "text": "win"}'),
]

_PROBS = (
    0.0,
    0.1,
    0.3,
    0.5,
    0.5,
    0.7,
    1 - 1e-16,
    1.0,
    5e-324,
    -0.1,
    1.5,
    math.nan,
    0.25,
)
PREDICTIONS = [
    *(
        (
            "spam:predictions",
            (i - 3) ** 7,
            f"m{i % 20}",
            int(_PROBS[i % 13] > 0.5),
            _PROBS[i % 13],
            at(i**2.5),
        )
        for i in range(100)
    ),
    *(("one class", i, f"m{3 * i}", i, 0.9, at(-i)) for i in range(3)),
    ("no pairs", 0, "unknown", 1, 0.9, at(0)),
    ("no pairs", 1, "two", 1, 0.9, at(0)),
    ("no text", 0, "textless", 0, 0.2, at(0)),
]


def _make_training_report(model_dir, auc) -> dict:
    return {
        "rows_total": 20,
        "rows_test": "5",
        "metrics": {"auc": auc},
        "model_dir": model_dir,
        "train_time_sec": auc,
    }


STATUS_EVENTS = [
    (
        (i - 2) ** 11,
        at(minute),
        stage,
        ok,
        message if isinstance(message, str) else json.dumps(message),
    )
    for i, (minute, stage, ok, message) in enumerate(
        [
            (
                0,
                "predict",
                "1",
                {
                    "rows": 3,
                    "out_key": "one class",
                    "model_dir": "a",
                    "predict_time_sec": 1,
                },
            ),
            (1, "train", "1", _make_training_report("a", 0.9)),
            (2, "train", "1", _make_training_report("a", None)),
            (2, "train", "1", _make_training_report("a", 0.8)),
            (3, "train", "1", _make_training_report(None, 0.7)),
            (4, "train", "1", _make_training_report(None, 1)),
            (5, "train", "1", _make_training_report("", "0.5")),
            (6, "train", "1", "[1]"),
            (
                0.5,
                "predict",
                "1",
                {
                    "rows": 9,
                    "out_key": "gone",
                    "model_dir": "a",
                    "predict_time_sec": 2.5,
                },
            ),
            (
                8,
                "predict",
                "1",
                {"rows": 1.5, "out_key": "no pairs", "model_dir": None},
            ),
            (9, "predict", "1", {"rows": 1, "out_key": 5, "model_dir": ""}),
            (10, "push", "1", {"key": "k", "rows": 4, "train_time_sec": 9}),
            (15, "read", "0", {"key": "k", "error": "first"}),
            (15, "read", "0", {"key": "k", "error": "tied"}),
            (45, "read", "0", {"key": 1, "in_key": "k", "error": "half an hour later"}),
            (74.99, "read", "0", "not json"),
            (75.01, "read", "0", {"key": "k", "error": None}),
            (-1, "read", "true", {}),
            (2000, "train", "0", {"error": "not_enough_rows", "rows": 3}),
        ]
    )
]

SAVED_MODELS = [
    ("models/spam_clf_first", at(90), 1 << 14, 50, 100, 0.0),
    ("models/spam_clf_prev", at(400), 1 << 14, 50, 100, 1.5),
    ("models/spam_clf", at(2000), 1 << 14, 50, 100, -0.5),
    ("models/spam_clf_wide", at(2000), 1 << 18, 100, 100, -0.25),
]
_COEFS = (
    {"": 0.625, "the": 0.0}
    | dict.fromkeys(SPAM_WORDS, 0.5)
    | dict.fromkeys(HAM_WORDS, -0.375)
)
MODEL_WEIGHTS = [
    (model_dir, bucket(word, num_features), 10, 2.0, coef)
    for model_dir, _, num_features, *_ in SAVED_MODELS[1:]
    for word, coef in _COEFS.items()
]

MODEL_FILES = [
    ("users/a/Model", "metadata.json", at(0), b"left by an earlier bundling"),
    ("users/a/Model", "stages/0/metadata.json", at(0), b"{}"),
    ("users/a/Model", "stages/0/_SUCCESS", at(0), b""),
    ("users/a/Model", "stages/0/.данные.crc", at(0), bytes(range(256))),
    ("users/b/Model", "weights", at(0), b"\0" * 100_000),
    ("bare", "metadata.json", at(0), b"nothing else was saved"),
]

_LABELED_TEXTS = [*make_labeled_texts(40), (None, 1), ("", None), ("win", 2)]

TABLES = {
    "list_entries": LIST_ENTRIES,
    "csv_uploads": CSV_UPLOADS,
    "messages": MESSAGES,
    "topic_records": TOPIC_RECORDS,
    "predictions": PREDICTIONS,
    "status_events": STATUS_EVENTS,
    "saved_models": SAVED_MODELS,
    "model_weights": MODEL_WEIGHTS,
    "model_files": MODEL_FILES,
    "documents": [(doc_id, text) for doc_id, (text, _) in enumerate(_LABELED_TEXTS)],
    "labels": [
        (-1, 1),
        *(
            (doc_id, label)
            for doc_id, (_, label) in enumerate(_LABELED_TEXTS)
            if doc_id % 5
        ),
    ],
}


def build_trainable_tables(count: int = 3000) -> dict[str, list[tuple]]:
    """Return the edge-case tables with enough well-formed rows added to measure a model's held-out accuracy."""
    texts = [
        row
        for i, row in enumerate(make_labeled_texts(count, seed=5))
        if i % 10 != 7 or i % 50 == 7
    ]
    items = [
        {"id": f"plain{i}", "text": text, "label": label}
        for i, (text, label) in enumerate(texts)
    ]
    csv_buffer = io.StringIO()
    csv.writer(csv_buffer).writerows([items[0], *(item.values() for item in items)])
    extra_rows = {
        "list_entries": [
            ("plain", pos, json.dumps(item)) for pos, item in enumerate(items)
        ],
        "messages": [
            (f"plain{i}", at(60 * i), "sms", 1, text, label)
            for i, (text, label) in enumerate(texts)
        ],
        "csv_uploads": [
            (100 + i, at(0), "plain.csv", "plain", False, i == 0, csv_buffer.getvalue())
            for i in range(2)
        ],
    }
    return {name: rows + extra_rows.get(name, []) for name, rows in TABLES.items()}
