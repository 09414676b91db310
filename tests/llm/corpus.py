"""Small test corpora. All texts are synthetic."""

import random
import re

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "text_key",
    "_key_doc_id",
    "_own0",
    "_other0",
    "offsets",
    "stays",
    "start",
    "size",
    "label",
    "a.b`c",
)

_SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo", "zé", "ßu", "ña", "日")


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 20 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def apply_random_edits(text: str, seed: int, n_edits: int = 1) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def as_documents(texts: list[str | None], first_id: int = 0) -> list[tuple]:
    return [
        (doc_id, text, "en", f"s{doc_id % 3}")
        for doc_id, text in enumerate(texts, first_id)
    ]


EDGE_CASE_DOCUMENTS = [
    (-5, generate_text(1, 80), "en", "a"),
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n\x0b\x0c\r ", None, "b"),
    (4, "One", "de", None),
    (
        5,
        "ÉTÉ été\u00a0no\u2003break 😀😀 \x00\x00 it's <|endoftext|> #1 & 50% | $5",
        "fr",
        "B",
    ),
    (6, generate_text(1, 80), "en", "a"),
    (7, generate_text(2, 120), "en", "é"),
    (7, generate_text(2, 120), "en", "é"),
    (8, generate_text(3, 60), "en", "a"),
    (8, generate_text(1, 80) + " " + generate_text(4, 60), "en", "a"),
    (None, generate_text(2, 120), "en", "a"),
    (9, "a" * 20_000, "en", "b"),
    (10, "b" + "a" * 9_000, "en", "b"),
    (11, "spam " * 3_000, "en", "b"),
    (12, generate_text(5, 40_000), "en", None),
    (2**62, generate_text(6, 30) + generate_text(5, 40_000)[50_000:70_000], "en", "a"),
]


def reference_connected_components(ids: list, has_edge) -> list:
    """Return the smallest non-null id in each row's connected component, with edges given by ``has_edge(i, j)``."""
    component_ids, unvisited = [None] * len(ids), set(range(len(ids)))
    while unvisited:
        members = [unvisited.pop()]
        for i in members:
            neighbors = {j for j in unvisited if has_edge(i, j)}
            unvisited -= neighbors
            members += neighbors
        for i in members:
            component_ids[i] = min(
                (ids[j] for j in members if ids[j] is not None), default=None
            )
    return component_ids
