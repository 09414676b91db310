"""Byte-level BPE vocabularies, and an encoder that processes a set of words in a single trie traversal.

Removing the last token from a word's encoding gives the encoding of the remaining prefix (Berglund and van der
Merwe, "Formalizing BPE Tokenization", 2023). It is therefore enough to store the last token of every prefix, which
can be computed from the last tokens of the shorter prefixes. Words with a common prefix reuse these results.
"""

import json
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

from siftline.errors import InvalidInput
from siftline.sources import files

_NO_MERGE = -1
# Tokenizer files map these bytes to the same code point, and the remaining bytes, in order, to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Vocabulary(NamedTuple):
    """A BPE vocabulary. ``tokens`` holds each id's bytes; ``merges`` holds (left, right, merged) ids in rank order."""

    tokens: list[bytes]
    byte_ids: list[int]
    merges: list[tuple[int, int, int]]
    special_ids: dict[bytes, int]


def _require_plain_byte_level(spec: dict) -> None:
    model = spec.get("model") or {}
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported = {
        "a model other than BPE": model.get("type") != "BPE",
        "a pre-tokenizer other than ByteLevel": pre_tokenizer.get("type")
        != "ByteLevel",
        "no splitting into words": not pre_tokenizer.get("use_regex", True),
        "a decoder other than ByteLevel": (spec.get("decoder") or {}).get("type")
        != "ByteLevel",
        "a normalizer": spec.get("normalizer"),
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
        "dropout": model.get("dropout"),
        **{
            key: model.get(key)
            for key in (
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        },
        **{
            f"an added token with {key}": any(
                token.get(key) for token in spec.get("added_tokens", ())
            )
            for key in ("single_word", "lstrip", "rstrip")
        },
    }
    if violations := [name for name, is_used in unsupported.items() if is_used]:
        raise InvalidInput(
            f"Only plain byte-level BPE is supported; this tokenizer has {', '.join(violations)}"
        )


def parse_vocabulary(content: bytes | str) -> Vocabulary:
    """Parse a ``tokenizer.json``. Each merge must produce a new token from byte tokens or earlier merge results."""
    spec = json.loads(content)
    _require_plain_byte_level(spec)
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }
    token_to_id = spec["model"]["vocab"]
    if not char_to_byte.keys() <= token_to_id.keys():
        raise InvalidInput("The vocabulary must have a token for each of the 256 bytes")

    merges, known_tokens = [], set(char_to_byte)
    for merge in spec["model"]["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if left + right in known_tokens or not {left, right} <= known_tokens:
            raise InvalidInput(
                f"The merge of {left!r} and {right!r} repeats a token or comes before one of its parts"
            )
        known_tokens.add(left + right)
        merges.append(
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
        )

    special_ids = {
        token["content"].encode(): token["id"] for token in spec.get("added_tokens", ())
    }
    id_to_token = {token_id: token for token, token_id in token_to_id.items()} | {
        i: s.decode() for s, i in special_ids.items()
    }
    tokens = [b""] * (max(id_to_token) + 1)
    for token_id, token in id_to_token.items():
        tokens[token_id] = (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
    return Vocabulary(
        tokens,
        [token_to_id[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
        merges,
        special_ids,
    )


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load a ``tokenizer.json`` from any file system the session can access. Executors don't need the file."""
    if not files.exists(spark, path):
        raise InvalidInput(f"There is no tokenizer file {path}")
    return parse_vocabulary(files.read_bytes(spark, path))


class _MergeLookup(dict):
    """Maps ``prev_id << 32 | last_id`` to the token that ``last_id`` merges into after a prefix ending in ``prev_id``.

    As merges build ``prev_id``, its rightmost token grows from a single byte. ``last_id`` merges with the first
    of these tokens for which that merge ranks ahead of the token's own merge to the left. If there is none, the
    result is ``_NO_MERGE``. Results are cached.
    """

    def __init__(self, merges: list[tuple[int, int, int]]):
        self.merge_of = {
            left << 32 | right: (rank, merged)
            for rank, (left, right, merged) in enumerate(merges)
        }
        self.origin_of = {
            merged: (rank, right) for rank, (_, right, merged) in enumerate(merges)
        }

    def __missing__(self, key: int) -> int:
        left_id, last_id = key >> 32, key & 0xFFFFFFFF
        rank_limit = len(self.merge_of)
        merged_id = _NO_MERGE
        while True:
            merge = self.merge_of.get(left_id << 32 | last_id)
            if merge and merge[0] < rank_limit:
                merged_id = merge[1]
            if left_id not in self.origin_of:
                self[key] = merged_id
                return merged_id
            rank_limit, left_id = self.origin_of[left_id]


class TrieEncoder:
    """Encodes words as token ids, packed as little-endian unsigned 32-bit integers."""

    MAX_REMEMBERED = 500_000

    def __init__(self, vocabulary: Vocabulary):
        self.byte_ids = vocabulary.byte_ids
        self.lengths = [len(token) for token in vocabulary.tokens]
        self.packed = [
            token_id.to_bytes(4, "little") for token_id in range(len(vocabulary.tokens))
        ]
        self.extensions = _MergeLookup(vocabulary.merges)

    def walk(self, branches: Iterable[tuple[int, bytes]]) -> Iterator[bytes]:
        """Traverse a trie depth-first and yield the encoding of the word at the end of each branch.

        Each branch diverges from the previous word at a given depth and adds one node per suffix byte. The state is
        the last token of each node on the current path, so each node is computed once for all words with that prefix.
        """
        byte_ids = self.byte_ids
        lengths = self.lengths
        packed = self.packed
        merge_cache = self.extensions
        if len(merge_cache) > self.MAX_REMEMBERED:
            merge_cache.clear()
        path: list[int] = []
        for depth, suffix in branches:
            del path[depth:]
            for byte in suffix:
                last_id, prefix_len = byte_ids[byte], depth
                depth += 1
                while (
                    prefix_len
                    and (merged_id := merge_cache[path[prefix_len - 1] << 32 | last_id])
                    != _NO_MERGE
                ):
                    last_id = merged_id
                    prefix_len = depth - lengths[merged_id]
                path.append(last_id)
            ids = []
            while depth:
                ids.append(packed[last_id := path[depth - 1]])
                depth -= lengths[last_id]
            ids.reverse()
            yield b"".join(ids)
