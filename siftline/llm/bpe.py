"""Byte-level BPE encoding and decoding of whole texts, with the same results as the ``tokenizers`` library.

Each task splits a few megabytes of text at a time into words, inserts the distinct ones into a trie, and encodes
them in one walk (see ``bpe_vocabulary``). Nothing is shuffled, and only the vocabulary is broadcast. Token ids are
kept as training shards hold them: one binary value per text, of little-endian unsigned 32-bit integers.
"""

import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    conv,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
)
from tokenizers.pre_tokenizers import ByteLevel

from siftline.llm.bpe_vocabulary import TrieEncoder, Vocabulary
from siftline.llm.texts import (
    Texts,
    byte_classes,
    iter_chunk_slices,
    concat_ranges,
    sanitize_text,
)

TRIE_TEXT_BYTES = 8 << 20

# The endings that the byte-level splitting rule keeps with an apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_SPACE_CLASS = 3


def _classify_character(char: str) -> int:
    """Letter, number, other or space. The library is asked, since Unicode versions differ on new characters."""
    splitter = ByteLevel(add_prefix_space=False)
    joins = [
        len(splitter.pre_tokenize_str(neighbour + char)) == 1 for neighbour in "a1!"
    ]
    return joins.index(True) if any(joins) else _SPACE_CLASS


def _mark_word_boundaries(texts: Texts, classes: np.ndarray) -> np.ndarray:
    """Mark where words begin, and the end of the data.

    A word is a contraction or a run of one class. The last white-space character before a word stands apart from
    its run, and joins the word if it is a plain space.
    """
    data, size = texts.data, len(texts.data)
    edges = np.ones(size + 1, bool)
    text_edges = np.zeros(size + 3, bool)
    edges[1:-1] = classes[1:] != classes[:-1]
    text_edges[texts.offsets] = True

    gaps = np.flatnonzero(
        edges[1:-1] & (classes[:-1] == _SPACE_CLASS) & ~text_edges[1:size]
    )
    edges[gaps + 1] = data[gaps] != 0x20
    while (inside_character := data[gaps] & 0xC0 == 0x80).any():
        gaps -= inside_character
    edges[gaps] = edges[texts.offsets] = True

    apostrophes = np.flatnonzero((data == 0x27) & edges[:-1])
    for ending in _CONTRACTIONS:
        found = apostrophes
        for distance, byte in enumerate(ending, 1):
            found = found[~text_edges[found + distance]]
            found = found[data[found + distance] == byte]
        edges[found + 1], edges[found + 1 + len(ending)] = False, True
    return edges


def iter_trie_branches(words: pa.Array) -> Iterator[tuple[int, bytes]]:
    """Insert sorted, distinct words into a trie: the depth at which each branches off, and the nodes that it adds."""
    previous = b""
    for word in words.to_numpy(zero_copy_only=False):
        depth = 0
        for old, new in zip(previous, word):
            if old != new:
                break
            depth += 1
        yield depth, word[depth:]
        previous = word


def _concatenate(parts: pa.Array, choices: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Join the chosen parts between each two offsets."""
    chosen = Texts.of(parts.take(choices))
    return Texts(chosen.data, chosen.offsets[offsets]).to_arrow().cast(pa.binary())


class Codec:
    """Encodes and decodes chunks of texts inside one task."""

    def __init__(self, vocabulary: Vocabulary):
        self.encoder = TrieEncoder(vocabulary)
        self.classify = cache(_classify_character)
        self.tokens = pa.array([*vocabulary.tokens, b""], pa.large_binary())
        self.specials = pa.array(vocabulary.special_ids.keys(), pa.large_binary())
        self.special_ids = pa.array(self.encoder.packed, pa.large_binary()).take(
            pa.array(vocabulary.special_ids.values(), pa.int64())
        )
        longest_first = sorted(vocabulary.special_ids, key=len, reverse=True)
        self.special_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )

    def _split(self, texts: Texts) -> Texts:
        """A special token is a word, and the text on either side of it is split on its own."""
        data = memoryview(texts.data)
        offsets = texts.offsets.tolist()
        found = [
            m.span()
            for span in zip(offsets, offsets[1:])
            for m in self.special_pattern.finditer(data, *span)
        ]
        starts, ends = np.array(found, np.int64).reshape(-1, 2).T
        between = Texts(texts.data, np.concatenate([texts.offsets, starts, ends]))
        edges = _mark_word_boundaries(between, byte_classes(texts.data, self.classify))
        edges[concat_ranges(starts + 1, ends - starts - 1)] = False
        return Texts(texts.data, np.flatnonzero(edges))

    def encode(self, values: pa.Array) -> pa.Array:
        texts = Texts.of(values)
        words = self._split(texts)
        encoded = words.to_arrow().dictionary_encode()
        order = pc.sort_indices(encoded.dictionary).to_numpy()
        distinct = encoded.dictionary.take(order)
        ids = pa.array(
            self.encoder.walk(iter_trie_branches(distinct)), pa.large_binary()
        )
        ids = pc.coalesce(
            self.special_ids.take(pc.index_in(distinct, self.specials)), ids
        )
        places = np.argsort(order)[encoded.indices.to_numpy()]
        return _concatenate(ids, places, np.searchsorted(words.offsets, texts.offsets))

    def decode(self, values: pa.Array) -> pa.Array:
        packed = Texts.of(values)
        if (packed.offsets % 4).any():
            raise ValueError("Packed token ids must be a multiple of four bytes long")
        ids = np.minimum(packed.data.view("<u4"), len(self.tokens) - 1)
        joined = _concatenate(self.tokens, ids, packed.offsets // 4)
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [value.decode(errors="replace") for value in joined.to_pylist()],
                pa.string(),
            )

    def round_trip(self, values: pa.Array) -> pa.Array:
        ids = self.encode(values)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded_text"]
        )


def _make_codec_udf(
    rows: DataFrame,
    vocabulary: Vocabulary,
    step: Callable[[Codec, pa.Array], pa.Array],
    returns: str,
) -> Callable[[Column], Column]:
    # A broadcast only names its classes, which executors without this package couldn't import.
    shared = rows.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(Vocabulary(*shared.value))
        for values in batches:
            yield pa.concat_arrays(
                [
                    step(codec, values[part])
                    for part in iter_chunk_slices(values, TRIE_TEXT_BYTES)
                ]
            )

    return arrow_udf(apply, returns)


def _token_count() -> Column:
    return expr("length(token_ids) DIV 4")


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the packed ``token_ids`` of ``text`` and their number ``n_tokens``, without truncation or added tokens.

    A special token's string in a text becomes its id. Null and empty texts have no tokens, malformed bytes are
    read as U+FFFD, and each row is encoded whatever the others hold.
    """
    token_ids = _make_codec_udf(docs, vocabulary, Codec.encode, "binary")(
        sanitize_text()
    )
    return docs.withColumn("token_ids", token_ids).withColumn(
        "n_tokens", _token_count()
    )


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the ``decoded_text`` of the packed ``token_ids``, special tokens included.

    Null ids give an empty text, unknown ids are skipped, and bytes that make no character become U+FFFD.
    """
    return rows.withColumn(
        "decoded_text",
        _make_codec_udf(rows, vocabulary, Codec.decode, "string")("token_ids"),
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encode`` and then ``decode``, in one pass through Python."""
    both = _make_codec_udf(
        docs,
        vocabulary,
        Codec.round_trip,
        "struct<token_ids: binary, decoded_text: string>",
    )
    return (
        docs.withColumn("token_ids", both(sanitize_text()))
        .withColumns(
            {name: col("token_ids")[name] for name in ("token_ids", "decoded_text")}
        )
        .withColumn("n_tokens", _token_count())
    )


def unpack_token_ids(packed: Column) -> Column:
    """Packed token ids as an array of integers."""
    little_endian = regexp_extract_all(F.hex(packed), lit(".{8}"), 0)
    big_endian = transform(
        little_endian,
        lambda digits: regexp_replace(digits, "(..)(..)(..)(..)", "$4$3$2$1"),
    )
    return transform(big_endian, lambda digits: conv(digits, 16, 10).cast("int"))
