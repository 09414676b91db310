"""Flat byte-array representation of text batches, for vectorized processing on executors."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
)

# Words are delimited by ASCII whitespace: space and U+0009 to U+000D.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 1 << 20


class Texts(NamedTuple):
    """Byte strings in one contiguous buffer: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of an Arrow string or binary array, treating nulls as empty strings."""
        values = values.cast(pa.large_binary()).fill_null(b"")
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Extract the given byte ranges from ``data``. Ranges may overlap."""
        data = self.data.tobytes()
        return pa.array(
            [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position, for segments delimited by ``offsets``."""
    return np.searchsorted(offsets, positions, "right") - 1


def chunk_bounds(offsets: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Group whole segments into chunks of about ``chunk_size`` and return each chunk's half-open index range."""
    return pairwise(run_offsets(offsets[:-1] // chunk_size).tolist())


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def byte_classes(data: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Map each byte of valid UTF-8 to its character's class. ``classify`` is called once per distinct character."""
    ascii_classes = bytes(classify(chr(code)) for code in range(128))
    classes = np.frombuffer(bytearray(data).translate(ascii_classes * 2), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    codes = np.frombuffer(data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4")
    unique_codes, inverse = np.unique(codes, return_inverse=True)
    code_classes = np.array(
        [classify(chr(code)) for code in unique_codes.tolist()], np.uint8
    )
    classes[non_ascii] = np.repeat(
        code_classes[inverse],
        2 + (codes >= 0x800).astype(np.int64) + (codes >= 0x10000),
    )
    return classes


def split_words(texts: Texts, word_mask: np.ndarray) -> tuple[Texts, np.ndarray]:
    """Split each text into maximal runs of ``word_mask`` bytes. Return the words and each text's offset into them."""
    boundaries = np.diff(word_mask, prepend=False, append=False)
    boundaries[texts.offsets] = True
    boundaries = np.flatnonzero(boundaries)
    is_word = word_mask[boundaries[:-1]]
    words = Texts(
        texts.data[word_mask], lengths_to_offsets(np.diff(boundaries)[is_word])
    )
    return words, np.searchsorted(boundaries[:-1][is_word], texts.offsets)


def iter_chunk_slices(
    values: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Slice a batch into chunks of about ``chunk_bytes`` to bound memory use. Individual texts are never split."""
    lengths = pc.binary_length(values).fill_null(0).to_numpy()
    return (
        slice(*bounds)
        for bounds in chunk_bounds(lengths_to_offsets(lengths), chunk_bytes)
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of texts and returns one value per text."""

    def apply(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(values[chunk]) for chunk in iter_chunk_slices(values, chunk_bytes)]
        )

    return arrow_udf(apply, return_type)


def sanitize_text(col_name: str = "text") -> Column:
    """Replace malformed UTF-8 bytes with U+FFFD and nulls with empty strings."""
    return make_valid_utf8(coalesce(col(col_name), lit("")))


def word_count(col_name: str = "text") -> Column:
    return coalesce(regexp_count(col_name, lit(WORD_PATTERN)), lit(0)).cast("bigint")
