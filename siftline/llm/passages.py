"""Co-locate candidate duplicate passages of a corpus without shuffling every string.

Each window of ``length`` bytes has an anchor: the smallest hash among its substrings of a shorter length (a
minimizer). Identical windows have the same anchor, and neighbouring windows usually share one. Only anchors are
shuffled at first. A window whose anchor occurs once can't be a duplicate and is dropped. The rest get a partition
key (``route``) that depends only on the anchor: the label of one piece of text containing it. A duplicate is thus
sent as one long passage to the same partition as its original. Hash collisions can add passages but never drop one.

Hot anchors, which occur in very many pieces, are salted across several routes so that each route fits in a task.
"""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from siftline.llm.suffix_array import uint64_windows
from siftline.llm.texts import (
    Texts,
    chunk_bounds,
    lengths_to_offsets,
    find_segment_indices,
    run_offsets,
)

BLOCK_BYTES = 2 << 20
ANCHORS_PER_BUCKET = 500_000
PIECES_PER_ROUTE = 256

PASSAGE_SCHEMA = "route bigint, is_split boolean, doc_id bigint, text_key bigint, start int, bytes binary"

_CACHE_BYTES = 32 << 10
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Per anchor: its tag within the bucket, the smallest label of the pieces containing it, and the number of such pieces.
_ANCHOR_FIELDS = ("tags", "labels", "counts")
_ANCHOR_SCHEMA = "bucket bigint, block bigint, " + ", ".join(
    f"{name} binary" for name in _ANCHOR_FIELDS
)


class _PartitionLayout(NamedTuple):
    length: int
    anchor_length: int
    buckets: int
    pieces_per_route: int


class _AnchorRuns(NamedTuple):
    """Maximal runs of windows sharing an anchor, as half-open ranges of window positions."""

    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> 32)


def _compute_minimizers(
    data: np.ndarray, length: int, anchor_length: int
) -> np.ndarray:
    """Return the minimum hash over the ``anchor_length``-byte substrings of the window at each position."""
    num_substrings = length - anchor_length + 1
    word_hashes = _mix_hash(uint64_windows(data, length, "<"))
    hashes = np.zeros(len(data) + num_substrings - 1, np.uint64)
    for offset in (*range(0, anchor_length - 8, 8), anchor_length - 8):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    span = 1
    while step := min(span, num_substrings - span):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span += step
    return hashes


def _find_anchor_runs(pieces: Texts, layout: _PartitionLayout) -> _AnchorRuns:
    """Find runs of windows sharing an anchor, encoded as its bucket (upper 32 bits) and tag (lower 32 bits)."""
    length, anchor_length, num_buckets, _ = layout

    def iter_chunk_runs() -> Iterator[tuple[np.ndarray, ...]]:
        for first, last in chunk_bounds(pieces.offsets, _CACHE_BYTES):
            base = pieces.offsets[first]
            hashes = (
                _compute_minimizers(
                    pieces.data[base : pieces.offsets[last]], length, anchor_length
                )
                | 1
            )
            # Zero marks the windows that run past the end of their piece.
            hashes[
                (pieces.offsets[first + 1 : last + 1] - base)[:, None]
                - np.arange(1, length)
            ] = 0
            run_bounds = run_offsets(hashes)
            valid_runs = np.flatnonzero(hashes[run_bounds[:-1]])
            yield base + run_bounds[valid_runs], base + run_bounds[
                valid_runs + 1
            ], hashes[run_bounds[valid_runs]]

    starts, ends, hashes = map(np.concatenate, zip(*iter_chunk_runs()))
    hashes = _mix_hash(_mix_hash(hashes))
    return _AnchorRuns(
        starts,
        ends,
        ((hashes >> 32) % num_buckets << 32 | hashes & 0xFFFFFFFF).view(np.int64),
    )


def _pack_anchors(
    buckets: np.ndarray, blocks: np.ndarray, offsets: np.ndarray, *fields: np.ndarray
) -> pa.Table:
    packed = [
        Texts(field.astype("<u4").view(np.uint8), 4 * offsets)
        .to_arrow()
        .cast(pa.binary())
        for field in fields
    ]
    return pa.table([buckets, blocks, *packed], ["bucket", "block", *_ANCHOR_FIELDS])


def _unpack_anchors(rows: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the offsets of each row's anchors, followed by one flat array per anchor field."""
    fields = [Texts.of(rows[name]) for name in _ANCHOR_FIELDS]
    return fields[0].offsets // 4, *(
        field.data.view("<u4").astype(np.int64) for field in fields
    )


def _list_anchors(block: pa.Table, layout: _PartitionLayout) -> pa.Table:
    """Return a block's distinct anchors, packed into one row per bucket."""
    pieces = Texts.of(block["bytes"])
    runs = _find_anchor_runs(pieces, layout)
    order = np.argsort(runs.anchors, kind="stable")
    anchors = runs.anchors[order]
    piece_idx = find_segment_indices(pieces.offsets, runs.starts)[order]
    group_starts = run_offsets(anchors)[:-1]
    is_new_piece = np.diff(piece_idx, prepend=-1) != 0
    is_new_piece[group_starts] = True
    counts = np.add.reduceat(is_new_piece, group_starts, dtype=np.int64)
    labels = np.minimum.reduceat(block["label"].to_numpy()[piece_idx], group_starts)
    anchors = anchors[group_starts]
    offsets = run_offsets(anchors >> 32)
    buckets = anchors[offsets[:-1]] >> 32
    return _pack_anchors(
        buckets,
        np.full(len(buckets), block["block"][0].as_py()),
        offsets,
        anchors,
        labels,
        counts,
    )


def _filter_shared_anchors(bucket: pa.Table) -> pa.Table:
    """Return each block's anchors that occur in multiple pieces, with their corpus-wide labels and counts."""
    offsets, tags, labels, counts = _unpack_anchors(bucket)
    order = np.argsort(tags)
    run_bounds = run_offsets(tags[order])
    labels[order] = np.repeat(
        np.minimum.reduceat(labels[order], run_bounds[:-1]), np.diff(run_bounds)
    )
    counts[order] = np.repeat(
        np.add.reduceat(counts[order], run_bounds[:-1]), np.diff(run_bounds)
    )
    is_shared = counts > 1
    offsets = lengths_to_offsets(is_shared)[offsets]
    fields = (
        tags[is_shared],
        labels[is_shared],
        np.minimum(counts[is_shared], 0xFFFFFFFF),
    )
    shared_anchors = _pack_anchors(
        bucket["bucket"].to_numpy(), bucket["block"].to_numpy(), offsets, *fields
    )
    return shared_anchors.filter(np.diff(offsets) > 0)


def _extract_passages(
    block: pa.Table, shared_anchors: pa.Table, layout: _PartitionLayout
) -> pa.Table:
    """Extract the maximal runs of a block's windows that have shared anchors and the same route."""
    pieces = Texts.of(block["bytes"])
    runs = _find_anchor_runs(pieces, layout)
    offsets, tags, labels, counts = _unpack_anchors(shared_anchors)
    anchor_keys = (
        np.repeat(shared_anchors["bucket"].to_numpy(), np.diff(offsets)) << 32 | tags
    )
    anchor_idx = (
        pc.index_in(runs.anchors, pa.array(anchor_keys)).fill_null(-1).to_numpy()
    )
    starts = runs.starts[anchor_idx >= 0]
    ends = runs.ends[anchor_idx >= 0]
    anchor_idx = anchor_idx[anchor_idx >= 0]

    piece_idx = find_segment_indices(pieces.offsets, starts)
    # Round up to a power of two so that neighbouring anchors with slightly different counts still share routes.
    num_splits = 1 << np.frexp((counts[anchor_idx] - 1) // layout.pieces_per_route)[
        1
    ].astype(np.int64)
    routes = (
        labels[anchor_idx] << 32
        | num_splits + block["label"].to_numpy()[piece_idx] % num_splits
    )

    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] != ends[:-1]) | (routes[1:] != routes[:-1])
    is_first = is_boundary[:-1]
    is_last = is_boundary[1:]
    starts = starts[is_first]
    ends = ends[is_last] + layout.length - 1
    piece_idx = piece_idx[is_first]
    return pa.table(
        {
            "route": routes[is_first],
            "is_split": num_splits[is_first] > 1,
            "doc_id": block["doc_id"].take(piece_idx),
            "text_key": block["text_key"].take(piece_idx),
            "start": (
                block["start"].to_numpy()[piece_idx]
                + starts
                - pieces.offsets[piece_idx]
            ).astype(np.int32),
            "bytes": pieces.cut(starts, ends),
        }
    )


def find_candidate_passages(
    pieces: DataFrame, total_bytes: int, length: int, anchor_length: int
) -> DataFrame:
    """Return passages (``PASSAGE_SCHEMA``) covering every ``length``-byte window that occurs in multiple pieces.

    A piece is a few kilobytes of a document: ``doc_id``, ``text_key``, ``start`` and ``bytes``. Identical windows
    fall in passages with the same ``route``, unless those are marked ``is_split``. A route holds passages from at most
    about ``PIECES_PER_ROUTE`` pieces per anchor, regardless of document length or the number of duplicates.
    """
    num_buckets = ceil(
        2 * total_bytes / (length - anchor_length + 2) / ANCHORS_PER_BUCKET
    )
    num_blocks = max(
        ceil(total_bytes / BLOCK_BYTES),
        num_buckets,
        pieces.sparkSession.sparkContext.defaultParallelism,
    )
    layout = _PartitionLayout(length, anchor_length, num_buckets, PIECES_PER_ROUTE)

    by_block = pieces.selectExpr(
        "*",
        "shiftrightunsigned(xxhash64(doc_id, start), 32) AS label",
        f"pmod(xxhash64(start, doc_id), {num_blocks}) AS block",
    ).groupBy("block")
    anchors = by_block.applyInArrow(
        lambda block: _list_anchors(block, layout), _ANCHOR_SCHEMA
    )
    shared_anchors = anchors.groupBy("bucket").applyInArrow(
        _filter_shared_anchors, _ANCHOR_SCHEMA
    )
    cogrouped = by_block.cogroup(shared_anchors.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, shared: _extract_passages(block, shared, layout), PASSAGE_SCHEMA
    )
