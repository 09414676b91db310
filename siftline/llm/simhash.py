"""Near-duplicate detection using SimHash (Charikar, 2002), with a byte-position inverted index.

Two 64-bit fingerprints that differ in at most d bits agree in at least 8 - d of their bytes. The index maps each
(position, byte) to a posting list of distinct fingerprints. Scanning these lists counts the matching bytes of each
pair; only pairs that reach the minimum have their Hamming distance verified.

A full posting list holds 1/256 of the corpus, so the index is sharded by the first few bytes that a pair shares, and
each task builds the lists of the remaining positions for its shards. Tasks emit a spanning forest, never all pairs.
An oversized shard is split into parts that are first searched independently. The parts are then compared with each
other, skipping members that are already connected, which covers most of a large near-duplicate group.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, expr, lit

from siftline.errors import InvalidInput
from siftline.llm.components import assign_component_ids, connected_components
from siftline.llm.frames import (
    left_join_null_safe,
    alias_passthrough_columns,
    document_keys,
    alias_columns,
    materialize,
    with_join_hint,
    restore_columns,
)
from siftline.llm.groups import BOTH, LEFT, assign_tiles, map_groups, union_sets
from siftline.llm.texts import (
    Texts,
    chunk_bounds,
    is_space,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    make_text_udf,
)
from siftline.operators.ordered import top_n_per_group
from siftline.sources.scratch import frees_scratch

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
SHARD_ROWS = 1024
TILE_ROWS = 2048

_COUNTS_PER_BATCH = 1 << 20
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def _hash_shingles(texts: Texts, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of all texts and the number of shingles per text."""
    data = np.insert(texts.data, texts.offsets[1:], 0x20)
    in_word = ~is_space(data)
    word_ends = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1
    word_offsets = np.searchsorted(
        word_ends, texts.offsets + np.arange(len(texts.offsets))
    )
    # Normalize to exactly one space after each word, so that every shingle is a contiguous slice.
    data[word_ends], in_word[word_ends] = 0x20, True
    normalized = data[in_word]
    word_starts = np.concatenate([[0], np.flatnonzero(normalized == 0x20) + 1])

    word_counts = np.diff(word_offsets)
    widths = np.minimum(word_counts, shingle_words)
    counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    starts = concat_ranges(word_offsets[:-1], counts)
    slices = map(
        slice,
        word_starts[starts].tolist(),
        (word_starts[starts + np.repeat(widths, counts)] - 1).tolist(),
    )
    shingles = map(normalized.tobytes().lower().__getitem__, slices)
    return (
        np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(starts)
        ),
        counts,
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a bigint. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Shingles are space-joined word n-grams with A-Z lowercased, including duplicates. A text with fewer than
    ``shingle_words`` words is a single shingle. Null texts and texts without words have the fingerprint 0.
    """

    def fingerprint_chunk(values: pa.Array) -> pa.Array:
        hashes, counts = _hash_shingles(Texts.of(values), shingle_words)
        bin_offsets = np.repeat(256 * np.arange(len(counts)), counts)
        bit_counts = [
            np.bincount(bin_offsets + byte, minlength=256 * len(counts)).reshape(
                -1, 256
            )
            @ _BITS_OF_BYTE
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        return pa.array(
            np.packbits(
                2 * np.hstack(bit_counts) > counts[:, None], bitorder="little"
            ).view("<i8")
        )

    return make_text_udf(fingerprint_chunk, "bigint")(text)


def _shard_masks(n_fingerprints: int, min_matches: int) -> list[int]:
    """Return a bit mask for each set of byte positions that can be the first few a near-duplicate pair shares.

    Larger inputs use more positions per mask to keep shards small. This does not affect which edges are found.
    """
    depth = 1
    while depth < min_matches - 1 and n_fingerprints > SHARD_ROWS * 256**depth:
        depth += 1
    return [
        sum(0xFF << 8 * p for p in positions)
        for positions in combinations(range(8 - min_matches + depth), depth)
    ]


def _build_posting_lists(
    values: np.ndarray, sides: np.ndarray, first_position: int
) -> tuple[np.ndarray, ...]:
    """Index one tile's fingerprints by their bytes from ``first_position`` on. Left-side rows must come first.

    Returns the concatenated posting lists and, per fingerprint and position, the offset and count of its candidates.
    """
    indexed_bytes = values.view(np.uint8).reshape(-1, 8)[:, first_position:]
    keys = (
        indexed_bytes + 256 * np.arange(indexed_bytes.shape[1], dtype=np.uint16)
    ).ravel()
    order = np.argsort(keys, kind="stable")
    postings = order // indexed_bytes.shape[1]
    offsets = run_offsets(keys[order])
    if sides[0] == BOTH:
        starts = np.arange(1, len(order) + 1)
        counts = np.repeat(offsets[1:], np.diff(offsets)) - starts
    else:
        is_left = sides[postings] == LEFT
        starts = np.repeat(
            offsets[:-1] + np.add.reduceat(is_left, offsets[:-1], dtype=np.int64),
            np.diff(offsets),
        )
        counts = (np.repeat(offsets[1:], np.diff(offsets)) - starts) * is_left
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return (
        postings,
        starts[ranks].reshape(indexed_bytes.shape),
        counts[ranks].reshape(indexed_bytes.shape),
    )


def _link_tile(
    values: np.ndarray, sides: np.ndarray, mask: int, max_distance: int
) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component. All ``values`` must agree under ``mask``."""
    postings, starts, counts = _build_posting_lists(
        values, sides, mask.bit_length() // 8
    )
    candidate_counts = counts.sum(axis=1)
    roots = np.arange(len(values))
    for start, end in chunk_bounds(
        lengths_to_offsets(candidate_counts), _COUNTS_PER_BATCH
    ):
        candidate_idx = postings[
            concat_ranges(starts[start:end].ravel(), counts[start:end].ravel())
        ]
        query_idx = np.repeat(np.arange(start, end), candidate_counts[start:end])
        pairs, match_counts = np.unique(
            query_idx << 32 | candidate_idx, return_counts=True
        )
        pairs = pairs[match_counts + mask.bit_count() // 8 >= 8 - max_distance]
        left, right = pairs >> 32, pairs & 0xFFFFFFFF
        within_distance = np.bitwise_count(values[left] ^ values[right]) <= max_distance
        union_sets(roots, left[within_distance], right[within_distance])
    return roots


def _link_tiles(tiled: DataFrame, max_distance: int) -> DataFrame:
    def find_edges(rows: pa.Table, _: np.ndarray) -> Iterator[pa.RecordBatch]:
        rows = rows.sort_by([("tile", "ascending"), ("side", "ascending")])
        values, sides, masks = (
            rows[name].to_numpy() for name in ("node", "side", "mask")
        )
        roots = np.arange(len(values))
        tile_offsets = run_offsets(rows["tile"].to_numpy())
        for tile in map(slice, tile_offsets[:-1], tile_offsets[1:]):
            if tile.stop - tile.start > 1:
                unsigned = values[tile].astype("<u8")
                roots[tile] = tile.start + _link_tile(
                    unsigned, sides[tile], int(masks[tile.start]), max_distance
                )
        is_non_root = roots != np.arange(len(values))
        yield pa.record_batch(
            {"node": values[is_non_root], "root": values[roots[is_non_root]]}
        )

    return map_groups(
        tiled.select("tile", "side", "mask", "node"),
        "tile",
        find_edges,
        "node bigint, root bigint",
    )


def find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges that connect the distinct fingerprints in ``node`` exactly as all pairs within the distance would."""
    if not 0 <= max_distance <= 6:
        raise InvalidInput(f"max_distance must be from 0 to 6 bits, got {max_distance}")
    masks = lit(_shard_masks(nodes.count(), 8 - max_distance)).cast("array<bigint>")
    members = nodes.select("node", explode(masks).alias("mask"))
    members = members.selectExpr("*", "xxhash64(mask, node & mask) AS cell")
    oversized_shards = materialize(
        members.groupBy("cell")
        .agg(ceil(count("*") / TILE_ROWS).alias("parts"))
        .filter("parts > 1")
    )
    members = members.join(with_join_hint(oversized_shards), "cell", "left")

    salted_tile_sql = "xxhash64(cell, pmod(xxhash64(mask, node), parts)) AS tile"
    edges = _link_tiles(
        members.selectExpr("*", salted_tile_sql, f"{BOTH}Y AS side"), max_distance
    )
    if oversized_shards.isEmpty():
        return edges
    components = connected_components(edges).withColumnRenamed("root", "team")
    split_members = materialize(
        members.filter("parts IS NOT NULL").join(components, "node", "left")
    )
    return components.union(
        _link_tiles(assign_tiles(split_members, TILE_ROWS), max_distance)
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``fingerprint``. Fingerprints are deduplicated before indexing."""
    fingerprints = materialize(fingerprints)
    nodes = materialize(
        fingerprints.groupBy(col("fingerprint").alias("node")).agg(
            F.min("doc_id").alias("first_id")
        )
    )
    components = materialize(
        assign_component_ids(
            nodes, find_near_duplicate_edges(nodes, max_distance)
        ).drop("first_id")
    )
    return left_join_null_safe(fingerprints, components, {"node": col("fingerprint")})


@frees_scratch
def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits; no such pair is missed.
    Texts without words are matched like any other. Duplicate rows are preserved, rows that share an id are each
    grouped by their own text, and a group whose ids are all null has a null ``component_id``.
    """
    return _cluster_fingerprints(
        docs.select(
            "doc_id", fingerprint(col("text"), shingle_words).alias("fingerprint")
        ),
        max_distance,
    )


@frees_scratch
def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each of the ``near_duplicate_groups``, with all its columns.

    If that document has several rows with the same id and text, only one is kept.
    """
    keys = document_keys()
    fingerprints = docs.select(
        *alias_columns(keys),
        fingerprint(col("text"), shingle_words).alias("fingerprint"),
    )
    key_counts = (
        _cluster_fingerprints(fingerprints, max_distance)
        .groupBy(*keys, expr("doc_id <=> component_id AS stays"))
        .count()
    )
    duplicates = materialize(key_counts.filter("NOT stays OR count > 1").drop("count"))
    aliased = alias_passthrough_columns(docs, "doc_id", "text")
    # The duplicates grow with the corpus, so use a sort-merge join instead of a broadcast even when there are few.
    joined = left_join_null_safe(aliased, duplicates.hint("merge"), keys)
    deduplicated = joined.filter("stays IS NULL")
    if not duplicates.filter("stays").isEmpty():
        tiebreaker = f"to_json(struct({', '.join(aliased.columns)}))"
        deduplicated = deduplicated.union(
            top_n_per_group(
                joined.filter("stays"), ["doc_id", "text"], [tiebreaker], 1
            ).drop("place")
        )
    return restore_columns(deduplicated, docs)
