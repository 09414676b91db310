import random

import numpy as np
import pytest
import xxhash

from siftline.llm import queries, simhash
from siftline.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.helpers import assert_same_rows, read_stored_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCUMENTS,
    reference_connected_components,
    words_of,
)


def reference_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in words_of(text)]
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    return list(
        zip(
            ids,
            fingerprints,
            reference_connected_components(
                ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4
            ),
        )
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def test_query_matches_brute_force(spark, sample_tables):
    groups = reference_duplicate_groups(
        [
            (row["doc_id"], row["text"])
            for row in read_stored_rows(sample_tables, "documents")
        ]
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in groups
    ]
    assert_same_rows(queries.simhash_near_dedup(spark, sample_tables), expected)


@pytest.mark.parametrize(
    ("shard_rows", "tile_rows", "distance"),
    [(1024, 2048, 4), (1, 8, 4), (0, 8, 4), (0, 8, 6)],
)
def test_components_match_brute_force_for_each_shard_config(
    table, monkeypatch, shard_rows, tile_rows, distance
):
    monkeypatch.setattr(simhash, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(simhash, "TILE_ROWS", tile_rows)
    rng = random.Random(0)

    def flip_bits(fingerprint: int, n_bytes: int) -> int:
        return fingerprint ^ sum(
            1 << 8 * byte_index + rng.randrange(8)
            for byte_index in rng.sample(range(8), n_bytes)
        )

    centers = [rng.getrandbits(64) for _ in range(250)]
    dense_cluster = (flip_bits(centers[0], rng.randint(1, 6)) for _ in range(80))
    fingerprints = list(
        {
            *centers,
            *(
                flip_bits(center, distance + (i % 4 == 0))
                for i, center in enumerate(centers)
            ),
            *dense_cluster,
        }
    )
    nodes = [to_signed_int64(fingerprint) for fingerprint in fingerprints]
    edges = set(
        map(
            frozenset,
            find_near_duplicate_edges(
                table("node bigint", zip(nodes)), distance
            ).collect(),
        )
    )
    expected = reference_connected_components(
        nodes, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= distance
    )
    assert (
        reference_connected_components(
            nodes, lambda i, j: frozenset((nodes[i], nodes[j])) in edges
        )
        == expected
    )


def test_groups_edge_case_rows_by_text(odd_documents, as_if_large):
    expected = [
        (doc_id, to_signed_int64(fingerprint), component)
        for doc_id, fingerprint, component in reference_duplicate_groups(
            EDGE_CASE_DOCUMENTS
        )
    ]
    assert_same_rows(near_duplicate_groups(odd_documents), expected)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(odd_documents):
    groups = reference_duplicate_groups(EDGE_CASE_DOCUMENTS)
    expected = {
        (*row, *CONFLICTING_COLUMN_NAMES)
        for row, (doc_id, _, component) in zip(EDGE_CASE_DOCUMENTS, groups)
        if doc_id == component
    }
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    assert_same_rows(deduplicated_df, list(expected))


def test_handles_empty_input(no_documents):
    assert drop_near_duplicates(no_documents).isEmpty()
