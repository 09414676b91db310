import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from siftline.errors import InvalidInput
from siftline.llm import passages, queries, substring_dedup
from siftline.llm.substring_dedup import (
    bytes_outside_spans,
    mark_repeats,
    remove_repeats,
)
from siftline.llm.suffix_array import common_prefix_lengths, suffix_array
from tests.helpers import assert_same_rows, read_stored_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    as_documents,
    apply_random_edits,
    generate_text,
)


def reference_retained_segments(
    rows: list[tuple], min_length: int = 50
) -> list[list[bytes]]:
    """Return each row's byte segments outside its duplicate spans, using a brute-force sliding-window index."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for offset in range(len(data) - min_length + 1):
            first_doc_by_window.setdefault(data[offset : offset + min_length], doc_id)
    segments = []
    for doc_id, data in texts:
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - min_length + 1 if doc_id is not None else 0):
            if first_doc_by_window[data[offset : offset + min_length]] < doc_id:
                duplicate_mask[offset : offset + min_length] = b"x" * min_length
        boundaries = [
            0,
            *(
                offset
                for match in re.finditer(b"x+", duplicate_mask)
                for offset in match.span()
            ),
            len(data),
        ]
        segments.append(
            [data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]
        )
    return segments


def assert_duplicates_marked(docs_df, rows: list[tuple], min_length: int = 50) -> None:
    actual_df = mark_repeats(docs_df, min_length).select(
        "doc_id", F.size("repeated_spans"), bytes_outside_spans()
    )
    expected = [
        (row[0], len(segments) - 1, b"".join(segments))
        for row, segments in zip(rows, reference_retained_segments(rows, min_length))
    ]
    assert_same_rows(actual_df, expected)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab" * 9, b"a" * 11]), min_size=1
    ),
    st.integers(1, 60),
)
def test_suffix_array_is_sorted_and_lcp_lengths_are_correct(parts, depth):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    suffix_offsets = suffix_array(data, depth)
    prefixes = [
        text[offset : offset + depth].ljust(depth, b"\0") for offset in suffix_offsets
    ]
    assert sorted(suffix_offsets) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [
        next((i for i in range(depth) if a[i] != b[i]), depth)
        for a, b in zip(prefixes, prefixes[1:])
    ]
    assert common_prefix_lengths(data, suffix_offsets, depth).tolist() == [
        0,
        *expected_lcp,
    ]


def test_query_matches_brute_force(spark, sample_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_tables, "documents")
    ]
    expected = []
    for (doc_id, text), segments in zip(rows, reference_retained_segments(rows)):
        size = len(text.encode())
        retained = b"".join(segments)
        expected.append(
            (
                doc_id,
                size,
                size - len(retained),
                len(segments) - 1,
                hashlib.sha256(retained).hexdigest(),
            )
        )
    assert_same_rows(queries.suffix_array_dedup(spark, sample_tables), expected)


def test_duplicate_requires_fifty_byte_match_within_one_earlier_document(table):
    first, second = (
        generate_text(seed, 40).encode("ascii", "ignore").decode() for seed in (1, 2)
    )
    texts = [
        first,
        second,
        f"#{first[:49]}#",
        f"<{first[:50]}>",
        first[-30:] + second[:30],
        first[:50] + second[:50],
    ]
    marked_rows = (
        mark_repeats(table(DOCUMENT_SCHEMA, as_documents([*texts, "ab" * 200])))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.repeated_spans for row in marked_rows] == [
        [],
        [],
        [],
        [(1, 51)],
        [],
        [(0, 100)],
        [],
    ]


@pytest.mark.parametrize("length", [8, 50])
def test_finds_all_duplicates_when_skewed_passages_are_split_across_routes(
    table, as_if_large, monkeypatch, length
):
    for name, value in {
        "BLOCK_BYTES": 9000,
        "ANCHORS_PER_BUCKET": 2000,
        "PIECES_PER_ROUTE": 3,
    }.items():
        monkeypatch.setattr(passages, name, value)
    monkeypatch.setattr(substring_dedup, "PIECE_BYTES", 256)
    monkeypatch.setattr(substring_dedup, "SUFFIX_ARRAY_BYTES", 1000)
    texts = [
        apply_random_edits(generate_text(0, 100), seed, seed % 3) for seed in range(30)
    ]
    texts += [
        f"{generate_text(seed, 30)} {generate_text(99, 15)} {generate_text(seed + 100, 9)}"
        for seed in range(1, 30)
    ]
    rows = as_documents([*texts, "z" * 3000, "z" * 2000])[::-1]
    assert_duplicates_marked(table(DOCUMENT_SCHEMA, rows), rows, length)


def test_shuffles_only_shared_passages_and_splits_skewed_ones(table):
    frequent_passage = generate_text(0, 30).encode()
    rows = [
        (
            doc_id,
            0,
            0,
            (
                frequent_passage
                if doc_id >= 100
                else generate_text(doc_id + 1, 30).encode()
            ),
        )
        for doc_id in range(3100)
    ]
    chunks_df = table("doc_id bigint, text_key bigint, start int, bytes binary", rows)
    candidates = passages.find_candidate_passages(
        chunks_df, 3100 * len(frequent_passage), 50, 28
    ).collect()
    assert [(row.is_split, row.bytes) for row in candidates] == [
        (True, frequent_passage)
    ] * 3000
    assert (
        max(Counter(row.route for row in candidates).values())
        <= passages.PIECES_PER_ROUTE
    )


def test_preserves_columns_and_utf8_boundaries_for_edge_case_rows(odd_documents, table):
    """The two added texts share the last byte of their first characters and the first byte of their last."""
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, f"é{generate_text(7, 20)}é", None, None),
        (21, f"<©{generate_text(7, 20)}è>", None, None),
    ]
    docs_df = odd_documents.union(
        table(DOCUMENT_SCHEMA, rows[-2:]).select(
            "*", *map(lit, CONFLICTING_COLUMN_NAMES)
        )
    )
    expected_texts = [
        "".join(segment.decode(errors="ignore") for segment in segments)
        for segments in reference_retained_segments(rows)
    ]
    result_df = remove_repeats(docs_df)
    assert expected_texts[-1] == "<>" and result_df.columns == docs_df.columns
    assert_same_rows(
        result_df,
        [
            (row[0], row[1] and text, *row[2:], *CONFLICTING_COLUMN_NAMES)
            for row, text in zip(rows, expected_texts)
        ],
    )


def test_handles_empty_input_and_rejects_length_below_minimum(no_documents):
    assert_duplicates_marked(no_documents, [])
    with pytest.raises(InvalidInput):
        mark_repeats(no_documents, 7)
