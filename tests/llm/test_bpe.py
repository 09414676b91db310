import hashlib
import json
import os
import pickle
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from siftline.errors import InvalidInput
from siftline.llm import bpe, queries
from siftline.llm.bpe_vocabulary import load_vocabulary, parse_vocabulary
from tests.helpers import assert_same_rows, read_stored_rows
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, EDGE_CASE_DOCUMENTS

CHARACTERS = "'stdmlrev aA1.!\n\t\r\x00\x1c\x85\xa0\u2003é日٣😀\u0301"
TEXT_FRAGMENTS = [*CHARACTERS, "'ll", "'re", "  ", "the", "<|endoftext|>", "<|", "000"]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@pytest.fixture(scope="module")
def codec(vocabulary) -> bpe.Codec:
    return bpe.Codec(vocabulary)


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def reference_token_ids(
    tokenizer: Tokenizer, texts: list[str | None]
) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text() | st.none(),
        min_size=1,
        max_size=6,
    )
)
def test_encode_matches_reference_tokenizer_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(packed, reference_token_ids(library, texts)))
    assert codec.decode(ids).to_pylist() == [text or "" for text in texts]


def test_encodes_repeated_patterns_vocabulary_tokens_and_all_unicode_planes(
    codec, library, vocabulary
):
    repeated_texts = [
        pattern * count
        for pattern in ("a", "-", "ab", "0", ".", "\n", "=*")
        for count in range(1, 70)
    ]
    tokens = [token.decode(errors="ignore") for token in vocabulary.tokens]
    characters = [
        chr(code_point)
        for code_point in range(0, sys.maxunicode, 37)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        *repeated_texts,
        "\n".join(tokens),
        "".join(token.strip() for token in tokens),
        "a".join(characters),
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(
        map(packed, reference_token_ids(library, texts))
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300)))
def test_decode_matches_reference_tokenizer(codec, library, ids):
    expected = library.decode(ids, skip_special_tokens=False)
    assert codec.decode(pa.array([packed(ids), None])).to_pylist() == [expected, ""]


def test_trie_stores_shared_prefixes_once():
    branches = bpe.iter_trie_branches(
        pa.array([b"car", b"card", b"care", b"cat", b"dog"])
    )
    assert list(branches) == [(0, b"car"), (3, b"d"), (3, b"e"), (2, b"t"), (0, b"dog")]


def test_query_matches_reference_tokenizer(spark, sample_tables, library):
    rows = read_stored_rows(sample_tables, "documents")
    expected = []
    for row, ids in zip(
        rows, reference_token_ids(library, [row["text"] for row in rows])
    ):
        payloads = packed(ids), library.decode(ids, skip_special_tokens=False).encode()
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(queries.bpe_round_trip(spark, sample_tables), expected)


def test_round_trip_handles_edge_cases_and_empty_input(
    odd_documents, no_documents, vocabulary, library, many_tasks
):
    decoded_df = bpe.decode(bpe.encode(odd_documents, vocabulary), vocabulary)
    expected_ids = reference_token_ids(library, [row[1] for row in EDGE_CASE_DOCUMENTS])
    expected = [
        (*row, *CONFLICTING_COLUMN_NAMES, ids, len(ids), row[1] or "")
        for row, ids in zip(EDGE_CASE_DOCUMENTS, expected_ids)
    ]
    assert_same_rows(
        decoded_df.withColumn("token_ids", bpe.unpack_token_ids(col("token_ids"))),
        expected,
    )
    assert bpe.round_trip(no_documents, vocabulary).collect() == []


def test_round_trip_replaces_invalid_utf8_in_single_python_pass(spark, vocabulary):
    # The invalid UTF-8 is synthetic test data.
    result_df = bpe.round_trip(
        spark.range(1).selectExpr("CAST(X'61FF62' AS string) AS text"), vocabulary
    )
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("apply(") == 1
    )
    assert result_df.first().decoded_text == "a\ufffdb"


def test_rejects_unsupported_or_missing_tokenizers(spark, library, tmp_path):
    spec = json.loads(library.to_str())
    with pytest.raises(InvalidInput, match="normalizer"):
        parse_vocabulary(json.dumps(spec | {"normalizer": {"type": "NFC"}}))
    spec["model"]["merges"].reverse()
    with pytest.raises(InvalidInput, match="comes before"):
        parse_vocabulary(json.dumps(spec))
    with pytest.raises(InvalidInput, match="no tokenizer file"):
        load_vocabulary(spark, str(tmp_path / "absent.json"))


def test_broadcast_vocabulary_unpickles_without_siftline(
    spark, no_documents, vocabulary, monkeypatch
):
    broadcast_values = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_values.append(value) or original_broadcast(value),
    )
    bpe.encode(no_documents, vocabulary)
    assert b"siftline" not in pickle.dumps(broadcast_values[0])
