import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from siftline.errors import InvalidInput
from siftline.llm import inputs
from siftline.llm.frames import materialize
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    as_documents,
    apply_random_edits,
    generate_text,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
PASSAGE = generate_text(900, 60)


def folder_of(path, docs_df, labels_df) -> str:
    docs_df.withColumn("n_chars", length("text").cast("bigint")).write.parquet(
        f"{path}/documents.parquet"
    )
    labels_df.write.parquet(f"{path}/labels.parquet")
    return str(path)


def read_stage_results(spark, data_dir: str) -> list[list]:
    docs_df = input_df = inputs.read(spark, data_dir, "documents")
    results = []
    for _, apply_stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(apply_stage(spark, docs_df, data_dir))
        results.append(docs_df.collect())
    return results


def test_each_stage_consumes_previous_stage_output(spark, table, tmp_path):
    clean_texts = [
        generate_text(0, 3000),
        *(generate_text(seed, 100) for seed in range(1, 100)),
    ]
    # "blorp" is a synthetic placeholder for a toxic term.
    toxic_texts = [
        f"{generate_text(seed, 50)} blorp blorp {generate_text(seed + 100, 50)}"
        for seed in range(100, 130)
    ]
    duplicate_texts = [
        clean_texts[1],
        clean_texts[2].replace(" ", "  "),
        apply_random_edits(clean_texts[0], 1),
    ]
    shared_passage_texts = [f"First:{PASSAGE}!", f"Second={PASSAGE}?"]
    docs_df = table(
        DOCUMENT_SCHEMA,
        as_documents(
            [*clean_texts, *toxic_texts, *duplicate_texts, *shared_passage_texts]
        ),
    )
    data_dir = folder_of(
        tmp_path,
        docs_df,
        table(LABEL_SCHEMA, [(doc_id, int(doc_id >= 100)) for doc_id in range(120)]),
    )

    non_toxic, deduplicated, trimmed, mixed, encoded = read_stage_results(
        spark, data_dir
    )
    assert sorted(row.doc_id for row in non_toxic) == [*range(100), *range(130, 135)]
    assert sorted(row.doc_id for row in deduplicated) == [*range(100), 133, 134]
    expected_texts = [*clean_texts, shared_passage_texts[0], "Second=?"]
    assert [(row.text, row.n_chars) for row in sorted(trimmed)] == [
        (text, len(text)) for text in expected_texts
    ]
    assert set(mixed) < set(trimmed) and max(Counter(mixed).values()) > 1
    expected_digests = Counter(
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in mixed
    )
    assert (
        Counter((row.doc_id, row.decoded_sha256) for row in encoded) == expected_digests
    )
    assert_same_rows(corpus_pipeline.run(spark, data_dir), list(map(tuple, encoded)))


@pytest.mark.parametrize("docs", ["odd_documents", "no_documents"])
def test_all_stages_handle_edge_cases_and_empty_input(
    spark, table, tmp_path, request, docs
):
    labels_df = table(LABEL_SCHEMA, [(1, 1), (6, 0), (7, None), (None, 1)])
    *_, mixed, encoded = read_stage_results(
        spark, folder_of(tmp_path, request.getfixturevalue(docs), labels_df)
    )
    assert len(encoded) == len(mixed) and bool(encoded) == (docs == "odd_documents")


def test_cli_writes_result_and_fails_fast_on_missing_tokenizer_or_existing_output(
    spark, table, tmp_path, monkeypatch
):
    argv = ["--input", "corpus", "--out", str(tmp_path / "tokens")]
    input_dirs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "run",
        lambda _, data_dir: input_dirs.append(data_dir) or table("n int", [(1,)]),
    )
    with monkeypatch.context() as env_patch, pytest.raises(
        InvalidInput, match="TOKENIZER_DIR"
    ):
        env_patch.delenv("TOKENIZER_DIR")
        corpus_pipeline.main(argv, spark)
    corpus_pipeline.main(argv, spark)
    with pytest.raises(InvalidInput, match="exists"):
        corpus_pipeline.main(argv, spark)
    assert input_dirs == ["corpus"]
    assert_same_rows(spark.read.parquet(str(tmp_path / "tokens")), [(1,)])
