import csv
import io
import random

import pytest

from siftline.errors import InvalidInput
from siftline.operators.csv_records import split_records
from siftline.session import configured
from siftline.sources import csv_files
from siftline.sources.csv_files import export_csv, read_csv_records, read_export
from tests.helpers import assert_same_rows
from tests.odd_rows import CSV_UPLOADS, EDGE_CASE_TEXTS

COLUMNS = ("upload_id", "open_quote", "record_no", "fields")


def generate_random_csv_contents(count: int) -> list[str]:
    """Generate synthetic CSV contents from random delimiters, quotes and line breaks."""
    rng = random.Random(2)
    fragments = ["a", "é b", ",", ",", '"', '"', '""', "\n", "\r\n"]
    return [
        "id,text\n" + "".join(rng.choices(fragments, k=rng.randrange(40)))
        for _ in range(count)
    ]


CSV_CONTENTS = [
    *(upload[-1] for upload in CSV_UPLOADS),
    '"a header\nof\nthree lines",text\n1,x\n',
    'id,text\n1,"' + 'a long, ""quoted"" field\n' * 500 + '"\n2,after\n',
    "\n\n\nid,text\n1,after empty lines",
    *generate_random_csv_contents(150),
]


def parse_expected_records(contents: list[str]) -> list[tuple]:
    """Parse each file with ``csv.reader``, appending a sentinel line to detect an unterminated quote."""
    rows = []
    for upload_id, content in enumerate(contents, 1):
        *parsed_rows, last_row = filter(
            None,
            csv.reader(
                io.StringIO(content.removeprefix("\ufeff") + "\nend", newline="")
            ),
        )
        has_open_quote = last_row != ["end"]
        records = [] if has_open_quote else list(enumerate(parsed_rows[1:], 1))
        rows += [
            (upload_id, has_open_quote, *record) for record in records or [(None, None)]
        ]
    return rows


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("csv files")
    for i, content in enumerate(CSV_CONTENTS):
        (path / f"{i:03} upload.csv").write_bytes(content.encode())
    return str(path)


def test_split_records_matches_python_csv_reader(table):
    uploads_df = table("upload_id bigint, content string", enumerate(CSV_CONTENTS, 1))
    assert_same_rows(
        split_records(uploads_df).select(*COLUMNS), parse_expected_records(CSV_CONTENTS)
    )


def test_parses_large_uploads_in_chunks_across_partitions(table):
    contents = [*CSV_CONTENTS, "\n" * 30]
    records_df = split_records(
        table("upload_id bigint, content string", enumerate(contents, 1)),
        20,
        lines_per_piece=2,
    )
    assert_same_rows(records_df.select(*COLUMNS), parse_expected_records(contents))
    upload_partitions_df = records_df.selectExpr(
        "upload_id", "spark_partition_id()"
    ).distinct()
    assert upload_partitions_df.count() > len(contents)


def test_reads_small_files_without_chunking(spark, folder):
    assert_same_rows(
        read_csv_records(spark, folder).select(*COLUMNS),
        parse_expected_records(CSV_CONTENTS),
    )


@pytest.mark.parametrize("lines_per_chunk", [1, 3])
def test_reads_large_files_in_chunks(spark, folder, lines_per_chunk):
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        records_df = read_csv_records(
            spark, folder, whole_file_bytes=20, lines_per_chunk=lines_per_chunk
        )
        assert_same_rows(
            records_df.select(*COLUMNS), parse_expected_records(CSV_CONTENTS)
        )


def test_rejects_large_file_with_unterminated_quote_without_reassembling_records(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "cut off.csv").write_text(
        'id,text\n1,"never closed\n' + "2,more\n" * 500
    )
    reassemble_records = csv_files._mended_records
    input_row_counts = []
    monkeypatch.setattr(
        csv_files,
        "_mended_records",
        lambda df: input_row_counts.append(df.count()) or reassemble_records(df),
    )
    records_df = read_csv_records(
        spark, str(tmp_path), whole_file_bytes=20, lines_per_chunk=10
    )
    assert_same_rows(
        records_df.select(*COLUMNS, "header"), [(1, True, None, None, ["id", "text"])]
    )
    assert input_row_counts == [0]


def test_export_overwrites_previous_export_and_round_trips(spark, table, tmp_path):
    schema = "id string, text string, label bigint"
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "a\rb",
        "a\r\nb\n",
        "\r",
        '"',
        '""',
        '\\"',
        "ends in \\",
        "#x",
        "\ufeffx",
        "a\0b",
    ]
    export_csv(table(schema, [("older", "export", 0)]), str(tmp_path))
    rows = [
        (None, None, None),
        *((text, text, label) for label, text in enumerate(texts, -1)),
    ]
    export_csv(table(schema, rows), str(tmp_path))
    expected = [(id_ or None, text or None, label) for id_, text, label in rows]
    assert_same_rows(read_export(spark, str(tmp_path), schema), expected)


def test_export_does_not_overwrite_directory_with_unrelated_files(table, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(InvalidInput, match="notes.txt"):
        export_csv(table("id string", [("1",)]), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"
