from decimal import Decimal

import pytest

from siftline.errors import InvalidInput
from siftline.operators import splits
from siftline.sources.datasets import Columns, from_table, read_dataset
from tests.helpers import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize(
    ("label_type", "kept", "rejected"),
    [
        ("bigint", {0: 0, 1: 1}, [2, -1, 2**32, None]),
        ("double", {0.5: 0, -0.5: 0, 1.7: 1}, [2.0, 1e300, float("nan"), None]),
        ("decimal(3, 1)", {Decimal("1.0"): 1}, [Decimal("-1.0")]),
        ("string", {" 1": 1, "1.0": 1, "0": 0}, ["spam", "", "2", None]),
        ("boolean", {True: 1, False: 0}, [None]),
    ],
)
def test_labels_of_any_type_are_truncated_or_rejected(
    table, label_type, kept, rejected
):
    rows = [(i, "text", label) for i, label in enumerate([*kept, *rejected])]
    dataset = from_table(table(f"id int, text string, label {label_type}", rows))
    assert_same_rows(
        dataset.rows, [(str(i), "text", label) for i, label in enumerate(kept.values())]
    )
    assert collect_sorted_rows(dataset.rejected.select("reason")) == [
        ("bad_label",)
    ] * len(rejected)


def test_column_mapping_supports_swapped_and_dotted_names(table):
    source_df = table(
        "text int, id string, `is.spam` int", [(1, "the text", 1), (2, None, 0)]
    )
    dataset = from_table(source_df, Columns(text="id", label="is.spam", id="text"))
    assert collect_sorted_rows(dataset.rows) == [("1", "the text", 1)]
    assert collect_sorted_rows(dataset.rejected) == [("2", None, "0", "null_text")]


def test_generated_ids_are_unique_and_independent_of_row_order(table):
    texts = ["same"] * 20 + ["", "other", None]
    forward, backward = (
        collect_sorted_rows(from_table(table("text string", zip(ordered_texts))).rows)
        for ordered_texts in (texts, texts[::-1])
    )
    assert forward == backward
    assert len({id_ for id_, _, _ in forward}) == 22
    assert {label for _, _, label in forward} == {None}


def test_missing_text_column_error_lists_available_columns(table):
    with pytest.raises(InvalidInput, match=r"text column 'text'.*\['body'\]"):
        from_table(table("body string", []))


def test_rejects_missing_label_column_for_training(table):
    with pytest.raises(InvalidInput, match="label column"):
        from_table(table("text string", []), labeled=True)


def test_rejects_unsupported_format(spark, tmp_path):
    with pytest.raises(InvalidInput, match="orc"):
        read_dataset(spark, str(tmp_path), "orc")


def test_parses_each_csv_file_with_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("key,body,spam\nk1,first,1\nk2,bad label,2\n")
    (tmp_path / "b.csv").write_text("spam,body\n0,second\n")
    (tmp_path / "c.csv").write_text("key,body\nk3,no label column\n")
    dataset = read_dataset(
        spark, str(tmp_path), "CSV", Columns("body", "spam", "key"), labeled=True
    )
    assert_same_rows(
        dataset.rows.select("id", "text", "label"),
        [("k1", "first", 1), ("2-1", "second", 0)],
    )
    assert_same_rows(
        dataset.rejected.select("upload_id", "reason"),
        [(1, "bad_label"), (3, "missing_columns")],
    )


@pytest.mark.parametrize("share", [-0.1, 1, float("nan")])
def test_rejects_out_of_range_test_fraction(spark, share):
    with pytest.raises(InvalidInput):
        splits.held_out(["id"], share)
    with pytest.raises(InvalidInput):
        splits.is_held_out_by_id("id", share)


def test_split_depends_on_seed_but_not_on_partitioning(spark):
    def collect_held_out_rows(n_partitions: int, seed: int) -> list[tuple]:
        return collect_sorted_rows(
            spark.range(4000, numPartitions=n_partitions).filter(
                splits.held_out(["id"], 0.2, seed)
            )
        )

    assert (
        collect_held_out_rows(1, 42)
        == collect_held_out_rows(7, 42)
        != collect_held_out_rows(7, 43)
    )
    assert len(collect_held_out_rows(1, 42)) == pytest.approx(800, abs=80)


def test_parquet_split_is_independent_of_row_order_and_file_count(
    spark, table, tmp_path
):
    rows = [(str(i % 300), f"text {i % 700}", i % 2) for i in range(1000)] + [
        ("same", "mass mailing", 1)
    ] * 1000

    def write_and_split(
        name: str, ordered_rows: list[tuple], n_files: int
    ) -> list[tuple]:
        df = table("id string, text string, label int", ordered_rows).coalesce(1)
        df.write.option("maxRecordsPerFile", len(rows) // n_files).parquet(
            f"{tmp_path}/{name}"
        )
        return collect_sorted_rows(
            read_dataset(spark, f"{tmp_path}/{name}", "parquet").split(0.25)
        )

    baseline = write_and_split("given", rows, 1)
    assert (
        baseline
        == write_and_split("reversed", rows[::-1], 1)
        == write_and_split("several", rows, 5)
    )
    assert len(baseline) == 2000
    assert sum(is_test for *_, is_test in baseline) == pytest.approx(500, abs=60)


def test_splits_duplicate_rows_by_requested_fraction(table):
    split_df = splits.split_unkeyed(
        table("text string", [("mass mailing",)] * 2000), 0.25
    )
    counts = dict(collect_sorted_rows(split_df.groupBy("is_test").count()))
    assert sum(counts.values()) == 2000
    assert counts[True] == pytest.approx(500, abs=60)
