from pathlib import Path
from urllib.parse import urlparse

import pytest

from siftline.errors import ConcurrentWrite, InvalidInput
from siftline.plans.lists.queries import list_store_roundtrip
from siftline.session import run_concurrently
from siftline.sources import batches, files, scratch
from siftline.sources.batches import AppendTable, BatchCommitLog, MergeTable
from siftline.sources.current import CurrentItems
from siftline.sources.lists import ListStore, create_keys_df
from siftline.sources.tables import SCHEMAS
from tests.helpers import (
    assert_same_rows,
    read_journal_events,
    read_payloads,
    collect_sorted_rows,
    list_staged_tables,
    write_tables,
)

ITEMS_SCHEMA = "list_key string, place int, payload string"


def test_append_adds_to_tail_and_is_idempotent_on_retry(table, store):
    store.append(
        table(ITEMS_SCHEMA, [("a", 2, "second"), ("a", 1, ""), ("A/=%", 1, "other")]),
        ["place"],
    )
    for _ in range(2):
        store.append(
            table(ITEMS_SCHEMA, [("a", 0, "third"), ("a", 0, "third")]),
            ["place"],
            write_id="one write",
        )
    expected = [
        ("a", 0, ""),
        ("a", 1, "second"),
        ("a", 2, "third"),
        ("a", 3, "third"),
        ("A/=%", 0, "other"),
    ]
    assert_same_rows(store.read(), expected)
    assert_same_rows(store.read(), expected)
    assert read_payloads(store, "missing") == []


def test_flush_clears_only_target_list_and_resets_positions(spark, table, tmp_path):
    base_df = table(
        SCHEMAS["list_entries"], [("a", 7, "old"), ("b", 7, "kept"), ("c", 7, "old")]
    )
    store = ListStore(spark, str(tmp_path), base=base_df)
    store.flush(["a"])
    assert read_payloads(store, "a") == []
    store.append(
        table(ITEMS_SCHEMA, [(key, 0, "new") for key in "abc"]),
        ["place"],
        flush=create_keys_df(spark, ["c"]),
    )
    assert_same_rows(
        store.read(),
        [("a", 0, "new"), ("b", 7, "kept"), ("b", 8, "new"), ("c", 0, "new")],
    )


def test_reading_reloaded_list_skips_flushed_files(spark, table, store):
    store.append(
        table(ITEMS_SCHEMA, [("a", 0, "first load"), ("b", 0, "kept")]), ["place"]
    )
    flushed_files = set(store.read().inputFiles())
    store.append(
        table(ITEMS_SCHEMA, [("a", 0, "second load")]),
        ["place"],
        flush=create_keys_df(spark, ["a"]),
    )
    assert not flushed_files & set(store.read(["a"]).inputFiles())
    assert_same_rows(
        store.read(["a", "b", "missing"]), [("a", 0, "second load"), ("b", 0, "kept")]
    )
    assert_same_rows(store.read([]), [])


@pytest.mark.parametrize(
    ("entries", "expected"),
    [
        ([], []),
        ([("a", 9, "alone"), ("A", 9, "")], [("a", 0, "alone"), ("A", 0, "")]),
        (
            [
                ("", 2**40, None),
                ("", -5, "twice"),
                ("", -5, "twice"),
                ("b", 1, "last"),
                ("b", None, "first"),
            ],
            [
                ("", 0, "twice"),
                ("", 1, "twice"),
                ("", 2, None),
                ("b", 0, "first"),
                ("b", 1, "last"),
            ],
        ),
        (
            [(None, 0, "in no list"), (None, 1, "in no list"), ("a", 3, "kept")],
            [("a", 0, "kept")],
        ),
    ],
)
def test_roundtrip_handles_empty_batches_nulls_and_duplicates(
    spark, tmp_path, entries, expected
):
    assert_same_rows(
        list_store_roundtrip(spark, write_tables(tmp_path, {"list_entries": entries})),
        expected,
    )


def test_store_path_resolves_from_arg_then_env_then_default(spark, monkeypatch):
    monkeypatch.delenv("SIFTLINE_LISTS", raising=False)
    assert ListStore(spark).folder.path == "lists"
    monkeypatch.setenv("SIFTLINE_LISTS", "from/environment")
    assert ListStore(spark).folder.path == "from/environment"
    assert ListStore(spark, "from/argument").folder.path == "from/argument"


def test_failed_write_is_not_visible_and_can_be_retried(spark, table, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), "n int")
    df = table("n int", [(1,), (2,)])

    def write_then_fail(batch_dir: str) -> None:
        df.write.parquet(batch_dir)
        raise OSError("lost the cluster")

    with pytest.raises(OSError, match="lost"):
        append_table.folder.commit(write_then_fail, "the write")
    assert collect_sorted_rows(append_table.read()) == []
    append_table.append(df, "the write")
    assert collect_sorted_rows(append_table.read()) == [(1,), (2,)]


def test_exclusive_commit_fails_on_concurrent_write(spark, table, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), "n int")
    with pytest.raises(ConcurrentWrite):
        append_table.folder.commit(
            lambda _: append_table.append(table("n int", [(1,)])),
            "slow",
            exclusive=True,
        )
    assert not append_table.folder.has("slow")


def test_merge_totals_are_unaffected_by_retries_and_compaction(spark, table, tmp_path):
    schema = "key string, n bigint"
    totals = MergeTable(
        spark, str(tmp_path), schema, ["key"], {"n": "sum(n)"}, max_pending=2
    )

    def merge_batches(*batch_ids: int) -> list[tuple[int, int]]:
        for batch_id in batch_ids:
            totals.merge(
                table(schema, [("all", batch_id), (f"own{batch_id % 2}", 1)]),
                f"portion {batch_id}",
            )
        return [(batch.first, batch.number) for batch in totals.folder.current()]

    assert merge_batches(1, 2, 2, 3, 1, 4) == [(1, 4)]
    assert collect_sorted_rows(totals.read()) == [("all", 10), ("own0", 2), ("own1", 2)]
    assert merge_batches(5, 6, 4, 7) == [(1, 4), (5, 6), (7, 7)]
    assert collect_sorted_rows(totals.read()) == [("all", 28), ("own0", 3), ("own1", 4)]


def test_long_commit_history_keeps_batch_count_and_file_listings_small(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "PAGE_SIZE", 4)
    commit_log = BatchCommitLog(spark, str(tmp_path), max_pending=4)
    original_names_in = files.names_in
    listings = []
    for batch_id in range(1, 131):
        commit_log.commit(
            lambda _: None, f"write {batch_id}", replace_from=commit_log.fold_from()
        )
    assert [(batch.first, batch.number) for batch in commit_log.current()] == [
        (1, 64),
        (65, 128),
        (129, 129),
        (130, 130),
    ]

    monkeypatch.setattr(
        files,
        "names_in",
        lambda *args: listings.append(original_names_in(*args)) or listings[-1],
    )
    assert [
        commit_log.commit(lambda _: None, write_id).number
        for write_id in ("write 7", "new")
    ] == [7, 131]
    assert max(map(len, listings)) < 10 and len(listings) < 20


def test_append_compaction_preserves_rows_order_and_write_ids(spark, table, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), "n int", max_pending=3)
    for n in (*range(7), 0, 3):
        assert collect_sorted_rows(
            append_table.append(table("n int", [(n,)]), f"write {n}")
        ) == [(n,)]
    assert [
        row.n for row in append_table.read_with_batch().orderBy("batch").collect()
    ] == list(range(7))
    assert len({Path(uri).parent for uri in append_table.read().inputFiles()}) == 2


def test_in_flight_append_survives_concurrent_compaction(spark, table, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), "n int", max_pending=2)

    def write_with_concurrent_appends(batch_dir: str) -> None:
        table("n int", [(0,)]).write.parquet(f"{batch_dir}/part=0")
        for n in (1, 2):
            append_table.append(table("n int", [(n,)]))

    append_table.folder.commit(write_with_concurrent_appends, None)
    assert collect_sorted_rows(append_table.read()) == [(0,), (1,), (2,)]


def test_list_compaction_preserves_positions_and_flushes_and_purges_flushed_items(
    spark, table, tmp_path
):
    base_df = table(SCHEMAS["list_entries"], [("a", 7, "flushed"), ("b", 7, "kept")])
    store = ListStore(spark, str(tmp_path), base=base_df, max_pending=2)
    store.append(
        table(
            ITEMS_SCHEMA, [("a", 0, "flushed"), ("b", 0, "first"), ("c", 0, "flushed")]
        ),
        ["place"],
    )
    store.flush(["c"])
    store.append(
        table(ITEMS_SCHEMA, [("a", 0, "reloaded")]),
        ["place"],
        flush=create_keys_df(spark, ["a"]),
    )
    store.append(table(ITEMS_SCHEMA, [(key, 0, "last") for key in "abc"]), ["place"])

    expected = [("a", 0, "reloaded"), ("b", 7, "kept"), ("b", 8, "first")]
    expected += [("a", 1, "last"), ("b", 9, "last"), ("c", 0, "last")]
    assert_same_rows(store.read(), expected)
    assert_same_rows(store.read(["a", "b", "c"]), expected)
    assert len(store.folder.current()) == 2
    assert (
        store.folder.scan(store.folder.current(), store.schema, "part=items").count()
        == 5
    )


def test_upsert_does_not_overwrite_newer_item_with_older(spark, table, tmp_path):
    items = CurrentItems(spark, str(tmp_path))
    schema = "list_key string, id string, pos bigint, text string, label int"
    items.merge_items(table(schema, [("a", "7", 9, "corrected", 0)]), "newer")
    items.merge_items(
        table(schema, [("a", "7", 1, "first try", 1), ("a", "007", 2, "other", 1)]),
        "older",
    )
    assert_same_rows(
        items.current(),
        [("a", "7", 9, "corrected", 0, 2, True), ("a", "007", 2, "other", 1, 1, False)],
    )


def test_journal_preserves_order_and_requires_strict_json(table, journal):
    journal.log("train", False, {"error": "ошибка"})
    journal.log_all(
        "push",
        table("n bigint, ok boolean, msg string", [(9, True, "2"), (-4, True, "1")]),
        order="n",
    )
    with pytest.raises(ValueError, match="JSON"):
        journal.log("train", True, {"auc": float("nan")})
    assert read_journal_events(journal) == [
        ("train", "0", {"error": "ошибка"}),
        ("push", "1", 1),
        ("push", "1", 2),
    ]


def test_scratch_dir_is_under_session_checkpoint_dir(spark):
    assert Path(scratch.create_scratch_dir(spark, "test")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_drop_staged_deletes_only_staged_tables(spark, table, tmp_path):
    table("n int", [(1,)]).write.parquet(f"{tmp_path}/rows")
    source_df = spark.read.parquet(f"{tmp_path}/rows")
    staged_df = scratch.stage(source_df)
    staging_dir = Path(urlparse(staged_df.inputFiles()[0]).path).parent
    scratch.drop_staged(staged_df)
    assert not staging_dir.exists()
    with pytest.raises(KeyError):
        scratch.drop_staged(source_df)
    assert collect_sorted_rows(source_df) == [(1,)]


def test_job_cleanup_keeps_only_staged_tables_referenced_by_result(spark, table):
    @scratch.frees_scratch
    def run_job():
        (staged_df,) = run_concurrently(
            spark, [lambda: scratch.stage(table("n int", [(1,)]))]
        )
        return "report", scratch.stage(staged_df).filter("n > 0")

    staged_before = list_staged_tables(spark)
    assert (
        scratch.frees_scratch(lambda: run_job()[1].count())() == 1
        and list_staged_tables(spark) == staged_before
    )
    assert (
        collect_sorted_rows(run_job()[1]) == [(1,)]
        and len(list_staged_tables(spark) - staged_before) == 1
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(InvalidInput, match="spark.checkpoint.dir"):
        scratch.create_scratch_dir(spark, "test")
