"""Tests for the Redis connector, using a file-backed fake so that Spark tasks can share its keys."""

import fcntl
import json
from contextlib import contextmanager
from functools import partial

import pytest
from pyspark import cloudpickle

from siftline.sources.lists import create_keys_df
from siftline.sources.redis_lists import RedisAddress, RedisJournal, RedisListStore
from tests.helpers import assert_same_rows, read_journal_events

ITEMS_SCHEMA = "list_key string, place int, payload string"


class FakeRedis:
    def __init__(self, path: str):
        self.path = path

    @contextmanager
    def keys(self):
        with open(self.path, "r+") as file:
            fcntl.flock(file, fcntl.LOCK_EX)
            data = json.load(file)
            yield data
            file.seek(0)
            file.truncate()
            json.dump(data, file)

    def get(self, key, default=()):
        with self.keys() as data:
            return data.get(key, default)

    def llen(self, key):
        return len(self.get(key))

    def lrange(self, key, start, end):
        return self.get(key)[start : end + 1]

    def hget(self, key, field):
        return self.get(key, {}).get(field)

    def hset(self, key, field, value):
        with self.keys() as data:
            data.setdefault(key, {})[field] = str(value)

    def rpush(self, key, *values):
        with self.keys() as data:
            data.setdefault(key, []).extend(values)
            return len(data[key])

    def delete(self, *names):
        with self.keys() as data:
            for name in names:
                data.pop(name, None)

    def expire(self, key, seconds):
        pass

    xadd = rpush


@pytest.fixture
def connect(request, tmp_path):
    cloudpickle.register_pickle_by_value(request.module)
    (tmp_path / "keys.json").write_text("{}")
    return partial(FakeRedis, str(tmp_path / "keys.json"))


def test_paginated_read_returns_all_items(spark, connect):
    connect().rpush("a", *map(str, range(7)))
    connect().rpush("b", "")
    entries_df = RedisListStore(spark, connect, page_items=3).read(
        ["a", "b", "missing"]
    )
    assert_same_rows(entries_df, [*(("a", i, str(i)) for i in range(7)), ("b", 0, "")])


def test_retry_completes_partial_write_without_duplicates(spark, table, connect):
    store = RedisListStore(spark, connect, page_items=3)
    for key in ("kept", "flushed"):
        connect().rpush(key, "old")
    items_df = table(
        ITEMS_SCHEMA,
        [(key, -i, str(i)) for key in ("kept", "flushed") for i in range(8)],
    )
    append = partial(
        store.append,
        items_df,
        ["place"],
        flush=create_keys_df(spark, ["flushed"]),
        write_id="the write",
    )

    append()
    with connect().keys() as data:
        del data["kept"][4:]
    append()
    assert connect().get("kept") == ["old", *"76543210"]
    assert connect().get("flushed") == [*"76543210"]

    store.flush(["kept"])
    assert (connect().llen("kept"), connect().llen("flushed")) == (0, 8)


def test_events_are_written_to_log_and_stream_exactly_once(spark, connect, tmp_path):
    journal = RedisJournal(spark, str(tmp_path / "journal"), "status", connect)
    for _ in range(2):
        journal.log("push", True, {"rows": 3}, write_id="one write")
    assert read_journal_events(journal) == [("push", "1", {"rows": 3})]
    assert connect().get("status") == [
        {"stage": "push", "ok": "1", "msg": '{"rows": 3}'}
    ]


def test_address_resolves_from_args_then_env_then_defaults(monkeypatch):
    monkeypatch.delenv("REDIS_DB", raising=False)
    monkeypatch.setenv("REDIS_HOST", "ignored.invalid")
    monkeypatch.setenv("REDIS_PORT", "7000")
    # Dummy password, used only in this test.
    monkeypatch.setenv("REDIS_PASSWORD", "made-up")
    address = RedisAddress(host="lists.invalid")
    assert address == RedisAddress("lists.invalid", 7000, 0, "made-up")
    assert "made-up" not in repr(address)
