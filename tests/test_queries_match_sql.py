"""Check that every query with a SQL equivalent returns the same rows as that SQL run in DuckDB."""

from functools import partial

import pytest

from siftline.operators import skew
from siftline.plans.listing import discover_queries
from siftline.plans.sql_text import load_equivalent_sql
from siftline.sources import files
from tests.helpers import assert_matches_sql

QUERIES_WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in discover_queries().items()
    if load_equivalent_sql(query)
]


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables", "empty_tables"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), query, data_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_large_input_plans_match_equivalent_sql(
    spark, odd_tables, many_tasks, monkeypatch, query
):
    monkeypatch.setattr(files, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "hot_keys", partial(skew.hot_keys, min_rows=1))
    monkeypatch.setattr(skew, "shuffle_partitions", lambda _: 64)
    assert_matches_sql(query(spark, odd_tables), query, odd_tables)
