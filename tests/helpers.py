"""Test helpers for comparing results, running reference SQL, and writing small tables."""

import json
import math
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siftline.plans.sql_text import load_equivalent_sql
from siftline.sources.tables import SCHEMAS, table_path


def _to_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def make_entries(
    spark: SparkSession, key: str, items: Iterable[dict | str]
) -> DataFrame:
    """Build a DataFrame of list entries for ``key``. Dicts are serialized to JSON; strings are used as is."""
    payloads = (item if isinstance(item, str) else json.dumps(item) for item in items)
    return make_table(
        spark,
        SCHEMAS["list_entries"],
        [(key, pos, payload) for pos, payload in enumerate(payloads)],
    )


def write_rows(path: Path | str, table_name: str, rows: Iterable[tuple]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(SCHEMAS[table_name], rows), path)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    for table_name, rows in tables.items():
        write_rows(table_path(str(data_dir), table_name), table_name, rows)
    return str(data_dir)


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def read_payloads(list_store, key: str) -> list[str]:
    return [
        entry.payload
        for entry in sorted(
            list_store.read([key]).collect(), key=lambda entry: entry.pos
        )
    ]


def read_journal_events(journal) -> list[tuple[str, str, dict]]:
    """Return the journal's events in order as (stage, ok, parsed message) tuples."""
    return [
        (event.stage, event.ok, json.loads(event.msg))
        for event in sorted(journal.events().collect())
    ]


def list_staged_tables(spark: SparkSession) -> set[Path]:
    """Return the paths of the staged tables currently in the checkpoint directory."""
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("siftline-stage-*"))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(table_path(data_dir, table_name))
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.sql(
                    f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples in a canonical sort order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        repr(v.timestamp() if isinstance(v, datetime) else v)
        for v in row
        if not isinstance(v, float)
    ]
    return non_float_keys, [v for v in row if isinstance(v, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        sorted(expected, key=_sort_key)
        if isinstance(expected, list)
        else collect_sorted_rows(expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, query, data_dir: str) -> None:
    """Assert that the column names, types and rows match those of the query's equivalent SQL."""

    def get_column_types(table: pa.Table) -> list:
        return [
            (field.name, getattr(field.type, "value_type", field.type).id)
            for field in table.schema
        ]

    actual = result_df.toArrow()
    expected = run_sql(load_equivalent_sql(query), data_dir)
    assert get_column_types(actual) == get_column_types(
        expected
    ), f"found {actual.schema}, expected {expected.schema}"
    assert_same_rows(actual, expected)
