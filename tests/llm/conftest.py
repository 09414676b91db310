import pytest
from pyspark.sql.functions import lit

from siftline.llm import frames, inputs
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
)


@pytest.fixture(scope="session")
def odd_documents(table):
    """Return the edge-case documents, with extra columns whose names collide with the operators' internal columns."""
    return table(DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS).select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


@pytest.fixture(scope="session")
def no_documents(table):
    return table(DOCUMENT_SCHEMA, [])


@pytest.fixture(scope="session")
def vocabulary(spark):
    return inputs.load_production_vocabulary(spark)


@pytest.fixture
def as_if_large(many_tasks, monkeypatch):
    """Simulate a large input: multiple partitions, tiny Arrow batches, and no broadcast joins."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
