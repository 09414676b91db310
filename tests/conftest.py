import os
from functools import partial
from pathlib import Path

import pytest

from siftline.model import Model
from siftline.session import build_session, configured
from siftline.sources.catalog import ModelCatalog
from siftline.sources.journal import Journal
from siftline.sources.lists import ListStore
from tests import odd_rows
from tests.helpers import make_table, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-Xmn512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("siftline-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_tasks(spark):
    """Simulate large data by keeping small inputs split across multiple partitions and Arrow batches."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with configured(spark, settings):
        yield


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that creates a DataFrame from a schema and tuples."""
    return partial(make_table, spark)


@pytest.fixture
def journal(spark, tmp_path) -> Journal:
    return Journal(spark, str(tmp_path / "journal"))


@pytest.fixture
def store(spark, tmp_path) -> ListStore:
    return ListStore(spark, str(tmp_path / "lists"))


@pytest.fixture(scope="session")
def sample_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_rows.TABLES)


@pytest.fixture(scope="session")
def model(spark, odd_tables) -> Model:
    """Load a model with intercept -0.5. Each spam word adds 1 to the log odds; each non-spam word subtracts 0.75."""
    return ModelCatalog(spark, odd_tables).load("models/spam_clf")


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    """Write a dataset in which all tables are empty except the saved models and their weights."""
    model_tables = {
        name: odd_rows.TABLES[name] for name in ("saved_models", "model_weights")
    }
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        dict.fromkeys(odd_rows.TABLES, []) | model_tables,
    )
