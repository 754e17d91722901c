import os

import pytest

from tapemill.session import build_session
from tapemill.sources.store import Store
from tapemill.sources.topics import FolderTopic
from tests.comparison import connect


@pytest.fixture(scope="session")
def spark():
    # On inputs this small, the JVM's optimizing JIT compiler (C2) costs more time than it saves.
    os.environ.setdefault(
        "JAVA_TOOL_OPTIONS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone far from UTC that observes DST to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sql(data_dir):
    """Return a function that runs a DuckDB query over ``data_dir`` and returns an Arrow table."""
    connection = connect(data_dir)
    return lambda statement: connection.sql(statement).to_arrow_table()


@pytest.fixture(scope="session")
def large_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def new_topic(spark, tmp_path):
    return lambda name, **options: FolderTopic(spark, str(tmp_path / name), **options)
