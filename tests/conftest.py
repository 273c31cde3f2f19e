import os

import pytest

from lendprint.session import build_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def shared_folder(tmp_path_factory):
    return tmp_path_factory.mktemp("shared")


@pytest.fixture
def new_scratch_tables(shared_folder):
    """Return a function that lists the scratch tables created during the test that still exist."""
    initial_paths = set(shared_folder.glob("lendprint-*/*"))
    return lambda: sorted(
        path.name for path in set(shared_folder.glob("lendprint-*/*")) - initial_paths
    )


@pytest.fixture(scope="session")
def spark(shared_folder):
    settings = {
        "spark.checkpoint.dir": str(shared_folder),
        "spark.sql.shuffle.partitions": "4",
        # The tests run thousands of tiny jobs, which are fastest with a small, stable working set.
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-Xms4g -Xmn512m -XX:ReservedCodeCacheSize=400m",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with daylight saving exposes expressions that do not preserve the stored wall-clock time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd_tables"))
