import os

import pytest
from pyspark.sql import DataFrameWriter

from gridtide.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import get_physical_plan, write_tables

JVM_OPTIONS = [
    # Use the JVM's default when no locale is set, to expose any dependence on the charset.
    "-Dfile.encoding=US-ASCII",
    # Many small jobs run faster without the optimising JIT compiler.
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
]


@pytest.fixture(scope="session")
def spark():
    """Create a session with an unusual UTC offset to expose any dependence on the time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every write by the library, including scratch tables."""
    plans, original_save = [], DataFrameWriter.save

    def save_spy(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    return plans


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
