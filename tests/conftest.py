import pytest

from tallymill.session import build_session
from tests import odd_rows
from tests.support import get_sample_dir, write_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests are too short to benefit from the JVM's slower, optimising C2 compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data():
    """Return the sample data directory, at a scale factor large enough to train the models."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory):
    """Return a directory of small tables that consist mostly of edge cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.TABLES)


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    """Return a directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_data", "odd_data", "empty_data"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
