import os

import pytest
from hypothesis import HealthCheck, settings

from rostermend.session import local_session
from tests.awkward_tables import (
    write_edge_case_tables,
    write_skewed_tables,
    write_long_archive,
)

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession with an unusual UTC offset to catch time zone dependencies."""
    session = local_session(
        4,
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def crowded_tables(tmp_path_factory):
    return write_skewed_tables(tmp_path_factory.mktemp("crowded"), seed=2)


@pytest.fixture(scope="session")
def long_archive(tmp_path_factory):
    return write_long_archive(tmp_path_factory.mktemp("archive"), seed=3)


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)
