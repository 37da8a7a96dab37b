import os
from pathlib import Path

import pytest

from tallylog.operators.slices import HOT_KEY_SETTING
from tallylog.session import build_session
from tallylog.streaming.application import Application
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    return build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
        },
    )


@pytest.fixture
def tiny_slices(spark):
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code paths."""
    spark.conf.set(HOT_KEY_SETTING, "2")
    yield
    spark.conf.unset(HOT_KEY_SETTING)


@pytest.fixture(params=["whole keys", "sliced keys"])
def either_way(request):
    """Run a test both with and without hot-key splitting."""
    if request.param == "sliced keys":
        request.getfixturevalue("tiny_slices")


@pytest.fixture
def app(spark, tmp_path):
    return Application(spark, "test-app", str(tmp_path / "state"), require_names=True)


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(sample_tables):
    return str(sample_tables / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(sample_tables):
    return str(sample_tables / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=7)
