import inspect
import os
from pathlib import Path

import pytest

from knotwork.jobs import catalog
from knotwork.session import build_session
from tests.support.awkward import make_edge_case_tables
from tests.support.tables import write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        # A fractional-hour UTC offset exposes any dependency on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the export directory for a graph with 2,000 nodes."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the export directory for a graph with 200 nodes."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_exports(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def pytest_generate_tests(metafunc):
    if marker := metafunc.definition.get_closest_marker("jobs"):
        metafunc.parametrize("job_name", marker.args)
        metafunc.parametrize(
            "job_input", marker.kwargs.get("on", ["sample_dir", "awkward_dir"])
        )
