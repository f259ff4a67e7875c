import os
import tempfile

import pytest

from rsvpflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="rsvpflow-tests",
        master="local[8]",
        shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="rsvpflow-tests-")},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    """Small tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch(spark):
    from rsvpflow.session import local_path, run_dir

    return local_path(run_dir(spark, "test"))
