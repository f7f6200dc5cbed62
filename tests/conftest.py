import os

import pytest

from quire.session import build_session, checkpoint_root


def data_dir(scale: str) -> str:
    """The folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    checkpoint_root(session)
    yield session


@pytest.fixture
def scratch(spark):
    """A fresh folder under the checkpoint root for one test."""
    from quire.session import run_folder

    return run_folder(spark, "test")
