import os
import tempfile

import pytest

from folio.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="folio-test-")
    session = build_session("local[*]", "folio-tests", 8, extra={
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.folio.outputDir": f"{scratch}/output",
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root
