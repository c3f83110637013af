import os
import tempfile

import pytest

from cardflow.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="cardflow-warehouse-")
    session = build_session("local[*]", shuffle_partitions=8,
                            extra={"spark.sql.warehouse.dir": warehouse})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="cardflow-tests-"))
    yield session


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
