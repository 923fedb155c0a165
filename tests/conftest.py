import os

import pytest

from tokenledger.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse = str(tmp_path_factory.mktemp("warehouse"))
    session = build_session(
        master="local[4]",
        shuffle_partitions=8,
        extra={
            "spark.sql.warehouse.dir": warehouse,
            # Day folders lie on a local disk here, where one task per folder only slows their listing.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    """The mid-size tables, and the small copy with nulls, repeats and repeated keys."""
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path
