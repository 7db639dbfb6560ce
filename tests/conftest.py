import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from reelmart.runtime.session import BUCKET_COUNT_KEY, build_session
from reelmart.warehouse import Warehouse
from tests import awkward_data


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        BUCKET_COUNT_KEY: "3",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward_data.write(output_dir, seed=1)
    return str(output_dir)


@pytest.fixture(params=["small", "awkward"])
def data_dir(request) -> str:
    """Parametrize a test over the small sample dataset and the edge-case dataset."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def ahead(request, spark, _workers):
    """Submit ``func(session, **params)`` for every case of a test and return this case's result.

    Small queries spend most of their time waiting, so running a few concurrently is much faster
    than running them sequentially.
    """
    pool, futures = _workers

    def get_result(func):
        for item in request.session.items:
            if item.function is request.function and item.nodeid not in futures:
                session = spark.newSession()
                futures[item.nodeid] = pool.submit(
                    func, session, **item.callspec.params
                )
        return futures[request.node.nodeid].result()

    return get_result


@pytest.fixture(scope="module")
def _workers():
    with ThreadPoolExecutor(4) as pool:
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
