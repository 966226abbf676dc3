"""Shared fixtures for the Spark session and landing directories."""

import inspect
import os
import shutil
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from salesmart.session import build_local_session
from salesmart.storage.store import Store
from salesmart.warehouse.jobs import warehouse_full_refresh
from tests.shops import Shop, build_messy_shop, build_tiny_shop

# Test inputs are tiny, so code generation would take longer than running the queries.
_TEST_SPARK_CONF = {
    "spark.driver.memory": "4g",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.shuffle.sort.bypassMergeThreshold": "0",
}
# Simulate a large cluster: keep data in multiple partitions, retry failed tasks, and use highly
# compressed map statuses for shuffles with many partitions.
_DISTRIBUTED_SPARK_CONF = {
    "spark.master": "local[8,2]",
    "spark.shuffle.minNumPartitionsToHighlyCompress": "16",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
_SHARED_FIXTURES = {
    "spark",
    "small_dir",
    "medium_dir",
    "large_dir",
    "tiny_dir",
    "messy_dir",
    "empty_dir",
}
_TEST_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    catalog_conf = {"spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog"))}
    # Results must not depend on the time zone, so test with one that is far from UTC.
    timezone_conf = {"spark.sql.session.timeZone": "America/Los_Angeles"}
    session = build_local_session(
        8,
        {
            **_TEST_SPARK_CONF,
            **_DISTRIBUTED_SPARK_CONF,
            **catalog_conf,
            **timezone_conf,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def tiny_dir(tmp_path_factory):
    return build_tiny_shop().land(tmp_path_factory.mktemp("tiny"))


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return build_messy_shop(seed=1).land(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return Shop().land(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def warehouse_dir(spark, tiny_dir, tmp_path_factory):
    """Build a shared warehouse from the tiny shop dataset. Tests must not modify it."""
    output_dir = str(tmp_path_factory.mktemp("warehouse"))
    warehouse_full_refresh(spark, tiny_dir, output_dir)
    return output_dir


@pytest.fixture
def warehouse(spark, warehouse_dir, tmp_path):
    """Return a writable, per-test copy of the tiny shop warehouse."""
    return Store(spark, str(shutil.copytree(warehouse_dir, tmp_path / "warehouse")))


@pytest.fixture(scope="module", autouse=True)
def side_by_side(request, tmp_path_factory):
    """Run a ``side_by_side`` module's tests in a thread pool, since each leaves most cores idle.

    The marker's arguments list the module fixtures that are safe to share. Tests that need an
    unsupported fixture, such as ``settings``, run serially afterwards.
    """
    marker = request.node.get_closest_marker("side_by_side")
    if marker is None:
        return
    spark = request.getfixturevalue("spark")
    shared_fixtures = _SHARED_FIXTURES | set(marker.args)

    def copy_warehouse(test_dir):
        source_dir = request.getfixturevalue("warehouse_dir")
        return Store(spark, str(shutil.copytree(source_dir, test_dir / "warehouse")))

    fixture_factories = {
        "tmp_path": lambda test_dir: test_dir,
        "store": lambda test_dir: Store(spark, str(test_dir / "store")),
        "warehouse": copy_warehouse,
    }
    with ThreadPoolExecutor(6) as pool:
        for item in (
            item for item in request.session.items if item.path == request.path
        ):
            kwargs = dict(item.callspec.params) if hasattr(item, "callspec") else {}
            required_fixtures = set(inspect.signature(item.obj).parameters) - set(
                kwargs
            )
            if required_fixtures <= shared_fixtures | set(fixture_factories):
                test_dir = tmp_path_factory.mktemp("test")
                kwargs |= {
                    name: request.getfixturevalue(name)
                    for name in required_fixtures & shared_fixtures
                }
                kwargs |= {
                    name: fixture_factories[name](test_dir)
                    for name in required_fixtures - shared_fixtures
                }
                item.stash[_TEST_FUTURE_KEY] = pool.submit(item.obj, **kwargs)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Report the result of a test that already ran in the thread pool instead of rerunning it."""
    if _TEST_FUTURE_KEY in pyfuncitem.stash:
        pyfuncitem.stash[_TEST_FUTURE_KEY].result()
        return True
    return None
