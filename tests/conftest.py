import os
from pathlib import Path

import pytest

from tests import stores
from tests.support import NO_BROADCASTS, Interrupted, session_settings
from tracktally import build_session
from tracktally.sources.folder import Folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # DST transitions in this zone skip midnight, which exposes time-zone-dependent results.
        "spark.sql.session.timeZone": "America/Havana",
        # Fail any query that contains an implicit cross join.
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # The tests run the same small plans repeatedly, so keep their generated code cached.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, NO_BROADCASTS):
        yield


@pytest.fixture(scope="session")
def small_sample():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def corner_shop(tmp_path_factory):
    return stores.write(tmp_path_factory.mktemp("corner_shop"), stores.SMALL_STORE)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return stores.write(tmp_path_factory.mktemp("awkward"), stores.awkward())


@pytest.fixture(scope="session")
def extreme(tmp_path_factory):
    return stores.write(tmp_path_factory.mktemp("extreme"), stores.extreme())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return stores.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Inject a one-time job failure after a table's files are written but before they are published."""
    original_publish = Folder.publish_text
    pending_failures = {}

    def publish_or_fail_once(folder, name, text):
        table = Path(folder.path).parent.name
        if table in pending_failures and pending_failures[table] in (
            None,
            int(Path(name).stem),
        ):
            del pending_failures[table]
            raise Interrupted(table)
        original_publish(folder, name, text)

    def schedule_failure(table: str, version: int | None = None):
        pending_failures[table] = version

    monkeypatch.setattr(Folder, "publish_text", publish_or_fail_once)
    return schedule_failure
