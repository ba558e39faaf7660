import os
from pathlib import Path

import pytest

from cartwheel.session import build_session
from cartwheel.sources.folders import Folder
from tests.awkward import EdgeCaseTables
from tests.support import DataFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Tests run many short queries that finish before the optimizing JIT compiler would pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A half-hour UTC offset with DST exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def given_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    return DataFolder(tmp_path_factory.mktemp("awkward")).add(
        **EdgeCaseTables(seed=7).all()
    )


@pytest.fixture(scope="session")
def no_data(spark, tmp_path_factory) -> str:
    return DataFolder(tmp_path_factory.mktemp("empty")).path


@pytest.fixture(params=["given_data", "awkward_data", "no_data"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def data(spark, tmp_path) -> DataFolder:
    return DataFolder(tmp_path / "data")


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def folder(spark, out_dir) -> Folder:
    return Folder(spark, out_dir)


@pytest.fixture
def stop_publishing(monkeypatch):
    """Simulate an interrupted job by failing the next publish whose target path contains the given substring."""

    def inject_failure(path_substring: str) -> None:
        original_publish_as = Folder.publish_as

        def fail_once(staged: Folder, target: Folder) -> None:
            if path_substring in target.path:
                monkeypatch.setattr(Folder, "publish_as", original_publish_as)
                raise OSError("stopped by the test")
            original_publish_as(staged, target)

        monkeypatch.setattr(Folder, "publish_as", fail_once)

    return inject_failure
