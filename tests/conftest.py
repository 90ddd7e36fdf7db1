import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from railgauge.runtime import build_session
from railgauge.sources.folders import Folder
from railgauge.sources.warehouse import Warehouse
from tests.odd_rows import build_edge_case_tables
from tests.support import InjectedFailure, LandingZone


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # A time zone with DST, far from the rail network's local zone, exposes implicit time zone conversions.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    landing = LandingZone(spark, tmp_path_factory.mktemp("odd"))
    for table, rows in build_edge_case_tables().items():
        landing.add(table, rows)
    return landing.path


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path / "inputs")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """``settings({name: value})`` overrides the Spark session config for the duration of one test."""
    overridden_keys = []

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            spark.conf.set(key, value)
            overridden_keys.append(key)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def crash(monkeypatch):
    """``crash(text)`` simulates a crash by failing the next commit to a path that contains ``text``."""
    original_publishing = Folder.publishing

    def inject_failure(
        text: str, times: int = 1, after_publishing: bool = False
    ) -> None:
        remaining_failures = [times]

        @contextmanager
        def publish_with_failure(folder, name):
            should_fail = text in f"{folder.path}/{name}" and remaining_failures[0] > 0
            remaining_failures[0] -= should_fail
            with original_publishing(folder, name) as staging_dir:
                yield staging_dir
                if should_fail and not after_publishing:
                    raise InjectedFailure(text)
            if should_fail:
                raise InjectedFailure(text)

        monkeypatch.setattr(Folder, "publishing", publish_with_failure)

    return inject_failure
