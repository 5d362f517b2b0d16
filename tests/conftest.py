from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests import hospital
from wardlake import Lake, create_session
from wardlake.sources.files import Folder


@pytest.fixture(scope="session")
def spark():
    # A session time zone with DST exposes unintended conversions of timezone-naive timestamps.
    session = create_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-Duser.timezone=UTC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample hospital datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return hospital.write(
        tmp_path_factory.mktemp("odd"), **hospital.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return hospital.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, tmp_path / "lake")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def crash_before_publishing(monkeypatch):
    """Return a function that makes a table's next write fail between writing data and committing."""

    def inject_failure(table_name):
        original_create_text = Folder.create_text

        def failing_create_text(folder, name, text):
            if folder.path.endswith(table_name.replace(".", "/")):
                monkeypatch.setattr(Folder, "create_text", original_create_text)
                raise InterruptedError("the job was stopped")
            original_create_text(folder, name, text)

        monkeypatch.setattr(Folder, "create_text", failing_create_text)

    return inject_failure
