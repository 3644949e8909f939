from __future__ import annotations

import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from tests.odd_data import generate_edge_case_tables
from tests.support import write_tables
from tidemark.session import build_session
from tidemark.sources.files import SharedPath

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    # A time zone with daylight saving exposes any dependence on the session time zone.
    "spark.sql.session.timeZone": "Europe/London",
    # The suite runs many tiny jobs, so use fast JIT compilation and a large code cache.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.driver.memory": "4g",
    "spark.buffer.pageSize": "1m",
    "spark.sql.maxMetadataStringLength": "2000",
}

# Thresholds low enough for a few hundred rows to exercise code paths meant for billions.
SMALL_THRESHOLDS = {
    "tidemark.operators.skew.HEAVY_ROWS": 12,
    "tidemark.operators.similarity.BUCKET_ROWS": 3,
    "tidemark.plans.logs.records.BLOCK_BYTE_BITS": 7,
    "tidemark.plans.logs.runs.BLOCK_RUN_BITS": 1,
    "tidemark.plans.reports.content.PART_LINES": 7,
    "tidemark.sources.store.MAX_UPSERTS": 2,
    "tidemark.sources.text_files.BLOCK_LINE_BITS": 2,
    "tidemark.streaming.logs.ZONE_BYTE_BITS": 3,
}


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("tidemark-tests", "local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list]:
    return generate_edge_case_tables(int(os.environ.get("ODD_DATA_SEED", "1")))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_rows) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_limits(monkeypatch) -> None:
    for name, value in SMALL_THRESHOLDS.items():
        monkeypatch.setattr(name, value)


@pytest.fixture
def stopped(monkeypatch):
    """Inject a failure just before or after the n-th commit and expect the enclosed job to fail."""

    @contextmanager
    def fail_at_commit(number: int = 1, *, after: bool = False):
        create_text = SharedPath.create_text
        commit_counter = count(1)

        def failing_create_text(path: SharedPath, text: str) -> None:
            should_fail = next(commit_counter) == number
            if after or not should_fail:
                create_text(path, text)
            if should_fail:
                raise OSError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="power cut"
        ):
            patch.setattr(SharedPath, "create_text", failing_create_text)
            yield

    return fail_at_commit
