from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.warehouse import FileWarehouse
from tests.messy import generate_messy_deliveries, generate_messy_tables
from tests.support import data_dir, write_snapshot, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> FileWarehouse:
    return FileWarehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def scratch(spark: SparkSession) -> Iterator[ScratchSpace]:
    with ScratchSpace(spark, "test") as scratch_space:
        yield scratch_space


@pytest.fixture(scope="session")
def messy(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a snapshot directory containing ties, duplicates, nulls and malformed values."""
    return write_snapshot(
        tmp_path_factory.mktemp("messy"),
        generate_messy_deliveries(),
        **generate_messy_tables(),
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a snapshot directory with empty tables."""
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def realistic() -> str:
    """Return a snapshot directory with about 10,000 production-like transactions."""
    return data_dir("sf0.01")
