"""Shared test fixtures. Set ``TEST_DATA_DIR`` to the directory containing the sample tables."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from strataledger.plans.books import RawBooks
from strataledger.session import get_session
from strataledger.sources import tables
from strataledger.sources.ledger import Ledger
from tests.awkward import generate_edge_case_feeds
from tests.office import build_office_feeds
from tests.support import write_landed_feeds


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_landed_feeds(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_feeds()
    )


@pytest.fixture
def ledger(spark: SparkSession, tmp_path: Path) -> Ledger:
    return Ledger(spark, str(tmp_path / "ledger"))


@pytest.fixture(scope="session")
def office_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_landed_feeds(tmp_path_factory.mktemp("office"), build_office_feeds())


@pytest.fixture(scope="session")
def unbilled_folder(
    spark, office_tables, tmp_path_factory: pytest.TempPathFactory
) -> Path:
    ledger_dir = tmp_path_factory.mktemp("unbilled")
    ledger = Ledger(spark, str(ledger_dir))
    books = RawBooks(spark, office_tables)
    for table in (
        tables.BUILDINGS,
        tables.UNITS,
        tables.PERSONS,
        tables.PAYMENTS,
        tables.PERIODS,
        tables.CALENDAR,
    ):
        ledger.replace(table, getattr(books, table.name))
    return ledger_dir


@pytest.fixture
def unbilled(spark: SparkSession, unbilled_folder: Path, tmp_path: Path) -> Ledger:
    """Return a mutable per-test copy of the sample office ledger, loaded but not yet billed."""
    return Ledger(spark, str(shutil.copytree(unbilled_folder, tmp_path / "unbilled")))
