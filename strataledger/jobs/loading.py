"""Final steps shared by all loads: quarantine rejected lines and report row counts."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from strataledger.sources import feeds, tables
from strataledger.sources.ledger import Ledger

log = logging.getLogger(__name__)


class LoadReport(NamedTuple):
    """Counts of rows inserted or updated and lines newly quarantined by a load."""

    stored: int
    refused: int


def quarantine(ledger: Ledger, feed: feeds.Feed, refused: DataFrame) -> int:
    """Insert rejected lines not already quarantined. Landed feed lines have no source file."""
    table = tables.quarantine_table(feed)
    aligned = refused.unionByName(table.empty(ledger.spark), allowMissingColumns=True)
    return ledger.insert_absent(table, aligned)


def finish_load(
    ledger: Ledger, feed: feeds.Feed, n_stored: int, refused: DataFrame
) -> LoadReport:
    """Quarantine rejected lines, then log and return the load report."""
    report = LoadReport(n_stored, quarantine(ledger, feed, refused))
    log.info("%s: %d rows stored, %d lines quarantined", feed.name, *report)
    return report
