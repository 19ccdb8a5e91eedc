"""Blocking entry points for the streaming jobs.

With an ``interval`` such as ``"10 minutes"``, each job runs until stopped. Without one, it
processes the available files and returns.
"""

from __future__ import annotations

from strataledger.sources.ledger import Ledger
from strataledger.streaming.accounts import stream_accounts
from strataledger.streaming.health import stream_delivery_health
from strataledger.streaming.payments import (
    stream_payments,
    stream_payments_and_costs,
    refresh_views,
)
from strataledger.streaming.sink import TriggerConfig
from strataledger.streaming.views import PAYMENT_VIEWS, STATEMENT, View


def payments(
    ledger: Ledger,
    source: str,
    views: str = "",
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Merge incoming bank files into the payments table and maintain the given views.

    ``views`` is a comma-separated subset of weekly_income, bill_receipts, unit_balances, reversals.
    """
    selected_views = _resolve_views(views)
    stream_payments(
        ledger, source, selected_views, TriggerConfig(interval, files_per_batch)
    ).awaitTermination()
    refresh_views(ledger, selected_views)


def statement(
    ledger: Ledger,
    payment_source: str,
    cost_source: str,
    extra_costs: str,
    views: str = "",
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Stream bank files and cost reports together and maintain the financial statement.

    This is a superset of the payments stream, so it accepts the same ``views``.
    """
    selected_views = [STATEMENT, *_resolve_views(views)]
    trigger = TriggerConfig(interval, files_per_batch)
    sources = payment_source, cost_source, extra_costs
    stream_payments_and_costs(
        ledger, *sources, selected_views, trigger
    ).awaitTermination()
    refresh_views(ledger, selected_views)


def accounts(
    ledger: Ledger,
    source: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Apply account changes to the units table as they arrive."""
    stream_accounts(
        ledger, source, TriggerConfig(interval, files_per_batch)
    ).awaitTermination()


def delivery_health(
    ledger: Ledger,
    source: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Maintain daily data quality metrics for bank files and log a warning on alerts."""
    stream_delivery_health(
        ledger, source, TriggerConfig(interval, files_per_batch)
    ).awaitTermination()


def _resolve_views(names: str) -> list[View]:
    views_by_name = {view.name: view for view in PAYMENT_VIEWS}
    requested = dict.fromkeys(name.strip() for name in names.split(",") if name.strip())
    if unknown := [name for name in requested if name not in views_by_name]:
        raise ValueError(
            f"No view is named {', '.join(unknown)}; use {', '.join(views_by_name)}."
        )
    return [views_by_name[name] for name in requested]
