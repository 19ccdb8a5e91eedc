"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from strataledger.plans.billing import queries as billing
from strataledger.plans.costs import queries as costs
from strataledger.plans.imports import queries as imports
from strataledger.plans.models import queries as models
from strataledger.plans.payments import queries as payments
from strataledger.plans.people import queries as people
from strataledger.plans.protection import queries as protection
from strataledger.plans.quality import queries as quality
from strataledger.plans.receivables import queries as receivables
from strataledger.plans.reports import queries as reports
from strataledger.plans.streams import queries as streams


def collect_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the modules' public functions in definition order, excluding imported ones."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


QUERIES = collect_public_functions(
    imports,
    costs,
    billing,
    protection,
    reports,
    receivables,
    payments,
    quality,
    people,
    models,
    streams,
)
