"""Registry of jobs by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tallylog.plans import (
    bookings,
    changelogs,
    clicks,
    events,
    item_counts,
    live_counts,
    log_health,
    lookups,
    migration,
    predictions,
    published_counts,
    reference_table,
    saved_state,
    takeovers,
    upgrades,
)

MODULES = (
    item_counts,
    live_counts,
    upgrades,
    saved_state,
    takeovers,
    migration,
    changelogs,
    published_counts,
    bookings,
    reference_table,
    lookups,
    clicks,
    log_health,
    predictions,
    events,
)


def discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, tables, ...) -> DataFrame`` functions defined in a module."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "tables"]
        and inspect.signature(member).return_annotation == "DataFrame"
    }


JOBS = {name: job for module in MODULES for name, job in discover_jobs(module).items()}
