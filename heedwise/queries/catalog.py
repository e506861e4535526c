"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from heedwise.queries import (
    anomalies,
    briefings,
    field_force,
    history,
    ingestion,
    kpis,
    replies,
    reports,
    runs,
)

Queries = dict[str, Callable[..., DataFrame]]


def discover_queries(*modules: ModuleType) -> Queries:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = discover_queries(
    runs, ingestion, kpis, anomalies, reports, briefings, replies, history, field_force
)
