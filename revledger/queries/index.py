"""Registry of the built-in queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from revledger.queries import (
    estimates,
    gmv,
    history,
    landing,
    monitoring,
    purchases,
    quality,
    rankings,
    reports,
    restatements,
    snapshots,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_builtin_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    return discover_queries(
        reports,
        quality,
        purchases,
        rankings,
        restatements,
        estimates,
        snapshots,
        monitoring,
        landing,
        history,
        gmv,
    )


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules``, keyed by name in definition order."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
