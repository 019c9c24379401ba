"""Registry for looking up plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tailback.plans import (
    audits,
    exchange,
    learning,
    loading,
    reports,
    roads,
    steps,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLAN_MODULES = (loading, exchange, roads, audits, reports, streams, learning, steps)


def all_plans() -> dict[str, Plan]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in PLAN_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
