"""Plan registry used by the CLI to look up plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import (
    accounts,
    analyses,
    breakdowns,
    extraction,
    loads,
    models,
    quality,
    records,
    reports,
    streams,
    upkeep,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLAN_MODULES = (
    loads,
    extraction,
    records,
    upkeep,
    reports,
    analyses,
    breakdowns,
    quality,
    accounts,
    models,
    streams,
)


def all_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in PLAN_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
