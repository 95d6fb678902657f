"""Catalog of query entry points, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from crewbook.plans.attendance import queries as attendance
from crewbook.plans.employees import queries as employees
from crewbook.plans.leave import queries as leave
from crewbook.plans.models import queries as models
from crewbook.plans.pay import queries as pay
from crewbook.plans.profile import queries as profile
from crewbook.plans.quality import queries as quality
from crewbook.plans.steps import queries as steps


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the `queries` modules by name, in module order."""
    return {
        name: function
        for module in (
            profile,
            employees,
            attendance,
            pay,
            leave,
            quality,
            models,
            steps,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def publishes_tables(query: Callable[..., DataFrame]) -> bool:
    """Return whether `query` is a job that writes tables to an output directory."""
    return "out_dir" in inspect.signature(query).parameters
