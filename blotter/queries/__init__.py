"""Predefined queries, each taking a SparkSession and the source table directory.

Queries are grouped into one package per subject area. Where a query has a plain SQL equivalent,
it is stored next to the code in a `.sql` file of the same name. Queries that run a job write to
a new output directory in the shared scratch space, then read back and return the result.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Discover all public query functions and return them keyed by name."""
    packages = [
        module_info.name
        for module_info in pkgutil.iter_modules(__path__, f"{__name__}.")
        if module_info.ispkg
    ]
    return {
        name: query
        for package in packages
        for name, query in inspect.getmembers(
            import_module(package), inspect.isfunction
        )
        if query.__module__ == package and not name.startswith("_")
    }
