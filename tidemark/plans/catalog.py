"""Registry of the library's queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

SUBJECT_AREAS = ("refresh", "staging", "master", "reports", "workflow", "logs")


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries from all subject areas."""
    modules = [
        import_module(f"tidemark.plans.{subject}.queries") for subject in SUBJECT_AREAS
    ]
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a ``queries`` module."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
