"""Registry of named queries: the public functions in each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

PACKAGES = (
    "bronze",
    "silver",
    "gold",
    "plans",
    "quality",
    "reports",
    "streaming",
    "network",
    "learning",
)


def discover_queries(modules: Iterable[ModuleType]) -> dict[str, Query]:
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }


def named_queries(*packages: str) -> dict[str, Query]:
    """Return the queries in ``packages`` (default: all). Each takes a session and an input folder."""
    return discover_queries(
        import_module(f"hailstar.{name}.queries") for name in packages or PACKAGES
    )
