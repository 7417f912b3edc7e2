"""Discover city data queries: documented functions that take ``(spark, data_dir)`` and return a final result."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "analysis",
    "incremental",
    "jobs",
    "models",
    "plans",
    "sources",
    "steps",
    "streaming",
)


def _iter_modules() -> Iterator[ModuleType]:
    for name in PACKAGES:
        package = importlib.import_module(f"citygrain.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            yield importlib.import_module(module.name)


def all_queries() -> dict[str, Query]:
    """Return all queries by name, excluding ``load_`` and ``arriving_`` functions, which only supply inputs."""
    queries = {}
    for module in _iter_modules():
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters.values()
            required = [
                parameter.name
                for parameter in parameters
                if parameter.default is parameter.empty
            ]
            if required == ["spark", "data_dir"] and not name.startswith(
                ("_", "load_", "arriving_")
            ):
                queries[name] = function
    return queries
