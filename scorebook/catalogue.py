"""Query registry for all packages. Each query takes a SparkSession and an input data directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "ingest",
    "sources",
    "marts",
    "plans",
    "quality",
    "history",
    "analytics",
    "monitoring",
    "identity",
    "ratings",
    "models",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Collect the public DataFrame-returning functions of each ``queries`` module, keyed by name."""
    modules = (import_module(f"scorebook.{package}.queries") for package in PACKAGES)
    return {
        name: member
        for module in modules
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__
        and not name.startswith("_")
        and member.__annotations__["return"] is DataFrame
    }
