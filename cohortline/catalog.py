"""Registry of batch queries: the public functions of each package's `queries` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "model",
    "plans",
    "deliveries",
    "history",
    "audit",
    "analytics",
    "estimates",
    "learning",
)


def get_package_queries(package: str) -> dict[str, Callable[..., DataFrame]]:
    """Return a package's queries by name. Each takes a session and a Parquet input directory."""
    module = import_module(f"cohortline.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries of all packages by name."""
    return {
        name: query
        for package in QUERY_PACKAGES
        for name, query in get_package_queries(package).items()
    }
