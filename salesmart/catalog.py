"""Registry of jobs that can be run by name."""

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "sources",
    "warehouse",
    "quality",
    "reports",
    "mining",
    "models",
    "streaming",
)


def get_package_jobs(package: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a package's ``jobs`` module, keyed by name."""
    module = import_module(f"salesmart.{package}.jobs")
    return {
        name: job
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_jobs(
    packages: Sequence[str] = PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: job
        for package in packages
        for name, job in get_package_jobs(package).items()
    }
