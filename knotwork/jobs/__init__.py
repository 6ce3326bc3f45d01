"""Runnable jobs. Each takes a session and a folder of tables, plus optional settings, and returns a DataFrame.

Jobs that write take an `output_dir`. They publish their tables there all at once, so a job that stops midway has
changed nothing, and running it again gives the same tables.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """All jobs by name: the public functions of the modules in this package's subpackages."""
    jobs = {}
    for found in pkgutil.walk_packages(__path__, f"{__name__}."):
        if found.name.rpartition(".")[0] != __name__:
            jobs |= discover_jobs(importlib.import_module(found.name))
    return jobs


def discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """The public functions that a module defines, by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: job
        for name, job in functions
        if job.__module__ == module.__name__ and not name.startswith("_")
    }
