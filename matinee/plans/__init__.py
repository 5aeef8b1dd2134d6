"""End-to-end jobs. Most take a session and a folder of raw Parquet tables and return a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame


def get_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the jobs that run on a folder of raw Parquet tables, keyed by name."""
    module_names = (
        module.name for module in iter_modules(__path__) if module.name != "inputs"
    )
    return {
        name: job
        for module in (import_module(f"{__name__}.{name}") for name in module_names)
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "folder"]
    }
