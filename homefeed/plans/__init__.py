"""Predefined jobs that run on a directory of tables.

A plan takes `(spark, data_dir)`, reads `<data_dir>/<table>.parquet` and returns its result. Plans
that write tables also take `out_dir`. If it is omitted, they write to scratch space in the shared
directory, and that output is deleted when the application exits. Streaming plans process all
available data and then stop.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Discover all plans in this package and return them keyed by name."""
    modules = (
        import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
        if not module_info.ispkg
    )
    return {
        name: plan
        for module in modules
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }
