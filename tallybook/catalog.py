"""Discovery of the jobs that run on a data folder."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from tallybook import models, plans, reports


def _is_job_function(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all ``(spark, data_dir) -> DataFrame`` functions in plans, reports and models, keyed by name."""
    modules = [
        import_module(f"{package.__name__}.{module_info.name}")
        for package in (plans, reports, models)
        for module_info in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job_function(function)
    }
