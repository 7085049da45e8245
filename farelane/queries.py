"""Query discovery for the CLI."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from farelane import models, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


@cache
def find_queries() -> dict[str, Query]:
    """Return all public functions with the signature ``(spark, data_dir)``, keyed and sorted by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming, models)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    queries = {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
    return dict(sorted(queries.items()))
