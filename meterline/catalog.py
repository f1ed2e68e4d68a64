"""Query discovery. A query is a public function that takes `(spark, raw_location)` and returns a DataFrame."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "assurance",
    "learning",
    "operations",
    "operators",
    "plans",
    "quality",
    "reports",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return all queries keyed by function name, in module order."""
    queries = {}
    packages = [importlib.import_module(f"meterline.{name}") for name in _PACKAGES]
    modules = [
        module_info
        for package in packages
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    for module in modules:
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            leading_params = list(inspect.signature(function).parameters)[:2]
            if (
                function.__module__ == module.name
                and not name.startswith("_")
                and leading_params == ["spark", "raw_location"]
            ):
                queries[name] = function
    return queries


def get_default_params(query: Query) -> dict[str, object]:
    """Return a query's optional parameters, such as the day to forecast, with their default values."""
    parameters = inspect.signature(query).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def summary(func: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(func).splitlines()[0]
