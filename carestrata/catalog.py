"""Query discovery for the CLI and the tests."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carestrata import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def _is_query_function(name: str, function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not name.startswith(("_", "load_"))


def discover_queries() -> dict[str, Query]:
    """Return the public job functions that require only ``(spark, data_dir)``, keyed by name, excluding loaders."""
    queries = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if function.__module__ == module.name and _is_query_function(
                    name, function
                ):
                    queries[name] = function
    return dict(sorted(queries.items()))
