"""Query entry points, each with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains the raw input tables. Queries that run a job write its output to a scratch
directory that lasts for the lifetime of the application. To persist the output, call the job in
``playtally.plans`` or ``playtally.streaming`` with your own output directory, or use the CLI.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's modules, keyed by name."""
    modules = [
        import_module(f"{__name__}.{m.name}")
        for m in iter_modules(__path__)
        if not m.ispkg
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
