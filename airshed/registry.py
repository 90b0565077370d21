"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from airshed.models import queries as models
from airshed.plans import queries as plans
from airshed.quality import queries as quality
from airshed.reports import queries as reports
from airshed.streaming import queries as streaming

Query = Callable[..., DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the ``queries`` modules. Each takes a SparkSession and a data directory."""
    return collect_public_functions(reports, quality, plans, streaming, models)


def collect_public_functions(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name. Imported functions are excluded."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
