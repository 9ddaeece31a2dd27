"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lotwatch.queries import (
    advice,
    audits,
    estimates,
    history,
    loading,
    models,
    parsing,
    reports,
    streams,
    upkeep,
)

QUERY_MODULES = (
    advice,
    parsing,
    loading,
    upkeep,
    reports,
    audits,
    history,
    streams,
    estimates,
    models,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
