"""Registry of predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from churnforge.plans import (
    catalogue,
    cleaning,
    dashboard,
    feeds,
    ingestion,
    modelling,
    quality,
    segments,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ingestion,
        catalogue,
        quality,
        cleaning,
        segments,
        dashboard,
        modelling,
        feeds,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and inspect.signature(function).return_annotation is DataFrame
}


def describe_queries() -> str:
    """Return one line per query with its name and docstring summary."""
    return "\n".join(
        f"  {name:<29} {query.__doc__.splitlines()[0]}"
        for name, query in QUERIES.items()
    )
