"""Catalog of built-in queries, keyed by name."""

import inspect
import textwrap
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flowguard.plans import (
    board,
    evaluation,
    fleet,
    ingest,
    monitoring,
    profiling,
    records,
    scoring,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    ingest,
    records,
    scoring,
    board,
    monitoring,
    training,
    evaluation,
    profiling,
    fleet,
)


def discover_queries() -> dict[str, Query]:
    """Return all public `(spark, folder)` functions in the query packages, keyed by name."""
    return {
        name: function
        for package in PACKAGES
        for name, function in vars(package).items()
        if inspect.isfunction(function)
        and function.__module__ == package.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def describe_queries() -> str:
    """Format each query's name and docstring for terminal output."""
    return "\n\n".join(
        f"{name}\n{textwrap.indent(inspect.getdoc(query), '    ')}"
        for name, query in discover_queries().items()
    )
