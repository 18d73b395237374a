"""Catalog of queries that can be looked up by name."""

import inspect
from collections.abc import Callable

from wattbook.queries import analysis, conversion, landing, quality, reporting


def read_only_queries() -> dict[str, Callable]:
    """Return the queries that accept `tables`, keyed by name. They can run on either a store or an input folder."""
    return {
        name: function
        for module in (reporting, analysis, quality, conversion, landing)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and "tables" in inspect.signature(function).parameters
    }


def get_docstring_summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]
