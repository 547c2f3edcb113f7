"""Discover query entry points: public functions whose first two parameters are ``spark`` and ``data_dir``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = ("plans", "reports", "models", "streaming", "steps")

_PARSERS = {date: date.fromisoformat, int: int, float: float, type(None): str}


def available_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    queries = {}
    for package in (
        importlib.import_module(f"spintally.{name}") for name in QUERY_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                has_query_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]
                if (
                    function.__module__ == module_info.name
                    and has_query_signature
                    and not name.startswith("_")
                ):
                    queries[name] = function
    return queries


def parse_options(query: Query, raw_options: Mapping[str, str]) -> dict[str, object]:
    """Parse a query's optional arguments from strings, based on the type of each parameter's default."""
    parameters = inspect.signature(query).parameters.values()
    parsers = {
        option.name: _PARSERS[type(option.default)]
        for option in parameters
        if type(option.default) in _PARSERS
    }
    if unknown := sorted(raw_options.keys() - parsers.keys()):
        raise ValueError(
            f"{query.__name__} has no option {', '.join(unknown)}; it has: {', '.join(parsers) or 'none'}"
        )
    return {name: parsers[name](value) for name, value in raw_options.items()}
