"""Look up predefined queries and their SQL equivalents by name."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from adtally.plans import (
    audiences,
    exchange,
    ingestion,
    predictions,
    quality,
    reporting,
    steps,
    streams,
    upkeep,
)

MODULES = (
    ingestion,
    upkeep,
    streams,
    exchange,
    reporting,
    audiences,
    quality,
    predictions,
    steps,
)

_SQL = files("adtally.plans") / "sql"


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    return (_SQL / f"{name}.sql").is_file()


def sql(name: str) -> str:
    """Load the named DuckDB statement, recursively expanding each ``${other}`` reference into a subquery."""
    statement = (_SQL / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{sql(match[1])})", statement)
