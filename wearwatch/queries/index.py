"""Registry of queries and the independent DuckDB SQL used to cross-check their results."""

import inspect
import re
from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame

from wearwatch.queries import (
    dashboard,
    fleet,
    ingest,
    learning,
    preparation,
    quality,
    store,
    streams,
)

_QUERY_MODULES = (
    ingest,
    preparation,
    quality,
    store,
    fleet,
    dashboard,
    learning,
    streams,
)
_SQL_DIR = resources.files(__package__) / "sql"
_INCLUDE_PATTERN = re.compile(r"\{\{([\w/]+)\}\}")


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def cross_check_sql() -> dict[str, str]:
    """Return the available reference SQL by query name. The SQL expects views named after the input tables."""
    sql_files = {name: _SQL_DIR / f"{name}.sql" for name in all_queries()}
    return {
        name: _expand_includes(file)
        for name, file in sql_files.items()
        if file.is_file()
    }


def _expand_includes(file: Traversable) -> str:
    """Read a SQL file, recursively replacing each ``{{path}}`` with the contents of ``path.sql``."""
    return _INCLUDE_PATTERN.sub(
        lambda match: _expand_includes(_SQL_DIR / f"{match[1]}.sql"),
        file.read_text("utf-8"),
    )
