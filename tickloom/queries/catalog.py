"""Look up the built-in queries and their SQL definitions by name."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tickloom.queries import (
    dashboard,
    exploration,
    feeds,
    market,
    models,
    rollups,
    serving,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (feeds, streams, rollups, serving, dashboard, exploration, market, models)


def all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _expand_shared_subqueries(sql: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder with the subquery in ``shared/name.sql``."""
    shared_dir = resources.files("tickloom.queries") / "shared"
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{_expand_shared_subqueries((shared_dir / f'{match[1]}.sql').read_text('utf-8'))})",
        sql,
    )


def sql_definitions() -> dict[str, str]:
    """Return the available DuckDB SQL definitions, keyed by query name. They expect views named after the tables."""
    files = (
        file
        for module in TOPICS
        for file in resources.files(module).iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): _expand_shared_subqueries(
            file.read_text("utf-8")
        )
        for file in files
    }
