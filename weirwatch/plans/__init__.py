"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a store or a folder of exported ``<table>.parquet`` files, and is never modified. A
query that writes acts as a dry run: it runs its job on a branch in the shared work folder and reads
the result back.

Most queries have an adjacent ``<name>.sql`` file with the equivalent query in plain DuckDB SQL.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "store",
    "ingest",
    "conditions",
    "requests",
    "alerts",
    "series",
    "health",
    "traffic",
    "predictions",
)


def load_catalog() -> dict[str, Query]:
    """Return all queries keyed by name, in topic order."""
    modules = [import_module(f"{__name__}.{topic}.queries") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_duckdb_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB statement, or None if there is none. It expects views named after the tables."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not sql_path.exists():
        return None
    shared_sql = (
        Path(__file__).with_name("shared_terms.sql").read_text(encoding="utf-8")
    )
    return f"{shared_sql}SELECT * FROM (\n{sql_path.read_text(encoding='utf-8')})"
