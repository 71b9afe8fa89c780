"""Named queries over a folder of input tables, grouped by subject.

Each query is a function of (spark, tables) that returns a DataFrame. Queries that write tables also
take an `output` folder, which defaults to a temporary folder under `spark.checkpoint.dir`.

Where a result can be specified exactly, `<name>.sql` next to the query holds a reference
implementation in DuckDB SQL. It is the query's minimal specification, and the tests check the query
against it.
"""

import importlib
import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

SUBJECTS = ("text", "topics", "streams", "store", "offsets")


def get_queries(*subjects: str) -> dict[str, Query]:
    """Return the queries for the given subjects (all by default), keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{subject}.queries")
        for subject in subjects or SUBJECTS
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or None if it has none."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
