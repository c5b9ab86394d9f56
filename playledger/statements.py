"""Load the reference SQL implementations of the Spark jobs.

Each package keeps its statements in its ``sql`` folder. They target DuckDB and favor simplicity
over scalability; the tests compare the Spark jobs' output against them. A ``{{name}}`` placeholder
includes another statement.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable


@cache
def _statement_files() -> dict[str, Traversable]:
    folders = (package / "sql" for package in files(__package__).iterdir())
    sql_files = (
        file for folder in folders if folder.is_dir() for file in folder.iterdir()
    )
    return {file.name.removesuffix(".sql"): file for file in sql_files}


def has_statement(name: str) -> bool:
    return name in _statement_files()


def load_statement(name: str) -> str:
    """Load the named statement, recursively expanding its includes as subqueries."""
    sql = _statement_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
