"""Query registry: discovers public functions taking ``(spark, data_dir)`` in the job packages."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

JOB_PACKAGES = (
    "plans",
    "star",
    "quality",
    "matching",
    "reports",
    "streaming",
    "models",
)

Query = Callable[[SparkSession, str], DataFrame]


@cache
def named_queries() -> dict[str, Query]:
    queries = {}
    for package in (
        importlib.import_module(f"{__package__}.{name}") for name in JOB_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), _is_query
            )
            queries.update(functions)
    return queries


def _is_query(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )
