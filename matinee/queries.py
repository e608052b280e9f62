"""Registry of named queries, discovered from their ``run_<name>(spark, data_dir)`` functions."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from matinee import plans, streaming

_PREFIX = "run_"


@dataclass(frozen=True)
class Query:
    name: str
    run: Callable[[SparkSession, str], DataFrame]

    @property
    def purpose(self) -> str:
        return inspect.getdoc(self.run)

    @property
    def package(self) -> str:
        return self.run.__module__.rpartition(".")[0]

    @property
    def sql(self) -> str | None:
        """The equivalent DuckDB SQL over the input tables, or None if there is no exact equivalent."""
        sql_file = resources.files(self.package) / f"{self.name}.sql"
        return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


@cache
def all_queries() -> dict[str, Query]:
    queries = []
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            members = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            queries += [
                Query(name.removeprefix(_PREFIX), function)
                for name, function in members
                if name.startswith(_PREFIX)
            ]
    return {query.name: query for query in queries}
