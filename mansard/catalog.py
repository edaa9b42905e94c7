"""Registry of named queries that run on a directory of raw tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

# Packages with a ``queries`` module. Each public function in those modules takes a session and the data directory.
PACKAGES = (
    "plans",
    "warehouse",
    "quality",
    "register",
    "indicators",
    "spatial",
    "models",
    "sources",
    "cleaning",
)


@dataclass(frozen=True)
class Query:
    """A query function and the package that defines it."""

    package: str
    function: Callable[..., DataFrame]

    @property
    def summary(self) -> str:
        """The first line of the query's docstring."""
        return inspect.getdoc(self.function).partition("\n")[0]

    @property
    def stores_files(self) -> bool:
        """Whether the query writes files in addition to returning a DataFrame."""
        return "store" in inspect.signature(self.function).parameters

    def run(
        self, spark: SparkSession, data_dir: str, store: str | None = None
    ) -> DataFrame:
        """Run the query. Any files it writes go under ``store``."""
        return (
            self.function(spark, data_dir, store)
            if self.stores_files
            else self.function(spark, data_dir)
        )


def all_queries() -> dict[str, Query]:
    """Discover all queries and return them keyed by name, in package order."""
    queries = {}
    for package in PACKAGES:
        module = import_module(f"mansard.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = Query(package, function)
    return queries
