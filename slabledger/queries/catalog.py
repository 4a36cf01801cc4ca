"""Registry of named queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from slabledger.queries import (
    crawls,
    documents,
    hits,
    market,
    population,
    sales,
    searches,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (sales, hits, crawls, searches, documents, population, market)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def describe_queries() -> str:
    """Return help text listing each query's name and docstring."""
    return "\n".join(
        f"{name}\n    {inspect.getdoc(query)}" for name, query in QUERIES.items()
    )


def run_query(
    spark: SparkSession, name: str, folder: str, save_to: str | None = None
) -> DataFrame:
    """Run a named query on a dataset folder, optionally writing the result to `save_to` as Parquet."""
    if name not in QUERIES:
        raise ValueError(f"no query {name!r}; `run-query --help` lists them")
    result = QUERIES[name](spark, folder)
    if save_to is None:
        return result
    result.write.parquet(save_to)
    return spark.read.parquet(save_to)
