"""Aggregate expressions for counters, which default to 0 instead of null."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when


def total(column: str | Column) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def sum_columns(column_names: Iterable[str]) -> list[Column]:
    """Return the `total` of each column, aliased to its original name."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in column_names]


def sum_if(condition: Column, column_name: str) -> Column:
    """Sum a column over the rows matching `condition`, returning 0 if there are none."""
    return total(when(condition, col(column_name)))


def count_by_value(column_name: str, values: Iterable[str]) -> list[Column]:
    """Count the rows where the column equals each of `values`, aliasing each count to its value."""
    return [count_if(col(column_name) == value).alias(value) for value in values]
