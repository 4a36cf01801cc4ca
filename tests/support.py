"""Test helpers for comparing results, inspecting query plans and injecting job failures."""

import io
import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock
from urllib.parse import parse_qs, unquote, urlsplit

import duckdb
import pytest
from py4j.java_gateway import JavaObject
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, parse_json

from slabledger.sources import files


def run_reference_sql(
    sql: str, folder: str | Path, columns: Sequence[str] | None = None
) -> list[tuple]:
    """Run `sql` in DuckDB on the folder's Parquet tables, using the `columns` order if given."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        rows = connection.execute(sql).fetchall()
        result_columns = [column[0] for column in connection.description]
    if columns is None:
        return rows
    assert sorted(columns) == sorted(result_columns)
    return [
        tuple(row[result_columns.index(column)] for column in columns) for row in rows
    ]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = (
        sorted(map(tuple, rows), key=_non_float_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        assert all(map(_values_match, got, wanted)) and len(got) == len(
            wanted
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _non_float_sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row if not isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return type(got) is type(wanted) and got == wanted


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        map(tuple, df.select(*columns or "*").collect()), key=_non_float_sort_key
    )


def apply_to_texts(
    spark: SparkSession, column_fn: Callable, texts: Iterable[str | None]
) -> dict:
    """Apply a column function to each string and return a mapping of input to result."""
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(col("text"))).collect())


def apply_to_json(
    spark: SparkSession, column_fn: Callable, texts: Iterable[str | None]
) -> dict:
    """Apply a column function to each parsed JSON value; None represents a missing value."""
    return apply_to_texts(spark, lambda text: column_fn(parse_json(text)), texts)


def parse_search_query(url: str | None) -> str | None:
    """Extract the search query from a URL, using the standard library as the reference."""
    values = parse_qs(urlsplit(url or "").query).get("query")
    return unquote(values[0]) if values else None


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def iter_executed_nodes(df: DataFrame) -> Iterator[JavaObject]:
    """Execute the DataFrame and yield the final physical plan's nodes with metrics populated."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        yield (node := nodes.pop())
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += map(node.children().apply, range(node.children().size()))


@contextmanager
def never_counting(spark: SparkSession) -> Iterator[None]:
    """Fail if the block calls `DataFrame.count()`, which scans a table just to count its rows."""
    with mock.patch.object(
        type(spark.range(0)), "count", side_effect=AssertionError("counted")
    ):
        yield


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the entire application."""


@contextmanager
def stopping(at_commit: int, *, committed: bool = False) -> Iterator[None]:
    """Simulate a crash just before commit number `at_commit`, or just after it if `committed`."""
    create_text = files.create_text
    commit_counter = itertools.count(1)

    def create_text_or_crash(
        spark: SparkSession, location: str, text: str = ""
    ) -> None:
        should_crash = "/_runs/" in location and next(commit_counter) == at_commit
        if committed or not should_crash:
            create_text(spark, location, text)
        if should_crash:
            raise SimulatedCrash("stopped by the test")

    with (
        mock.patch.object(files, "create_text", create_text_or_crash),
        pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped by the test"
        ),
    ):
        yield
