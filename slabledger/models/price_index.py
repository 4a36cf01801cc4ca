"""A monthly repeat-sales price index for slabs (Bailey, Muth and Nourse, 1963).

Two sales of the same slab measure the market movement between their dates, regardless of what else
was sold. Least squares only needs the pair count and summed log return for each pair of months.
Spark aggregates the sales to that table, whose size depends on the number of months rather than
the number of sales.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, log, trunc

from slabledger.plans.resales import pair_consecutive_sales


def aggregate_month_pairs(sales: DataFrame) -> DataFrame:
    """Return the number of `pairs` and total `log_return` per (`earlier`, `later`) month pair."""
    earlier = trunc("previous.day", "month")
    later = trunc("day", "month")
    return (
        pair_consecutive_sales(sales)
        .filter(earlier != later)
        .groupBy(earlier.alias("earlier"), later.alias("later"))
        .agg(
            count("*").alias("pairs"),
            F.sum(log("price") - log("previous.price")).alias("log_return"),
        )
    )


def repeat_sales_index(sales: DataFrame) -> DataFrame:
    """Compute `price_index` for each month connected by sale pairs to the earliest (base 100)."""
    earlier, later, pair_counts, log_return = (
        c.to_numpy() for c in aggregate_month_pairs(sales).toArrow().columns
    )
    months, month_indices = np.unique(
        np.concatenate([earlier, later]), return_inverse=True
    )
    graph = _MonthGraph(len(months), *np.split(month_indices, 2))

    log_levels = _solve_least_squares(graph, pair_counts, log_return)
    index_table = pa.table(
        {
            "sale_month": pa.array(months, pa.date32()),
            "pair_count": graph.sum_at_both_ends(pair_counts).astype(np.int64),
            "price_index": 100 * np.exp(log_levels - log_levels[:1]),
        }
    )
    return sales.sparkSession.createDataFrame(
        index_table.filter(_reachable_from_base_month(graph))
    )


@dataclass(frozen=True)
class _MonthGraph:
    """A graph of months, stored as an edge list of `earlier` and `later` month indices."""

    months: int
    earlier: np.ndarray
    later: np.ndarray

    def sum_at_both_ends(self, values: np.ndarray, earlier_sign: int = 1) -> np.ndarray:
        earlier_sums = np.bincount(self.earlier, values, self.months)
        return (
            np.bincount(self.later, values, self.months) + earlier_sign * earlier_sums
        )


def _solve_least_squares(
    graph: _MonthGraph, pair_counts: np.ndarray, log_return: np.ndarray
) -> np.ndarray:
    """Solve for monthly log levels by conjugate gradient, up to a constant per connected component.

    The solver is matrix-free, so it copes with mistyped dates spread over thousands of months.
    """
    log_levels = np.zeros(graph.months)
    residual = direction = graph.sum_at_both_ends(log_return, -1)
    tolerance = 1e-26 * (log_return @ log_return)
    for _ in range(100 * graph.months):
        squared_norm = residual @ residual
        if squared_norm <= tolerance:
            break
        weighted_diffs = pair_counts * (
            direction[graph.later] - direction[graph.earlier]
        )
        laplacian_product = graph.sum_at_both_ends(weighted_diffs, -1)
        step_size = squared_norm / (direction @ laplacian_product)
        log_levels = log_levels + step_size * direction
        residual = residual - step_size * laplacian_product
        direction = residual + (residual @ residual) / squared_norm * direction
    return log_levels


def _reachable_from_base_month(graph: _MonthGraph) -> np.ndarray:
    visited = np.arange(graph.months) == 0
    while (frontier_edges := visited[graph.earlier] != visited[graph.later]).any():
        visited |= graph.sum_at_both_ends(frontier_edges) > 0
    return visited
