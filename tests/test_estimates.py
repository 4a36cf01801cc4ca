"""Test that sketch-based estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from slabledger.plans import prices
from slabledger.queries import hits, hits_sql, market, market_sql
from tests.support import collect_sorted_rows, run_reference_sql


def test_approx_distinct_items_per_search_within_error_bound(spark, folder):
    exact_counts = {
        row[0]: row[1:]
        for row in run_reference_sql(hits_sql.EXACT_ITEMS_PER_SEARCH, folder)
    }
    estimates = hits.approx_items_per_search(spark, folder).collect()
    assert len(estimates) == len(exact_counts)
    for search, row_count, estimate in estimates:
        exact_rows, exact_items = exact_counts[search]
        assert (
            row_count == exact_rows
            and abs(estimate - exact_items) <= 0.03 * exact_items
        )


def test_empty_tables_return_only_total_row(spark, empty_folder):
    assert collect_sorted_rows(hits.approx_items_per_search(spark, empty_folder)) == [
        (None, 0, 0)
    ]
    assert (
        collect_sorted_rows(market.approx_frequent_sellers(spark, empty_folder)) == []
    )


def test_approx_quantiles_are_observed_prices_within_rank_error(spark, folder):
    prices_by_group = {
        tuple(row[:2]): row[2]
        for row in run_reference_sql(market_sql.SORTED_PRICES, folder)
    }
    estimates = market.approx_price_quantiles(spark, folder).collect()
    assert len(estimates) == len(prices_by_group)
    for row in estimates:
        group_prices = prices_by_group[row.company, row.condition_numeric]
        assert row.sale_count == len(group_prices)
        for name, quantile in prices.QUANTILES.items():
            min_rank = bisect_left(group_prices, row[name]) + 1
            max_rank = bisect_right(group_prices, row[name])
            tolerance = 0.001 * len(group_prices) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(group_prices)
                <= max_rank + tolerance
            )


def test_frequent_sellers_within_error_bound(spark, folder):
    exact_counts = dict(run_reference_sql(market_sql.SELLER_COUNTS, folder))
    total_sales = sum(exact_counts.values())
    estimates = dict(market.approx_frequent_sellers(spark, folder).collect())
    assert estimates.keys() >= {
        seller for seller, count in exact_counts.items() if count >= 0.01 * total_sales
    }
    for seller, estimate in estimates.items():
        assert (
            exact_counts[seller] >= 0.005 * total_sales
            and abs(estimate - exact_counts[seller]) <= 0.001 * total_sales
        )


def test_frequent_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    seller_expr = "CASE WHEN id % 100 = 0 THEN 'Big' WHEN id % 250 = 1 THEN 'small' ELSE string(id) END"
    sales_df = spark.range(400_000).selectExpr(f"{seller_expr} AS seller")
    ((name, estimate),) = prices.find_frequent_sellers(sales_df).collect()
    assert name == "big" and abs(estimate - 4_000) <= 400
