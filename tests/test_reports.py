"""Check each report against a small hand-computed case, including ties and boundary values."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from slabledger.queries import crawls, hits, market, population, searches
from tests import odd_tables
from tests.landing import delivery, make_lookup_response, make_page_response, search
from tests.support import collect_sorted_rows

MARCH_4, MARCH_5, MARCH_9 = (date(2025, 3, day) for day in (4, 5, 9))


@pytest.fixture
def report(spark, tmp_path):
    def set_fetched_at(row: dict) -> dict:
        return row | {"fetched_at": datetime(2025, 3, 3)}

    def run_report(query, *columns, **tables):
        rows_by_table = {
            name: list(map(set_fetched_at, table)) for name, table in tables.items()
        }
        return collect_sorted_rows(
            query(spark, odd_tables.write(tmp_path, rows_by_table)), *columns
        )

    return run_report


def sale(item_id, price=None, **overrides) -> dict:
    return {
        "item_id": item_id,
        "price": price and Decimal(price),
        "card_id": "c",
    } | overrides


def make_grade_row(company, value, count, kind="numeric", **overrides) -> dict:
    grade = {
        "grade_type": kind,
        "grade_value": value and Decimal(value),
        "grade_count": count,
    }
    return {"gemrate_id": "x", "grading_company": company} | grade | overrides


def test_integrity_report_uses_latest_valid_total(report):
    assert report(
        searches.sales_integrity_report,
        search_list=[
            search(1, "a b"),
            search(2, "a_b"),
            search(3, "c"),
            search(4, " "),
        ],
        search_pages=[
            *[
                make_page_response(1, 1, [], total=9),
                make_page_response(2, 1, [], total=2),
                make_page_response(3, 1, [], http_status=500),
            ],
            *[
                make_page_response(4, 2, [], total=3),
                make_page_response(5, 3, [], page_no=1),
            ],
        ],
        stored_sales=[sale(item, search_query="a_b") for item in "xy"],
    ) == [
        (1, "a_b", 2, 2, 0, "complete"),
        (2, "a_b", 2, 3, 1, "behind"),
        (3, "c", 0, None, None, "unknown"),
    ]


def test_order_violations_are_counted_across_page_gaps_and_undated_hits(report):
    def make_dated_hit(item_id, day):
        return {"itemId": item_id, "date": f"2025-01-{day}"}

    pages = [
        make_page_response(
            1,
            1,
            [
                make_dated_hit("a", 9),
                make_dated_hit("b", 9),
                "undated",
                make_dated_hit("c", 7),
            ],
        ),
        make_page_response(2, 1, [make_dated_hit("z", 1)]),
        make_page_response(3, 1, ["a"], page_no=1),
        make_page_response(
            4, 1, [make_dated_hit("d", 8), make_dated_hit("e", 9)], page_no=5
        ),
    ]
    assert report(crawls.crawl_order_check, search_pages=pages) == [(1, 7, 1, 2, 2)]


def test_item_is_missed_only_if_every_occurrence_follows_early_stop(report):
    pages = [
        make_page_response(
            1,
            2,
            ["ahead", "stored", {"itemId": "hidden", "price": 3}, "free"],
            run_date=MARCH_4,
        ),
        make_page_response(2, 1, ["free", "stored"], run_date=MARCH_5),
        make_page_response(
            3, 1, [{"itemId": "hidden", "price": 4}], page_no=3, run_date=MARCH_5
        ),
    ]
    missed_items = report(
        crawls.daily_missed_items, daily_pages=pages, stored_sales=[sale("stored")]
    )
    assert missed_items == [("hidden", MARCH_4, 2, 2, 3)]


def test_daily_growth_skips_days_without_successful_response(report):
    pages = [
        *[
            make_page_response(1, 1, [], total=7, run_date=MARCH_4),
            make_page_response(2, 1, [], total=51, run_date=MARCH_4),
        ],
        make_page_response(3, 1, [], run_date=MARCH_5, http_status=429),
        make_page_response(4, 1, [], total=50, run_date=MARCH_9),
    ]
    assert report(crawls.source_totals_by_day, daily_pages=pages) == [
        (1, MARCH_4, 51, 2, None),
        (1, MARCH_9, 50, 1, -1),
    ]


def test_ownership_gap_counts_reconcile(report):
    owners = {"own": "a", "other": "b", "nobody": None, "unseen": "a"}
    assert report(
        searches.search_ownership_gap,
        search_list=[search(1, "a"), search(2, "b")],
        search_pages=[
            make_page_response(1, 1, ["own", "own", "other"]),
            make_page_response(2, 1, ["nobody", "new", {}]),
        ],
        stored_sales=[sale(item, search_query=owner) for item, owner in owners.items()],
    ) == [(1, 4, 1, 2, 1, 1), (2, 0, 0, 0, 0, 1)]


def test_ignored_changes_use_only_latest_hit(report):
    assert report(
        hits.ignored_hit_changes,
        fetched_hits=[
            delivery(1, {"itemId": "a", "title": "older edit"}),
            delivery(2, {"itemId": "a", "price": 12.5, "title": None}),
            delivery(3, {"itemId": "unknown", "price": 1}),
        ],
        stored_sales=[sale("a", "10", card_id=None)],
    ) == [("a", "card_id", 2, None, ""), ("a", "price", 2, "10.00", "12.50")]


def test_free_text_sale_times_are_deduplicated_and_parsed(report):
    date_texts = [{"text_id": 1, "date_text": "Sold yesterday"}] * 2 + [{"text_id": 2}]
    assert report(hits.written_sale_times, written_dates=date_texts) == [
        (1, "Sold yesterday", datetime(2025, 3, 2), "day"),
        (2, None, None, None),
    ]


def test_population_changes_keep_first_of_duplicate_grades(report):
    grades = {"g10b": 2, "g10": 7, "g9": 4, "auth": 1, "gA": 2, "g8": 0}
    assert report(
        population.population_changes,
        *("grade_type", "grade_value", "old_count", "new_count", "difference"),
        population_responses=[
            make_lookup_response(1, "x", beckett={"g1": 1}),
            make_lookup_response(2, "x", beckett=grades),
        ],
        stored_population=[
            make_grade_row("BGS", "9", 4),
            make_grade_row("BGS", "8", 5),
        ],
    ) == [("auth", None, 0, 3, 3), ("gem_mint", 9.5, 0, 2, 2), ("numeric", 8, 5, 0, -5)]


def test_totals_are_checked_against_positive_counts(report):
    totals = [{"card_total_grades": 3}, {"card_total_grades": None}, {}]
    entries = [
        {"grader": "psa", "grades": {"g9": 1, "odd": 2, "g1": -5}} | t for t in totals
    ]
    response = make_lookup_response(1, "x") | {
        "body": json.dumps({"population_data": entries})
    }
    assert report(
        population.population_total_check, population_responses=[response]
    ) == [
        ("x", 1, "PSA", None, 3, None),
        ("x", 2, "PSA", 0, 3, -3),
    ]


def test_request_plan_includes_only_cards_without_stored_or_landed_data(report):
    card_ids = ["x", "landed", "failed", "never", "never", "null"]
    assert report(
        population.population_request_plan,
        *("requested_id", "state", "attempts"),
        stored_sales=[
            sale(str(n), universal_gem_rate_id=card_id)
            for n, card_id in enumerate(card_ids)
        ],
        stored_population=[make_grade_row("PSA", "9", 1)],
        population_responses=[
            make_lookup_response(1, "landed", psa={"g9": 1}),
            *[make_lookup_response(2, "failed")] * 2,
        ],
    ) == [("failed", "failed", 1), ("never", "never_requested", 0)]


def test_sheet_cells_are_named_by_header_or_position(report):
    rows = {1: ["", None], 3: [" a ", None, "c"], 4: None}
    sheet = [
        {"sheet_id": 1, "row_no": row_no, "cells": cells}
        for row_no, cells in rows.items()
    ]
    cells = report(searches.query_sheet_cells, query_sheets=sheet)
    assert [cell[1:] for cell in cells] == [
        *[(3, 1, "", " a "), (3, 2, "Column_2", ""), (3, 3, "Column_3", "c")],
        *[(4, 1, "", ""), (4, 2, "Column_2", ""), (4, 3, "Column_3", "")],
    ]


def test_last_price_breaks_ties_by_highest_item_id(report):
    latest_fields = {"sold_at": datetime(2025, 1, 2), "grading_company": "beckett"}
    sales = [
        sale("a", "1", **latest_fields),
        sale("b", "2", **latest_fields),
        sale("free", "0", **latest_fields),
    ]
    sales += [
        sale(item, price, grading_company="bgs")
        for item, price in (("y", "5"), ("z", "12"))
    ]
    assert report(market.card_grade_prices, stored_sales=sales) == [
        ("c", "BGS", None, 4, 1, 12, 5.0, 3.5, 2, datetime(2025, 1, 2))
    ]


def test_monthly_trend_compares_to_previous_month_with_sales(report):
    sale_dates = {
        "a": date(2024, 1, 1),
        "b": date(2024, 1, 31),
        "c": date(2024, 6, 2),
        "d": None,
    }
    sales = [
        sale(item, str(2**n), date_normal=sale_dates[item])
        for n, item in enumerate(sale_dates, 1)
    ]
    columns = [
        "sale_month",
        "sale_count",
        "median_price",
        "previous_month",
        "price_ratio",
    ]
    assert report(market.card_monthly_trend, *columns, stored_sales=sales) == [
        (date(2024, 1, 1), 2, 3.0, None, None),
        (date(2024, 6, 1), 1, 8.0, date(2024, 1, 1), pytest.approx(8 / 3)),
    ]


def test_price_at_threshold_is_not_an_outlier(report):
    sales = [sale(price, price) for price in ("1.99", "2", "10", "50", "50.01")]
    sales += [
        sale(f"few {price}", price, card_id="d") for price in ("1", "2", "3", "900")
    ]
    outliers = report(market.price_outliers, "item_id", "direction", stored_sales=sales)
    assert outliers == [("1.99", "low"), ("50.01", "high")]


SCARCE_SALES = [
    sale(
        item,
        price,
        universal_gem_rate_id="x",
        grading_company=company,
        condition_numeric=Decimal(10),
    )
    for item, price, company in (
        ("a", "3", "Beckett"),
        ("b", "4", "bgs"),
        ("c", "9", "PSA"),
    )
]
SCARCE_GRADES = [
    make_grade_row("BGS", "9.5", 1, "gem_mint"),
    make_grade_row("BGS", "9.5", 10),
    make_grade_row("BGS", "10", 100, "pristine"),
    make_grade_row("BGS", None, 1000, "auth", set_name="s"),
]


def test_non_psa_grade_10_maps_to_9_5(report):
    tables = {"stored_sales": SCARCE_SALES, "stored_population": SCARCE_GRADES}
    assert report(market.sales_with_population, **tables) == [
        ("a", "x", "BGS", 9.5, 11, 100, 1111),
        ("b", "x", "BGS", 9.5, 11, 100, 1111),
        ("c", "x", "PSA", 10, None, None, None),
    ]
    assert report(market.card_market_value, **tables) == [("x", 1111, 11, 44)]


def test_depth_distinguishes_null_set_name_from_rollup_subtotal(report):
    columns = ["depth", "set_name", "cards", "total_copies", "gem_copies"]
    assert report(
        market.population_by_set, *columns, stored_population=SCARCE_GRADES
    ) == [
        *[(depth, None, 1, 1111, 101) for depth in range(3)],
        (3, None, 1, 111, 101),
        (3, "s", 1, 1000, 0),
    ]
