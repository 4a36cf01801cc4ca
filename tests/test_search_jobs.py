from collections import Counter

from slabledger.jobs import searches as jobs
from slabledger.queries import searches, searches_sql, terms_sql
from slabledger.sources import feeds
from slabledger.sources.tables import IMPORTED_SEARCHES, PENDING_SEARCHES
from tests.landing import write_landing_file, make_page_response, search
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    parse_search_query,
    run_reference_sql,
)

DOCUMENT_URLS_SQL = f"WITH {terms_sql.DOCUMENTS} SELECT h ->> 'search_url' FROM docs"


def test_import_sheets_writes_readable_search_list(spark, warehouse, tmp_path):
    cells_by_sheet = {
        1: [["Tier", "Queries"], ["1", "a b"], ["2", " "], [None, "c"]],
        2: [["Queries", "tier"], ["d", "1"]],
        3: [["Queries", "Tier"], ["e"]],
    }
    rows = [
        {"sheet_id": sheet_id, "row_no": row_no, "cells": row}
        for sheet_id, sheet in cells_by_sheet.items()
        for row_no, row in enumerate(sheet, 1)
    ]
    headerless_row = {"sheet_id": 4, "row_no": 2, "cells": ["f", "1"]}
    report_df = jobs.import_sheets(
        spark,
        write_landing_file(tmp_path / "sheets", *rows, headerless_row),
        warehouse.root,
    )

    assert collect_sorted_rows(
        report_df, "sheet_id", "missing_columns", "searches", "blank_searches"
    ) == [
        (1, [], 2, 1),
        (2, ["Tier"], 0, 0),
        (3, [], 1, 0),
        (4, ["Queries", "Tier"], 0, 0),
    ]
    (location,) = warehouse.locations(IMPORTED_SEARCHES)
    imported_df = feeds.SEARCH_LIST.read(spark, location)
    assert collect_sorted_rows(imported_df) == [
        (1, "a b", "1"),
        (2, "c", ""),
        (3, "e", ""),
    ]


def test_all_non_blank_searches_are_pending_without_document_store(
    spark, warehouse, tmp_path
):
    searches_path = write_landing_file(
        tmp_path / "searches", search(1, "a", None), search(2, " ")
    )
    jobs.list_pending_searches(spark, searches_path, warehouse.root)
    assert collect_sorted_rows(warehouse.read(PENDING_SEARCHES)) == [(1, "a", "")]


def test_page_requests_are_not_truncated_for_large_total(spark, warehouse, tmp_path):
    searches_path = write_landing_file(tmp_path / "searches", search(1, "a"))
    pages_path = write_landing_file(
        tmp_path / "pages", make_page_response(1, 1, [], total=1_250_001)
    )
    requests_df = jobs.plan_page_requests(
        spark, searches_path, pages_path, warehouse.root
    )
    assert [
        page_no for (page_no,) in collect_sorted_rows(requests_df, "page_no")
    ] == list(range(1, 25_001))


def test_processed_and_pending_searches_match_stdlib_reference(spark, folder):
    sale_counts, document_counts = (
        Counter(
            parse_search_query(url) for (url,) in run_reference_sql(urls_sql, folder)
        )
        for urls_sql in ("SELECT search_url FROM stored_sales", DOCUMENT_URLS_SQL)
    )
    expected_processed = [
        (text, sale_counts[text], document_counts[text])
        for text in sale_counts + document_counts
        if text
    ]
    assert_same_rows(
        searches.processed_searches(spark, folder).collect(), expected_processed
    )

    non_blank_searches = [
        row
        for row in run_reference_sql("FROM search_list", folder)
        if (row[1] or "").split()
    ]
    expected_pending = [
        (seq, text, tier or "")
        for seq, text, tier in non_blank_searches
        if text not in document_counts
    ]
    assert 0 < len(expected_pending) < len(non_blank_searches)
    assert_same_rows(
        searches.pending_searches(spark, folder).collect(), expected_pending
    )


def test_minimal_search_list_covers_all_items_without_redundant_searches(spark, folder):
    items_by_search = dict(run_reference_sql(searches_sql.ITEMS_PER_SEARCH, folder))
    rows = searches.minimal_search_list(spark, folder).collect()
    full_coverage = Counter(
        item for items in items_by_search.values() for item in items
    )
    minimal_coverage = Counter(
        item for row in rows if row.keep for item in items_by_search[row.query_seq]
    )

    assert sorted(row.query_seq for row in rows) == sorted(items_by_search)
    assert minimal_coverage.keys() == full_coverage.keys()
    for query_seq, item_count, exclusive_item_count, keep in rows:
        search_items = items_by_search[query_seq]
        assert (item_count, exclusive_item_count) == (
            len(search_items),
            sum(full_coverage[item] == 1 for item in search_items),
        )
        assert keep is False or any(
            minimal_coverage[item] == 1 for item in search_items
        )
