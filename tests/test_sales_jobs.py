"""Tests for the sales jobs on JSON Lines landing files: output tables, reruns and restarts."""

import random
from datetime import date, datetime
from decimal import Decimal
from itertools import takewhile
from pathlib import Path
from unittest import mock

import pytest

from slabledger.jobs import sales as jobs
from slabledger.jobs.loading import ReconciliationError
from slabledger.jobs.searches import plan_daily_requests
from slabledger.plans.hits import TEXT_FIELDS
from slabledger.plans.inserts import COUNTER_COLUMNS
from slabledger.plans.pages import sales_on_pages
from slabledger.sources.tables import (
    CRAWL_COUNTERS,
    HIT_QUARANTINE,
    PAGE_QUARANTINE,
    SALES,
)
from slabledger.sources.warehouse import Warehouse
from tests.landing import (
    delivery,
    items,
    write_landing_file,
    make_page_response,
    search,
)
from tests.support import collect_sorted_rows, stopping


@pytest.fixture
def searches(tmp_path):
    return write_landing_file(
        tmp_path / "searches", search(1, " a  b", None), search(21, "c"), search(3, " ")
    )


def read_item_ids(warehouse) -> list[str]:
    return [
        item_id for (item_id,) in collect_sorted_rows(warehouse.read(SALES), "item_id")
    ]


def test_full_load_casts_every_column(spark, warehouse, searches, tmp_path):
    hit = {field: f"my {field}" for field in TEXT_FIELDS.values()} | {
        "itemId": 57,
        "condition": "g8_5",
        "date": "2025-02-13T09:31:55.000Z",
        "price": "12.345",
        "listPrice": 15,
        "bids": 3.9,
        "hitIndex": "4",
        "hitScore": 36.2,
        "isEbayListing": "false",
        "shipping": "dropped",
    }
    jobs.full_load(
        spark,
        searches,
        write_landing_file(tmp_path / "pages", make_page_response(9, 1, [hit])),
        warehouse.root,
    )

    sale = warehouse.read(SALES).first().asDict()
    assert sale.pop("created_at") is not None
    assert sale == {column: hit[field] for column, field in TEXT_FIELDS.items()} | {
        "item_id": "57",
        "search_query": "a_b",
        "search_url": "https://search.example/9",
        "tier": "",
        "sold_at": datetime(2025, 2, 13, 9, 31, 55),
        "date_normal": date(2025, 2, 13),
        "price": Decimal("12.35"),
        "list_price": Decimal(15),
        "bids": 3,
        "condition_numeric": Decimal("8.5"),
        "hit_index": 4,
        "hit_score": Decimal("36.2"),
        "verified": True,
        "is_ebay_listing": True,
        "scrape_success": True,
        "updated_at": None,
        "origin": (None, 1, 0, 9, 0, "full"),
    }


def test_full_load_quarantines_bad_records_and_reports_counters_after_restart(
    spark, warehouse, searches, tmp_path
):
    # The truncated line is synthetic test data.
    truncated_line = '{"fetch_id": 6, "bo'
    pages_path = write_landing_file(
        tmp_path / "pages",
        make_page_response(1, 1, items("a", 50)),
        make_page_response(2, 1, [], page_no=1, http_status=500, body="busy"),
        make_page_response(3, 1, ["behind the failed page"], page_no=2),
        make_page_response(4, 21, ["a00", {"title": "no id"}, "c"]),
        make_page_response(5, 3, ["of a blank search"]),
        truncated_line,
    )
    with stopping(at_commit=1):
        jobs.full_load(spark, searches, pages_path, warehouse.root)
    assert read_item_ids(warehouse) == []

    counters_df = jobs.full_load(spark, searches, pages_path, warehouse.root)
    assert read_item_ids(warehouse) == [*items("a", 50), "c"]
    assert collect_sorted_rows(counters_df, "batch_no", *COUNTER_COLUMNS, "table_rows")[
        0
    ] == (None, 53, 51, 1, 1, 51)
    assert collect_sorted_rows(
        warehouse.read(PAGE_QUARANTINE), "fetch_id", "reason", "raw"
    ) == [
        (None, "damaged_line", truncated_line),
        (2, "http_error", "busy"),
    ]
    quarantined_hits = collect_sorted_rows(
        warehouse.read(HIT_QUARANTINE), "origin.record_id", "origin.hit_pos", "raw"
    )
    assert quarantined_hits == [(4, 1, '{"title":"no id"}')]

    rows_before_rerun = warehouse.read(SALES).collect()
    jobs.full_load(spark, searches, pages_path, warehouse.root)
    assert sorted(warehouse.read(SALES).collect()) == sorted(rows_before_rerun)


def test_daily_update_resumes_from_unfinished_run(spark, warehouse, searches, tmp_path):
    pages_path = write_landing_file(
        tmp_path / "pages",
        make_page_response(1, 1, ["b", "a"], run_date="2025-03-04"),
        make_page_response(2, 21, ["a", "c"], run_date="2025-03-04"),
        make_page_response(3, 1, ["d", {}, "c", "late"], run_date="2025-03-05"),
        make_page_response(4, 21, ["skipped"], total=1, run_date="2025-03-05"),
        make_page_response(5, 21, ["e", "d", "late"], run_date="2025-03-06"),
        make_page_response(6, 1, [], http_status=429, run_date="2025-03-06"),
    )
    with stopping(at_commit=2):
        jobs.daily_update(spark, searches, pages_path, warehouse.root)
    assert read_item_ids(warehouse) == ["a", "b", "c"]

    for _ in range(2):
        counters_df = jobs.daily_update(spark, searches, pages_path, warehouse.root)
        assert read_item_ids(warehouse) == ["a", "b", "c", "d", "e"]
    assert warehouse.finished_runs() == [f"daily-2025-03-0{day}" for day in (4, 5, 6)]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            counters_df, "run_date", "batch_no", *COUNTER_COLUMNS
        )
    ] == [
        *[(None, 4, 3, 1, 0), (1, 2, 2, 0, 0), (2, 2, 1, 1, 0)],
        *[(None, 2, 1, 0, 1), (1, 2, 1, 0, 1), (2, 0, 0, 0, 0)],
        *[(None, 1, 1, 0, 0), (1, 0, 0, 0, 0), (2, 1, 1, 0, 0)],
    ]
    assert collect_sorted_rows(warehouse.read(CRAWL_COUNTERS), "table_rows")[-3:] == [
        (3,),
        (4,),
        (5,),
    ]
    assert collect_sorted_rows(warehouse.read(HIT_QUARANTINE), "run_id", "raw") == [
        ("daily-2025-03-05", "{}")
    ]
    quarantined_pages_df = warehouse.read(PAGE_QUARANTINE)
    assert collect_sorted_rows(quarantined_pages_df, "run_id", "fetch_id") == [
        ("daily-2025-03-06", 6)
    ]


def test_daily_update_reads_date_partitioned_directories(
    spark, warehouse, searches, tmp_path
):
    (tmp_path / "pages").mkdir()
    # The truncated line is synthetic test data.
    write_landing_file(
        tmp_path / "pages" / "run_date=2025-03-04",
        make_page_response(1, 1, ["a"]),
        '{"fetch_id": 2, "bo',
    )
    write_landing_file(
        tmp_path / "pages" / "run_date=2025-03-05", make_page_response(3, 1, ["b", "a"])
    )
    jobs.daily_update(spark, searches, str(tmp_path / "pages"), warehouse.root)

    loaded_rows = collect_sorted_rows(
        warehouse.read(SALES), "item_id", "origin.run_date"
    )
    assert loaded_rows == [("a", date(2025, 3, 4)), ("b", date(2025, 3, 5))]
    quarantined_pages_df = warehouse.read(PAGE_QUARANTINE)
    assert collect_sorted_rows(quarantined_pages_df, "run_id", "reason") == [
        ("daily-2025-03-04", "damaged_line")
    ]


def test_interrupted_crawl_is_retried_until_failed_page_is_loaded(
    spark, warehouse, searches, tmp_path
):
    def get_planned_requests():
        requests_df = plan_daily_requests(spark, searches, pages_path, warehouse.root)
        return collect_sorted_rows(requests_df, "query_seq", "page_no")

    first_day = {"run_date": "2025-03-04"}
    item_ids = items("a", 60)
    pages_path = write_landing_file(
        tmp_path / "pages",
        make_page_response(1, 1, item_ids[:50], total=60, **first_day),
        make_page_response(2, 1, [], page_no=1, http_status=500, **first_day),
        make_page_response(3, 21, [], http_status=500, **first_day),
    )
    assert get_planned_requests() == [(1, 1), (21, 0)]
    jobs.daily_update(spark, searches, pages_path, warehouse.root)
    assert get_planned_requests() == [(1, 1), (21, 0)]

    next_day = {"run_date": "2025-03-05"}
    next_day_response = make_page_response(
        4, 1, [*items("b", 15), *item_ids[:35]], total=75, **next_day
    )
    write_landing_file(
        tmp_path / "pages",
        next_day_response,
        make_page_response(5, 21, [], total=0, **next_day),
    )
    jobs.daily_update(spark, searches, pages_path, warehouse.root)
    assert get_planned_requests() == [(1, 1)]

    write_landing_file(
        tmp_path / "pages",
        make_page_response(6, 1, item_ids[50:], total=60, page_no=1, **first_day),
    )
    jobs.daily_update(spark, searches, pages_path, warehouse.root)
    assert (
        read_item_ids(warehouse) == [*item_ids, *items("b", 15)]
        and get_planned_requests() == []
    )


def test_rerun_skips_processed_files_and_ignores_duplicate_pages(
    spark, warehouse, searches, tmp_path
):
    early_stop_response = make_page_response(
        2, 1, ["a", "behind the stop"], run_date="2025-03-05"
    )
    pages_path = write_landing_file(
        tmp_path / "my pages",
        make_page_response(1, 1, ["a"], run_date="2025-03-04"),
        early_stop_response,
    )
    Path(pages_path, "000.json").rename(
        first_file := Path(pages_path, "part [0] 100%.json")
    )
    jobs.daily_update(spark, searches, pages_path, warehouse.root)

    # Deliberately corrupt the first file: if it were read again, its content would be quarantined.
    first_file.write_text("x" * first_file.stat().st_size)
    write_landing_file(Path(pages_path), early_stop_response, "late damage")
    for _ in range(2):
        jobs.daily_update(spark, searches, pages_path, warehouse.root)
    assert read_item_ids(warehouse) == ["a"]
    assert collect_sorted_rows(warehouse.read(PAGE_QUARANTINE), "raw") == [
        ("late damage",)
    ]


def test_page_parsing_preserves_json_literals_and_accepts_duplicate_keys_in_any_session(
    spark, searches, tmp_path
):
    default_session = spark.newSession()
    hit = f'{{"itemId": {"7" * 39}, "notes": 0, "notes": 1, "title": {{"b": 1, "a": [40.0, "1"]}}}}'
    body = f'{{"totalHits": 9, "hits": ["text", {hit}]}}'
    injection_body = (
        '{"totalHits": 9, "hits": [{"itemId": "x"}]},"end of the framed text"'
    )
    pages_path = write_landing_file(
        tmp_path / "pages",
        make_page_response(1, 1, [], body=body),
        make_page_response(2, 21, [], body=injection_body),
    )
    warehouse = Warehouse(default_session, str(tmp_path / "warehouse"))
    jobs.full_load(default_session, searches, pages_path, warehouse.root)
    loaded_rows = collect_sorted_rows(
        warehouse.read(SALES), "item_id", "notes", "title"
    )
    assert loaded_rows == [("7" * 39, "1", '{"b":1,"a":[40.0,"1"]}')]


@pytest.mark.parametrize("own_only", [False, True])
def test_backlog_processing_matches_sequential_runs(
    spark, warehouse, tmp_path, own_only
):
    rng = random.Random(0)
    search_keys = {query_seq: f"key{query_seq % 9}" for query_seq in range(12)}
    searches_path = write_landing_file(
        tmp_path / "searches", *[search(*entry) for entry in search_keys.items()]
    )
    key_by_item_id = {}
    for day in range(1, 5):
        snapshot = dict(key_by_item_id)
        for query_seq, key in search_keys.items():
            hits = rng.sample(items("i", 40 * day), 6)
            total = rng.randrange(4, 16)
            response = make_page_response(100 * day + query_seq, query_seq, hits, total)
            pages_path = write_landing_file(
                tmp_path / "pages", response | {"run_date": f"2025-03-0{day}"}
            )
            own_ids = {
                item_id for item_id, stored_key in snapshot.items() if stored_key == key
            }
            new_ids = set(hits) - (own_ids if own_only else set(snapshot))
            for item_id in takewhile(
                new_ids.__contains__, hits if len(own_ids) < total else []
            ):
                key_by_item_id.setdefault(item_id, key)
        if day in (1, 4):
            jobs.daily_update(
                spark,
                searches_path,
                pages_path,
                warehouse.root,
                stop_at_own_items=own_only,
            )
    assert collect_sorted_rows(
        warehouse.read(SALES), "item_id", "search_query"
    ) == sorted(key_by_item_id.items())


def test_insert_hits_never_overwrites_existing_rows(spark, warehouse, tmp_path):
    first_delivery = delivery(1, {"itemId": "a", "price": 1})
    hits_path = write_landing_file(
        tmp_path / "hits",
        delivery(2, {"itemId": "a", "price": 2}),
        first_delivery,
        first_delivery,
    )
    write_landing_file(tmp_path / "hits", delivery(3, {"itemId": 0}))
    assert collect_sorted_rows(
        jobs.insert_hits(spark, hits_path, warehouse.root), *COUNTER_COLUMNS
    ) == [(4, 1, 2, 1)]
    quarantined_hits_df = warehouse.read(HIT_QUARANTINE)
    assert collect_sorted_rows(quarantined_hits_df, "reason", "raw") == [
        ("no_item_id", '{"itemId": 0}')
    ]

    write_landing_file(tmp_path / "hits", delivery(0, {"itemId": "a", "price": 3}))
    assert collect_sorted_rows(
        jobs.insert_hits(spark, hits_path, warehouse.root), *COUNTER_COLUMNS
    ) == [(5, 0, 4, 1)]
    assert collect_sorted_rows(warehouse.read(SALES), "item_id", "price") == [("a", 1)]


def test_record_without_hit_id_does_not_block_valid_record_for_same_item(
    spark, warehouse, tmp_path
):
    hits_path = write_landing_file(
        tmp_path / "hits", delivery(None, {"itemId": "a"}), delivery(2, {"itemId": "a"})
    )
    assert collect_sorted_rows(
        jobs.insert_hits(spark, hits_path, warehouse.root), *COUNTER_COLUMNS
    ) == [(2, 1, 0, 1)]


def test_corrections_upsert_only_changed_values(spark, warehouse, tmp_path):
    initial_hits = [
        delivery(hit_id, {"itemId": item_id, "price": 1, "title": "old"})
        for hit_id, item_id in enumerate("ab")
    ]
    jobs.insert_hits(
        spark, write_landing_file(tmp_path / "stored", *initial_hits), warehouse.root
    )
    original_created_at = collect_sorted_rows(
        warehouse.read(SALES), "item_id", "created_at"
    )
    hits_path = write_landing_file(
        tmp_path / "hits",
        delivery(1, {"itemId": "a", "price": 2, "cardId": "x", "title": "edited"}),
        delivery(2, {"itemId": "a", "price": "ask", "cardId": ""}),
        delivery(3, {"itemId": "b", "price": 1}),
        delivery(4, {"itemId": "c", "price": 3, "cardId": None, "title": "first"}),
        delivery(5, {"itemId": "c", "price": 4, "title": "second"}),
    )
    assert collect_sorted_rows(
        jobs.apply_corrections(spark, hits_path, warehouse.root)
    ) == [(1, 1)]
    sales_df = warehouse.read(SALES)
    columns = [
        "item_id",
        "price",
        "card_id",
        "verified",
        "title",
        "updated_at IS NOT NULL",
    ]
    assert collect_sorted_rows(sales_df.selectExpr(*columns)) == [
        ("a", 2, "x", True, "old", True),
        ("b", 1, "", False, "old", False),
        ("c", 4, "", False, "first", False),
    ]
    assert (
        collect_sorted_rows(sales_df, "item_id", "created_at")[:2]
        == original_created_at
    )

    assert collect_sorted_rows(
        jobs.apply_corrections(spark, hits_path, warehouse.root)
    ) == [(0, 0)]
    assert sorted(warehouse.read(SALES).collect()) == sorted(sales_df.collect())


def test_rebuild_commits_only_if_row_counts_reconcile(
    spark, warehouse, searches, tmp_path
):
    jobs.insert_hits(
        spark,
        write_landing_file(tmp_path / "hits", delivery(1, {"itemId": "old"})),
        warehouse.root,
    )
    full_path = write_landing_file(
        tmp_path / "full", make_page_response(1, 21, ["a", {}], page_no=7)
    )
    daily_path = write_landing_file(
        tmp_path / "daily", make_page_response(1, 1, ["b", "a"], run_date="2025-03-04")
    )

    def convert_and_drop_row(pages_df, candidates_df):
        return sales_on_pages(pages_df, candidates_df).filter("item_id != 'b'")

    with (
        mock.patch.object(jobs, "sales_on_pages", convert_and_drop_row),
        pytest.raises(ReconciliationError),
    ):
        jobs.rebuild_sales(spark, searches, full_path, daily_path, warehouse.root)
    assert read_item_ids(warehouse) == ["old"]

    counters_df = jobs.rebuild_sales(
        spark, searches, full_path, daily_path, warehouse.root
    )
    assert collect_sorted_rows(counters_df, *COUNTER_COLUMNS) == [(4, 2, 1, 1)]
    rebuilt_df = warehouse.read(SALES)
    assert collect_sorted_rows(rebuilt_df, "item_id", "origin.source") == [
        ("a", "full"),
        ("b", "daily"),
    ]
