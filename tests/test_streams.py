"""Test that streams stopped before or after a commit restart without data loss or duplicates."""

from datetime import date, datetime
from pathlib import Path

import pytest

from slabledger.jobs.sales import insert_hits
from slabledger.plans.inserts import COUNTER_COLUMNS
from slabledger.sources import tables
from slabledger.streaming import monitoring, population, sales
from tests.landing import (
    delivery,
    write_landing_file,
    make_lookup_response,
    make_page_response,
    search,
)
from tests.support import never_counting, collect_sorted_rows, stopping

before_and_after_commit = pytest.mark.parametrize("committed", [False, True])


@pytest.fixture
def searches(tmp_path):
    return write_landing_file(
        tmp_path / "searches",
        search(1, "rookie card"),
        search(2, "other"),
        search(3, ""),
    )


def test_stream_pages_inserts_each_item_exactly_once(
    spark, warehouse, searches, tmp_path
):
    pages_path = write_landing_file(
        tmp_path / "pages",
        make_page_response(5, 2, ["a", {}]),
        make_page_response(6, 1, [], http_status=None),
    )
    write_landing_file(
        tmp_path / "pages",
        make_page_response(1, 1, ["a", "b"], page_no=9),
        make_page_response(2, 3, ["blank"]),
    )
    with stopping(at_commit=1, committed=True):
        sales.stream_pages(
            spark, searches, pages_path, warehouse.root, files_per_batch=1
        )
    counters_df = sales.stream_pages(
        spark, searches, pages_path, warehouse.root, files_per_batch=1
    )

    stored_rows = collect_sorted_rows(
        warehouse.read(tables.SALES), "item_id", "search_query"
    )
    assert stored_rows == [("a", "other"), ("b", "rookie_card")]
    assert collect_sorted_rows(counters_df) == [(4, 2, 1, 1, 2)]
    assert collect_sorted_rows(warehouse.read(tables.PAGE_QUARANTINE), "reason") == [
        ("no_answer",)
    ]
    assert collect_sorted_rows(warehouse.read(tables.HIT_QUARANTINE), "reason") == [
        ("no_item_id",)
    ]


def test_stream_pages_handles_malformed_and_duplicate_input_without_count_action(
    spark, warehouse, searches, tmp_path
):
    # The malformed line and the two responses sharing an ID are synthetic test data.
    pages_path = write_landing_file(
        tmp_path / "pages",
        make_page_response(1, None, ["x"]),
        make_page_response(2, 1, [], body=None),
        "damaged",
    )
    duplicate_pages = [make_page_response(3, 1, ["a", "a", None])] * 2
    write_landing_file(
        tmp_path / "pages",
        *duplicate_pages,
        make_page_response(4, 2, ["b"]),
        make_page_response(4, 2, ["c", "d"])
    )
    write_landing_file(tmp_path / "pages", "")
    with never_counting(spark):
        counters_df = sales.stream_pages(
            spark, searches, pages_path, warehouse.root, files_per_batch=1
        )

    assert collect_sorted_rows(counters_df) == [(4, 2, 1, 1, 2)]
    for table in (tables.SALES, tables.ITEM_INDEX):
        stored_rows = collect_sorted_rows(
            warehouse.read(table), "item_id", "search_query"
        )
        assert stored_rows == [("a", "rookie_card"), ("b", "other")]
    assert collect_sorted_rows(warehouse.read(tables.SEARCH_COUNTS)) == [
        ("other", 1),
        ("rookie_card", 1),
    ]
    assert collect_sorted_rows(warehouse.read(tables.INSERT_COUNTERS), "fetched") == [
        (0,),
        (0,),
        (4,),
    ]


@before_and_after_commit
def test_stream_hits_preserves_counters_on_batch_replay(
    spark, warehouse, tmp_path, committed
):
    hits_path = write_landing_file(tmp_path / "hits", delivery(1, {"itemId": "a"}))
    write_landing_file(
        tmp_path / "hits",
        delivery(1, {"itemId": "a"}),
        delivery(2, {"itemId": "b"}),
        "damaged",
    )
    with stopping(at_commit=2, committed=committed):
        sales.stream_hits(spark, hits_path, warehouse.root, files_per_batch=1)
    counters_df = sales.stream_hits(spark, hits_path, warehouse.root, files_per_batch=1)

    batch_counters_df = warehouse.read(tables.INSERT_COUNTERS)
    assert collect_sorted_rows(batch_counters_df, *COUNTER_COLUMNS) == [
        (1, 1, 0, 0),
        (3, 1, 1, 1),
    ]
    assert collect_sorted_rows(counters_df) == [(4, 2, 1, 1, 2)]


def test_stream_hits_handles_malformed_and_duplicate_input_without_count_action(
    spark, warehouse, tmp_path
):
    # The malformed line and the two hits sharing an ID are synthetic test data.
    duplicate_hits = [
        delivery(1, {"itemId": "a"}, query_text=None),
        delivery(2, {}) | {"hit": None},
    ] * 2
    hits_path = write_landing_file(tmp_path / "hits", *duplicate_hits, "damaged")
    write_landing_file(tmp_path / "hits", "")
    write_landing_file(
        tmp_path / "hits", delivery(3, {"itemId": "b"}), delivery(3, {"itemId": "c"})
    )
    with never_counting(spark):
        counters_df = sales.stream_hits(
            spark, hits_path, warehouse.root, files_per_batch=1
        )

    batch_counters = collect_sorted_rows(
        warehouse.read(tables.INSERT_COUNTERS), *COUNTER_COLUMNS
    )
    assert batch_counters == [(0, 0, 0, 0), (2, 1, 1, 0), (5, 1, 1, 3)]
    assert collect_sorted_rows(counters_df) == [(7, 2, 2, 3, 2)]
    stored_rows = collect_sorted_rows(
        warehouse.read(tables.SALES), "item_id", "search_query"
    )
    assert stored_rows == [("a", ""), ("b", "rookie_card")]


def test_completed_daily_runs_are_not_reprocessed(spark, warehouse, searches, tmp_path):
    pages_path = write_landing_file(
        tmp_path / "pages", make_page_response(1, 1, ["a"], run_date="2025-03-04")
    )
    sales.stream_daily_runs(spark, searches, pages_path, warehouse.root)
    # Deliberately corrupt the first file so that rereading it would produce a quarantine row.
    Path(pages_path, "000.json").write_text("damaged\n")

    write_landing_file(
        tmp_path / "pages",
        make_page_response(2, 1, ["b", "a", "hidden"], run_date="2025-03-05"),
    )
    with stopping(at_commit=1, committed=True):
        sales.stream_daily_runs(spark, searches, pages_path, warehouse.root)
    counters_df = sales.stream_daily_runs(spark, searches, pages_path, warehouse.root)

    assert collect_sorted_rows(warehouse.read(tables.SALES), "item_id") == [
        ("a",),
        ("b",),
    ]
    assert collect_sorted_rows(counters_df, "inserted", "table_rows") == [
        (1, 1),
        (1, 2),
    ]
    assert warehouse.read(tables.PAGE_QUARANTINE).count() == 0


@before_and_after_commit
def test_watch_items_handles_duplicate_and_out_of_order_hits(
    spark, warehouse, tmp_path, committed
):
    middle_hit = delivery(5, {"itemId": "a", "price": 5})
    last_hit = delivery(
        9, {"itemId": "a", "price": "ask"}, fetched_at="2020-01-01T00:00:00"
    )
    hits_path = write_landing_file(tmp_path / "hits", middle_hit, middle_hit)
    write_landing_file(tmp_path / "hits", last_hit, middle_hit)
    write_landing_file(
        tmp_path / "hits",
        delivery(1, {"itemId": "a"}, query_text="first one"),
        last_hit,
    )
    with stopping(at_commit=2, committed=committed):
        monitoring.watch_items(spark, hits_path, warehouse.root, files_per_batch=1)
    assert collect_sorted_rows(
        monitoring.watch_items(spark, hits_path, warehouse.root, files_per_batch=1)
    ) == [("a", 3, datetime(2020, 1, 1), datetime(2025, 3, 3, 1), "first_one", None)]


def test_fetch_health_counts_late_rows_and_is_compacted(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("slabledger.sources.warehouse.MERGE_AFTER", 2)
    first_response = make_page_response(
        1, 1, ["a", "b"], fetched_at="2025-03-03T01:09:59.999999"
    )
    next_month_response = make_page_response(
        2, 1, [], fetched_at="2025-04-03T01:10:00", body="["
    )
    pages_path = write_landing_file(
        tmp_path / "pages", first_response, next_month_response
    )
    monitoring.watch_fetches(spark, pages_path, warehouse.root)
    failed_responses = [
        make_page_response(3, 1, [], http_status=429),
        make_page_response(4, 1, [], http_status=None),
    ]
    write_landing_file(tmp_path / "pages", first_response, *failed_responses)

    assert collect_sorted_rows(
        monitoring.watch_fetches(spark, pages_path, warehouse.root)
    ) == [
        (datetime(2025, 3, 3, 1, 0), 3, 1, 1, 1, 0, 2),
        (datetime(2025, 4, 3, 1, 10), 1, 0, 0, 0, 1, 0),
    ]
    assert len(warehouse.locations(tables.FETCH_HEALTH)) == 1
    assert not list(Path(warehouse.root).glob("_progress/*/state/*/*"))


def test_directory_count_and_manifest_size_stay_bounded_across_batches(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("slabledger.sources.warehouse.MERGE_AFTER", 2)
    monkeypatch.setattr("slabledger.sources.commits.PER_FOLDER", 5)
    for batch_no in range(6):
        hits_path = write_landing_file(
            tmp_path / "hits", *(delivery(n, {"itemId": n + 1}) for n in {0, batch_no})
        )
    counters_df = sales.stream_hits(spark, hits_path, warehouse.root, files_per_batch=1)

    assert collect_sorted_rows(counters_df) == [(11, 6, 5, 0, 6)]
    assert collect_sorted_rows(
        warehouse.read(tables.SEARCH_COUNTS), "stored_count"
    ) == [(1,), (1,), (4,)]
    manifest = warehouse.manifest()
    assert list(manifest.tables[tables.SALES.name].values()) == [2, 1]
    assert len(manifest.runs) == 2 and max(map(len, manifest.tables.values())) == 3
    obsolete_dirs = {
        Path(location).parts[-2:] for location in warehouse.obsolete(tables.ALL)
    }
    active_dirs = {
        directory.parts[-2:] for directory in Path(warehouse.root).glob("*/[0-9]*")
    } - obsolete_dirs
    assert len(active_dirs) == 1 + sum(map(len, manifest.tables.values()))


def test_lower_reported_total_clears_backlog(spark, warehouse, searches, tmp_path):
    insert_hits(
        spark,
        write_landing_file(tmp_path / "hits", delivery(1, {"itemId": "a"})),
        warehouse.root,
    )
    date_kwargs = {"run_date": "2025-03-05"}
    pages_path = write_landing_file(
        tmp_path / "pages",
        make_page_response(1, 1, [], total=4, **date_kwargs),
        make_page_response(2, 2, [], total=7, **date_kwargs),
    )
    backlog_df = monitoring.watch_backlog(spark, searches, pages_path, warehouse.root)
    assert collect_sorted_rows(backlog_df, "query_seq", "missing") == [(1, 3), (2, 7)]

    write_landing_file(
        tmp_path / "pages",
        make_page_response(3, 1, [], total=1, **date_kwargs),
        make_page_response(4, 2, [], run_date="2025-03-04"),
    )
    backlog_df = monitoring.watch_backlog(spark, searches, pages_path, warehouse.root)
    assert collect_sorted_rows(backlog_df) == [(2, date(2025, 3, 5), 7, 0, 7)]


def test_only_newer_lookup_replaces_card_population(spark, warehouse, tmp_path):
    lookups_dir = tmp_path / "lookups"
    responses_path = write_landing_file(
        lookups_dir,
        make_lookup_response(2, "x", psa={"g9": 1, "g8": 1}),
        make_lookup_response(3, "y", psa={"g9": 1}),
    )
    write_landing_file(
        lookups_dir,
        make_lookup_response(4, "x", psa={"g9": 2}, PSA={"g9": 3}),
        make_lookup_response(5, "y"),
    )
    write_landing_file(
        lookups_dir,
        make_lookup_response(1, "y", psa={"g1": 1}),
        make_lookup_response(6, "x") | {"http_status": 500},
    )
    with stopping(at_commit=2, committed=True):
        population.stream_population(
            spark, responses_path, warehouse.root, files_per_batch=1
        )
    grades_df = population.stream_population(
        spark, responses_path, warehouse.root, files_per_batch=1
    )

    assert collect_sorted_rows(grades_df) == [("x", "PSA", "g9", 4, 5)]
    assert collect_sorted_rows(
        warehouse.read(tables.POPULATION_QUARANTINE), "response_id"
    ) == [(6,)]
