"""Test that sales jobs keep the item index and search counts in sync and avoid full scans."""

from datetime import date, timedelta
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, date_add, input_file_name, lit

from slabledger.jobs import documents, maintenance, sales
from slabledger.sources import live_sales
from slabledger.sources.tables import (
    HIT_QUARANTINE,
    ITEM_INDEX,
    SALES,
    SEARCH_COUNTS,
    WITHDRAWN_SALES,
)
from slabledger.sources.warehouse import Run, Warehouse
from tests.landing import delivery, write_landing_file, make_page_response, search
from tests.support import (
    iter_executed_nodes,
    get_executed_plan,
    collect_sorted_rows,
    stopping,
)

FUTURE_TIMESTAMP = "2999-01-01T00:00:00"


@pytest.fixture
def searches(tmp_path):
    query_texts = ["rookie card", "rookie_card", "other"]
    return write_landing_file(
        tmp_path / "searches",
        *(search(seq, text) for seq, text in enumerate(query_texts, 1)),
    )


def assert_counts_match_sales(warehouse):
    sales_df = warehouse.read(SALES)
    counts_df = warehouse.read(SEARCH_COUNTS).groupBy("search_query").sum()
    assert collect_sorted_rows(warehouse.read(ITEM_INDEX)) == collect_sorted_rows(
        live_sales.build_index_entries(sales_df)
    )
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        sales_df.groupBy("search_query").count()
    )


def count_scanned_rows(df) -> int:
    scans = [
        node
        for node in iter_executed_nodes(df)
        if node.nodeName().startswith("Scan parquet")
    ]
    return sum(node.metrics().apply("numOutputRows").value() for node in scans)


def test_all_writers_keep_index_and_counts_in_sync(
    spark, warehouse, searches, tmp_path
):
    def write_hits(*item_ids):
        rows = (
            delivery(n, {"itemId": i, "price": len(item_ids)})
            for n, i in enumerate(item_ids)
        )
        return write_landing_file(tmp_path / "".join(item_ids), *rows)

    full_path = write_landing_file(
        tmp_path / "full", make_page_response(1, 3, ["a", "b"])
    )
    daily_path = write_landing_file(
        tmp_path / "daily", make_page_response(1, 1, ["c", "a"], run_date="2025-03-04")
    )
    documents.load_documents(spark, write_hits("a", "f"), warehouse.root)
    for job, *inputs in [
        (sales.insert_hits, write_hits("a")),
        (sales.full_load, searches, full_path),
        (sales.daily_update, searches, daily_path),
        (sales.apply_corrections, write_hits("b", "e")),
        (documents.migrate_documents,),
        (maintenance.compact_table, SALES.name),
        (sales.rebuild_sales, searches, full_path, daily_path),
    ]:
        job(spark, *inputs, warehouse.root)
        assert_counts_match_sales(warehouse)


def test_adopted_table_is_indexed_once_and_not_rescanned(spark, warehouse, tmp_path):
    first_path = write_landing_file(tmp_path / "first", delivery(1, {"itemId": "a"}))
    sales.insert_hits(spark, first_path, warehouse.root)
    existing_df = spark.createDataFrame(
        [("x", "rookie_card"), ("y", None)], "item_id string, q string"
    )
    existing_df.withColumnRenamed("q", "search_query").write.parquet(
        str(tmp_path / "earlier")
    )
    maintenance.adopt_table(
        spark, SALES.name, str(tmp_path / "earlier"), warehouse.root
    )
    assert not live_sales.is_indexed(warehouse)
    sales.insert_hits(spark, first_path, warehouse.root)
    assert_counts_match_sales(warehouse)

    next_day = {"fetched_at": "2025-03-04T00:00:00"}
    hits_path = write_landing_file(
        tmp_path / "hits",
        *[delivery(5, {"itemId": "b"})] * 2,
        delivery(6, {"itemId": "y"}),
        delivery(7, {"itemId": "b"}, query_text=None),
        delivery(1, {"itemId": "b"}, **next_day),
        delivery(2, {"itemId": "c"}, **next_day),
        delivery(3, {}, query_text="no ids", **next_day),
    )
    with mock.patch.object(
        Warehouse, "read", autospec=True, side_effect=Warehouse.read
    ) as read_spy:
        report = collect_sorted_rows(
            sales.insert_hits_by_day(spark, hits_path, warehouse.root)
        )
    assert SALES not in [call.args[1] for call in read_spy.call_args_list]
    assert report == [
        (date(2025, 3, 3), "", 1, 0, 0, 0, 0),
        (date(2025, 3, 3), "rookie_card", 2, 1, 1, 2, 3),
        (date(2025, 3, 4), "no_ids", 0, 0, 0, 0, 0),
        (date(2025, 3, 4), "rookie_card", 2, 1, 1, 3, 4),
    ]
    assert (
        sales.insert_hits_by_day(spark, hits_path, warehouse.root)
        .filter("added > 0")
        .isEmpty()
    )
    assert_counts_match_sales(warehouse)


def test_empty_input_commits_no_run(spark, warehouse, tmp_path):
    assert sales.insert_hits_by_day(
        spark, write_landing_file(tmp_path / "hits"), warehouse.root
    ).isEmpty()
    assert warehouse.finished_runs() == []


def test_new_index_is_partitioned_into_even_hash_ranges_without_sampling(
    spark, warehouse, tmp_path
):
    existing_df = spark.range(0, 4000, numPartitions=4).selectExpr(
        "string(nullif(id, 0)) AS item_id"
    )
    existing_df.write.parquet(str(tmp_path / "earlier"))
    maintenance.adopt_table(
        spark, SALES.name, str(tmp_path / "earlier"), warehouse.root
    )
    with mock.patch.object(
        Run, "write", autospec=True, side_effect=Run.write
    ) as write_spy:
        live_sales.ensure_indexed(warehouse)

    (index_df,) = (
        call.args[2] for call in write_spy.call_args_list if call.args[1] is ITEM_INDEX
    )
    assert "rangepartitioning" not in get_executed_plan(index_df)
    assert_counts_match_sales(warehouse)
    grouped_by_file = warehouse.read(ITEM_INDEX).groupBy(input_file_name())
    hashes_per_file = sorted(
        values
        for _, values in grouped_by_file.agg(collect_list(F.hash("item_id"))).collect()
    )
    hashes = [value for file_hashes in hashes_per_file for value in file_hashes]
    assert hashes == sorted(hashes)
    assert len(hashes_per_file) > 1 and max(map(len, hashes_per_file)) < 1.2 * min(
        map(len, hashes_per_file)
    )


def test_id_lookup_and_date_filter_use_data_skipping(spark, warehouse):
    sales_df = spark.range(100_000).select(
        col("id").cast("string").alias("item_id"),
        date_add(lit(date(2024, 1, 1)), (col("id") % 500).cast("int")).alias(
            "date_normal"
        ),
    )
    unsorted_df = warehouse.read(SALES).unionByName(sales_df, allowMissingColumns=True)
    warehouse.run_once("unordered", Run.replace, SALES, unsorted_df)
    maintenance.index_sales(spark, warehouse.root)

    batch_df = spark.range(0, 120_000, 4000).select(
        col("id").cast("string").alias("item_id")
    )
    matched_df = live_sales.stored_items(warehouse, batch_df)
    assert matched_df.count() == 25 and count_scanned_rows(matched_df) < 5000
    one_day_df = warehouse.read(SALES).filter(
        col("date_normal") == date(2024, 1, 1) + timedelta(99)
    )
    assert one_day_df.count() == 200 and count_scanned_rows(one_day_df) < 2000


def test_sweep_archives_only_sales_missing_from_complete_crawl(
    spark, warehouse, searches, tmp_path
):
    query_by_item = {
        "gone": "rookie card",
        "listed": "rookie card",
        "moved": "rookie card",
        "x": "other",
    }
    hits = (
        delivery(n, {"itemId": i}, query_text=query_by_item[i])
        for n, i in enumerate(query_by_item)
    )
    sales.insert_hits(
        spark, write_landing_file(tmp_path / "hits", *hits), warehouse.root
    )
    before = collect_sorted_rows(warehouse.read(SALES))
    full_path = write_landing_file(
        tmp_path / "full",
        make_page_response(1, 1, ["listed"], total=1, fetched_at="2001-01-01T00:00:00"),
        make_page_response(
            2, 2, ["listed", "new"], total=2, fetched_at=FUTURE_TIMESTAMP
        ),
        make_page_response(3, 3, ["y", "y", {}], total=2, fetched_at=FUTURE_TIMESTAMP),
        make_page_response(4, 2, ["gone"], http_status=500),
    )
    daily_path = write_landing_file(
        tmp_path / "daily", make_page_response(1, 99, ["moved"], run_date="2025-03-04")
    )

    with stopping(at_commit=1):
        sales.sweep_withdrawn(spark, searches, full_path, daily_path, warehouse.root)
    assert (
        collect_sorted_rows(warehouse.read(SALES)) == before
        and warehouse.read(WITHDRAWN_SALES).isEmpty()
    )
    for expected in ([("gone", 2)], []):
        archived_df = sales.sweep_withdrawn(
            spark, searches, full_path, daily_path, warehouse.root
        )
        assert collect_sorted_rows(archived_df, "item_id", "query_seq") == expected
    assert (
        collect_sorted_rows(warehouse.read(WITHDRAWN_SALES), *SALES.schema.names)
        == before[:1]
    )
    assert collect_sorted_rows(warehouse.read(SALES)) == before[1:]
    assert_counts_match_sales(warehouse)
