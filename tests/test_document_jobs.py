import csv
import json
from pathlib import Path

from slabledger.jobs import documents as jobs
from slabledger.plans.inserts import COUNTER_COLUMNS
from slabledger.sources.tables import DOCUMENTS, HIT_QUARANTINE, INSERT_COUNTERS, SALES
from tests.landing import delivery, write_landing_file
from tests.support import collect_sorted_rows

SEARCH_METADATA = {
    "search_url": "https://search.example/?query=rookie%20card",
    "search_query": "rookie card",
}


def test_load_documents_preserves_unknown_fields_and_skips_duplicates(
    spark, warehouse, tmp_path
):
    hits_path = write_landing_file(
        tmp_path / "hits",
        delivery(1, '{"itemId": 12, "price": 12.50, "tags": ["}"]} '),
        delivery(2, {"itemId": "12", "Tier": "stale"}, tier=None),
        delivery(3, {"itemId": None}),
        delivery(4, {"itemId": None}),
        delivery(5, {"title": "no key"}),
    )
    jobs.load_documents(spark, hits_path, warehouse.root, "first")
    before = collect_sorted_rows(warehouse.read(DOCUMENTS), "document_id", "doc")
    assert [json.loads(doc) for _, doc in before] == [
        SEARCH_METADATA | {"itemId": 12, "price": 12.5, "tags": ["}"], "Tier": "1"},
        SEARCH_METADATA | {"itemId": "12", "Tier": None},
        SEARCH_METADATA | {"itemId": None, "Tier": "1"},
    ]
    assert '"price": 12.50' in before[0][1] and "stale" not in before[1][1]

    write_landing_file(tmp_path / "hits", delivery(6, {"itemId": ""}))
    jobs.load_documents(spark, hits_path, warehouse.root, "second")
    after = collect_sorted_rows(warehouse.read(DOCUMENTS), "document_id", "doc")
    assert after[:3] == before and [document_id for document_id, _ in after] == [
        1,
        2,
        3,
        4,
    ]
    assert collect_sorted_rows(
        warehouse.read(INSERT_COUNTERS), "run_id", *COUNTER_COLUMNS
    ) == [
        ("first", 5, 3, 1, 1),
        ("second", 6, 1, 4, 1),
    ]


def test_overwriting_metadata_preserves_document_key(spark, warehouse, tmp_path):
    hits_path = write_landing_file(
        tmp_path / "hits", delivery(1, {"itemId": 12.0, 'a"b': None, "Tier": "stale"})
    )
    outcomes = [
        jobs.load_documents(spark, hits_path, warehouse.root).first() for _ in range(2)
    ]
    assert outcomes == [(1, "12.0", "inserted"), (1, "12.0", "duplicate")]


def test_keys_compare_as_raw_json_after_metadata_overwrite(spark, warehouse, tmp_path):
    keys = ["1.50", "1.5", "[1.0]", "[1]", '{"b":1,"a":"2"}', '{"a":"2","b":1}']
    payloads = [f'{{"Tier": 0, "itemId": {key}}}' for key in keys]
    hits_path = write_landing_file(
        tmp_path / "hits", *map(delivery, range(len(keys)), payloads)
    )
    for outcome in ("inserted", "duplicate"):
        outcomes = collect_sorted_rows(
            jobs.load_documents(spark, hits_path, warehouse.root)
        )
        assert outcomes == [(hit_id, key, outcome) for hit_id, key in enumerate(keys)]


def test_migration_quarantines_invalid_documents_and_skips_duplicates(
    spark, warehouse, tmp_path
):
    hits = [
        delivery(n, {"itemId": key, "bids": n}) for n, key in enumerate([12, "12", ""])
    ]
    jobs.load_documents(
        spark, write_landing_file(tmp_path / "hits", *hits), warehouse.root
    )

    assert collect_sorted_rows(
        jobs.migrate_documents(spark, warehouse.root), *COUNTER_COLUMNS
    ) == [(3, 1, 1, 1)]
    quarantine_df = warehouse.read(HIT_QUARANTINE)
    assert collect_sorted_rows(quarantine_df, "origin.source", "origin.record_id") == [
        ("documents", 3)
    ]
    assert collect_sorted_rows(
        jobs.migrate_documents(spark, warehouse.root), *COUNTER_COLUMNS
    ) == [(3, 0, 2, 1)]
    sales_df = warehouse.read(SALES)
    assert collect_sorted_rows(sales_df, "item_id", "bids", "search_query") == [
        ("12", 0, "rookie_card")
    ]


def read_exported_lines(warehouse) -> list[dict]:
    rows = []
    for path in Path(warehouse.locations(jobs.HITS_EXPORT)[-1]).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return sorted(rows, key=lambda row: row["itemId"])


def test_export_merges_with_previous_export(spark, warehouse, tmp_path):
    title = ' a, "b"\r\né '
    first_path = write_landing_file(
        tmp_path / "first", delivery(1, {"itemId": "a", "title": title, "notes": None})
    )
    second_path = write_landing_file(
        tmp_path / "second",
        delivery(2, {"itemId": "b", "price": 40.0, "Tier": "stale"}),
    )
    for hits_path in (first_path, second_path, first_path):
        jobs.export_hits(spark, hits_path, warehouse.root)
    assert read_exported_lines(warehouse) == [
        SEARCH_METADATA
        | {"Tier": "1", "itemId": "a", "title": title, "notes": "", "price": ""},
        SEARCH_METADATA
        | {"Tier": "1", "itemId": "b", "title": "", "notes": "", "price": "40.0"},
    ]


def test_export_writes_nothing_without_valid_records(spark, warehouse, tmp_path):
    hits_path = write_landing_file(tmp_path / "hits", delivery(1, "[]"))
    assert jobs.export_hits(spark, hits_path, warehouse.root).count() == 0
    assert not Path(warehouse.root, jobs.HITS_EXPORT.name).exists()
