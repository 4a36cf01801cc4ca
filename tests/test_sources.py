import json
import threading
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError

from slabledger import schemas
from slabledger.jobs.maintenance import compact
from slabledger.session import CHECKPOINT_DIR_KEY, checkpoint_df, shared_folder
from slabledger.sources import feeds, files, flat_files
from slabledger.sources.warehouse import ConcurrentRunError, Run, Table
from tests.landing import write_landing_file, make_page_response, search
from tests.support import collect_sorted_rows, stopping

SCORES_TABLE = Table(
    "scores", schemas.columns(k=schemas.TEXT, v=schemas.INT), key=("k",)
)
LOG_TABLE = Table("log", schemas.columns(run_id=schemas.TEXT, k=schemas.TEXT))


@pytest.fixture
def scores(spark):
    return lambda **values: spark.createDataFrame(values.items(), SCORES_TABLE.schema)


def test_append_upsert_and_replace(warehouse, scores):
    assert collect_sorted_rows(warehouse.read(SCORES_TABLE)) == []
    steps = [
        ("append", scores(a=1, b=1), {"a": 1, "b": 1}),
        ("upsert", scores(b=2, c=2), {"a": 1, "b": 2, "c": 2}),
        ("append", scores(d=3), {"a": 1, "b": 2, "c": 2, "d": 3}),
        ("upsert", scores(b=None), {"a": 1, "b": None, "c": 2, "d": 3}),
        ("replace", scores(e=5), {"e": 5}),
    ]
    for i, (mode, df, expected) in enumerate(steps):
        with warehouse.run(f"step-{i}") as run:
            getattr(run, mode)(SCORES_TABLE, df)
        assert collect_sorted_rows(warehouse.read(SCORES_TABLE)) == list(
            expected.items()
        )
    assert collect_sorted_rows(warehouse.written_by(SCORES_TABLE, "step-2")) == [
        ("d", 3)
    ]


def test_run_once_is_atomic_and_idempotent(warehouse, scores):
    def write_tables(run, df):
        run.record(LOG_TABLE, df)
        run.append(SCORES_TABLE, df)

    with stopping(at_commit=1):
        warehouse.run_once("load", write_tables, scores(lost=0))
    assert (
        warehouse.read(SCORES_TABLE).count() == warehouse.read(LOG_TABLE).count() == 0
    )

    warehouse.run_once("load", write_tables, scores(a=1))
    warehouse.run_once("load", write_tables, scores(b=2))
    assert collect_sorted_rows(warehouse.read(SCORES_TABLE)) == [("a", 1)]
    assert collect_sorted_rows(warehouse.read(LOG_TABLE)) == [("load", "a")]


def test_failed_side_output_fails_run(warehouse, scores):
    with pytest.raises(Exception, match="no space"), warehouse.run("load") as run:
        run.record(
            LOG_TABLE, scores(a=1).selectExpr("string(raise_error('no space')) AS k")
        )
        run.append(SCORES_TABLE, scores(a=1))
    assert warehouse.finished_runs() == []


def test_run_is_rejected_after_conflicting_commit(warehouse, scores):
    with pytest.raises(ConcurrentRunError), warehouse.run("slow") as slow_run:
        slow_run.append(SCORES_TABLE, scores(a=1))
        with warehouse.run("fast") as fast_run:
            fast_run.append(SCORES_TABLE, scores(a=2))
    assert collect_sorted_rows(warehouse.read(SCORES_TABLE)) == [("a", 2)]


def test_run_based_on_stale_manifest_is_rejected(warehouse, scores):
    stale_manifest = warehouse.manifest()
    warehouse.run_once("other", Run.append, SCORES_TABLE, scores(a=2))
    with pytest.raises(ConcurrentRunError), warehouse.run(
        "late", stale_manifest
    ) as late_run:
        late_run.append(SCORES_TABLE, scores(a=1))


@pytest.mark.parametrize(
    ("run_ids", "table", "commits"),
    [
        (("same", "same"), LOG_TABLE, 1),
        (("one", "other"), SCORES_TABLE, 1),
        (("one", "other"), LOG_TABLE, 2),
    ],
)
def test_manifest_write_race_rejects_only_conflicting_runs(
    warehouse, scores, run_ids, table, commits
):
    create_text = files.create_text
    barrier = threading.Barrier(2, timeout=120)

    def create_text_with_barrier(spark, location, text):
        if location.endswith("1.json"):
            barrier.wait()
        create_text(spark, location, text)

    with mock.patch.object(
        files, "create_text", create_text_with_barrier
    ), ThreadPoolExecutor(2) as pool:
        futures = [
            pool.submit(warehouse.run_once, run_id, Run.append, table, scores(a=1))
            for run_id in run_ids
        ]
    error_types = [type(future.exception()) for future in futures if future.exception()]
    assert error_types == [ConcurrentRunError] * (2 - commits)
    assert warehouse.read(table).count() == commits


def test_merge_small_writes_preserves_rows(warehouse, scores, monkeypatch):
    monkeypatch.setattr("slabledger.sources.warehouse.MERGE_AFTER", 2)
    steps = [
        (Run.replace, {"a": 1, "b": 1}),
        (Run.upsert, {"a": 2}),
        (Run.append, {"c": 3}),
        (Run.upsert, {"c": 4}),
        (Run.append, {"d": 5}),
    ]
    expected = {}
    for i, (write_fn, values) in enumerate(steps):
        warehouse.run_once(f"step-{i}", write_fn, SCORES_TABLE, scores(**values))
        warehouse.merge_small_writes([SCORES_TABLE])
        expected |= values
        assert collect_sorted_rows(warehouse.read(SCORES_TABLE)) == list(
            expected.items()
        )
    assert len(warehouse.locations(SCORES_TABLE)) == 2


def test_concurrent_runs_sharing_only_log_tables_both_commit(warehouse, scores):
    with warehouse.run("slow") as slow_run:
        slow_run.append(SCORES_TABLE, scores(a=1))
        slow_run.append(LOG_TABLE, scores(a=1))
        warehouse.run_once("fast", Run.append, LOG_TABLE, scores(b=2))
    assert collect_sorted_rows(warehouse.read(LOG_TABLE)) == [
        ("fast", "b"),
        ("slow", "a"),
    ]


def test_compaction_leaves_adopted_external_files_unchanged(
    warehouse, scores, tmp_path
):
    external_dir = tmp_path / "earlier"
    scores(a=1, b=1).write.parquet(str(external_dir))
    original_contents = {file: file.read_bytes() for file in external_dir.iterdir()}
    with warehouse.run("adopt") as run:
        run.adopt(SCORES_TABLE, str(external_dir))
    with warehouse.run("change") as run:
        run.upsert(SCORES_TABLE, scores(b=2))
    compact(warehouse, SCORES_TABLE)
    assert len(warehouse.locations(SCORES_TABLE)) == 1
    assert collect_sorted_rows(warehouse.read(SCORES_TABLE)) == [("a", 1), ("b", 2)]
    assert {
        file: file.read_bytes() for file in external_dir.iterdir()
    } == original_contents


def test_only_replaced_and_aborted_writes_are_obsolete(warehouse, scores):
    warehouse.run_once("old", Run.append, SCORES_TABLE, scores(a=1))
    with stopping(at_commit=1):
        warehouse.run_once("stopped", Run.append, SCORES_TABLE, scores(b=1))
    warehouse.run_once("new", Run.replace, SCORES_TABLE, scores(c=1))
    with warehouse.run("running") as run:
        run.append(SCORES_TABLE, scores(d=1))
        warehouse.run_once("elsewhere", Run.append, LOG_TABLE, scores(e=1))
        obsolete_locations = warehouse.obsolete([SCORES_TABLE, LOG_TABLE])
    assert [location.split(".")[-2] for location in obsolete_locations] == [
        "old",
        "stopped",
    ]


def test_run_id_with_path_traversal_is_rejected(warehouse):
    with pytest.raises(ValueError, match="run id"), warehouse.run("../elsewhere"):
        pass


def test_malformed_line_is_read_as_row_with_null_id(spark, tmp_path):
    # The truncated line is synthetic test data.
    malformed_line = '{"fetch_id": 2, "query_seq": 1, "bo'
    valid_response = make_page_response(
        1, 1, [], fetched_at="2025-03-03T01:00:00.000007"
    )
    pages_path = write_landing_file(tmp_path / "pages", valid_response, malformed_line)
    valid_row, malformed_row = feeds.SEARCH_PAGES.read(spark, pages_path).collect()
    assert (valid_row.fetch_id, valid_row.fetched_at) == (
        1,
        datetime(2025, 3, 3, 1, 0, 0, 7),
    )
    assert (malformed_row.fetch_id, malformed_row.body) == (None, malformed_line)


def test_search_list_reads_json_csv_and_parquet(spark, tmp_path):
    json_df = feeds.SEARCH_LIST.read(
        spark, write_landing_file(tmp_path / "json", search(1, ' a, "b" ', None))
    )
    json_df.write.parquet(str(tmp_path / "table"))
    Path(tmp_path / "list.csv").write_text(
        'query_seq,query_text,tier\r\n1," a, ""b"" ",\r\n'
    )
    for name in ("json", "table", "list.csv"):
        searches_df = feeds.SEARCH_LIST.read(spark, str(tmp_path / name))
        assert collect_sorted_rows(searches_df) == [(1, ' a, "b" ', None)]


def test_malformed_search_list_raises(spark, tmp_path):
    searches_path = write_landing_file(tmp_path / "list", search(1, "a"), "not json")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        feeds.SEARCH_LIST.read(spark, searches_path).collect()


def test_flat_files_round_trip_special_characters_in_names_and_values(spark, tmp_path):
    texts = [
        " outer ",
        'a,"b"',
        "\r",
        "a\r\nb\n",
        "\\",
        '\\"',
        "é🔥",
        "#x",
        '""',
        "\0",
        "﻿a",
    ]
    column_names = ["Tier", "tier", "a.b", "a`b", " x,\ny", "", "#"]
    records = [
        dict.fromkeys(column_names[: n % 7 + 1], text) for n, text in enumerate(texts)
    ]
    records += [{}, {"tier": "", "Tier": None}]
    export_path = str(tmp_path / "export")
    records_df = spark.createDataFrame(
        [(json.dumps(record),) for record in records], "record string"
    )
    flat_files.write_records(records_df, export_path)

    actual = [
        json.loads(row.record)
        for row in flat_files.read_records(spark, export_path).collect()
    ]
    assert len(actual) == len(records)
    assert all(
        {name: r.get(name) or "" for name in column_names} in actual for r in records
    )


def test_single_column_flat_file_preserves_empty_lines(spark, tmp_path):
    records = [('{"a": "a"}',), ('{"a": null}',), ("{}",), ('{"a": " "}',)]
    flat_files.write_records(
        spark.createDataFrame(records, "record string"), str(tmp_path / "one")
    )
    assert collect_sorted_rows(
        flat_files.count_filled_cells(spark, str(tmp_path / "one"))
    ) == [("a", 2, 4)]


def test_flat_file_can_exceed_spreadsheet_column_limit(spark, tmp_path):
    wide_record = {f"f{i:05d}": i for i in range(16_400)}
    records_df = spark.createDataFrame(
        [(json.dumps(wide_record),), ('{"f00000": 1}',)], "record string"
    )
    flat_files.write_records(records_df.coalesce(1), str(tmp_path / "wide"))
    fill_counts = collect_sorted_rows(
        flat_files.count_filled_cells(spark, str(tmp_path / "wide"))
    )
    assert fill_counts == [(name, 1 + (name == "f00000"), 2) for name in wide_record]


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = mock.Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.conf = {}
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        shared_folder(cluster_session)


def test_checkpoint_uses_directory_from_session_config(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_KEY, str(tmp_path))
    assert checkpoint_df(session.range(3)).count() == 3
    assert list(tmp_path.glob("*/rdd-*/part-*"))
