import atexit
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, rpad

from slabledger.llm import blocks, frames, parcels
from tests.llm.corpora import create_documents_df, with_conflicting_columns
from tests.support import collect_sorted_rows

fast_settings = settings(deadline=None, database=None, max_examples=60)
LONGS = st.integers(-(2**63), 2**63 - 1)


@fast_settings
@given(st.lists(st.tuples(st.integers(0, 3), LONGS, st.sampled_from([1, 300]))))
def test_plain_and_packed_payloads_round_trip_by_shard(rows):
    table = np.array([row for row in rows for _ in range(row[2])], np.int64).reshape(
        -1, 3
    )
    encoded = parcels.encode_by_shard(table[:, 0], 7, table[:, 1], table[:, 2])
    decoded = [
        [shard, *row]
        for shard, kind, batch in parcels.group_by_shard_and_kind([encoded])
        for row in parcels.decode_payloads([batch], kind, 2).T.tolist()
    ]
    assert sorted(decoded) == sorted(table.tolist())


@fast_settings
@given(st.lists(st.none() | st.text("ab é😀.,\n"), min_size=1))
def test_tokens_split_on_byte_class_and_text_boundaries(texts):
    byte_classes = blocks.build_byte_class_table(blocks.LETTER_BYTES, b".,")
    tokens = blocks.split(pa.array(["skipped", *texts], pa.string())[1:], byte_classes)
    codes_per_text = np.split(tokens.codes, tokens.bounds[1:-1])
    actual = [tokens.distinct.take(codes).to_pylist() for codes in codes_per_text]
    assert actual == [re.findall("[abé😀]+|[.,]+", text or "") for text in texts]


def test_blocks_preserve_rows_and_have_bounded_row_count():
    texts = ["", None] * 40_000 + ["x" * 3 * blocks.BLOCK_BYTES, "y"]
    text_blocks = list(blocks.iter_text_blocks([pa.record_batch({"text": texts})]))
    assert [
        text for block in text_blocks for text in block["text"].to_pylist()
    ] == texts
    assert max(block.num_rows for block in text_blocks) < 2**15


def test_batch_just_over_block_size_is_split_in_half():
    sizes = pa.array([blocks.BLOCK_BYTES // 100] * 102)
    assert list(blocks.split_block_ranges(sizes)) == [slice(0, 51), slice(51, 102)]


def test_materialized_step_limits_arrow_batch_size(spark):
    def measure_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(400, numPartitions=1).select(
        rpad("id", 100_000, "x").alias("text")
    )
    sizes = collect_sorted_rows(
        frames.written(blocks.map_batches(texts_df, measure_batch_sizes, "size long"))
    )
    assert sum(size for (size,) in sizes) >= 400 * 100_000
    assert max(sizes)[0] < 2 * blocks.BLOCK_BYTES


@pytest.mark.parametrize("by_shard", [False, True], ids=["batches", "shards"])
def test_worker_releases_memory_after_task(spark, by_shard):
    def get_rss_mb(pid):
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path(f"/proc/{pid}/status").read_text())[
                    1
                ]
            )
            >> 10
        )

    def allocate_memory(_):
        rss_before = get_rss_mb(os.getpid())
        arrays = [np.ones(8000) for _ in range(4000)]
        # Keep the array at the top of the heap alive, so that the heap cannot shrink by itself.
        atexit.register(len, arrays[-1])
        return pa.table({"pid": [os.getpid()], "before": [rss_before]})

    df = spark.range(1, numPartitions=1).select(col("id").cast("int").alias("shard"))
    schema = "pid long, before long"
    if by_shard:
        result_df = parcels.reduce_shards(df, 1, allocate_memory, schema)
    else:
        result_df = blocks.map_batches(
            df, lambda batches: allocate_memory(list(batches)).to_batches(), schema
        )
    ((pid, rss_before),) = result_df.collect()
    assert get_rss_mb(pid) < rss_before + 100


def test_running_totals_accumulate_across_partitions(spark):
    rows = [(key, n // 4, n) for key in ("a", None) for n in range(10)]
    df = spark.createDataFrame(rows, "key string, part int, n long")
    totals_df = frames.with_running_aggregate(
        df, ["key"], "part", ["n"], {"total": col("n")}
    )
    assert {(row.n, row.total) for row in totals_df.collect()} == {
        (n, n * (n + 1) // 2) for n in range(10)
    }


@pytest.mark.parametrize("broadcast_ids", [0, 1000])
def test_filter_by_doc_ids_preserves_all_columns(spark, monkeypatch, broadcast_ids):
    monkeypatch.setattr(frames, "_BROADCAST_IDS", broadcast_ids)
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(1, "a"), (None, "b"), (3, "c")])
    )
    filtered_df = frames.filter_by_doc_ids(
        docs_df, spark.createDataFrame([(None,), (3,), (3,)], "doc_id int")
    )
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "text") == [("b",), ("c",)]
