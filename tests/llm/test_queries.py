"""Test the corpus queries and the pipeline on the sample dataset."""

import hashlib
import os
import re
import zlib
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece

import corpus_pipeline
from slabledger.llm import queries, queries_sql
from slabledger.llm.frames import written
from slabledger.llm.piece_codec import DEFAULT_MODEL
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_reference_sql


@pytest.fixture(scope="module")
def texts(sample_folder):
    return dict(
        run_reference_sql(
            "SELECT doc_id, coalesce(text, '') FROM documents", sample_folder
        )
    )


@pytest.fixture(scope="module")
def library():
    model_file = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=str(model_file))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copy_groups, queries_sql.EXACT_DUPLICATE_GROUPS),
        (queries.near_copy_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["exact", "near"],
)
def test_duplicate_groups_match_reference_sql(spark, sample_folder, query, sql):
    result_df = query(spark, sample_folder)
    assert_same_rows(
        result_df.collect(), run_reference_sql(sql, sample_folder, result_df.columns)
    )


def test_source_mix_meets_targets(spark, sample_folder, texts):
    rows = queries.source_mix(spark, sample_folder).collect()
    sampled_words = Counter()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(split_words(text)) for doc_id, text in texts.items()
    }
    for row in rows:
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(
        {row.source: row.target for row in rows}, rel=0.005
    )


def test_token_ids_match_sentencepiece_and_round_trip(
    spark, sample_folder, texts, library
):
    rows = collect_sorted_rows(
        queries.piece_round_trip(spark, sample_folder), "doc_id", "ids", "round_trip"
    )
    assert rows == [
        (doc_id, library.encode(text), True) for doc_id, text in sorted(texts.items())
    ]


def test_blocks_only_spam_hosts_when_no_rule_matches(spark, sample_folder):
    rows = queries.url_verdicts(spark, sample_folder).filter("rule IS NULL").collect()
    spam_pattern = re.compile("casino|bets|adult|pills|spam|ads-")
    verdicts = {(bool(spam_pattern.search(row.host)), row.verdict) for row in rows}
    assert verdicts == {(True, "block"), (False, "allow")}


def test_chats_are_rendered_in_full_and_deduplicated(spark, sample_folder):
    rendered_chats = run_reference_sql(
        """SELECT conv_id, string_agg('<|im_start|>' || role || chr(10) || text || '<|im_end|>'
                                      || chr(10), '' ORDER BY turn)
           FROM conversations GROUP BY conv_id ORDER BY conv_id DESC""",
        sample_folder,
    )
    min_id_by_text = {text: conv_id for conv_id, text in rendered_chats}
    expected = [
        (conv_id, text)
        for text, conv_id in min_id_by_text.items()
        if sum(other.startswith(text) for other in min_id_by_text) == 1
    ]
    chats_df = queries.formatted_chats(spark, sample_folder)
    assert collect_sorted_rows(chats_df, "conv_id", "text") == sorted(expected)


def test_shards_are_balanced_and_contain_every_document(spark, sample_folder, texts):
    rows = queries.shuffled_shards(spark, sample_folder).collect()
    expected = {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected
    shard_sizes = Counter(row.shard for row in rows).values()
    assert len(shard_sizes) == 8 and max(shard_sizes) - min(shard_sizes) <= 1


def test_pipeline_stages_remove_injected_junk_and_duplicates(
    spark, sample_folder, library
):
    ((_, clean_text),) = run_reference_sql(
        """SELECT doc_id, text FROM documents JOIN labels USING (doc_id)
           WHERE quality = 1 ORDER BY length(text) DESC LIMIT 1""",
        sample_folder,
    )
    # Build a new fluent document, then derive duplicates and a low-quality variant from it.
    fluent_text = " ".join(split_words(clean_text)[100:500])
    junk_text = "#$% ".join(fluent_text.upper().split())
    injected_texts = {
        -1: junk_text,
        -2: fluent_text,
        -3: f"{fluent_text} the",
        -4: f"{fluent_text} ",
    }
    edge_case_rows = [
        (10**6 + n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    injected_df = create_documents_df(
        spark, [*injected_texts.items(), (-4, injected_texts[-4]), *edge_case_rows]
    )
    docs_df = queries.read_table(spark, sample_folder, "documents")
    docs_df = with_conflicting_columns(
        docs_df.unionByName(injected_df, allowMissingColumns=True)
    )
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(
            written(stage(spark, outputs[-1] if outputs else docs_df, sample_folder))
        )
    assert all(output_df.columns == docs_df.columns for output_df in outputs[:-1])

    remaining_ids = [
        [
            doc_id
            for (doc_id,) in collect_sorted_rows(
                output_df.filter("doc_id < 0"), "doc_id"
            )
        ]
        for output_df in outputs[:3]
    ]
    assert remaining_ids == [[-4, -4, -3, -2], [-4, -3], [-4]]
    assert outputs[2].count() > 0.7 * docs_df.count()
    mixed_rows = collect_sorted_rows(outputs[3], "doc_id", "text")
    assert set(mixed_rows) < set(collect_sorted_rows(outputs[2], "doc_id", "text"))
    assert set(Counter(mixed_rows).values()) == {1, 2, 3}
    assert collect_sorted_rows(outputs[4], "doc_id", "ids") == [
        (doc_id, library.encode(text)) for doc_id, text in mixed_rows
    ]


def test_pipeline_returns_empty_result_for_empty_tables(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "ids",
        "n_pieces",
    ]
