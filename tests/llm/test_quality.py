import math
import os
import random
import re
from collections import Counter, defaultdict
from pathlib import Path
from string import whitespace

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import avg, col, lit

from slabledger.llm import blocks, kneser_ney, parcels, quality, queries
from slabledger.session import overridden
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

START, END, *UNKNOWN = "<s>", "</s>", "<sign>", "<word>"


def tokenize(text):
    word_chars = r"A-Za-z0-9\x80-\U0010ffff"
    return re.findall(
        rf"[{word_chars}]+|\n+|[^{word_chars}{whitespace}]+",
        (text or "").strip(whitespace),
    )


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney, using its recursive definition."""

    def __init__(self, texts):
        word_counts = Counter(token for text in texts for token in tokenize(text))
        self.vocabulary = {word for word, count in word_counts.items() if count > 1}
        self.unknown_words = max(1, len(word_counts) - len(self.vocabulary))
        trigram_counts = Counter(
            ngram for text in texts for ngram in self.trigrams(text)
        )
        bigram_counts = Counter()
        for (_, v, w), count in trigram_counts.items():
            bigram_counts[v, w] += count if v == START else 1
        self.following = defaultdict(dict)
        self.discounts = []
        for counts in (
            Counter(ngram[1:] for ngram in bigram_counts),
            bigram_counts,
            trigram_counts,
        ):
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts.append(
                [0, *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3))]
            )
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count

    def trigrams(self, text):
        tokens = [
            (
                token
                if token in self.vocabulary
                else UNKNOWN[token.isalnum() or not token.isascii()]
            )
            for token in tokenize(text)
        ]
        padded = [START, START, *tokens, END]
        return list(zip(padded, padded[1:], padded[2:], strict=False))

    def probability(self, context, word):
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.vocabulary) + 3)
        )
        counts = self.following.get(context)
        discount = self.discounts[len(context)]
        if not counts:
            return lower_order_prob
        count = counts.get(word, 0)
        discounted_mass = sum(discount[min(c, 3)] for c in counts.values())
        return (
            count - discount[min(count, 3)] + discounted_mass * lower_order_prob
        ) / sum(counts.values())

    def perplexity(self, text):
        trigram_counts = Counter(self.trigrams(text))
        log_prob = sum(
            count
            * math.log(
                self.probability((u, v), w) / self.unknown_words ** (w in UNKNOWN)
            )
            for (u, v, w), count in trigram_counts.items()
        )
        return math.exp(-log_prob / trigram_counts.total())


def generate_zipf_text(rng, num_words, prefix="w"):
    """Generate synthetic text whose word frequencies follow Zipf's law."""
    ranks = rng.choices(
        range(1, 1500), [1 / rank for rank in range(1, 1500)], k=num_words
    )
    return "".join(
        f"{prefix}{rank}{rng.choice([' '] * 8 + [', ', '.\n'])}" for rank in ranks
    )


def test_perplexities_match_reference_model(spark, monkeypatch):
    monkeypatch.setattr("slabledger.llm.parcels._OWN_TASKS", 1)
    rng = random.Random(1)
    train_texts = [
        *(generate_zipf_text(rng, rng.randrange(300)) for _ in range(60)),
        None,
        "w1 w2 " * 500,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *train_texts[-4:],
        *(generate_zipf_text(rng, n) for n in (1, 2, 3, 50, 400)),
    ]
    reference = ReferenceKneserNeyModel(train_texts)
    outcomes = [*reference.vocabulary, END, *UNKNOWN]
    assert sum(
        reference.probability(("w1", "w2"), word) for word in outcomes
    ) == pytest.approx(1)

    model = kneser_ney.train(create_documents_df(spark, enumerate(train_texts)))
    # With more tasks than shards, the shards of frequent contexts are replicated across tasks.
    with overridden(spark, {"spark.sql.shuffle.partitions": "60"}):
        scores = collect_sorted_rows(
            kneser_ney.compute_perplexities(
                create_documents_df(spark, enumerate(texts)), model
            )
        )
    trigrams = [reference.trigrams(text) for text in texts]
    padded = [[START, START, *tokenize(text), END] for text in texts]
    distinct_counts = [
        len(set(zip(tokens, tokens[1:], tokens[2:], strict=False))) for tokens in padded
    ]
    assert [row[1:3] for row in scores] == list(
        zip(map(len, trigrams), distinct_counts, strict=True)
    )
    assert [row[3] for row in scores] == pytest.approx(
        list(map(reference.perplexity, texts))
    )


@pytest.mark.parametrize("joined", [False, True], ids=["broadcast", "joined"])
def test_large_vocabulary_includes_every_repeated_word(spark, monkeypatch, joined):
    monkeypatch.setattr("slabledger.llm.parcels._OWN_TASKS", 1)
    if joined:
        monkeypatch.setattr(kneser_ney, "_BROADCAST_WORDS", 0)
    rng = random.Random(2)
    rare_words = [*(f"r{i}" for i in range(70_000)), "long" * 30]
    words = rng.sample(
        rare_words * 2 + rare_words[:9000] + rare_words[:900],
        2 * len(rare_words) + 9900,
    )
    train_texts = [
        " ".join(words[offset : offset + 500]) for offset in range(0, len(words), 500)
    ]
    train_texts += [generate_zipf_text(rng, 300) for _ in range(60)]
    texts = [
        None,
        *map(" ".join, (words[:12], rare_words[9990:10_000], rare_words[-3:])),
        generate_zipf_text(rng, 20),
    ]

    model = kneser_ney.train(create_documents_df(spark, enumerate(train_texts)))
    scores = collect_sorted_rows(
        kneser_ney.compute_perplexities(
            create_documents_df(spark, enumerate(texts)), model
        )
    )
    expected = list(map(ReferenceKneserNeyModel(train_texts).perplexity, texts))
    assert [row[3] for row in scores] == pytest.approx(expected)


def test_training_uses_one_python_worker_per_task(spark, monkeypatch, tmp_path):
    def track_workers(transform):
        def wrapper(*args):
            *leading_args, func, schema = args

            def record_worker_and_run(data):
                (
                    tmp_path / f"{TaskContext.get().taskAttemptId()}.{os.getpid()}"
                ).touch()
                return func(data)

            return transform(*leading_args, record_worker_and_run, schema)

        return wrapper

    monkeypatch.setattr(parcels, "_OWN_TASKS", 1)
    monkeypatch.setattr(parcels, "reduce_shards", track_workers(parcels.reduce_shards))
    monkeypatch.setattr(blocks, "map_batches", track_workers(blocks.map_batches))
    kneser_ney.train(
        create_documents_df(spark, [(1, generate_zipf_text(random.Random(3), 200))])
    )
    assert set(
        Counter(marker_file.stem for marker_file in tmp_path.iterdir()).values()
    ) == {1}


def test_held_out_scoring_leaves_only_scores_on_disk(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(parcels, "_OWN_TASKS", 1)
    # Use an isolated checkpoint directory, since other applications may write to the shared one.
    for module in ("session", "llm.frames"):
        monkeypatch.setattr(
            f"slabledger.{module}.shared_folder", lambda _: str(tmp_path)
        )
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, generate_zipf_text(random.Random(doc_id), 30))
            for doc_id in range(12)
        ],
    )
    scores_df = quality.compute_held_out_perplexities(docs_df, docs_df)
    remaining_files = {file.name for file in tmp_path.rglob("*.parquet")}
    assert remaining_files == {Path(file).name for file in scores_df.inputFiles()}
    assert scores_df.filter("perplexity > 1").count() == 12


def test_training_leaves_only_model_on_disk(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(parcels, "_OWN_TASKS", 1)
    for module in ("session", "llm.frames"):
        monkeypatch.setattr(
            f"slabledger.{module}.shared_folder", lambda _: str(tmp_path)
        )
    model = kneser_ney.train(
        create_documents_df(spark, [(1, generate_zipf_text(random.Random(4), 500))])
    )
    model_files = [*model.counts.inputFiles(), *model.vocabulary.inputFiles()]
    remaining_files = {file.name for file in tmp_path.rglob("*.parquet")}
    assert remaining_files == {Path(file).name for file in model_files}
    trigrams_df = model.counts.filter(col("kind") == kneser_ney._TRIGRAMS)
    assert collect_sorted_rows(trigrams_df, "shard") == [
        (shard,) for shard in range(parcels.MIN_SHARDS)
    ]


@pytest.mark.parametrize("joined", [False, True], ids=["broadcast", "joined"])
def test_held_out_scoring_cleans_up_fold_vocabularies(
    spark, monkeypatch, tmp_path, joined
):
    monkeypatch.setattr(parcels, "_OWN_TASKS", 1)
    if joined:
        monkeypatch.setattr(kneser_ney, "_BROADCAST_WORDS", 0)
    for module in ("session", "llm.frames"):
        monkeypatch.setattr(
            f"slabledger.{module}.shared_folder", lambda _: str(tmp_path)
        )
    # Spark keeps a file in its temp directory for every live broadcast variable.
    (broadcast_dir := tmp_path / "broadcasts").mkdir()
    monkeypatch.setattr(spark.sparkContext, "_temp_dir", str(broadcast_dir))
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, generate_zipf_text(random.Random(doc_id), 30))
            for doc_id in range(12)
        ],
    ).coalesce(1)
    with overridden(spark, {"spark.sql.shuffle.partitions": "1"}):
        scores_df = quality.compute_held_out_perplexities(docs_df, docs_df)
    remaining_files = {
        file.name for file in [*tmp_path.rglob("*.parquet"), *broadcast_dir.iterdir()]
    }
    assert remaining_files == {Path(file).name for file in scores_df.inputFiles()}


@pytest.mark.parametrize("rows", [0, 1, 500])
def test_delta_encoding_round_trips_ids_of_any_size(rows):
    columns = np.random.default_rng(5).choice(
        [0, 1, 7, 1 << 33, 1 << 62, 2**63 - 1], (3, rows)
    )
    decoded = np.stack(kneser_ney._delta_decode(*kneser_ney._delta_encode(*columns)))
    assert sorted(decoded.T.tolist()) == sorted(columns.T.tolist())


def test_discounts_fall_back_to_defaults_for_sparse_counts():
    assert kneser_ney.discounts(np.array([0, 9, 0, 1, 1])).tolist() == [
        0,
        0.5,
        1.0,
        1.5,
    ]


def test_perplexity_threshold_is_computed_per_language(spark):
    baseline_by_lang = {"en": 100.0, "de": 5000.0, None: 10.0}
    rows = [
        (lang, 10_000, 9000, baseline_by_lang[lang] + n)
        for lang in baseline_by_lang
        for n in range(8)
    ]
    rows += [
        ("en", 10_000, 9000, 1000.0),
        (None, 10_000, 9000, 100.0),
        ("en", 4, 4, 1000.0),
        ("en", 10_000, 30, 100.0),
        ("fr", 1, 1, 50.0),
    ]
    schema = (
        "doc_id long, lang string, n_tokens long, n_trigrams long, perplexity double"
    )
    df = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)], schema
    )
    actual = collect_sorted_rows(
        quality.classify(df, df.drop("lang")), "doc_id", "reason"
    )
    expected_reasons = [None] * 24 + [
        "perplexity",
        "perplexity",
        None,
        "repetition",
        "empty",
    ]
    assert actual == list(enumerate(expected_reasons))


@pytest.mark.parametrize("perplexity", [5.0, 5000.0], ids=["clean", "junk"])
def test_duplicate_group_with_a_third_of_rows_does_not_skew_threshold(
    spark, perplexity
):
    # Only German has no trusted text. The French group holds near duplicates, the others exact ones.
    rows = []
    for lang in ("en", "de", "fr"):
        rows += [(lang, f"clean {n}", lang != "de", 100.0 + n) for n in range(14)]
        rows += [(lang, f"hard {n}", lang != "de", 500.0 + n) for n in range(5)]
        rows += [(lang, "junk", False, 4000.0)]
        is_trusted = lang == "en" and perplexity < 100
        rows += [
            (lang, f"group {n * (lang == 'fr')}", is_trusted, perplexity)
            for n in range(10)
        ]
    schema = "doc_id long, lang string, text string, trusted boolean, perplexity double"
    df = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)], schema
    )
    count_columns = {"n_tokens": lit(10_000), "n_trigrams": lit(9000)}
    classified_df = quality.classify(
        df, df.drop("lang", "text").withColumns(count_columns)
    )
    assert collect_sorted_rows(classified_df, "doc_id", "kept") == [
        (n, row[3] < 1000) for n, row in enumerate(rows)
    ]


def test_rejects_low_quality_and_keeps_clean_held_out_documents(spark, sample_folder):
    docs_df, labels_df = (
        queries.read_table(spark, sample_folder, table)
        for table in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    trusted_df = queries.read_trusted_ids(spark, sample_folder).filter(~is_held_out)
    classified_df = quality.classify(
        docs_df, quality.compute_held_out_perplexities(docs_df, trusted_df)
    )
    eval_df = classified_df.join(
        labels_df.filter(is_held_out | (col("quality") == 0)), "doc_id"
    )
    keep_rates = dict(
        eval_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1


def test_handles_edge_case_rows_without_trusted_text(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "twice here"),
        (20, "twice here"),
        (None, "x", None, None),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    classified_df = quality.classify(
        docs_df, quality.compute_held_out_perplexities(docs_df, docs_df.limit(0))
    )
    filtered_df = quality.drop_rejected(docs_df, classified_df)
    assert classified_df.count() == len(rows) and filtered_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(filtered_df, "doc_id")] == [
        None,
        3,
        4,
        5,
        6,
        7,
        8,
        20,
        20,
    ]
