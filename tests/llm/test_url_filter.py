"""Test the URL filter. All URLs in this module are fictitious."""

import math
import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col

from slabledger.llm import url_filter
from slabledger.llm.queries import URL_RULES
from slabledger.llm.url_filter import UrlClassifier, WordSplitter
from tests.llm.corpora import with_conflicting_columns
from tests.support import get_executed_plan, collect_sorted_rows

SPAM_WORDS = ["casino", "poker", "bonus", "jackpot", "lucky", "spins"]
BENIGN_WORDS = ["garden", "roads", "library", "weather", "school", "recipes"]
SPLITTER = WordSplitter(
    dict.fromkeys([*SPAM_WORDS, *BENIGN_WORDS, "best", "online", "example"], 1000),
    ["ads"],
)


def test_split_returns_minimum_cost_segmentation():
    rng = random.Random(1)
    words = {"".join(rng.choices("ab", k=rng.randint(1, 4))) for _ in range(12)}
    splitter = WordSplitter({word: rng.randint(1, 90_000) for word in sorted(words)})
    for name in ("".join(rng.choices("abc", [5, 5, 1], k=9)) for _ in range(30)):
        segmentations = (
            offsets
            for count in range(9)
            for offsets in combinations(range(1, 9), count)
        )
        costs = (
            sum(
                splitter._cost(name[start:end])
                for start, end in pairwise([0, *offsets, 9])
            )
            for offsets in segmentations
        )
        segments = splitter.split(name)
        assert "".join(segments) == name
        assert sum(map(splitter._cost, segments)) == pytest.approx(min(costs))


def test_split_ignores_substrings_of_more_likely_words():
    assert SPLITTER.split("bestonlinecasino") == ["best", "online", "casino"]
    assert SPLITTER.split("gardenroads") == ["garden", "roads"]
    assert SPLITTER.split("qzkcasinoads") == ["qzk", "casino", "ads"]
    assert SPLITTER.split("salads") == ["salads"]


def test_splitter_training_ignores_html_tags(spark):
    pages_df = spark.createDataFrame(
        [("<ninga>Morning <b>star</b>",)] * 50 + [(None,)], "html string"
    )
    assert url_filter.train_splitter(pages_df).split("morningstar") == [
        "morning",
        "star",
    ]


def test_unseen_hosts_are_classified_by_their_words(spark):
    rng = random.Random(2)
    host_labels = {
        "".join(
            rng.sample(
                [*(SPAM_WORDS if is_spam else BENIGN_WORDS), "best", "online"], 3
            )
        ): is_spam
        for is_spam in rng.choices([True, False], [1, 3], k=400)
    }
    rows = [
        (f"https://{name}.example/{n}", is_spam)
        for n, (name, is_spam) in enumerate(host_labels.items())
    ]
    train_df, test_df = (
        spark.createDataFrame(rows[i::2], "url string, bad boolean") for i in (0, 1)
    )
    classifier = url_filter.train_classifier(train_df, SPLITTER, col("bad"), seeds=())
    classified_df = url_filter.classify_urls(test_df, classifier)
    assert set(collect_sorted_rows(classified_df, "bad", "verdict")) == {
        (False, "allow"),
        (True, "block"),
    }
    assert "Exchange" not in get_executed_plan(classified_df)


def test_seed_labels_propagate_to_cooccurring_words(spark):
    urls = ["http://luckycasinospins.example/bonus"] * 5 + [
        "http://garden.example/roads"
    ] * 50
    classifier = url_filter.train_classifier(
        spark.createDataFrame(zip(urls), ["url"]), SPLITTER
    )
    test_df = spark.createDataFrame(
        zip(["http://luckyspins.example", "http://roads.example"]), ["url"]
    )
    classified_df = url_filter.classify_urls(test_df, classifier)
    assert [row.verdict for row in classified_df.collect()] == ["block", "allow"]


def test_results_are_unchanged_when_vocabulary_exceeds_broadcast_limit(
    spark, monkeypatch
):
    html = "the of " * 90 + "morning star garden roads lucky spins " * 20
    urls = ["http://luckycasino.example/spins"] * 3 + [
        "http://gardenroads.example/"
    ] * 9
    pages_df = spark.createDataFrame(
        [(url, html) for url in urls], "url string, html string"
    )
    test_urls = ["http://luckyspins.test/spins", "http://morningstar.example/", None]
    test_urls = with_conflicting_columns(
        spark.createDataFrame(list(enumerate(test_urls)), "n int, url string")
    )

    def train_and_classify():
        classifier = url_filter.train_classifier(
            pages_df, url_filter.train_splitter(pages_df)
        )
        return collect_sorted_rows(
            url_filter.classify_urls(test_urls, classifier),
            "n",
            "words",
            "verdict",
            "score",
        )

    baseline_rows = train_and_classify()
    assert baseline_rows[0][1:3] == (["lucky", "spins", "test", "spins"], "block")
    monkeypatch.setattr(url_filter, "VOCABULARY", 2)
    assert train_and_classify() == [
        (*row[:3], pytest.approx(row[3])) for row in baseline_rows
    ]


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "a." * 20_000 + "net"
    cases = [
        (
            "http://A.Example.NET/en/1?x#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("x://example.com/de/http://org/fr/", "example.com", "/de/http://org/fr/")
        + ("example.com/de/", "block"),
        ("://É.org/fr/\n", "É.org", "/fr/\n", "org/fr/", "allow"),
        (f"http://{long_host}/", long_host, "/", "net/", "block"),
        *[(url, "", "", None, "allow") for url in ("example.net/", "", None, None)],
    ]
    pages_df = spark.createDataFrame(
        [(case[0], "old") for case in cases], "url string, host string"
    )
    allow_all_classifier = UrlClassifier(SPLITTER, -math.inf, {})
    classified_df = url_filter.classify_urls(
        with_conflicting_columns(pages_df), allow_all_classifier, URL_RULES
    )
    assert (
        classified_df.select("url", "host", "path", "rule", "verdict").collect()
        == cases
    )


def test_training_on_empty_table_yields_allow_all_classifier(spark):
    pages_df = spark.createDataFrame([], "url string, html string")
    classifier = url_filter.train_classifier(
        pages_df, url_filter.train_splitter(pages_df)
    )
    assert (
        classifier.prior == -math.inf
        and url_filter.classify_urls(pages_df, classifier).isEmpty()
    )
