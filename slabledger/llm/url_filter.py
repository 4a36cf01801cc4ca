"""Filter URLs using explicit rules and a classifier over the words in each URL.

Host names concatenate words, as in `bestonlinecasino`. A unigram model trained on the corpus
segments them along the most probable (Viterbi) path, and multinomial naive Bayes scores the words
of the host and path together. All counts cover the full input. Each model broadcasts its
`VOCABULARY` most frequent words and keeps the long tail in a table that is joined to the URLs.

The host is the text after the first `://` up to `/`, `?` or `#`, with A-Z lowercased, and the path
runs from there up to `?` or `#`. Both are empty if the URL is null or has no `://`.
"""

import copy
import math
import re
import string
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    arrays_overlap,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    flatten,
    length,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    translate,
)

from slabledger.llm import blocks
from slabledger.llm.frames import row_as_struct, written
from slabledger.operators.keys import lookup_join

VOCABULARY = 200_000

# Gambling, adult, pharmacy, piracy, fraud and advertising keywords used to bootstrap training.
SEED_WORDS = (
    *("casino", "poker", "bets", "betting", "gambling", "roulette", "jackpot"),
    *("porn", "xxx", "adult", "escort", "erotic"),
    *("viagra", "cialis", "pills", "steroids"),
    *("warez", "torrent", "keygen"),
    *("spam", "phishing", "malware", "scam"),
    *("ads", "adserver", "popunder", "clickbait"),
)

_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
_HTML_TAG_PATTERN = r"<[^<>]*>"
_MAX_WORD_LENGTH = 24
# An out-of-vocabulary word costs as much as a word seen once, plus this penalty per letter.
_LETTER_COST = math.log(10)
# Lower bound on the total word count, so a small corpus does not under-penalize unknown words.
_MIN_TOTAL_COUNT = 200_000


class Rule(NamedTuple):
    """An `allow` or `block` rule for a host and its subdomains, limited to the `path` prefix."""

    verdict: str
    host: str
    path: str = "/"


class WordSplitter:
    """A unigram word segmentation model. Words in `known` are treated as fairly common.

    `rest` holds the `token` and `count` of the long-tail words that are not in `counts`, and
    `rest_total` is the sum of their counts.
    """

    def __init__(
        self,
        counts: Mapping[str, int],
        known: Iterable[str] = (),
        rest: DataFrame | None = None,
        rest_total: int = 0,
    ):
        total = max(sum(counts.values()) + rest_total, _MIN_TOTAL_COUNT)
        counts = {
            **counts,
            **{w: max(counts.get(w, 0), total // 10_000) for w in known},
        }
        self._costs = {word: math.log(total / count) for word, count in counts.items()}
        self._unknown_cost = math.log(total)
        self._total = total
        self.rest = rest

    def split(
        self, name: str, rare: Iterable[tuple[str, int]] | None = None
    ) -> list[str]:
        """Segment `name` into its most probable sequence of words.

        `rare` holds the rows of `rest` whose token occurs in `name`. If omitted, they are queried.
        """
        if rare is None and self.rest is not None:
            rare = self.rest.filter(col("token").isin(_substrings(name))).collect()
        rare_costs = {word: math.log(self._total / count) for word, count in rare or ()}

        def word_cost(word: str) -> float:
            return rare_costs[word] if word in rare_costs else self._cost(word)

        best = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            starts = range(max(0, end - _MAX_WORD_LENGTH), end)
            best.append(min((best[i][0] + word_cost(name[i:end]), i) for i in starts))
        words, end = [], len(name)
        while end:
            words.append(name[best[end][1] : end])
            end = best[end][1]
        return words[::-1]

    def _cost(self, word: str) -> float:
        return self._costs.get(word, self._unknown_cost + _LETTER_COST * len(word))


@dataclass(frozen=True)
class UrlClassifier:
    """A naive Bayes model whose log odds of `block` are `prior` plus the URL's word `weights`.

    `rest` holds the `word` and `weight` of the long-tail words that are not in `weights`.
    """

    splitter: WordSplitter
    prior: float
    weights: Mapping[str, float]
    rest: DataFrame | None = None


def parse_host_and_path(url: Column) -> dict[str, Column]:
    """Extract the `host` and `path` columns from a URL."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }


def train_splitter(pages: DataFrame, known: Iterable[str] = SEED_WORDS) -> WordSplitter:
    """Train a splitter on word counts from `html`, ignoring tags. Plain text is also accepted."""
    text_df = pages.select(regexp_replace("html", _HTML_TAG_PATTERN, " ").alias("text"))
    token_counts_df = blocks.count_tokens(
        text_df, blocks.build_byte_class_table(blocks.LETTER_BYTES)
    )
    word_counts_df = written(
        token_counts_df.filter(length("token") <= _MAX_WORD_LENGTH)
        .groupBy(lower("token").alias("token"))
        .agg(F.sum("count").alias("count"))
    )
    known = list(known)
    top_counts = blocks.collect_top_tokens(word_counts_df, VOCABULARY)
    top_counts.update(word_counts_df.filter(col("token").isin(known)).collect())
    tail_total = (word_counts_df.agg(F.sum("count")).first()[0] or 0) - sum(
        top_counts.values()
    )
    tail_df = _exclude_keys(word_counts_df, "token", top_counts) if tail_total else None
    return WordSplitter(top_counts, known, tail_df, tail_total)


def with_url_words(urls: DataFrame, splitter: WordSplitter) -> DataFrame:
    """Add the lowercase `words` of each `url`'s host and path. Non-letters act as delimiters."""
    spark = urls.sparkSession
    blocks.add_package_to_worker_path(spark)
    local_splitter = copy.copy(splitter)
    local_splitter.rest = None
    broadcast_splitter = spark.sparkContext.broadcast(local_splitter)

    @arrow_udf("array<string>")
    def tokenize_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cached_split = lru_cache(2**16)(broadcast_splitter.value.split)

        def tokenize(address: str, rare_matches: list[dict] | None) -> list[str]:
            rare_by_name: dict[str, list] = {}
            for entry in rare_matches or ():
                rare_by_name.setdefault(entry["name"], []).append(
                    (entry["token"], entry["count"])
                )
            return [
                w
                for name in _extract_letter_runs(address)
                for w in cached_split(name, tuple(rare_by_name.get(name, ())))
            ]

        for addresses, rare_matches in batches:
            word_lists = list(
                map(tokenize, addresses.to_pylist(), rare_matches.to_pylist())
            )
            yield pa.array(word_lists, pa.list_(pa.string()))

    df = urls.select(_concat_host_and_path(), row_as_struct(urls).alias("row"))
    if splitter.rest is None:
        null_array = lit(None).cast(
            "array<struct<name: string, token: string, count: bigint>>"
        )
        df = df.withColumn("rare", null_array)
    else:
        df = lookup_join(
            df, _lookup_rare_words(df.select("address"), splitter.rest), ["address"]
        )
    row = col("row").withField("words", tokenize_udf("address", "rare"))
    return df.select(row.alias("row")).select("row.*")


def _lookup_rare_words(addresses_df: DataFrame, tail_df: DataFrame) -> DataFrame:
    """Find the tokens of `tail_df` in each `address`, as a `rare` array of (name, token, count)."""

    @arrow_udf("array<string>")
    def letter_runs_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_extract_letter_runs, texts.to_pylist())), pa.list_(pa.string())
        )

    @arrow_udf("array<string>")
    def substrings_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_substrings, texts.to_pylist())), pa.list_(pa.string())
        )

    name = explode(array_distinct(letter_runs_udf("address")))
    names_df = written(addresses_df.distinct().withColumn("name", name))
    substrings_df = (
        names_df.select("name")
        .distinct()
        .withColumn("token", explode(substrings_udf("name")))
    )
    rare_matches = sort_array(collect_list(struct("name", "token", "count"))).alias(
        "rare"
    )
    by_name = (
        lookup_join(substrings_df, tail_df, ["token"], "inner")
        .groupBy("name")
        .agg(rare_matches)
    )
    by_address = lookup_join(names_df, by_name, ["name"], "inner").groupBy("address")
    return written(by_address.agg(flatten(collect_list("rare")).alias("rare")))


def _concat_host_and_path() -> Column:
    return concat(*parse_host_and_path(col("url")).values()).alias("address")


def _extract_letter_runs(address: str) -> list[str]:
    return _LETTERS_PATTERN.findall(address.lower())


def _substrings(name: str) -> list[str]:
    lengths = range(1, min(len(name), _MAX_WORD_LENGTH) + 1)
    return sorted(
        {name[start : start + n] for n in lengths for start in range(len(name) - n + 1)}
    )


def _exclude_keys(
    table: DataFrame, key: str, excluded_keys: Iterable[str]
) -> DataFrame:
    excluded_df = table.sparkSession.createDataFrame(
        pa.table({key: pa.array([*excluded_keys], pa.string())})
    )
    return written(table.join(broadcast(excluded_df), key, "left_anti"))


def train_classifier(
    urls: DataFrame,
    splitter: WordSplitter,
    blocked: Column | None = None,
    seeds: Sequence[str] = SEED_WORDS,
    smoothing: float = 0.1,
) -> UrlClassifier:
    """Fit naive Bayes on the full `url` column, using `blocked` as the boolean label.

    If the label is omitted or null, a URL is labeled as blocked when it contains a seed word, so
    the model learns the words that co-occur with the seeds. With no blocked examples, the model
    allows every URL.
    """
    label = lit(None).cast("boolean") if blocked is None else blocked
    has_seed_word = arrays_overlap("words", lit(list(seeds)).cast("array<string>"))
    # Append an empty-string sentinel to each URL so the same pass also yields the class counts.
    occurrences_df = with_url_words(
        urls.select(label.alias("label"), "url"), splitter
    ).select(
        coalesce("label", has_seed_word).alias("bad"),
        explode(array_append("words", "")).alias("word"),
    )
    counts_df = written(
        occurrences_df.groupBy("word").agg(
            count_if("bad").alias("bad"), count_if(~col("bad")).alias("good")
        )
    )
    _, num_blocked, num_allowed = counts_df.filter(col("word") == "").first() or (
        "",
        0,
        0,
    )
    if not num_blocked:
        return UrlClassifier(splitter, -math.inf, {})
    word_counts_df = counts_df.filter(col("word") != "")
    smoothed_blocked = col("bad") + smoothing
    smoothed_allowed = col("good") + smoothing
    vocab_size, total_blocked, total_allowed = word_counts_df.agg(
        F.count("*"), F.sum(smoothed_blocked), F.sum(smoothed_allowed)
    ).first()
    weight = (
        log(smoothed_blocked / lit(total_blocked))
        - log(smoothed_allowed / lit(total_allowed))
    ).alias("weight")
    top_words_df = word_counts_df.orderBy(desc(col("bad") + col("good")), "word").limit(
        VOCABULARY
    )
    weights = dict(top_words_df.select("word", weight).collect())
    tail_df = (
        _exclude_keys(word_counts_df.select("word", weight), "word", weights)
        if vocab_size > len(weights)
        else None
    )
    return UrlClassifier(
        splitter, math.log(num_blocked / (num_allowed + smoothing)), weights, tail_df
    )


def classify_urls(
    pages: DataFrame, classifier: UrlClassifier, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Classify each `url`, adding `host`, `path`, `words`, `score`, `rule` and `verdict` columns.

    The longest matching rule applies, with ties broken by the longer host. If no rule matches,
    `rule` is null and a positive score means `block`. A URL with no known words is scored with the
    prior. Rows are shuffled only if a model has a `rest` table. Existing columns with these names
    are replaced.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict is allow or block")
    rules_by_host: dict[str, list[Rule]] = {}
    for rule in rules:
        rules_by_host.setdefault(rule.host, []).append(rule)
    max_host_length = max(map(len, rules_by_host), default=0)
    spark = pages.sparkSession
    broadcast_model = spark.sparkContext.broadcast(
        (classifier.prior, classifier.weights, rules_by_host)
    )

    def classify_url(host: str, path: str, words: list[str], rare: float) -> tuple:
        prior, weights, host_rules = broadcast_model.value
        score = prior + rare + sum(weights.get(word, 0.0) for word in words)
        domains = [
            host,
            *(host[i + 1 :] for i in _find_suffix_dots(host, max_host_length)),
        ]
        matching_rules = [
            r for d in domains for r in host_rules.get(d, ()) if path.startswith(r.path)
        ]
        if not matching_rules:
            return score, None, "block" if score > 0 else "allow"
        rule = max(matching_rules, key=lambda rule: len(rule.host) + len(rule.path))
        return score, rule.host + rule.path, rule.verdict

    @arrow_udf("score double, rule string, verdict string")
    def classify_udf(
        hosts: pa.Array, paths: pa.Array, words: pa.Array, rare: pa.Array
    ) -> pa.Array:
        results = list(
            map(
                classify_url,
                *(column.to_pylist() for column in (hosts, paths, words, rare)),
            )
        )
        fields = {"score": pa.float64(), "rule": pa.string(), "verdict": pa.string()}
        return pa.array(results, pa.struct(fields))

    tokenized_df = with_url_words(
        pages.withColumns(parse_host_and_path(col("url"))), classifier.splitter
    )
    df = tokenized_df.select(
        array_join("words", " ").alias("phrase"),
        row_as_struct(tokenized_df).alias("row"),
    )
    if classifier.rest is None:
        df = df.withColumn("rare", lit(0.0))
    else:
        phrases_df = df.select("phrase").distinct()
        words_df = phrases_df.withColumn("word", explode(F.split("phrase", " ")))
        by_phrase = lookup_join(words_df, classifier.rest, ["word"], "inner").groupBy(
            "phrase"
        )
        rare_scores_df = written(by_phrase.agg(F.sum("weight").alias("rare")))
        df = lookup_join(df, rare_scores_df, ["phrase"]).fillna({"rare": 0.0})
    row = col("row")
    outcome = classify_udf("row.host", "row.path", "row.words", "rare")
    for name in ("score", "rule", "verdict"):
        row = row.withField(name, col("outcome")[name])
    return df.withColumn("outcome", outcome).select(row.alias("row")).select("row.*")


def _find_suffix_dots(host: str, max_suffix_length: int) -> Iterator[int]:
    """Return the indices of the dots followed by at most `max_suffix_length` characters."""
    indices = range(max(0, len(host) - max_suffix_length - 1), len(host))
    return (i for i in indices if host[i] == ".")
