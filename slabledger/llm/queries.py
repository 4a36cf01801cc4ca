"""Run each corpus operator with its production parameters on the Parquet tables in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    crc32,
    lit,
    octet_length,
    size,
    sort_array,
)

from slabledger.llm import (
    chat_format,
    exact_dedup,
    jaccard_join,
    mixing,
    quality,
    sharding,
    url_filter,
)
from slabledger.llm.frames import text_or_empty
from slabledger.llm.piece_codec import PieceCodec
from slabledger.llm.url_filter import Rule

MIX_CONFIG = mixing.MixConfig(mixing.cyclic_weights(5, 2, 1), share=1.0, max_repeats=3)
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
NUM_SHARDS = 8


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def read_trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ids of documents marked high-quality and non-toxic in the `labels` table."""
    return (
        read_table(spark, folder, "labels")
        .filter("quality = 1 AND toxic = 0")
        .select("doc_id")
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, linked by a Jaccard threshold of 0.85 on 4-word shingles."""
    docs = read_table(spark, folder, "documents")
    return jaccard_join.find_near_duplicate_groups(
        jaccard_join.build_index(docs, width=4, threshold=0.85)
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words sampled per document, with source weights cycling through 5, 2 and 1."""
    plan = mixing.plan_mix(read_table(spark, folder, "documents"), MIX_CONFIG)
    shards = array_join(sort_array(array_distinct("spans.shard")), ",").alias("shards")
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", shards
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    checked = PieceCodec(spark).encode_checked(col("text")).alias("checked")
    encoded = read_table(spark, folder, "documents").select("doc_id", checked)
    n_pieces = size("checked.ids").cast("long").alias("n_pieces")
    return encoded.select("doc_id", "checked.ids", n_pieces, "checked.round_trip")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a classifier on the words in its URL."""
    pages = read_table(spark, folder, "pages")
    classifier = url_filter.train_classifier(pages, url_filter.train_splitter(pages))
    classified = url_filter.classify_urls(pages, classifier, URL_RULES)
    return classified.select(
        *("page_id", "host", "path", "rule", "verdict", "score"),
        array_join("words", " ").alias("words"),
    )


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Render conversations with their training spans, dropping prefixes of longer ones."""
    return chat_format.format_chats(read_table(spark, folder, "conversations"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each document by its held-out perplexity under a model trained on trusted ones."""
    docs = read_table(spark, folder, "documents")
    return quality.classify(
        docs,
        quality.compute_held_out_perplexities(docs, read_trusted_ids(spark, folder)),
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's position after a uniform shuffle into eight equal-row-count shards."""
    sharded = sharding.shuffle_into_shards(
        read_table(spark, folder, "documents"), NUM_SHARDS
    )
    return sharded.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return exact_dedup.find_duplicate_groups(
        exact_dedup.build_index(read_table(spark, folder, "documents"))
    )


def _filter_secrets_by_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda span: span["kind"].isin(*kinds))
