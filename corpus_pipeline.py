"""Build a mixed, tokenised training corpus from raw documents.

Each stage takes a SparkSession, the output of the previous stage, and the dataset directory.
All but the last preserve the `documents` schema. Edge cases are handled as the operators document:
null or empty texts are dropped in the first stage and duplicate rows in the second, while other
nulls and extra columns pass through. An empty table produces an empty result.

    spark-submit corpus_pipeline.py DATASET_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from slabledger.llm import exact_dedup, jaccard_join, mixing, quality
from slabledger.llm.frames import written
from slabledger.llm.piece_codec import PieceCodec
from slabledger.llm.queries import MIX_CONFIG, read_table, read_trusted_ids
from slabledger.session import build_session


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by perplexity, using a language model trained on the trusted documents."""
    perplexities = quality.compute_held_out_perplexities(
        docs, read_trusted_ids(spark, sf_dir)
    )
    return quality.drop_rejected(docs, quality.classify(docs, perplexities))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents transitively at 0.8 Jaccard similarity over five-word shingles."""
    return jaccard_join.drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (up to 3x) documents so that each source meets its target weight."""
    return mixing.mix_documents(docs, MIX_CONFIG)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with its SentencePiece token `ids` and add the token count as `n_pieces`."""
    encoded = docs.withColumn("ids", PieceCodec(spark).encode(col("text"))).drop("text")
    return encoded.withColumn("n_pieces", size("ids").cast("long"))


STAGES = [
    ("quality", keep_fluent),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each result in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "dataset", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.dataset).write.parquet(
        arguments.output
    )
