"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ONE",
    "one two three",
    "no\u00a0break space\u2003em",
    "É é 😀 \0 漢字 end",
    " ".join(f"w{i}" for i in range(60_000)),
]

# Names that the operators use for their intermediate columns.
_INTERNAL_COLUMN_NAMES = """
    a b arc bucket bytes chosen count cuts digest doc end first group hash identity key label lot
    offset part partition place range rank row rows second set_id size start times token words x y
""".split()


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from `(doc_id, text[, lang[, source]])` tuples."""
    padded_rows = [(*row, "en", "web")[:3] + (row[3:] or ("web",)) for row in rows]
    return spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal column names, and one with a dot in its name."""
    return df.withColumns(
        {name: lit(name) for name in [*_INTERNAL_COLUMN_NAMES, "odd.name"]}
    )


def split_words(text: str | None) -> list[str]:
    """Split a text into words on ASCII whitespace."""
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def random_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Sample `count` words uniformly from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with `num_edits` random positions replaced by new words."""
    edited_words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited_words[index] = f"new{rng.randrange(10**9)}"
    return edited_words
