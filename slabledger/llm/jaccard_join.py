"""An exact Jaccard self-join on word n-grams by prefix filtering (Xiao, Wang, Lin and Yu, 2008).

A document's set is its distinct shingles of `width` words, with A-Z lower-cased and words parted
by ASCII white space. A text of fewer words is one shingle. A null text, or one without words, has
the empty set and links with nothing. Shingles are compared by 64-bit hashes.

With all shingles ordered rarest first, two sets can be similar only if short prefixes of them
meet. The steps are:

1. Set aside the documents whose whole prefix occurs nowhere else. That is most of a corpus.
2. Let the smallest id stand for equal sets, and order each remaining set rarest first.
3. Join on prefix shingles, and apply the length, positional and suffix filters.
4. Verify each candidate pair once.

`doc_id` is an integer, and null is an id like any other. Repeated rows count once. Of different
texts under one id, that with the greatest hash is the document's. Other columns are ignored, and
an empty table gives an empty result.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from slabledger.llm import blocks
from slabledger.llm.blocks import Batches
from slabledger.llm.components import components
from slabledger.llm.frames import (
    doc_key_to_id,
    doc_key,
    select_doc_texts,
    row_as_struct,
    written,
)
from slabledger.llm.shingles import (
    summarize_shingle_sets,
    build_shingle_sets,
    text_rank,
)
from slabledger.operators.keys import lookup_join, prefilter_by_keys

SHINGLE_WIDTH = 5
JACCARD_THRESHOLD = 0.8

# The suffix filter sorts shingles into 64 classes for each of these columns.
_PARITY_COLUMNS = tuple(f"parity_{word}" for word in range(4))
# The sets under one prefix shingle are dealt into this many tiles per size.
_NUM_TILES = 8
# Members of a group at least this large are not even compared with each other.
_LARGE_GROUP_SIZE = 16


@dataclass(frozen=True)
class PrefixIndex:
    """A corpus prepared for the join.

    `sizes` has every `doc` and its `size`. `members` maps the documents that could have a link to
    the `set_id` that stands for them. `sets` has each one's `size` and those of its `shingles` that
    others have too, rarest first. `postings` has a row per shingle of a set's prefix.
    """

    threshold: Fraction
    sizes: DataFrame
    members: DataFrame
    sets: DataFrame
    postings: DataFrame


def build_index(
    docs: DataFrame, width: int = SHINGLE_WIDTH, threshold: float = JACCARD_THRESHOLD
) -> PrefixIndex:
    """Prepare `docs` for finding the pairs with a Jaccard similarity of `threshold` or more."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    least = Fraction(threshold).limit_denominator(10**6)
    texts = select_doc_texts(docs)
    sizes = written(summarize_shingle_sets(texts, width))
    hopeful = sizes.filter(_has_shared_prefix(col("shared"), least))
    firsts = hopeful.groupBy("digest").agg(F.min("doc").alias("set_id"))
    members = written(
        lookup_join(hopeful, firsts, ["digest"], "inner").select("doc", "set_id")
    )

    wanted = members.filter("doc = set_id").select("doc")
    texts = prefilter_by_keys(texts, wanted, "doc").join(wanted, "doc", "left_semi")
    texts = texts.groupBy("doc").agg(max_by("text", text_rank()).alias("text"))
    distinct = written(build_shingle_sets(texts, width).toDF("set_id", "shingles"))
    sets = written(
        _sort_shingles_by_frequency(distinct).filter(
            _has_shared_prefix(F.size("shingles"), least)
        )
    )
    return PrefixIndex(
        least, sizes, members, sets, written(_build_prefix_postings(sets, least))
    )


def find_similar_pairs(index: PrefixIndex) -> DataFrame:
    """Every link between different sets: their `set_id`s `a` and `b`, a < b, and `jaccard`.

    Copies are not expanded; `index.members` lists them. Where thousands of texts all resemble each
    other this has millions of rows, which `similarity_groups` avoids.
    """
    ungrouped = index.postings.withColumns(
        {"group": col("set_id"), "large": lit(False)}
    )
    return _verified(
        written(_generate_candidate_pairs(ungrouped, index.threshold)), index
    )


def find_near_duplicate_groups(index: PrefixIndex) -> DataFrame:
    """Per document: `doc_id`, `n_shingles`, and the least id that links lead to, `component_id`.

    The components are those of all links, but pairs that are connected already are not verified.
    Each set is first tried against one central set per prefix shingle, which joins up a family of
    near copies with a linear number of pairs. The full join then runs between the groups found.
    """
    tried = written(_generate_star_candidates(index.postings, index.threshold))
    first_links = written(_verified(tried, index))
    found = components(first_links).toDF("set_id", "group")
    large = found.groupBy("group").agg((count("*") >= _LARGE_GROUP_SIZE).alias("large"))
    grouped = index.postings.join(
        lookup_join(found, large, ["group"]), "set_id", "left"
    ).withColumns(
        {"group": coalesce("group", "set_id"), "large": coalesce("large", lit(False))}
    )
    untried = _generate_candidate_pairs(written(grouped), index.threshold).join(
        tried, ["a", "b"], "left_anti"
    )
    labels = components(first_links.union(written(_verified(written(untried), index))))

    labelled = lookup_join(
        index.members, labels.toDF("set_id", "component"), ["set_id"]
    )
    return index.sizes.join(labelled, "doc", "left").select(
        doc_key_to_id("doc").alias("doc_id"),
        col("size").alias("n_shingles"),
        doc_key_to_id(coalesce("component", "set_id", "doc")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WIDTH, threshold: float = JACCARD_THRESHOLD
) -> DataFrame:
    """One row of `docs`, with all its columns, per group of linked documents: the least id's."""
    groups = find_near_duplicate_groups(build_index(docs, width, threshold))
    leaders = groups.filter("doc_id <=> component_id").select(doc_key().alias("doc"))
    rows = docs.select(doc_key(), text_rank(), row_as_struct(docs)).toDF(
        "doc", "rank", "row"
    )
    kept = rows.join(leaders, "doc", "left_semi").groupBy("doc")
    return kept.agg(max_by("row", "rank").alias("row")).select("row.*")


def _has_shared_prefix(shared: Column, least: Fraction) -> Column:
    """Whether a set's prefix reaches beyond the shingles that it alone has, which come first."""
    size = col("size")
    return (size > 0) & (
        shared.cast("long") * least.denominator >= size * least.numerator
    )


def _sort_shingles_by_frequency(sets: DataFrame) -> DataFrame:
    size = F.size("shingles").cast("long").alias("size")
    rows = sets.select("set_id", size, "shingles").select(
        "set_id", "size", explode("shingles").alias("shingle")
    )
    frequencies = rows.groupBy("shingle").count().filter(col("count") > 1)
    ordered = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    shared = lookup_join(rows, frequencies, ["shingle"], "inner")
    return shared.groupBy("set_id", "size").agg(ordered.alias("shingles"))


def _build_prefix_postings(sets: DataFrame, least: Fraction) -> DataFrame:
    """Each prefix shingle with its `position` and, per class, the parity of the shingles after."""

    def post(batches: Batches) -> Batches:
        for batch in batches:
            lengths = pc.list_value_length(batch["shingles"]).cast(pa.int64())
            for rows in blocks.split_block_ranges(pc.multiply(lengths, 8)):
                yield _build_block_postings(batch[rows], least)

    names = ("set_id", "size", "position", "shingle", *_PARITY_COLUMNS)
    return blocks.map_batches(sets, post, ", ".join(f"{name} long" for name in names))


def _build_block_postings(sets: pa.RecordBatch, least: Fraction) -> pa.RecordBatch:
    sizes = sets["size"].to_numpy()
    shingles = sets["shingles"].flatten().to_numpy()
    offsets = blocks.lengths_to_offsets(
        pc.list_value_length(sets["shingles"]).to_numpy()
    )
    least_overlap = -(-sizes * least.numerator // least.denominator)
    lengths = np.diff(offsets) - least_overlap + 1
    rows = np.repeat(np.arange(len(sizes)), lengths)
    places = blocks.concat_ranges(offsets[:-1], lengths)
    ends = offsets[1:][rows]
    columns = {
        "set_id": sets["set_id"].to_numpy()[rows],
        "size": sizes[rows],
        "position": sizes[rows] - (ends - places),
        "shingle": shingles[places],
    }
    for word, name in enumerate(_PARITY_COLUMNS):
        bits = np.where(
            (shingles >> 6) % len(_PARITY_COLUMNS) == word, 1 << (shingles & 63), 0
        )
        running = np.bitwise_xor.accumulate(bits)
        columns[name] = running[places] ^ running[ends - 1]
    return pa.record_batch(columns)


def _passes_candidate_filters(least: Fraction, *, suffixes: bool = True) -> Column:
    """Whether postings `x` and `y` allow a link, if theirs is the first shingle the sets share."""
    x, y = col("x"), col("y")
    sizes = x["size"] + y["size"]

    def suffices(twice_overlap: Column) -> Column:
        return (
            twice_overlap * (least.numerator + least.denominator)
            >= 2 * least.numerator * sizes
        )

    length = suffices(2 * F.least(x["size"], y["size"]))
    positional = suffices(
        2 * F.least(x["size"] - x["position"], y["size"] - y["position"])
    )
    if not suffixes:
        return length & positional
    # A class with an odd number of shingles in one suffix and an even one in the other differs.
    differing = sum(bit_count(x[name].bitwiseXOR(y[name])) for name in _PARITY_COLUMNS)
    return (
        length
        & positional
        & suffices(sizes - x["position"] - y["position"] - differing)
    )


def _posting_struct(name: str, postings: DataFrame) -> Column:
    return struct(
        *(column for column in postings.columns if column != "shingle")
    ).alias(name)


def _distinct_pairs(matches: DataFrame) -> DataFrame:
    ends = ["x.set_id", "y.set_id"]
    return matches.select(
        F.least(*ends).alias("a"), greatest(*ends).alias("b")
    ).distinct()


def _generate_star_candidates(postings: DataFrame, least: Fraction) -> DataFrame:
    """Pair each set with the one in which a prefix shingle comes earliest: the least edited."""
    earliest = struct(col("position") / col("size"), "set_id")
    centres = postings.groupBy("shingle").agg(
        min_by(_posting_struct("y", postings), earliest).alias("y")
    )
    probes = postings.select("shingle", _posting_struct("x", postings))
    matches = lookup_join(probes, centres, ["shingle"], "inner").filter(
        "x.set_id != y.set_id"
    )
    return _distinct_pairs(matches.filter(_passes_candidate_filters(least)))


def _generate_candidate_pairs(postings: DataFrame, least: Fraction) -> DataFrame:
    """The pairs from different groups that share a prefix shingle and pass all filters.

    The smaller set of a pair needs a shorter prefix, and only that is indexed. A probe first meets
    one summary per tile, so that it skips its own group and all hopeless tiles unseen.
    """
    remaining = (col("size") - col("position")) * (least.numerator + least.denominator)
    owner = when(col("large"), col("group"))
    tile = struct(
        "shingle",
        "size",
        owner.alias("owner"),
        pmod(xxhash64("set_id"), lit(_NUM_TILES)),
    )
    indexed = postings.filter(remaining >= 2 * least.numerator * col("size")).select(
        tile.alias("tile"), _posting_struct("y", postings)
    )
    summaries = (
        indexed.groupBy("tile")
        .agg(F.min("y.position").alias("position"))
        .select("tile.shingle", "tile", struct("tile.size", "position").alias("y"))
    )
    probes = (
        lookup_join(
            postings.select("shingle", _posting_struct("x", postings)),
            summaries,
            ["shingle"],
            "inner",
        )
        .filter("y.size <= x.size AND NOT tile.owner <=> x.group")
        .filter(_passes_candidate_filters(least, suffixes=False))
        .select("tile", "x")
    )
    matches = probes.join(indexed, "tile").filter(
        "x.group != y.group AND (y.size, y.set_id) < (x.size, x.set_id)"
    )
    return _distinct_pairs(matches.filter(_passes_candidate_filters(least)))


def _verified(pairs: DataFrame, index: PrefixIndex) -> DataFrame:
    joined = pairs
    for end in "ab":
        sets = index.sets.toDF(end, f"size_{end}", f"shingles_{end}")
        joined = lookup_join(
            joined, prefilter_by_keys(sets, pairs, end), [end], "inner"
        )
    # As a generator's output the overlap is computed once, not again for the filter.
    common = F.size(array_intersect("shingles_a", "shingles_b")).cast("long")
    measured = joined.select(
        "a", "b", "size_a", "size_b", explode(array(common)).alias("both")
    )
    both = col("both")
    either = col("size_a") + col("size_b") - col("both")
    linked = both * index.threshold.denominator >= either * index.threshold.numerator
    return measured.filter(linked).select("a", "b", (both / either).alias("jaccard"))
