"""Queries on fetched hits: parsing, validation and comparison with the stored sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slabledger.jobs.validation import validate_hits
from slabledger.plans import deliveries, hits, inserts
from slabledger.session import checkpoint_df
from slabledger.sources.dataset import Dataset
from slabledger.sources.feeds import FETCHED_HITS, WRITTEN_DATES
from slabledger.sources.tables import SALES


def hit_text_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the text columns of hits with an item id; missing fields become '' and nulls stay null."""
    return hits.extract_text_fields(Dataset(spark, folder).read(FETCHED_HITS))


def hit_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each hit's prices, score, bids and index; invalid values become null."""
    columns = ["price", "list_price", "hit_score", "bids", "hit_index"]
    return hits.parse_hits(Dataset(spark, folder).read(FETCHED_HITS), columns)


def hit_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each hit's wall-clock sale timestamp and sale date."""
    return hits.parse_hits(
        Dataset(spark, folder).read(FETCHED_HITS), ["sold_at", "date_normal"]
    )


def free_form_sale_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each hit's sale timestamp from a free-form date, with its precision and parsing method."""
    return hits.recover_sale_times(Dataset(spark, folder).read(FETCHED_HITS))


def written_sale_times(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each input date string into a sale timestamp, where possible, with its precision."""
    return hits.parse_date_texts(Dataset(spark, folder).read(WRITTEN_DATES))


def hit_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each hit's three boolean flags by truthiness, applying defaults so they are never null."""
    columns = ["is_ebay_listing", "scrape_success", "verified"]
    return hits.parse_hits(Dataset(spark, folder).read(FETCHED_HITS), columns)


def condition_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each hit's condition code, such as g8_5, and its numeric grade."""
    columns = ["condition_value", "condition_numeric"]
    return hits.parse_hits(Dataset(spark, folder).read(FETCHED_HITS), columns)


def hit_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the hits' fields and JSON types to detect schema drift in the source."""
    return hits.profile_fields(Dataset(spark, folder).read(FETCHED_HITS))


def hit_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Report hits that cannot be stored and values that would be cast to null."""
    dataset = Dataset(spark, folder)
    quarantined = validate_hits(
        spark, dataset.location(FETCHED_HITS), dataset.trial_warehouse().root
    )
    return quarantined.select(
        col("origin.record_id").alias("hit_id"), "reason", "item_id"
    )


def hit_insert_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count the hits per batch that a sales table load would insert, ignore and reject."""
    dataset = Dataset(spark, folder)
    candidates = checkpoint_df(
        deliveries.offers_in_hits(dataset.read(FETCHED_HITS)).drop("raw")
    )
    accepted = inserts.get_accepted_candidates(candidates, dataset.read(SALES))
    return inserts.insert_counters(candidates, accepted, ["batch_id"])


def hit_exists_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each hit's item is already stored, and under which search."""
    dataset = Dataset(spark, folder)
    return deliveries.exists_flags(dataset.read(FETCHED_HITS), dataset.read(SALES))


def item_id_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find item ids that would collide under a collation that ignores case and trailing spaces."""
    dataset = Dataset(spark, folder)
    return deliveries.case_variants(dataset.read(FETCHED_HITS), dataset.read(SALES))


def ignored_hit_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find source updates to price, card or title that insert-ignore discards."""
    dataset = Dataset(spark, folder)
    return deliveries.ignored_changes(dataset.read(FETCHED_HITS), dataset.read(SALES))


def approx_items_per_search(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct item count per search and for the whole feed."""
    return deliveries.estimated_items(Dataset(spark, folder).read(FETCHED_HITS))
