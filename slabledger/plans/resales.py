"""Resale analysis for graded copies (slabs) that sold more than once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff

from slabledger.operators.ordering import with_previous_row
from slabledger.plans.prices import filter_priced_sales
from slabledger.schemas import DATE

SLAB_KEY = ["company", "slab_serial"]


def pair_consecutive_sales(sales: DataFrame) -> DataFrame:
    """Return each resale of a slab with the prior sale's item id, day and price in `previous`."""
    slab_sales = (
        filter_priced_sales(sales)
        .filter(col("sold_at").isNotNull())
        .filter((col("slab_serial") != "") & (col("grading_company") != ""))
        .select(
            *SLAB_KEY,
            "sold_at",
            "item_id",
            "price",
            col("sold_at").cast(DATE).alias("day"),
        )
    )
    paired = with_previous_row(
        slab_sales, SLAB_KEY, ["sold_at", "item_id"], ["item_id", "day", "price"]
    )
    return paired.filter(col("previous").isNotNull())


def compute_resale_returns(sales: DataFrame) -> DataFrame:
    """Compute the holding period and the seller's gain for each slab resale."""
    return pair_consecutive_sales(sales).select(
        "item_id",
        *SLAB_KEY,
        col("previous.item_id").alias("previous_item_id"),
        datediff("day", "previous.day").alias("days_held"),
        "price",
        (col("price") - col("previous.price")).alias("gain"),
    )
