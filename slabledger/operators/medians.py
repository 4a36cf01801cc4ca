"""Exact median prices for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor

from slabledger.operators.keys import lookup_join

# At this width, decimal(10,2) allows at most 100,000 prices per band and 100,000 positive bands.
_BAND_WIDTH = 1000


def median_prices(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's `sale_count` and decimal `median_price` from a non-null `price` column.

    Spark's exact percentile holds all of a group's distinct values in one task. This instead counts
    rows per price band to find the band containing the median, then counts per price within that
    band only. Both windows run over aggregated counts, so their size is bounded by the price type.
    """
    band_keys = [*keys, "_band"]
    price_counts_df = (
        df.withColumn("_band", floor(col("price") / _BAND_WIDTH))
        .groupBy(*band_keys, "price")
        .agg(count("*").alias("_rows"))
    )
    group_window = Window.partitionBy(*keys)
    median_bands_df = (
        price_counts_df.groupBy(*band_keys)
        .agg(F.sum("_rows").alias("_rows"))
        .withColumns(
            {
                "sale_count": F.sum("_rows").over(group_window),
                "_before": F.sum("_rows").over(group_window.orderBy("_band"))
                - col("_rows"),
            }
        )
        .filter(_contains_median())
        .drop("_rows")
    )
    offset_in_band = F.sum("_rows").over(
        Window.partitionBy(*band_keys).orderBy("price")
    ) - col("_rows")
    return (
        lookup_join(price_counts_df, median_bands_df, band_keys, "inner")
        .withColumn("_before", col("_before") + offset_in_band)
        .filter(_contains_median())
        .groupBy(*keys, "sale_count")
        .agg(avg("price").alias("median_price"))
    )


def _contains_median() -> Column:
    """Check whether the `_rows` positions after offset `_before` include a median position."""
    offset = col("_before")
    total_count = col("sale_count")
    return (2 * offset <= total_count) & (2 * (offset + col("_rows")) >= total_count)
