"""Card price guides, trends, outliers and turnover. Price metrics use only positive prices."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lag,
    lit,
    lower,
    percentile_approx,
    row_number,
    struct,
    trunc,
    unix_date,
    when,
)

from slabledger.functions.aggregates import sum_if
from slabledger.functions.grades import normalize_grader
from slabledger.operators.keys import lookup_join
from slabledger.operators.medians import median_prices
from slabledger.schemas import AMOUNT

# Grouping key for comparable sales: same catalogue card, grader and grade.
CARD_GRADE_KEY = ["card_id", "company", "condition_numeric"]

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# Bounds a quantile's rank error to 1/2,000 of the group size.
_QUANTILE_ACCURACY = 2_000
# This sketch size keeps the error in a seller's estimated count below 0.04% of all sales.
_MAX_TRACKED_SELLERS = 10_000
# A single task merges a group's sketches, so cap their number instead of building one per input
# split, of which there could be a million.
_MAX_SKETCH_TASKS = 4_096


def filter_priced_sales(sales: DataFrame) -> DataFrame:
    """Keep sales with a positive price and add the normalized grader name as `company`."""
    company = normalize_grader(col("grading_company"))
    return sales.filter(col("price") > 0).withColumn("company", company)


def filter_catalogued_sales(sales: DataFrame) -> DataFrame:
    """Apply `filter_priced_sales` and keep only sales with a catalogue `card_id`."""
    return filter_priced_sales(sales).filter(col("card_id") != "")


def build_price_guide(sales: DataFrame) -> DataFrame:
    """Compute the min, max, mean, exact median and latest price per card, grader and grade."""
    catalogued_sales = filter_catalogued_sales(sales)
    summary = catalogued_sales.groupBy(*CARD_GRADE_KEY).agg(
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        (F.sum("price").cast("double") / count("*")).alias("mean_price"),
        F.max(struct("sold_at", "item_id", "price")).alias("last"),
    )
    return lookup_join(
        summary, median_prices(catalogued_sales, CARD_GRADE_KEY), CARD_GRADE_KEY
    ).select(
        *CARD_GRADE_KEY,
        "sale_count",
        "min_price",
        "max_price",
        "mean_price",
        col("median_price").cast("double"),
        col("last.price").alias("last_price"),
        col("last.sold_at").alias("last_sold_at"),
    )


def compute_monthly_trend(sales: DataFrame) -> DataFrame:
    """Compare each monthly median per card, grader and grade to the previous month with sales."""
    dated_sales = (
        filter_catalogued_sales(sales)
        .filter(col("date_normal").isNotNull())
        .withColumn("sale_month", trunc("date_normal", "month"))
    )
    month_window = Window.partitionBy(*CARD_GRADE_KEY).orderBy("sale_month")
    median = col("median_price").cast("double")
    return median_prices(dated_sales, [*CARD_GRADE_KEY, "sale_month"]).withColumns(
        {
            "median_price": median,
            "previous_month": lag("sale_month").over(month_window),
            "price_ratio": median / lag(median).over(month_window),
        }
    )


def find_price_outliers(
    sales: DataFrame, factor: int = 5, min_sales: int = 5
) -> DataFrame:
    """Find sales more than `factor` times above or below their card, grader and grade's median.

    Groups with fewer than `min_sales` sales are skipped.
    """
    catalogued_sales = filter_catalogued_sales(sales).select(
        "item_id", "price", *CARD_GRADE_KEY
    )
    medians = median_prices(catalogued_sales, CARD_GRADE_KEY).filter(
        col("sale_count") >= min_sales
    )
    price = col("price")
    median = col("median_price")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        lookup_join(catalogued_sales, medians, CARD_GRADE_KEY, "inner")
        .withColumn("direction", direction)
        .filter(col("direction").isNotNull())
        .select(
            "item_id",
            "card_id",
            "price",
            median.cast("double"),
            "sale_count",
            "direction",
        )
    )


def compute_price_quantiles(sales: DataFrame) -> DataFrame:
    """Compute approximate price `QUANTILES` for each grader and grade."""
    quantiles = percentile_approx("price", list(QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        filter_priced_sales(sales)
        .coalesce(_MAX_SKETCH_TASKS)
        .groupBy("company", "condition_numeric")
        .agg(
            count("*").alias("sale_count"),
            *[
                quantiles[position].alias(name)
                for position, name in enumerate(QUANTILES)
            ],
        )
    )


def get_top_sales(sales: DataFrame, per_search: int = 10) -> DataFrame:
    """Return the highest-priced sales for each search.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most
    `per_search` rows for even the broadest search.
    """
    price_window = Window.partitionBy("search_query").orderBy(
        col("price").desc(), col("sold_at").desc_nulls_last(), "item_id"
    )
    rank = row_number().over(price_window).alias("price_rank")
    return (
        filter_priced_sales(sales)
        .select("search_query", rank, "item_id", "price", "sold_at", "title")
        .filter(col("price_rank") <= per_search)
    )


def find_frequent_sellers(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Find sellers (lowercased) that account for at least `share` of the sales with a seller.

    Uses a single-pass frequent-items sketch, with no shuffle by seller. The threshold is 75% of
    `share` so that the sketch's estimation error causes no false negatives.
    """
    threshold = 0.75 * share
    top_sellers = expr(
        f"approx_top_k(lower(seller), {math.ceil(1 / threshold)}, {_MAX_TRACKED_SELLERS})"
    )
    return (
        sales.filter(col("seller") != "")
        .coalesce(_MAX_SKETCH_TASKS)
        .agg(count("*").alias("sales"), top_sellers.alias("top"))
        .select("sales", inline("top").alias("seller", "sale_estimate"))
        .filter(col("sale_estimate") >= threshold * col("sales"))
        .drop("sales")
    )


def compute_platform_volume(sales: DataFrame) -> DataFrame:
    """Compute daily sale counts and turnover per platform, with a rolling 7-day turnover."""
    rolling_window = (
        Window.partitionBy("platform")
        .orderBy(unix_date("date_normal"))
        .rangeBetween(-6, 0)
    )
    return (
        sales.filter(col("date_normal").isNotNull())
        .groupBy(coalesce(lower("platform"), lit("")).alias("platform"), "date_normal")
        .agg(
            count("*").alias("sale_count"),
            count_if("verified").alias("verified_count"),
            sum_if(col("price") > 0, "price").cast(AMOUNT).alias("turnover"),
        )
        .withColumn("turnover_7d", F.sum("turnover").over(rolling_window))
    )
