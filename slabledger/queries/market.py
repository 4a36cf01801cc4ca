"""Market analytics queries over the sales and population tables."""

from pyspark.sql import DataFrame, SparkSession

from slabledger.jobs import models
from slabledger.models import price_index
from slabledger.plans import prices, resales, scarcity
from slabledger.sources.dataset import Dataset
from slabledger.sources.tables import (
    CARD_SUGGESTIONS,
    POPULATION,
    PRICE_PREDICTIONS,
    SALES,
)

# Models are trained on sales before this date and tested on the rest.
TRAINING_CUTOFF = "2024-11-01"


def card_grade_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the min, max, mean, median and latest price per card, grader and grade."""
    return prices.build_price_guide(Dataset(spark, folder).read(SALES))


def card_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly median price and its change over time per card, grader and grade."""
    return prices.compute_monthly_trend(Dataset(spark, folder).read(SALES))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find sales priced far from their card and grade's median, e.g. lots or mislabelled items."""
    return prices.find_price_outliers(Dataset(spark, folder).read(SALES))


def top_sales_per_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest-priced sales per search."""
    return prices.get_top_sales(Dataset(spark, folder).read(SALES))


def platform_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sale counts, turnover and rolling seven-day turnover per marketplace."""
    return prices.compute_platform_volume(Dataset(spark, folder).read(SALES))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate price quantiles per grader and grade."""
    return prices.compute_price_quantiles(Dataset(spark, folder).read(SALES))


def approx_frequent_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return sellers that account for at least 1% of all sales, with approximate sale counts."""
    return prices.find_frequent_sellers(Dataset(spark, folder).read(SALES))


def slab_resales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the holding period and gain between consecutive sales of each graded copy."""
    return resales.compute_resale_returns(Dataset(spark, folder).read(SALES))


def repeat_sales_index(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a monthly market price index to the graded copies that sold more than once."""
    return price_index.repeat_sales_index(Dataset(spark, folder).read(SALES))


def sales_with_population(spark: SparkSession, folder: str) -> DataFrame:
    """Return each graded sale with the population counts at and above its grade."""
    dataset = Dataset(spark, folder)
    return scarcity.compute_sale_scarcity(dataset.read(SALES), dataset.read(POPULATION))


def card_market_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total value of each card's graded copies at the latest price for each grade."""
    dataset = Dataset(spark, folder)
    return scarcity.compute_market_values(dataset.read(SALES), dataset.read(POPULATION))


def population_by_set(spark: SparkSession, folder: str) -> DataFrame:
    """Return graded copies and gem share per set, rolled up to year, category and grand total."""
    return scarcity.build_set_rollup(Dataset(spark, folder).read(POPULATION))


def sale_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on pre-cutoff sales and predict later sale prices from card, grade and date."""
    warehouse = Dataset(spark, folder).trial_warehouse(SALES)
    models.train_price_model(spark, TRAINING_CUTOFF, warehouse.root)
    return warehouse.read(PRICE_PREDICTIONS)


def title_card_match(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a catalogue card for each unverified or post-cutoff sale, using only its title."""
    warehouse = Dataset(spark, folder).trial_warehouse(SALES)
    models.suggest_cards(spark, TRAINING_CUTOFF, warehouse.root)
    return warehouse.read(CARD_SUGGESTIONS)
