"""Jobs that train models on sales before a cutoff date and evaluate them on the remaining sales."""

from pyspark.sql import DataFrame, SparkSession

from slabledger.models import card_matcher, sale_prices
from slabledger.sources import tables
from slabledger.sources.warehouse import Warehouse, new_run_id


def train_price_model(spark: SparkSession, cutoff: str, output: str) -> DataFrame:
    """Fit and save the price model; return the test-set errors of the model and a baseline."""
    warehouse = Warehouse(spark, output)
    train_df, test_df = sale_prices.split(warehouse.read(tables.SALES), cutoff)
    with warehouse.run(new_run_id("price-model")) as run:
        model = run.replace(tables.PRICE_MODEL, sale_prices.fit(train_df))
        predictions = run.replace(
            tables.PRICE_PREDICTIONS, sale_prices.predict(model, test_df)
        )
        return run.replace(
            tables.PRICE_MODEL_ERRORS, sale_prices.errors(predictions, train_df)
        )


def predict_prices(spark: SparkSession, since: str, output: str) -> DataFrame:
    """Predict prices for sales on or after a given date, using the saved model."""
    warehouse = Warehouse(spark, output)
    _, scoring_df = sale_prices.split(warehouse.read(tables.SALES), since)
    predictions = sale_prices.predict(warehouse.read(tables.PRICE_MODEL), scoring_df)
    with warehouse.run(new_run_id("predict-prices")) as run:
        return run.replace(tables.PRICE_PREDICTIONS, predictions)


def suggest_cards(spark: SparkSession, cutoff: str, output: str) -> DataFrame:
    """Suggest catalogue cards for unverified and held-out sales by title; return the accuracy."""
    warehouse = Warehouse(spark, output)
    titled_sales = card_matcher.prepare_titled_sales(
        warehouse.read(tables.SALES), cutoff
    )
    with warehouse.run(new_run_id("suggest-cards")) as run:
        suggestions = run.replace(
            tables.CARD_SUGGESTIONS, card_matcher.suggest_card_ids(titled_sales)
        )
        accuracy = card_matcher.accuracy(suggestions, titled_sales)
        return run.replace(tables.CARD_SUGGESTION_ACCURACY, accuracy)
