"""Evaluate the models on held-out sales and check for target leakage."""

import math
import statistics
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, upper, when

from slabledger.jobs import models as jobs
from slabledger.models import card_matcher, price_index, sale_prices
from slabledger.queries import market, market_sql
from slabledger.sources import tables
from slabledger.sources.dataset import Dataset
from tests.support import assert_same_rows, collect_sorted_rows, run_reference_sql

CUTOFF = market.TRAINING_CUTOFF


@pytest.fixture
def warehouse(spark, sample_folder):
    return Dataset(spark, sample_folder).trial_warehouse(tables.SALES)


def test_price_model_halves_median_baseline_error(spark, warehouse, sample_folder):
    report = jobs.train_price_model(spark, CUTOFF, warehouse.root).first()
    predictions = warehouse.read(tables.PRICE_PREDICTIONS).collect()

    training_clause = f"FROM stored_sales WHERE price > 0 AND date_normal < '{CUTOFF}'"
    ((median,),) = run_reference_sql(
        f"SELECT median(price::DOUBLE) {training_clause}", sample_folder
    )
    model_error = statistics.mean(
        abs(math.log(predicted / float(price))) for _, price, predicted in predictions
    )
    baseline_error = statistics.mean(
        abs(math.log(median / float(row.price))) for row in predictions
    )
    assert (report.model_error, report.baseline_error) == pytest.approx(
        (model_error, baseline_error)
    )
    assert model_error < 0.5 * baseline_error
    assert_same_rows(
        jobs.predict_prices(spark, CUTOFF, warehouse.root).collect(), predictions
    )

    _, holdout_df = sale_prices.split(warehouse.read(tables.SALES), CUTOFF)
    masked_df = holdout_df.withColumns({"price": lit(1), "list_price": lit(1)})
    masked_predictions_df = sale_prices.predict(
        warehouse.read(tables.PRICE_MODEL), masked_df
    ).drop("price")
    assert_same_rows(
        masked_predictions_df.collect(),
        [(item_id, predicted) for item_id, _, predicted in predictions],
    )


def test_every_holdout_sale_gets_finite_prediction(spark, odd_folder):
    predictions = market.sale_price_model(spark, odd_folder).collect()
    holdout_sql = f"SELECT item_id, price FROM stored_sales WHERE price > 0 AND date_normal >= '{CUTOFF}'"
    assert_same_rows(
        [row[:2] for row in predictions], run_reference_sql(holdout_sql, odd_folder)
    )
    assert all(0 < row.predicted_price < math.inf for row in predictions)


def test_predictions_are_null_without_training_data(spark, odd_folder):
    training_df, holdout_df = sale_prices.split(
        Dataset(spark, odd_folder).read(tables.SALES), "1990-01-01"
    )
    predictions_df = sale_prices.predict(sale_prices.fit(training_df), holdout_df)
    assert (
        collect_sorted_rows(predictions_df, "predicted_price")
        == [(None,)] * holdout_df.count()
    )


def test_card_matcher_is_accurate_and_case_insensitive(spark, warehouse):
    report = jobs.suggest_cards(spark, CUTOFF, warehouse.root).first()
    suggestions_df = warehouse.read(tables.CARD_SUGGESTIONS)
    titles_df = card_matcher.prepare_titled_sales(warehouse.read(tables.SALES), CUTOFF)
    training_card_ids = {row.card_id for row in titles_df.filter("training").collect()}

    rows = suggestions_df.collect()
    is_correct = [
        row.card_id == row.suggested_card_id
        for row in rows
        if row.card_id in training_card_ids
    ]
    assert (
        report.accuracy == pytest.approx(statistics.mean(is_correct))
        and report.accuracy > 0.85
    )
    assert {row.suggested_card_id for row in rows} <= training_card_ids | {None}

    is_training = col("training")
    masked_columns = {
        "card_id": when(is_training, col("card_id")),
        "title": when(is_training, col("title")).otherwise(upper("title")),
    }
    masked_suggestions_df = card_matcher.suggest_card_ids(
        titles_df.withColumns(masked_columns)
    )
    assert collect_sorted_rows(
        masked_suggestions_df.drop("card_id")
    ) == collect_sorted_rows(suggestions_df.drop("card_id"))


def test_card_matcher_returns_row_for_every_titled_non_training_sale(spark, odd_folder):
    non_training_sql = f"""SELECT item_id, card_id FROM stored_sales WHERE title <> ''
        AND (date_normal < '{CUTOFF}' AND trim(card_id) <> '') IS NOT TRUE"""
    suggestions_df = market.title_card_match(spark, odd_folder).select(
        "item_id", "card_id"
    )
    assert_same_rows(
        suggestions_df.collect(), run_reference_sql(non_training_sql, odd_folder)
    )


def test_price_index_matches_least_squares_on_individual_pairs(spark, folder):
    pairs = run_reference_sql(
        f"""SELECT date_trunc('month', b.sold_at)::DATE AS earlier,
                   date_trunc('month', a.sold_at)::DATE AS later, ln(a.price / b.price)
            FROM ({market_sql.RESALES}) r JOIN stored_sales a USING (item_id)
            JOIN stored_sales b ON b.item_id = r.previous_item_id WHERE earlier <> later""",
        folder,
    )
    months = sorted({month for pair in pairs for month in pair[:2]})
    design_matrix = np.array(
        [[(m == pair[1]) - (m == pair[0]) for m in months] for pair in pairs]
    )
    log_levels = np.linalg.lstsq(design_matrix[:, 1:], [pair[2] for pair in pairs])[0]
    index = (100 * np.exp([0, *log_levels])).tolist()
    expected = zip(
        months, np.abs(design_matrix).sum(axis=0).tolist(), index, strict=True
    )
    assert_same_rows(market.repeat_sales_index(spark, folder).collect(), expected)


def test_price_index_excludes_disconnected_months(spark):
    rows = [
        ("a", 1, 10),
        ("a", 4, 20),
        ("b", 2, 30),
        ("b", 4, 15),
        ("c", 3, 1),
        ("c", 5, 9),
    ]
    sales_df = spark.createDataFrame(
        [
            (f"{s}{m}", "psa", s, datetime(2024, m, 9), Decimal(price))
            for s, m, price in rows
        ],
        "item_id string, grading_company string, slab_serial string, sold_at timestamp_ntz, "
        "price decimal(10,2)",
    )
    expected = [
        (date(2024, 1, 1), 1, 100.0),
        (date(2024, 2, 1), 1, 400.0),
        (date(2024, 4, 1), 2, 200.0),
    ]
    assert_same_rows(price_index.repeat_sales_index(sales_df).collect(), expected)
    assert price_index.repeat_sales_index(sales_df.limit(1)).count() == 0
