"""A sale price model: ln(price) = card level (intercept) + grade premium + time trend.

There are too many cards for a single coefficient vector, so the model is fitted in two steps. The
premium and trend are estimated by least squares on within-card differences (the fixed-effects
estimator), which only needs per-card sums. Each level is then the median residual. Levels are
fitted for several id columns, because many sales have no catalogue id but do have another id.

The model is a table of `term`, `key` and `value`. Rows with a null key hold the coefficients.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    inline,
    least,
    lit,
    log,
    map_from_arrays,
    min_by,
    percentile,
    struct,
    trim,
    unix_date,
    when,
)

from slabledger.functions.grades import is_valid_card_id
from slabledger.operators.keys import lookup_join
from slabledger.operators.medians import median_prices
from slabledger.plans.prices import filter_priced_sales
from slabledger.schemas import DATE

# Columns to fit levels for, in order of precedence. A sale uses the first level found in the model.
LEVEL_COLUMNS = [
    "card_id",
    "universal_gem_rate_id",
    "psa_spec_id",
    "slab_serial",
    "search_query",
]
_OVERALL_LEVEL = "overall"

# Knots of the piecewise-linear grade premium; prices rise steeply toward grade 10.
_GRADE_KNOTS = [0, 7, 8, 9, 9.5]


def split(sales: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Split priced, dated sales into those before the `cutoff` date and those on or after it."""
    before_cutoff = col("date_normal") < lit(cutoff).cast(DATE)
    return filter_priced_sales(sales).filter(before_cutoff), filter_priced_sales(
        sales
    ).filter(~before_cutoff)


def fit(training_df: DataFrame) -> DataFrame:
    """Fit the model and return its parameter table."""
    coefficients = _fit_within_card_coefficients(training_df)
    # Rounding to 1% steps leaves a few thousand distinct values, which bounds the median's memory.
    residual = F.round(log("price") - _linear_adjustment(coefficients), 2)
    levels_df = (
        training_df.select(residual.alias("remainder"), inline(_level_keys()))
        .filter(col("key").isNotNull())
        .groupBy("term", "key", "remainder")
        .count()
        .groupBy("term", "key")
        .agg(percentile("remainder", 0.5, col("count")).alias("value"))
    )
    coefficient_map = map_from_arrays(
        lit(list(coefficients)), lit(list(coefficients.values()))
    )
    coefficients_df = training_df.sparkSession.tvf.explode(coefficient_map).toDF(
        "term", "value"
    )
    return levels_df.unionByName(coefficients_df, allowMissingColumns=True)


def predict(model: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each sale's `predicted_price`, which is null only if the training set was empty."""
    coefficients = dict(
        model.filter(col("key").isNull()).select("term", "value").collect()
    )
    candidates_df = sales.select(
        "item_id",
        "price",
        _linear_adjustment(coefficients).alias("adjustment"),
        inline(_level_keys()),
    )
    level = min_by("value", when(col("value").isNotNull(), col("precedence")))
    return (
        lookup_join(
            candidates_df.filter(col("key").isNotNull()), model, ["term", "key"]
        )
        .groupBy("item_id", "price")
        .agg(exp(level + F.min("adjustment")).alias("predicted_price"))
    )


def errors(predictions: DataFrame, training_df: DataFrame) -> DataFrame:
    """Compute the mean absolute log error of the predictions and of a training-median baseline."""
    median = median_prices(training_df, []).select("median_price").scalar()

    def mean_abs_log_error(prediction_col: str) -> Column:
        return avg(F.abs(log(prediction_col) - log("price")))

    return predictions.withColumn("median_price", median).agg(
        count("*").alias("predicted_sales"),
        mean_abs_log_error("predicted_price").alias("model_error"),
        mean_abs_log_error("median_price").alias("baseline_error"),
    )


def _build_features() -> dict[str, Column]:
    """Build the features, clamping grades and years so a typo cannot produce an extreme price."""
    raw_grade = col("condition_numeric").cast("double")
    grade = least(coalesce(raw_grade, lit(0.0)), lit(10.0))
    years = least(greatest(unix_date("date_normal") / 365.25 - 50, lit(-25)), lit(25))
    return {
        "ungraded": raw_grade.isNull().cast("double"),
        **{
            f"grade_above_{knot}": greatest(grade - knot, lit(0.0))
            for knot in _GRADE_KNOTS
        },
        "years_since_2020": years,
    }


def _linear_adjustment(coefficients: dict[str, float]) -> Column:
    return sum(
        feature * coefficients[name] for name, feature in _build_features().items()
    )


def _level_keys() -> Column:
    keys = {
        name: when(is_valid_card_id(trim(name)), col(name)) for name in LEVEL_COLUMNS
    }
    keys[_OVERALL_LEVEL] = lit("")
    return array(
        *[
            struct(
                lit(precedence).alias("precedence"),
                lit(term).alias("term"),
                key.alias("key"),
            )
            for precedence, (term, key) in enumerate(keys.items())
        ]
    )


def _fit_within_card_coefficients(training_df: DataFrame) -> dict[str, float]:
    """Solve the ridge normal equations using one small scatter matrix summed over all cards."""
    features = _build_features()
    columns = [*features.values(), log("price")]
    names = [f"x{i}" for i in range(len(columns))]
    column_pairs = list(combinations_with_replacement(sorted(names), 2))
    scatter_exprs = [
        f"sum({a} * {b}) - sum({a}) * sum({b}) / count(*) AS {a}{b}"
        for a, b in column_pairs
    ]
    sums = (
        training_df.filter(is_valid_card_id(trim("card_id")))
        .select("card_id", *columns)
        .toDF("card_id", *names)
        .groupBy("card_id")
        .agg(*map(expr, scatter_exprs))
        .agg(*[F.sum(a + b).alias(a + b) for a, b in column_pairs])
        .first()
    )
    scatter = np.array(
        [[sums[min(a, b) + max(a, b)] or 0.0 for b in names] for a in names]
    )
    solution = np.linalg.solve(
        scatter[:-1, :-1] + np.eye(len(features)), scatter[:-1, -1]
    )
    return dict(zip(features, solution.tolist(), strict=True))
