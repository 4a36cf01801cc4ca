"""Join sales with population data to compute scarcity and market value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    count_distinct,
    grouping_id,
    lit,
    max_by,
    signum,
    struct,
    try_divide,
)

from slabledger.functions.aggregates import total, sum_if
from slabledger.functions.grades import (
    GEM_TYPES,
    normalize_grader,
    is_valid_card_id,
    to_population_grade,
)
from slabledger.operators.keys import lookup_join
from slabledger.schemas import AMOUNT

_GRADE_JOIN_KEY = ["card", "company", "grade_value"]


def filter_graded_sales(sales: DataFrame) -> DataFrame:
    """Keep sales with a valid card id and a grade, adding `card`, `company` and `grade_value` join keys."""
    card = col("universal_gem_rate_id")
    grade = col("condition_numeric")
    company = normalize_grader(col("grading_company"))
    return sales.filter(is_valid_card_id(card) & grade.isNotNull()).withColumns(
        {
            "card": card,
            "company": company,
            "grade_value": to_population_grade(grade, company),
        }
    )


def count_copies_per_grade(population: DataFrame) -> DataFrame:
    """Return the number of `copies` for each card, company and grade value."""
    renamed = population.withColumnsRenamed(
        {"gemrate_id": "card", "grading_company": "company"}
    )
    return renamed.groupBy(*_GRADE_JOIN_KEY).agg(total("grade_count").alias("copies"))


def compute_sale_scarcity(sales: DataFrame, population: DataFrame) -> DataFrame:
    """For each graded sale, count its grader's copies at the same grade, at higher grades and in total."""
    # A decimal(3,1) has fewer than 2,000 distinct values, which bounds the collected array's size.
    grade_distributions = (
        count_copies_per_grade(population)
        .groupBy("card", "company")
        .agg(
            collect_list(struct("grade_value", "copies")).alias("ladder"),
            total("copies").alias("total_copies"),
        )
    )

    def count_copies_by_sign(sign: int) -> Column:
        """Count copies where signum(grade - sale grade) is `sign`; null without population data."""
        sale_grade = col("grade_value")
        matching_grades = F.filter(
            "ladder", lambda x: signum(x.grade_value - sale_grade) == sign
        )
        return aggregate(
            matching_grades, lit(0).cast("long"), lambda acc, x: acc + x.copies
        )

    return lookup_join(
        filter_graded_sales(sales), grade_distributions, ["card", "company"]
    ).select(
        "item_id",
        *_GRADE_JOIN_KEY,
        count_copies_by_sign(0).alias("same_grade"),
        count_copies_by_sign(1).alias("higher_grade"),
        "total_copies",
    )


def compute_market_values(sales: DataFrame, population: DataFrame) -> DataFrame:
    """Compute each card's total copies, priced copies and market value at the latest price per grade."""
    latest_prices = (
        filter_graded_sales(sales)
        .filter(col("price") > 0)
        .groupBy(*_GRADE_JOIN_KEY)
        .agg(max_by("price", struct("sold_at", "item_id")).alias("price"))
    )
    return (
        lookup_join(count_copies_per_grade(population), latest_prices, _GRADE_JOIN_KEY)
        .groupBy("card")
        .agg(
            total("copies").alias("total_copies"),
            sum_if(col("price").isNotNull(), "copies").alias("priced_copies"),
            total(col("copies") * col("price")).cast(AMOUNT).alias("market_value"),
        )
    )


def build_set_rollup(population: DataFrame) -> DataFrame:
    """Roll up cards, copies and gem share by set (`depth` 3), year (2), category (1) and overall (0)."""
    levels = ["category", "card_year", "set_name"]
    per_card = population.groupBy(*levels, "gemrate_id").agg(
        total("grade_count").alias("copies"),
        sum_if(col("grade_type").isin(GEM_TYPES), "grade_count").alias("gems"),
    )
    return (
        per_card.rollup(*levels)
        .agg(
            (len(levels) - bit_count(grouping_id())).alias("depth"),
            count_distinct("gemrate_id").alias("cards"),
            total("copies").alias("total_copies"),
            total("gems").alias("gem_copies"),
        )
        .select("depth", *levels, "cards", "total_copies", "gem_copies")
        .withColumn("gem_share", try_divide("gem_copies", "total_copies"))
    )
