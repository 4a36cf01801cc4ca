"""Queries over population lookups and the population table."""

from pyspark.sql import DataFrame, SparkSession

from slabledger.jobs import population as jobs
from slabledger.jobs.searches import plan_population_requests
from slabledger.jobs.validation import validate_population
from slabledger.operators.ordering import with_row_number
from slabledger.plans import identities, lookups, population
from slabledger.plans import population_reports as reports
from slabledger.sources.dataset import Dataset
from slabledger.sources.feeds import POPULATION_RESPONSES, SEARCH_LIST, SEARCH_PAGES
from slabledger.sources.tables import POPULATION, SALES

_GRADE_COLUMNS = [
    "requested_id",
    "gemrate_id",
    "search_query",
    "grading_company",
    "grade_type",
    "grade_value",
    "grade_count",
    "entry_pos",
    "grade_key",
]


def population_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the population table and return one row per sold card, grader and grade."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.trial_warehouse(SALES, POPULATION)
    jobs.refresh_population(
        spark, dataset.location(POPULATION_RESPONSES), warehouse.root
    )
    return warehouse.read(POPULATION).select(*_GRADE_COLUMNS)


def population_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows a resumed load inserts for sold cards missing from the population table."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.trial_warehouse(SALES, POPULATION)
    jobs.resume_population(
        spark, dataset.location(POPULATION_RESPONSES), warehouse.root, "resume"
    )
    return warehouse.written_by(POPULATION, "resume").select(*_GRADE_COLUMNS)


def sales_then_population_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full load, then a population refresh, and summarize sales and population per card."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.trial_warehouse(SALES, POPULATION)
    input_paths = map(
        dataset.location, (SEARCH_LIST, SEARCH_PAGES, POPULATION_RESPONSES)
    )
    jobs.load_sales_and_population(spark, *input_paths, warehouse.root)
    return reports.build_card_summary(warehouse.read(SALES), warehouse.read(POPULATION))


def population_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the final counters of a population refresh without writing any rows."""
    dataset = Dataset(spark, folder)
    loadable_cards = lookups.get_loadable_cards(dataset.read(POPULATION_RESPONSES))
    return population.compute_refresh_counters(
        population.get_sold_cards(dataset.read(SALES)), loadable_cards
    )


def card_search_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct (sold card, search) pairs for population lookups, with row numbers."""
    pairs = population.get_card_search_pairs(Dataset(spark, folder).read(SALES))
    return with_row_number(pairs, [], ["card", "search_query"], "pair_no")


def population_request_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return sold cards that still need a population lookup, with sale and attempt counts."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.trial_warehouse(SALES, POPULATION)
    return plan_population_requests(
        spark, dataset.location(POPULATION_RESPONSES), warehouse.root
    )


def population_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count sold cards per search whose population is stored, loadable or still needs a lookup."""
    input_dfs = map(
        Dataset(spark, folder).read, (SALES, POPULATION, POPULATION_RESPONSES)
    )
    return reports.compute_lookup_coverage(*input_dfs)


def population_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per parseable response and grader."""
    return reports.parse_entries(Dataset(spark, folder).read(POPULATION_RESPONSES))


def population_grade_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full history of fetched grade counts with their raw grade keys."""
    return reports.build_grade_history(
        Dataset(spark, folder).read(POPULATION_RESPONSES)
    )


def grade_key_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return each (grader, grade key) pair in the source and the grade it maps to."""
    return reports.build_grade_key_catalog(
        Dataset(spark, folder).read(POPULATION_RESPONSES)
    )


def population_insert_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count the grade rows and graded copies per card that are inserted or dropped as duplicates."""
    return reports.compute_insert_stats(
        Dataset(spark, folder).read(POPULATION_RESPONSES)
    )


def population_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return quarantined lookups: unparseable responses, missing grades and invalid counts."""
    dataset = Dataset(spark, folder)
    responses_path = dataset.location(POPULATION_RESPONSES)
    return validate_population(
        spark, responses_path, dataset.trial_warehouse().root
    ).drop("run_id", "raw")


def population_total_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find grader entries whose reported total differs from the sum of their grade counts."""
    return reports.find_total_mismatches(
        Dataset(spark, folder).read(POPULATION_RESPONSES)
    )


def population_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Diff stored grade counts against the latest lookups to find added, removed or changed ones."""
    dataset = Dataset(spark, folder)
    return reports.find_count_changes(
        dataset.read(POPULATION), dataset.read(POPULATION_RESPONSES)
    )


def population_id_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the final ID of each card that the population source redirects to another ID."""
    return identities.resolve_redirects(
        Dataset(spark, folder).read(POPULATION_RESPONSES)
    )


def card_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the four card ID types into connected components, linking IDs that share a sale."""
    return identities.cluster_identifiers(Dataset(spark, folder).read(SALES))
