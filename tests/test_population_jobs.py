from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from slabledger.jobs import population as jobs
from slabledger.jobs.sales import insert_hits
from slabledger.session import overridden
from slabledger.sources.dataset import Dataset
from slabledger.sources.feeds import POPULATION_RESPONSES
from slabledger.sources.tables import POPULATION, POPULATION_QUARANTINE, SALES
from tests.landing import (
    delivery,
    write_landing_file,
    make_lookup_response,
    make_page_response,
    search,
)
from tests.support import collect_sorted_rows, stopping


@pytest.fixture
def three_cards_sold(spark, warehouse, tmp_path):
    hits = [
        delivery(n, {"itemId": c, "universalGemRateId": c}) for n, c in enumerate("xyz")
    ]
    insert_hits(spark, write_landing_file(tmp_path / "hits", *hits), warehouse.root)


def read_grade_counts(warehouse) -> list[tuple]:
    return collect_sorted_rows(
        warehouse.read(POPULATION), "requested_id", "grade_key", "grade_count"
    )


def test_refresh_replaces_table_only_on_commit(
    spark, warehouse, three_cards_sold, tmp_path
):
    counts = {"g10b": 1, "g10": 2, "auth": 3, "gA": 4, "g9": "many", "g8": 0}
    responses = [
        make_lookup_response(1, "x", beckett=counts),
        make_lookup_response(2, "unsold", psa=counts),
    ]
    responses_path = write_landing_file(tmp_path / "lookups", *responses)
    counters_df = jobs.refresh_population(spark, responses_path, warehouse.root)

    initial_rows = [("x", "auth", 3), ("x", "g10b", 1), ("x", "gA", 4)]
    assert read_grade_counts(warehouse) == initial_rows
    card_columns = [
        "grading_company",
        "card_name",
        "card_gem_rate",
        "search_query",
        "date_fetched",
    ]
    assert set(collect_sorted_rows(warehouse.read(POPULATION), *card_columns)) == {
        ("BGS", "Ann Example", Decimal("0.25"), "rookie_card", date(2025, 3, 3))
    }
    assert collect_sorted_rows(counters_df, "total_found", "successful", "errors") == [
        (3, 1, 2)
    ]
    quarantine_df = warehouse.read(POPULATION_QUARANTINE)
    assert (
        collect_sorted_rows(quarantine_df, "grade_key", "raw") == [("g9", '"many"')] * 2
    )

    failed_response = make_lookup_response(5, "y") | {"http_status": 500}
    write_landing_file(
        tmp_path / "lookups",
        make_lookup_response(3, "x"),
        make_lookup_response(4, "y", psa={"g7": 7}),
        failed_response,
    )
    with stopping(at_commit=1):
        jobs.refresh_population(spark, responses_path, warehouse.root)
    assert read_grade_counts(warehouse) == initial_rows
    jobs.refresh_population(spark, responses_path, warehouse.root)
    assert read_grade_counts(warehouse) == [("y", "g7", 7)]


def test_refresh_can_keep_all_grade_keys(spark, warehouse, three_cards_sold, tmp_path):
    responses_path = write_landing_file(
        tmp_path / "lookups",
        make_lookup_response(1, "x", beckett={"g10": 2, "g10b": 1}),
    )
    jobs.refresh_population(spark, responses_path, warehouse.root, all_grade_keys=True)
    assert read_grade_counts(warehouse) == [("x", "g10", 2), ("x", "g10b", 1)]


def test_resume_skips_cards_redirected_to_another_id(
    spark, warehouse, three_cards_sold, tmp_path
):
    responses_path = write_landing_file(
        tmp_path / "lookups",
        make_lookup_response(1, "x", answered_as="other", psa={"g9": 1}),
    )
    counters_df = jobs.resume_population(spark, responses_path, warehouse.root)
    assert collect_sorted_rows(counters_df, "skipped", "added", "failed") == [(0, 1, 2)]

    write_landing_file(
        tmp_path / "lookups",
        make_lookup_response(2, "x", psa={"g9": 5}),
        make_lookup_response(3, "y", sgc={"g8": 2}),
    )
    counters_df = jobs.resume_population(spark, responses_path, warehouse.root)
    assert collect_sorted_rows(counters_df, "skipped", "added", "failed") == [(1, 1, 1)]
    assert read_grade_counts(warehouse) == [("x", "g9", 1), ("y", "g8", 2)]


def test_pipeline_resumes_at_population_stage(spark, warehouse, tmp_path):
    input_paths = [
        write_landing_file(tmp_path / "searches", search(1, "a")),
        write_landing_file(
            tmp_path / "pages",
            make_page_response(1, 1, [{"itemId": "i", "universalGemRateId": "x"}]),
        ),
        write_landing_file(
            tmp_path / "lookups", make_lookup_response(1, "x", psa={"g10": 4})
        ),
    ]
    with stopping(at_commit=2):
        jobs.load_sales_and_population(spark, *input_paths, warehouse.root, "night")
    jobs.load_sales_and_population(spark, *input_paths, warehouse.root, "night")

    assert warehouse.finished_runs() == ["night-sales", "night-population"]
    assert collect_sorted_rows(warehouse.read(SALES), "item_id") == [("i",)]
    assert read_grade_counts(warehouse) == [("x", "g10", 4)]


def test_parquet_statistics_allow_file_skipping_by_grader_or_card(spark, sample_folder):
    dataset = Dataset(spark, sample_folder)
    warehouse = dataset.trial_warehouse(SALES)
    many_files_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "24",
    }
    with overridden(spark, many_files_conf):
        jobs.refresh_population(
            spark, dataset.location(POPULATION_RESPONSES), warehouse.root
        )
    (location,) = warehouse.locations(POPULATION)
    footers = list(
        map(pq.read_metadata, Path(location.removeprefix("file:")).glob("*.parquet"))
    )

    requested_id = warehouse.read(POPULATION).first().requested_id
    for column, value in [("grading_company", "SGC"), ("requested_id", requested_id)]:
        column_index = POPULATION.schema.names.index(column)
        column_stats = [
            footer.row_group(0).column(column_index).statistics for footer in footers
        ]
        assert (
            0
            < sum(stats.min <= value <= stats.max for stats in column_stats)
            <= len(footers) / 3
        )
