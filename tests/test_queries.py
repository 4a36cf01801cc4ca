"""Compare each query expressible in SQL with its reference SQL on sample and edge-case data."""

import pytest

from slabledger.queries import (
    crawls,
    crawls_sql,
    documents,
    documents_sql,
    hits,
    hits_sql,
    market,
    market_sql,
    population,
    population_sql,
    sales,
    sales_sql,
    searches,
    searches_sql,
)
from tests.support import assert_same_rows, run_reference_sql

REFERENCE_SQL = {
    crawls.page_hits_flatten: crawls_sql.FLAT_HITS,
    crawls.page_quarantine: crawls_sql.FAULTY_PAGES,
    crawls.crawl_stop_points: crawls_sql.STOP_POINTS,
    crawls.crawl_order_check: crawls_sql.ORDER_CHECK,
    crawls.source_totals_by_day: crawls_sql.TOTALS_BY_DAY,
    crawls.daily_early_stop: crawls_sql.EARLY_STOPS,
    crawls.daily_missed_items: crawls_sql.MISSED_ITEMS,
    documents.document_store_load: documents_sql.LOAD_OUTCOMES,
    documents.documents_to_sales_migration: documents_sql.MIGRATED_SALES,
    documents.hits_file_export: documents_sql.EXPORT_FILL,
    hits.hit_text_fields: hits_sql.TEXT_COLUMNS,
    hits.hit_numbers: hits_sql.NUMBERS,
    hits.hit_dates: hits_sql.DATES,
    hits.hit_flags: hits_sql.FLAGS,
    hits.condition_grades: hits_sql.CONDITION_GRADES,
    hits.hit_field_profile: hits_sql.FIELD_PROFILE,
    hits.hit_quarantine: hits_sql.PROBLEMS,
    hits.hit_insert_stats: hits_sql.BATCH_COUNTERS,
    hits.hit_exists_flags: hits_sql.EXISTS_FLAGS,
    hits.item_id_case_variants: hits_sql.CASE_VARIANTS,
    hits.ignored_hit_changes: hits_sql.IGNORED_CHANGES,
    market.card_grade_prices: market_sql.PRICE_GUIDE,
    market.card_monthly_trend: market_sql.MONTHLY_TREND,
    market.price_outliers: market_sql.OUTLIERS,
    market.top_sales_per_search: market_sql.TOP_SALES,
    market.platform_daily_volume: market_sql.PLATFORM_VOLUME,
    market.slab_resales: market_sql.RESALES,
    market.sales_with_population: market_sql.SALE_SCARCITY,
    market.card_market_value: market_sql.MARKET_VALUES,
    market.population_by_set: market_sql.SET_ROLLUP,
    population.population_full_refresh: population_sql.REFRESHED_ROWS,
    population.population_resume: population_sql.RESUMED_ROWS,
    population.sales_then_population_run: population_sql.CARDS_AFTER_LOAD,
    population.population_run_summary: population_sql.REFRESH_COUNTERS,
    population.card_search_pairs: population_sql.NUMBERED_PAIRS,
    population.population_request_plan: population_sql.LOOKUP_REQUESTS,
    population.population_coverage: population_sql.COVERAGE,
    population.population_entries: population_sql.ENTRIES,
    population.population_grade_history: population_sql.GRADE_HISTORY,
    population.grade_key_catalog: population_sql.GRADE_KEYS,
    population.population_insert_stats: population_sql.INSERT_STATS,
    population.population_quarantine: population_sql.PROBLEMS,
    population.population_total_check: population_sql.TOTAL_MISMATCHES,
    population.population_changes: population_sql.COUNT_CHANGES,
    population.population_id_redirects: population_sql.REDIRECTS,
    population.card_identity_clusters: population_sql.IDENTITY_CLUSTERS,
    sales.sales_full_load: sales_sql.FULL_LOAD_ROWS,
    sales.full_load_search_stats: sales_sql.SEARCH_COUNTERS,
    sales.full_load_run_summary: sales_sql.BATCH_COUNTERS,
    sales.sales_daily_update: sales_sql.DAILY_ROWS,
    sales.daily_run_summary: sales_sql.DAILY_COUNTERS,
    sales.sales_insert_ignore: sales_sql.MERGED_SALES,
    sales.sales_live_lookups: sales_sql.LOOKUPS_PER_LOAD,
    sales.withdrawn_sales_sweep: sales_sql.WITHDRAWN_SALES,
    sales.sales_upsert_corrections: sales_sql.CORRECTED_SALES,
    sales.sales_rebuild_from_archive: sales_sql.REBUILT_SALES,
    sales.sales_table_layout: sales_sql.MONTH_TOTALS,
    sales.sales_facet_counts: sales_sql.FACET_COUNTS,
    sales.stored_sales_paging: sales_sql.PAGED_SALES,
    sales.store_totals: sales_sql.STORE_SIZES,
    searches.query_sheet_import: searches_sql.SHEET_SEARCHES,
    searches.query_sheet_cells: searches_sql.SHEET_CELLS,
    searches.search_key_collisions: searches_sql.KEY_COLLISIONS,
    searches.sales_integrity_report: searches_sql.INTEGRITY_REPORT,
    searches.search_request_plan: searches_sql.PAGE_REQUESTS,
    searches.daily_request_plan: searches_sql.DAILY_REQUESTS,
    searches.search_ownership_gap: searches_sql.OWNERSHIP_GAP,
    searches.search_overlap_pairs: searches_sql.OVERLAP_PAIRS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, folder, query):
    result_df = query(spark, folder)
    expected = run_reference_sql(REFERENCE_SQL[query], folder, result_df.columns)
    assert expected, "the data gives this query nothing to find"
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize(
    "query",
    [
        sales.full_load_run_summary,
        sales.sales_daily_update,
        sales.sales_table_layout,
        sales.store_totals,
        population.card_identity_clusters,
        population.population_run_summary,
        market.population_by_set,
    ],
    ids=lambda query: query.__name__,
)
def test_query_matches_reference_sql_on_empty_tables(spark, empty_folder, query):
    result_df = query(spark, empty_folder)
    assert_same_rows(
        result_df.collect(),
        run_reference_sql(REFERENCE_SQL[query], empty_folder, result_df.columns),
    )
