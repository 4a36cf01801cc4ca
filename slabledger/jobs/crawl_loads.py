"""Load full and daily crawls, applying the stored-count check and the early-stop rules."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, when

from slabledger.jobs import loading
from slabledger.operators.keys import lookup_join_non_null, prefilter_by_keys
from slabledger.plans import crawls, inserts
from slabledger.plans.pages import (
    get_invalid_pages,
    index_pages,
    page_key,
    sales_on_pages,
)
from slabledger.session import checkpoint_df, stage_as_parquet, run_concurrently
from slabledger.sources import live_sales, tables
from slabledger.sources.warehouse import Run, Warehouse, new_run_id

log = logging.getLogger(__name__)


def load_full_crawl(run: Run, pages: DataFrame, search_list: DataFrame) -> None:
    """Insert-ignore the hits read for each search with fewer stored sales than its total."""
    warehouse = run.warehouse
    page_index = loading.index_and_quarantine(run, pages)
    readable_crawls = crawls.get_readable_crawls(search_list, page_index)
    readable_crawls = stage_as_parquet(
        crawls.subtract_stored_counts(
            readable_crawls, live_sales.search_counts(warehouse)
        )
    )
    candidates = checkpoint_df(crawls.get_crawl_candidates(page_index, readable_crawls))
    accepted = loading.select_new_offers(warehouse, candidates)
    live_sales.append_accepted(
        run, loading.with_created_timestamps(sales_on_pages(pages, accepted)), accepted
    )
    run.record(tables.HIT_QUARANTINE, inserts.get_rejected_candidates(candidates))
    search_counters = crawls.compute_search_counters(
        search_list, readable_crawls, candidates, accepted
    )
    batch_counters = crawls.compute_batch_counters(
        search_counters, crawls.FULL_LOAD_BATCH_SIZE
    )
    _record_counters(run, batch_counters, live_sales.table_rows(warehouse).first()[0])


def load_daily_runs(
    warehouse: Warehouse,
    pages: DataFrame,
    search_list: DataFrame,
    stop_at_own_items: bool = False,
    source_files: DataFrame | None = None,
) -> None:
    """Load the daily crawls in `pages` in date order, committing each as a separate run.

    Run ids are derived from the date, so a finished run is never repeated. Late-arriving pages are
    loaded by a catch-up run, without early-stop rules. The pages' `source_files` are recorded in
    the last commit.
    """
    manifest = warehouse.manifest()
    finished_runs = warehouse.finished_runs()
    page_index = checkpoint_df(index_pages(pages))
    landed_days = {day for (day,) in page_index.select("run_date").distinct().collect()}
    pending_days = sorted(
        day for day in landed_days if day and _run_id(day) not in finished_runs
    )
    log.info(
        "%d of the %d landed daily runs are still to be loaded",
        len(pending_days),
        len(landed_days),
    )
    # A corrupt record may have no date. Assign it to the latest pending run, if there is one.
    run_date = coalesce("run_date", lit(max(pending_days, default=None)))
    is_pending = coalesce(run_date.isin(pending_days), lit(False))
    late_keys = page_index.filter(~is_pending).select("page_key")
    has_late_pages = False
    if not pending_days or not landed_days <= {None, *pending_days}:
        late_keys = checkpoint_df(
            loading.filter_unprocessed_records(
                warehouse, late_keys, tables.DAILY_FETCHES
            )
        )
        has_late_pages = not late_keys.isEmpty()

    if pending_days:
        pending_dfs = (
            df.withColumn("run_date", run_date).filter(is_pending)
            for df in (pages, page_index)
        )
        backfill = _DailyBackfill(
            warehouse, *pending_dfs, search_list, pending_days, stop_at_own_items
        )
        for day in pending_days:
            with warehouse.run(_run_id(day), based_on=manifest) as run:
                backfill.load(run, day)
                if (
                    day == pending_days[-1]
                    and source_files is not None
                    and not has_late_pages
                ):
                    run.record(tables.DAILY_FILES, source_files)
            manifest = run.applied_to(manifest)
    if has_late_pages or not pending_days:
        with warehouse.run(new_run_id("catch-up")) as run:
            if has_late_pages:
                _load_late_pages(run, pages, late_keys, search_list)
            if source_files is not None:
                run.record(tables.DAILY_FILES, source_files)


class _DailyBackfill:
    """A backfill of daily runs that are computed together and then committed one at a time.

    These loads only append to the sales table, so a candidate it excludes now stays excluded. The
    few remaining candidates only need checking against those of earlier days, and only the accepted
    ones are parsed into typed sales.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        pages: DataFrame,
        page_index: DataFrame,
        searches: DataFrame,
        days: list[date],
        stop_at_own_items: bool,
    ):
        readable_crawls = crawls.get_readable_crawls(searches, page_index)
        readable_crawls = stage_as_parquet(
            crawls.subtract_stored_counts(
                readable_crawls, live_sales.search_counts(warehouse)
            )
        )
        all_candidates = checkpoint_df(
            crawls.get_crawl_candidates(page_index, readable_crawls)
        )
        stored_items = live_sales.stored_items(warehouse, all_candidates)
        candidates = _flag_stored_offers(
            crawls.apply_early_stop(all_candidates, stored_items, stop_at_own_items),
            stored_items,
            stop_at_own_items,
        )
        selected = _resolve_offers_by_day(
            readable_crawls, candidates, days, stop_at_own_items
        )
        accepted = checkpoint_df(_select_new_offers(selected))

        daily_searches = searches.withColumn("run_date", explode(lit(days)))
        adjusted_crawls = crawls.subtract_prior_inserts(readable_crawls, accepted)
        search_counters = crawls.compute_search_counters(
            daily_searches, adjusted_crawls, selected, accepted, ["run_date"]
        )
        self._index = page_index
        self._taken = selected
        self._first_day = days[0]
        self._sales, self._batches, self._stored_rows, self._inserted = (
            run_concurrently(
                warehouse.spark,
                lambda: stage_as_parquet(sales_on_pages(pages, accepted)),
                lambda: stage_as_parquet(
                    crawls.compute_batch_counters(
                        search_counters, crawls.DAILY_BATCH_SIZE, ["run_date"]
                    )
                ),
                lambda: live_sales.table_rows(warehouse).first()[0],
                lambda: dict(accepted.groupBy("origin.run_date").count().collect()),
            )
        )

    def load(self, run: Run, day: date) -> None:
        """Write one day's sales, quarantined records and counters."""
        day_filter = col("run_date") == day
        origin_day_filter = col("origin.run_date") == day
        prior_row_count = self._stored_rows + sum(
            n for run_date, n in self._inserted.items() if run_date < day
        )
        _record_counters(
            run, self._batches.filter(day_filter).drop("run_date"), prior_row_count, day
        )
        run.record(
            tables.PAGE_QUARANTINE, get_invalid_pages(self._index.filter(day_filter))
        )
        # The fetch ledger is only queried for finished days, so a single write covers all days.
        if day == self._first_day:
            run.record(tables.DAILY_FETCHES, self._index)
        run.record(
            tables.HIT_QUARANTINE,
            inserts.get_rejected_candidates(self._taken.filter(origin_day_filter)),
        )
        sales = self._sales.filter(origin_day_filter)
        live_sales.append_accepted(run, loading.with_created_timestamps(sales), sales)


def _flag_stored_offers(
    candidates: DataFrame, stored_items: DataFrame, stop_at_own_items: bool
) -> DataFrame:
    """Add `is_stored`, which can only be true when crawls read past other searches' items."""
    if not stop_at_own_items:
        return stage_as_parquet(candidates.withColumn("is_stored", lit(False)))
    stored_flags = stored_items.select("item_id", lit(True).alias("is_stored"))
    return stage_as_parquet(
        lookup_join_non_null(candidates, stored_flags, "item_id", "origin").fillna(
            False
        )
    )


def _select_new_offers(candidates: DataFrame) -> DataFrame:
    return inserts.deduplicate_candidates(
        candidates.filter(~col("is_stored")).drop("is_stored")
    )


def _resolve_offers_by_day(
    readable_crawls: DataFrame,
    candidates: DataFrame,
    days: list[date],
    stop_at_own_items: bool,
) -> DataFrame:
    """Select each day's candidates in order, accounting for the inserts of earlier days."""
    selected = candidates.filter(col("origin.run_date") == days[0])
    for day in days[1:]:
        prior_inserts = _select_new_offers(selected)
        day_candidates = candidates.filter(col("origin.run_date") == day)
        adjusted_crawls = crawls.subtract_prior_inserts(
            readable_crawls.filter(col("run_date") == day), prior_inserts
        )
        skipped_crawls = adjusted_crawls.filter("missing <= 0")
        selected = selected.union(
            stage_as_parquet(
                crawls.apply_early_stop(
                    day_candidates, prior_inserts, stop_at_own_items, skipped_crawls
                )
            )
        )
    return selected


def _load_late_pages(
    run: Run, pages: DataFrame, late_keys: DataFrame, search_list: DataFrame
) -> None:
    """Insert-ignore all hits from the pages whose key is in `late_keys`."""
    run.record(tables.DAILY_FETCHES, late_keys)
    prefiltered = prefilter_by_keys(
        pages.withColumn("page_key", page_key()), late_keys, "page_key"
    )
    late_pages = prefiltered.dropDuplicates(["page_key"]).join(
        late_keys, "page_key", "left_semi"
    )
    loading.load_pages(run, checkpoint_df(late_pages), search_list)


def _record_counters(
    run: Run, batch_counters: DataFrame, prior_row_count: int, day: date | None = None
) -> None:
    table_rows = when(col("batch_no").isNull(), col("inserted") + prior_row_count)
    run_columns = {"run_date": lit(day), "table_rows": table_rows}
    run.record(
        tables.CRAWL_COUNTERS,
        crawls.with_run_total(batch_counters).withColumns(run_columns),
    )


def _run_id(day: date) -> str:
    return f"daily-{day}"
