"""Warehouse table definitions."""

from pyspark.sql.types import ArrayType

from slabledger import schemas
from slabledger.schemas import DATE, INT, LONG, PRICE, TEXT, TIMESTAMP, columns
from slabledger.sources.warehouse import Table

_RUN_ID_SCHEMA = columns(run_id=TEXT)
_INSERT_COUNTERS_SCHEMA = columns(
    fetched=LONG, inserted=LONG, duplicates=LONG, errors=LONG
)


def _define_processed_ids_table(name: str, record_id: str) -> Table:
    return Table(name, columns(**{record_id: LONG}), key=(record_id,), hashed=True)


# Core tables and their derived tables

ITEM_INDEX = Table(
    "item_index",
    columns(item_id=TEXT, search_query=TEXT, run_date=DATE),
    key=("item_id",),
    hashed=True,
)
SEARCH_COUNTS = Table(
    "search_counts",
    columns(search_query=TEXT, stored_count=LONG),
    summed=("stored_count",),
)
SALES = Table(
    "sales",
    columns(schemas.SALE, updated_at=TIMESTAMP, origin=schemas.ORIGIN),
    key=("item_id",),
    order_by=("date_normal", "item_id"),
    lookup_by=("item_id",),
    summaries=(ITEM_INDEX, SEARCH_COUNTS),
)
WITHDRAWN_SALES = Table(
    "withdrawn_sales", columns(SALES.schema, query_seq=LONG, withdrawn_at=TIMESTAMP)
)
SALES_BY_MONTH = Table(
    "sales_by_month",
    columns(SALES.schema, sale_month=TEXT),
    partition_by=("sale_month",),
    order_by=("item_id",),
    lookup_by=("item_id",),
)
POPULATION = Table(
    "population",
    schemas.POPULATION,
    order_by=("grading_company", "requested_id"),
    lookup_by=("gemrate_id",),
)
DOCUMENTS = Table("documents", schemas.DOCUMENTS)

# Ingestion state: input files and records that have already been processed

DAILY_FILES = Table("daily_files", columns(path=TEXT, length=LONG))
DAILY_FETCHES = _define_processed_ids_table("daily_fetches", "page_key")
SIGHTED_HITS = _define_processed_ids_table("sighted_hits", "hit_id")
WATCHED_FETCHES = _define_processed_ids_table("watched_fetches", "fetch_id")
EXPORTED_HITS = _define_processed_ids_table("exported_hits", "hit_id")

# Quarantine tables

PAGE_QUARANTINE = Table(
    "page_quarantine",
    columns(
        _RUN_ID_SCHEMA,
        crawl=TEXT,
        fetch_id=LONG,
        query_seq=LONG,
        page_no=INT,
        http_status=INT,
        reason=TEXT,
        raw=TEXT,
    ),
)
HIT_QUARANTINE = Table(
    "hit_quarantine",
    columns(_RUN_ID_SCHEMA, origin=schemas.ORIGIN, item_id=TEXT, reason=TEXT, raw=TEXT),
)
POPULATION_QUARANTINE = Table(
    "population_quarantine",
    columns(
        _RUN_ID_SCHEMA,
        response_id=LONG,
        entry_pos=INT,
        grade_key=TEXT,
        requested_id=TEXT,
        reason=TEXT,
        raw=TEXT,
    ),
)

# Counters

# One row per batch of searches, plus a run total with a null batch_no.
CRAWL_COUNTERS = Table(
    "crawl_counters",
    columns(
        _RUN_ID_SCHEMA,
        columns(run_date=DATE, batch_no=LONG, searches=LONG),
        columns(not_fetched=LONG, up_to_date=LONG, updated=LONG, unchanged=LONG),
        _INSERT_COUNTERS_SCHEMA,
        table_rows=LONG,
    ),
)
# One row per non-crawl run that attempts inserts into a `target` table.
INSERT_COUNTERS = Table(
    "insert_counters",
    columns(_RUN_ID_SCHEMA, columns(target=TEXT), _INSERT_COUNTERS_SCHEMA),
)
# One row per batch sent to a database.
DATABASE_BATCHES = Table(
    "database_batches",
    columns(_RUN_ID_SCHEMA, columns(batch_id=LONG), _INSERT_COUNTERS_SCHEMA),
)
# One row per search in each day's load of hits.
LOAD_LOOKUPS = Table(
    "load_lookups",
    columns(
        _RUN_ID_SCHEMA,
        columns(load_day=DATE, search_query=TEXT, items=LONG, known=LONG, added=LONG),
        count_before=LONG,
        count_after=LONG,
    ),
)
DOCUMENT_OUTCOMES = Table(
    "document_outcomes",
    columns(_RUN_ID_SCHEMA, hit_id=LONG, key_text=TEXT, outcome=TEXT),
)
REFRESH_COUNTERS = Table(
    "population_refresh_counters",
    columns(
        _RUN_ID_SCHEMA,
        total_found=LONG,
        unique_cards=LONG,
        processed=LONG,
        successful=LONG,
        already_exists=LONG,
        errors=LONG,
    ),
)
RESUME_COUNTERS = Table(
    "population_resume_counters",
    columns(_RUN_ID_SCHEMA, cards=LONG, skipped=LONG, added=LONG, failed=LONG),
)

# Tables maintained by streaming jobs

ITEM_SIGHTINGS = Table(
    "item_sightings",
    columns(
        item_id=TEXT,
        sightings=LONG,
        first_seen=TIMESTAMP,
        last_seen=TIMESTAMP,
        first_search=TEXT,
        last_price=PRICE,
        first_hit_id=LONG,
        last_hit_id=LONG,
    ),
    key=("item_id",),
    hashed=True,
)
FETCH_HEALTH = Table(
    "fetch_health",
    columns(
        window_start=TIMESTAMP,
        responses=LONG,
        readable=LONG,
        throttled=LONG,
        no_answer=LONG,
        other_failures=LONG,
        hit_count=LONG,
    ),
    key=("window_start",),
    hashed=True,
)
SEARCH_PROGRESS = Table(
    "search_progress",
    columns(
        columns(query_seq=LONG, run_date=DATE, fetch_id=LONG),
        columns(source_total=LONG, stored_count=LONG, missing=LONG),
    ),
    key=("query_seq",),
    hashed=True,
)
# One row per card, so a newer response replaces all its grades at once, even if it has no grades.
LIVE_POPULATION = Table(
    "live_population",
    columns(
        requested_id=TEXT,
        response_id=LONG,
        grades=ArrayType(
            columns(grading_company=TEXT, grade_key=TEXT, grade_count=LONG)
        ),
    ),
    key=("requested_id",),
    hashed=True,
)

# Reports and models, overwritten on every run of their job

INTEGRITY_REPORT = Table("integrity_report")
PENDING_SEARCHES = Table("pending_searches")
PAGE_REQUESTS = Table("page_requests")
DAILY_REQUESTS = Table("daily_requests")
POPULATION_REQUESTS = Table("population_requests")
IMPORTED_SEARCHES = Table("search_list")
SHEET_REPORT = Table("sheet_report")
PRICE_MODEL = Table("price_model")
PRICE_PREDICTIONS = Table("price_predictions")
PRICE_MODEL_ERRORS = Table("price_model_errors")
CARD_SUGGESTIONS = Table("card_suggestions")
CARD_SUGGESTION_ACCURACY = Table("card_suggestion_accuracy")

ALL = [table for table in list(globals().values()) if isinstance(table, Table)]


def get_table(name: str) -> Table:
    """Look up a table definition by name, raising ValueError if it is unknown."""
    tables_by_name = {table.name: table for table in ALL}
    if name not in tables_by_name:
        raise ValueError(
            f"no table {name!r}; there are {', '.join(sorted(tables_by_name))}"
        )
    return tables_by_name[name]
