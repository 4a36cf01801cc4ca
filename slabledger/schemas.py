"""Schemas for the landed inputs and the three core tables. Timestamps are timezone-naive."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(10, 2)
AMOUNT = DecimalType(38, 2)
SCORE = DecimalType(10, 3)
GRADE = DecimalType(3, 1)
RATE = DecimalType(10, 6)


def columns(*base_schemas: StructType, **field_types: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the keyword fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in field_types.items()]
    )


SEARCH_LIST = columns(query_seq=LONG, query_text=TEXT, tier=TEXT)

QUERY_SHEETS = columns(sheet_id=LONG, row_no=INT, cells=ArrayType(TEXT))

SEARCH_PAGES = columns(
    fetch_id=LONG,
    query_seq=LONG,
    page_no=INT,
    url=TEXT,
    http_status=INT,
    fetched_at=TIMESTAMP,
    body=TEXT,
)

DAILY_PAGES = columns(SEARCH_PAGES, run_date=DATE)

FETCHED_HITS = columns(
    hit_id=LONG,
    batch_id=LONG,
    query_text=TEXT,
    tier=TEXT,
    search_url=TEXT,
    fetched_at=TIMESTAMP,
    hit=TEXT,
)

POPULATION_RESPONSES = columns(
    response_id=LONG,
    requested_id=TEXT,
    http_status=INT,
    fetched_at=TIMESTAMP,
    body=TEXT,
)

WRITTEN_DATES = columns(text_id=LONG, fetched_at=TIMESTAMP, date_text=TEXT)

DOCUMENTS = columns(document_id=LONG, stored_at=TIMESTAMP, doc=TEXT)

# The 36 typed columns of a sale, plus the row's creation timestamp.
SALE = columns(
    item_id=TEXT,
    search_query=TEXT,
    search_url=TEXT,
    tier=TEXT,
    sold_at=TIMESTAMP,
    date_normal=DATE,
    price=PRICE,
    list_price=PRICE,
    bids=INT,
    condition_numeric=GRADE,
    hit_index=INT,
    hit_score=SCORE,
    verified=BOOLEAN,
    is_ebay_listing=BOOLEAN,
    scrape_success=BOOLEAN,
    card_id=TEXT,
    card_description=TEXT,
    gem_rate_id=TEXT,
    universal_gem_rate_id=TEXT,
    psa_spec_id=TEXT,
    grading_company=TEXT,
    condition_value=TEXT,
    slab_serial=TEXT,
    title=TEXT,
    platform=TEXT,
    listing_type=TEXT,
    seller=TEXT,
    feedback=TEXT,
    notes=TEXT,
    url=TEXT,
    set_url=TEXT,
    image=TEXT,
    original_image=TEXT,
    thumbnail=TEXT,
    fix_image=TEXT,
    fix_image2=TEXT,
    created_at=TIMESTAMP,
)

# Lineage of a hit. `record_id` is the fetch, hit or document ID, depending on `source`. Field
# order sets deduplication precedence: for each item, the hit with the smallest origin is stored.
ORIGIN = columns(
    run_date=DATE, query_seq=LONG, page_no=INT, record_id=LONG, hit_pos=INT, source=TEXT
)

# `requested_id` is the card ID in the request; `gemrate_id` is the ID returned in the response.
POPULATION = columns(
    requested_id=TEXT,
    gemrate_id=TEXT,
    search_query=TEXT,
    grading_company=TEXT,
    grade_type=TEXT,
    grade_value=GRADE,
    grade_count=INT,
    card_description=TEXT,
    card_name=TEXT,
    card_number=TEXT,
    card_year=TEXT,
    set_name=TEXT,
    card_parallel=TEXT,
    category=TEXT,
    card_gem_rate=RATE,
    card_gems=INT,
    card_total_grades=INT,
    last_population_change=DATE,
    date_fetched=DATE,
    created_at=TIMESTAMP,
    response_id=LONG,
    entry_pos=INT,
    grade_key=TEXT,
)
