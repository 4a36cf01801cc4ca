"""DuckDB SQL fragments shared by the `_sql` modules: parsing expressions and CTEs."""

# Hit JSON fields that map to a sale's string columns, excluding `condition`.
TEXT_FIELDS = """
    cardId cardDescription gemRateId universalGemRateId psaSpecId gradingCompany slabSerial title
    platform listingType seller feedback notes url setUrl image originalImage thumbnail fixImage
    fixImage2
""".split()

WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
JSON_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def json_object(text: str) -> str:
    """Return SQL that parses `text` as a JSON object, yielding null for anything else."""
    return f"CASE WHEN json_type(TRY_CAST({text} AS JSON)) = 'OBJECT' THEN {text}::JSON END"


def kind(json_col: str, field: str) -> str:
    """Return SQL for a field's JSON type, or null if the field is missing."""
    return f"json_type({json_col}, '$.{field}')"


def text(json_col: str, field: str) -> str:
    """Return SQL that extracts a field as a string."""
    return f"({json_col} ->> '$.{field}')"


def text_or_empty(json_col: str, field: str) -> str:
    """Return SQL that extracts a field as a string, defaulting to '' if it is missing."""
    return f"if({kind(json_col, field)} IS NULL, '', {text(json_col, field)})"


def is_non_empty(json_col: str, field: str) -> str:
    """Return a SQL predicate that checks a field is present and neither null nor ''."""
    return f"coalesce({text(json_col, field)} <> '', false)"


def is_truthy(json_col: str, field: str, absent: str = "false") -> str:
    """Return a SQL predicate that checks a field is truthy, using `absent` if it is missing."""
    value = text(json_col, field)
    return f"""CASE WHEN {kind(json_col, field)} IS NULL THEN {absent}
        WHEN {kind(json_col, field)} = 'VARCHAR' THEN {value} <> ''
        WHEN {kind(json_col, field)} IN {JSON_NUMBER_TYPES} THEN {value}::DOUBLE <> 0
        ELSE coalesce({value} NOT IN ('false', '[]', '{{}}'), false) END"""


def number(json_col: str, field: str, decimal_type: str = "DECIMAL(10,2)") -> str:
    """Return SQL that parses a field as a decimal."""
    value = text(json_col, field)
    return rf"""TRY_CAST(CASE
        WHEN {kind(json_col, field)} = 'BOOLEAN' THEN if({value} = 'true', '1', '0')
        WHEN regexp_full_match({value}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(trim({value}) AS DECIMAL(38,20))::VARCHAR END AS {decimal_type})"""


def integer(json_col: str, field: str) -> str:
    """Return SQL that parses a field as a 32-bit integer."""
    value = text(json_col, field)
    return rf"""CASE WHEN {kind(json_col, field)} = 'BOOLEAN' THEN ({value} = 'true')::INT
        WHEN {kind(json_col, field)} IN {JSON_NUMBER_TYPES} OR regexp_full_match({value}, ' *[+-]?\d+ *')
            THEN TRY_CAST(trunc(TRY_CAST(trim({value}) AS DOUBLE)) AS INT) END"""


def day(json_col: str, field: str) -> str:
    """Return SQL that parses a field as a date, ignoring any time part after 'T'."""
    date_part = f"split_part({text(json_col, field)}, 'T', 1)"
    return rf"""CASE WHEN regexp_full_match({date_part}, '\d{{4}}-\d\d?-\d\d?')
        THEN TRY_CAST({date_part} AS DATE) END"""


def item_id(json_col: str) -> str:
    """Return SQL that extracts a hit's item ID."""
    value = text(json_col, "itemId")
    return f"""CASE WHEN {kind(json_col, "itemId")} = 'VARCHAR' THEN nullif({value}, '')
        WHEN {kind(json_col, "itemId")} IN ('BIGINT', 'UBIGINT') THEN nullif({value}, '0') END"""


def search_key(expr: str) -> str:
    """Return SQL that builds a search key by joining whitespace-separated tokens with '_'."""
    return f"coalesce(array_to_string(regexp_extract_all({expr}, '[^{WHITESPACE_CHARS}]+'), '_'), '')"


def company(expr: str) -> str:
    """Return SQL that normalizes a grading company name."""
    return f"if(upper({expr}) = 'BECKETT', 'BGS', coalesce(upper({expr}), ''))"


SEARCHES = f"""
listed AS (
    SELECT query_seq, query_text, coalesce(tier, '') AS tier,
           {search_key("query_text")} AS search_query
    FROM search_list),
searches AS (FROM listed WHERE search_query <> '')"""

DELIVERIES = f"""
delivered AS (
    SELECT *, {item_id("h")} AS item_id
    FROM (SELECT * EXCLUDE (hit), {json_object("hit")} AS h FROM fetched_hits)),
hits AS (SELECT DISTINCT ON (hit_id) * FROM delivered)"""

DOCUMENTS = f"""
docs AS (SELECT document_id, {json_object("doc")} AS h FROM sale_documents)"""

FULL_PAGES = (
    "SELECT *, 'full' AS crawl, DATE '0001-01-01' AS run_date FROM search_pages"
)
DAILY_PAGES = "SELECT *, 'daily' AS crawl FROM daily_pages"


def pages(source_sql: str) -> str:
    """Return the `responses`, `page_hits`, `first_pages` and `read_pages` CTEs.

    `first_pages` holds the first readable response for each page, and `read_pages` holds the
    subset that sequential pagination reaches from page 0.
    """
    return f"""
responses AS (
    SELECT *, page IS NOT NULL AS readable,
           coalesce({integer("page", "totalHits")}, 0)::BIGINT AS total,
           coalesce(json_array_length(page, '$.hits'), 0)::BIGINT AS hit_count
    FROM (SELECT DISTINCT ON (crawl, fetch_id) * EXCLUDE (body),
                 if(http_status = 200, {json_object("body")}, NULL) AS page
          FROM ({source_sql}))),
page_hits AS (
    SELECT *, {item_id("h")} AS item_id
    FROM (SELECT crawl, run_date, query_seq, page_no, fetch_id, url,
                 unnest(range(hit_count))::INT AS hit_pos, unnest(page -> '$.hits[*]') AS h
          FROM responses WHERE hit_count > 0)),
first_pages AS (
    SELECT * EXCLUDE (page) FROM responses WHERE readable
    QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY run_date, query_seq, page_no)),
read_pages AS (
    FROM first_pages WHERE page_no >= 0
    QUALIFY page_no = count(*) FILTER (hit_count >= 50 AND total > 50::BIGINT * page_no) OVER (
        PARTITION BY run_date, query_seq ORDER BY page_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""


FULL_LOAD = f"""{SEARCHES}, {pages(FULL_PAGES)},
outcomes AS (
    SELECT l.*, CASE
        WHEN l.search_query = '' THEN 'blank'
        WHEN p.total IS NULL THEN 'failed'
        WHEN p.total <= (SELECT count(*) FROM stored_sales s WHERE s.search_query = l.search_query)
            THEN 'up_to_date'
        ELSE 'loaded' END AS outcome
    FROM listed l LEFT JOIN first_pages p ON p.query_seq = l.query_seq AND p.page_no = 0),
loaded AS (
    SELECT *, item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM stored_sales)
              AND row_number() OVER (PARTITION BY item_id ORDER BY query_seq, page_no, hit_pos) = 1
              AS is_new
    FROM page_hits JOIN outcomes USING (query_seq)
    WHERE outcome = 'loaded' AND fetch_id IN (SELECT fetch_id FROM read_pages))"""
