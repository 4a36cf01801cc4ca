"""DuckDB SQL reference implementations of the queries in `hits`."""

import re

from slabledger.queries import terms_sql as sql

_TEXT_COLUMNS = ", ".join(
    f"{sql.text_or_empty('h', field)} AS {re.sub('(?=[A-Z])', '_', field).lower()}"
    for field in sql.TEXT_FIELDS
)

TEXT_COLUMNS = f"""
WITH {sql.DELIVERIES}
SELECT hit_id, item_id, {sql.search_key("query_text")} AS search_query, coalesce(tier, '') AS tier,
       search_url, {sql.text_or_empty("h", "condition")} AS condition_value, {_TEXT_COLUMNS}
FROM hits WHERE item_id IS NOT NULL
"""

NUMBERS = f"""
WITH {sql.DELIVERIES}
SELECT hit_id, {sql.number("h", "price")} AS price, {sql.number("h", "listPrice")} AS list_price,
       {sql.number("h", "hitScore", "DECIMAL(10,3)")} AS hit_score,
       {sql.integer("h", "bids")} AS bids, {sql.integer("h", "hitIndex")} AS hit_index
FROM hits
"""

DATES = rf"""
WITH {sql.DELIVERIES}
SELECT hit_id, CASE
    WHEN regexp_full_match(
        d, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?')
        THEN TRY_CAST(left(regexp_replace(d, '(Z|[+-]\d\d:\d\d)$', ''), 26) AS TIMESTAMP)
    WHEN regexp_full_match(d, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d|\d{{4}}-\d\d?-\d\d?'
        || '|\d\d?/\d\d?/\d{{4}}|[A-Za-z]{{3}} \d\d?, \d{{4}}')
        THEN try_strptime(d, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d', '%m/%d/%Y', '%b %d, %Y'])
    END AS sold_at, {sql.day("h", "date")} AS date_normal
FROM (SELECT *, {sql.text("h", "date")} AS d FROM hits)
"""

FLAGS = f"""
WITH {sql.DELIVERIES}
SELECT hit_id, {sql.is_truthy("h", "isEbayListing")} AS is_ebay_listing,
       {sql.is_truthy("h", "scrapeSuccess", absent="true")} AS scrape_success,
       {sql.is_non_empty("h", "cardId")} AS verified
FROM hits
"""

CONDITION_GRADES = rf"""
WITH {sql.DELIVERIES}
SELECT hit_id, {sql.text_or_empty("h", "condition")} AS condition_value, TRY_CAST(CASE
    WHEN {sql.kind("h", "condition")} <> 'VARCHAR' THEN NULL
    WHEN regexp_full_match(c, 'g\d+_\d+')
        THEN split_part(c[2:], '_', 1) || '.' || split_part(c, '_', 2)::HUGEINT
    WHEN regexp_full_match(c, 'g(\d+| *[+-]?(\d+\.\d*|\.\d+)(e[+-]?\d+)?)') THEN c[2:]
    WHEN regexp_full_match(c, '\d*[._]?\d*') AND regexp_matches(c, '\d') THEN replace(c, '_', '.')
    END AS DECIMAL(3,1)) AS condition_numeric
FROM (SELECT *, regexp_replace(
    lower({sql.text("h", "condition")}), '^[{sql.WHITESPACE_CHARS}]+|[{sql.WHITESPACE_CHARS}]+$', '', 'g') AS c FROM hits)
"""

_OTHER_FIELDS = (
    "itemId condition bids hitIndex price listPrice hitScore isEbayListing scrapeSuccess date"
).split()

FIELD_PROFILE = f"""
WITH {sql.DELIVERIES}
SELECT field_name,
       CASE WHEN json_type(v) IN {sql.JSON_NUMBER_TYPES} THEN 'number'
            WHEN json_type(v) = 'VARCHAR' THEN 'string' ELSE lower(json_type(v)) END AS json_kind,
       count(*) AS hit_count, count(*) FILTER (v::VARCHAR = '""') AS empty_count,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       list_contains({sql.TEXT_FIELDS + _OTHER_FIELDS}, field_name) AS known
FROM (SELECT fetched_at, unnest(json_keys(h)) AS field_name, unnest(h -> '$.*') AS v FROM hits)
GROUP BY ALL
"""

PROBLEMS = f"""
WITH {sql.DELIVERIES}
FROM (SELECT hit_id, unnest(if(h IS NULL, ['not_object'], [
    if(item_id IS NULL, 'no_item_id', NULL),
    if({sql.is_non_empty("h", "price")} AND {sql.number("h", "price")} IS NULL, 'bad_price', NULL),
    if({sql.is_non_empty("h", "listPrice")} AND {sql.number("h", "listPrice")} IS NULL,
       'bad_list_price', NULL),
    if({sql.is_non_empty("h", "bids")} AND {sql.integer("h", "bids")} IS NULL, 'bad_bids', NULL),
    if({sql.is_non_empty("h", "date")} AND {sql.day("h", "date")} IS NULL, 'bad_date', NULL)
    ])) AS reason, item_id FROM hits)
WHERE reason IS NOT NULL
"""

BATCH_COUNTERS = f"""
WITH {sql.DELIVERIES}
SELECT batch_id, count(*) AS fetched, count(item_id) FILTER (is_new) AS inserted,
       count(item_id) FILTER (NOT is_new) AS duplicates, count(*) - count(item_id) AS errors
FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY hit_id) = 1
                AND item_id NOT IN (SELECT item_id FROM stored_sales) AS is_new
      FROM delivered)
GROUP BY ALL
"""

EXISTS_FLAGS = f"""
WITH {sql.DELIVERIES}
SELECT hit_id, item_id, s.item_id IS NOT NULL AS is_stored, s.search_query AS stored_search,
       coalesce(s.search_query = {sql.search_key("query_text")}, false) AS same_search
FROM hits LEFT JOIN stored_sales s USING (item_id)
"""

CASE_VARIANTS = f"""
WITH {sql.DELIVERIES},
items AS (
    SELECT item_id, rtrim(translate(
               item_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ')
               AS folded_id,
           bool_or(s.item_id IS NOT NULL) AS is_stored, count(hit_id) AS hit_count
    FROM hits FULL JOIN stored_sales s USING (item_id) WHERE item_id IS NOT NULL GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY folded_id) AS spellings FROM items QUALIFY spellings > 1
"""

IGNORED_CHANGES = f"""
WITH {sql.DELIVERIES},
newest AS (FROM hits QUALIFY hit_id = max(hit_id) OVER (PARTITION BY item_id))
FROM (SELECT item_id, unnest(['price', 'card_id', 'title']) AS field_name, hit_id,
             unnest([price::VARCHAR, card_id, title]) AS stored_value,
             unnest([{sql.number("h", "price")}::VARCHAR, {sql.text_or_empty("h", "cardId")},
                     {sql.text_or_empty("h", "title")}]) AS new_value
      FROM newest JOIN stored_sales USING (item_id))
WHERE stored_value IS DISTINCT FROM new_value
"""

# The exact distinct counts that `approx_items_per_search` estimates.
EXACT_ITEMS_PER_SEARCH = f"""
WITH {sql.DELIVERIES}
SELECT {sql.search_key("query_text")} AS search_query, count(*) AS row_count,
       count(DISTINCT item_id) AS items
FROM delivered WHERE item_id IS NOT NULL GROUP BY ROLLUP (search_query)
"""
