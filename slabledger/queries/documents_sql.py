"""DuckDB SQL reference implementations of the queries in `documents`."""

from slabledger.queries import terms_sql as sql

LOAD_OUTCOMES = f"""
WITH {sql.DELIVERIES}, {sql.DOCUMENTS}
SELECT hit_id, {sql.text("h", "itemId")} AS key_text, CASE
    WHEN store_key IS NULL THEN 'error'
    WHEN store_key IN (SELECT (h -> '$.itemId')::VARCHAR FROM docs)
        OR hit_id > min(hit_id) OVER (PARTITION BY store_key) THEN 'duplicate'
    ELSE 'inserted' END AS outcome
FROM (SELECT *, (h -> '$.itemId')::VARCHAR AS store_key FROM hits)
"""

MIGRATED_SALES = f"""
WITH {sql.DOCUMENTS}
SELECT item_id, document_id, {sql.search_key(sql.text("h", "search_query"))} AS search_query,
       {sql.text_or_empty("h", "Tier")} AS tier,
       {sql.text_or_empty("h", "search_url")} AS search_url,
       {sql.text_or_empty("h", "title")} AS title, {sql.is_truthy("h", "Verified")} AS verified,
       {sql.number("h", "price")} AS price, {sql.day("h", "date_normal")} AS date_normal
FROM (SELECT *, {sql.item_id("h")} AS item_id FROM docs) ANTI JOIN stored_sales USING (item_id)
WHERE item_id IS NOT NULL QUALIFY document_id = min(document_id) OVER (PARTITION BY item_id)
"""

EXPORT_FILL = f"""
WITH {sql.DELIVERIES}, {sql.DOCUMENTS},
records AS (
    FROM (SELECT h, false AS is_hit FROM docs UNION ALL SELECT h, true FROM hits)
    WHERE h IS NOT NULL),
cells AS (
    SELECT column_name, cell
    FROM (SELECT is_hit, unnest(json_keys(h)) AS column_name, unnest(h ->> '$.*') AS cell
          FROM records)
    WHERE NOT (is_hit AND column_name IN ('search_url', 'search_query', 'Tier'))
    UNION ALL
    SELECT unnest(['search_url', 'search_query', 'Tier']), unnest([search_url, query_text, tier])
    FROM hits WHERE h IS NOT NULL)
SELECT column_name, count(*) FILTER (cell <> '') AS filled_rows,
       (SELECT count(*) FROM records) AS total_rows
FROM cells GROUP BY column_name
"""
