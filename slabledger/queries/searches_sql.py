"""DuckDB SQL equivalents of the queries in `searches`."""

from slabledger.queries import terms_sql as sql

SHEET_SEARCHES = f"""
SELECT sheet_id, row_no, row_number() OVER (PARTITION BY sheet_id ORDER BY row_no) AS list_no,
       query_text, tier, {sql.search_key("query_text")} AS search_query
FROM (SELECT sheet_id, r.row_no,
             coalesce(r.cells[list_position(h.cells, 'Queries')], '') AS query_text,
             coalesce(r.cells[list_position(h.cells, 'Tier')], '') AS tier
      FROM query_sheets r JOIN query_sheets h USING (sheet_id)
      WHERE r.row_no > 1 AND h.row_no = 1 AND list_has_all(h.cells, ['Queries', 'Tier']))
WHERE search_query <> ''
"""

SHEET_CELLS = """
SELECT r.sheet_id, r.row_no, column_no,
       coalesce(h.cells[column_no], 'Column_' || column_no) AS column_name,
       coalesce(r.cells[column_no], '') AS cell_text
FROM (SELECT *, unnest(generate_series(1, width))::INT AS column_no
      FROM (SELECT *, max(len(cells)) OVER (PARTITION BY sheet_id) AS width FROM query_sheets)) r
LEFT JOIN query_sheets h ON h.sheet_id = r.sheet_id AND h.row_no = 1
WHERE r.row_no > 1
"""

KEY_COLLISIONS = f"""
WITH {sql.SEARCHES}
SELECT search_query, count(*) AS list_rows, count(DISTINCT query_text) AS spellings,
       count(DISTINCT tier) AS tiers, min(query_seq) AS first_seq
FROM searches GROUP BY ALL HAVING list_rows > 1
"""

_TOTALS = f"""{sql.SEARCHES}, {sql.pages(sql.FULL_PAGES)},
totals AS (
    FROM searches LEFT JOIN (
        SELECT query_seq, arg_max(total, fetch_id) AS source_total
        FROM responses WHERE readable AND page_no = 0 GROUP BY ALL) USING (query_seq))"""

INTEGRITY_REPORT = f"""
WITH {_TOTALS}
SELECT query_seq, search_query, stored_count, source_total,
       source_total - least(stored_count, source_total) AS missing,
       CASE WHEN missing = 0 THEN 'complete' WHEN missing > 0 THEN 'behind' ELSE 'unknown' END
           AS state
FROM totals t, LATERAL (
    SELECT count(*) AS stored_count FROM stored_sales s WHERE s.search_query = t.search_query)
"""

_PARAMETERS = """'query=' || replace(url_encode(query_text), '%2F', '/')
    || if(page_no > 0, '&page=' || page_no, '') || '&limit=50' AS parameters"""

PAGE_REQUESTS = f"""
WITH {_TOTALS},
needed AS (
    SELECT query_seq, query_text,
           unnest(range(greatest(1, ceil(source_total / 50)::BIGINT)))::INT AS page_no
    FROM totals)
SELECT query_seq, page_no, count(fetch_id) AS attempts, {_PARAMETERS}
FROM needed LEFT JOIN responses USING (query_seq, page_no)
GROUP BY query_seq, page_no, query_text HAVING count(*) FILTER (readable) = 0
"""

DAILY_REQUESTS = f"""
WITH {sql.SEARCHES}, {sql.pages(sql.DAILY_PAGES)},
stopping AS (SELECT fetch_id FROM page_hits SEMI JOIN stored_sales USING (item_id)),
unfinished AS (
    SELECT run_date, query_seq, count(p.page_no)::INT AS page_no,
           max(total) FILTER (p.page_no = 0) AS source_total
    FROM (SELECT DISTINCT run_date, query_seq FROM responses)
    LEFT JOIN read_pages p USING (run_date, query_seq)
    GROUP BY ALL
    HAVING count(*) FILTER (
        hit_count < 50 OR total <= 50 * p.page_no OR fetch_id IN (FROM stopping)) = 0)
SELECT DISTINCT run_date, query_seq, page_no, {_PARAMETERS},
       if(fetch_id IS NULL, 'missing_page', 'failed_page') AS stop_reason
FROM unfinished JOIN searches l USING (query_seq)
JOIN (SELECT query_seq, max(run_date) AS newest_run FROM responses GROUP BY ALL) USING (query_seq)
LEFT JOIN (SELECT query_seq, arg_max(total, run_date) AS newest_total
           FROM first_pages WHERE page_no = 0 GROUP BY ALL) USING (query_seq)
LEFT JOIN responses USING (run_date, query_seq, page_no)
WHERE if(page_no = 0, run_date = newest_run, source_total > 50 * page_no AND newest_total > (
    SELECT count(*) FROM stored_sales s WHERE s.search_query = l.search_query))
"""

_FOUND_ITEMS = f"""{sql.SEARCHES}, {sql.pages(sql.FULL_PAGES)},
finds AS (
    SELECT DISTINCT query_seq, item_id
    FROM page_hits SEMI JOIN searches USING (query_seq) WHERE item_id IS NOT NULL)"""

OWNERSHIP_GAP = f"""
WITH {_FOUND_ITEMS}
SELECT query_seq, count(f.item_id) AS found,
       count(*) FILTER (s.search_query = l.search_query) AS stored_here,
       count(s.item_id) FILTER (s.search_query IS DISTINCT FROM l.search_query) AS stored_elsewhere,
       count(f.item_id) FILTER (s.item_id IS NULL) AS not_stored,
       coalesce(any_value(unseen), 0) AS stored_unseen
FROM searches l LEFT JOIN finds f USING (query_seq) LEFT JOIN stored_sales s USING (item_id)
LEFT JOIN (
    SELECT query_seq, count(*) AS unseen
    FROM searches JOIN stored_sales USING (search_query) ANTI JOIN finds USING (query_seq, item_id)
    GROUP BY ALL) USING (query_seq)
GROUP BY ALL
"""

OVERLAP_PAIRS = f"""
WITH {_FOUND_ITEMS},
sized AS (SELECT *, count(*) OVER (PARTITION BY query_seq) AS items FROM finds)
SELECT a.query_seq AS query_seq_a, b.query_seq AS query_seq_b, a.items AS items_a,
       b.items AS items_b, count(*) AS shared, count(*) / (a.items + b.items - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.item_id = b.item_id AND a.query_seq < b.query_seq
GROUP BY 1, 2, 3, 4
"""

# Input sets for the set cover problem that `minimal_search_list` solves.
ITEMS_PER_SEARCH = f"""
WITH {_FOUND_ITEMS}
SELECT query_seq, coalesce(list(item_id) FILTER (item_id IS NOT NULL), []) AS items
FROM searches LEFT JOIN finds USING (query_seq) GROUP BY ALL
"""
