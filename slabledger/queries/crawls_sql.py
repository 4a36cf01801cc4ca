"""DuckDB SQL reference implementations of the queries in `crawls`."""

from slabledger.queries import terms_sql as sql

FLAT_HITS = f"""
WITH {sql.pages(sql.FULL_PAGES)}
SELECT fetch_id, hit_pos, query_seq, 50::BIGINT * page_no + hit_pos AS result_no, query_text, tier,
       url AS search_url, item_id, {sql.is_non_empty("h", "cardId")} AS verified,
       if({sql.kind("h", "date")} = 'VARCHAR', split_part({sql.text("h", "date")}, 'T', 1), NULL)
           AS date_text
FROM page_hits LEFT JOIN (
    SELECT query_seq, coalesce(query_text, '') AS query_text, coalesce(tier, '') AS tier
    FROM search_list) USING (query_seq)
"""

FAULTY_PAGES = f"""
WITH {sql.pages(f"{sql.FULL_PAGES} UNION ALL BY NAME {sql.DAILY_PAGES}")}
SELECT crawl, fetch_id, query_seq, page_no, http_status, CASE
    WHEN http_status IS NULL THEN 'no_answer'
    WHEN http_status <> 200 THEN 'http_error'
    WHEN page IS NULL THEN 'bad_body'
    WHEN {sql.kind("page", "hits")} IS DISTINCT FROM 'ARRAY' THEN 'no_hits'
    WHEN {sql.integer("page", "totalHits")} IS NULL THEN 'no_total' END AS reason
FROM responses WHERE reason IS NOT NULL
"""

STOP_POINTS = f"""
WITH {sql.pages(sql.FULL_PAGES)},
reads AS (
    SELECT query_seq, count(page_no) AS pages_read,
           coalesce(sum(hit_count), 0)::BIGINT AS hits_read,
           arg_max(hit_count, page_no) AS last_hits, arg_max(total, page_no) AS last_total
    FROM (SELECT DISTINCT query_seq FROM responses) LEFT JOIN read_pages USING (query_seq)
    GROUP BY ALL)
SELECT query_seq, pages_read, hits_read, CASE
    WHEN last_hits = 0 THEN 'empty_page'
    WHEN last_hits < 50 THEN 'short_page'
    WHEN last_total <= 50 * (pages_read - 1) THEN 'total_reached'
    WHEN EXISTS (FROM responses WHERE query_seq = r.query_seq AND page_no = r.pages_read)
        THEN 'failed_page'
    ELSE 'missing_page' END AS stop_reason,
    (SELECT count(*) FROM first_pages WHERE query_seq = r.query_seq) - pages_read AS pages_ignored
FROM reads r
"""

ORDER_CHECK = f"""
WITH {sql.pages(sql.FULL_PAGES)},
dated AS (
    SELECT query_seq, item_id, {sql.day("h", "date")} AS sale_day,
           lag(sale_day IGNORE NULLS) OVER (PARTITION BY query_seq ORDER BY page_no, hit_pos)
               AS day_before
    FROM page_hits SEMI JOIN first_pages USING (fetch_id))
SELECT query_seq, count(*) AS hit_count, count(item_id) - count(DISTINCT item_id) AS repeats,
       count(*) - count(sale_day) AS undated,
       count(*) FILTER (sale_day > day_before) AS order_breaks
FROM dated GROUP BY ALL
"""

TOTALS_BY_DAY = f"""
WITH {sql.pages(sql.DAILY_PAGES)}
SELECT *, ceil(source_total / 50)::BIGINT AS page_count,
       source_total - lag(source_total) OVER (PARTITION BY query_seq ORDER BY run_date) AS growth
FROM (SELECT query_seq, run_date, arg_max(total, fetch_id) AS source_total
      FROM responses WHERE readable AND page_no = 0 GROUP BY ALL)
"""

EARLY_STOPS = f"""
WITH {sql.SEARCHES}, {sql.pages(sql.DAILY_PAGES)},
placed AS (
    SELECT run_date, query_seq, s.item_id AS stored_item, s.search_query = l.search_query AS own,
           row_number() OVER (PARTITION BY run_date, query_seq ORDER BY page_no, hit_pos) - 1
               AS place
    FROM page_hits SEMI JOIN read_pages USING (fetch_id)
    JOIN searches l USING (query_seq) LEFT JOIN stored_sales s USING (item_id))
SELECT run_date, query_seq, count(place) AS hits_read, arg_min(stored_item, place) AS stop_item_id,
       coalesce(min(place) FILTER (stored_item IS NOT NULL), count(place)) AS taken_any,
       coalesce(min(place) FILTER (own), count(place)) AS taken_same
FROM first_pages SEMI JOIN searches USING (query_seq) LEFT JOIN placed USING (run_date, query_seq)
WHERE page_no = 0 GROUP BY ALL
"""

MISSED_ITEMS = f"""
WITH {sql.pages(sql.DAILY_PAGES)},
placed AS (
    SELECT p.*, count(s.item_id) OVER (
        PARTITION BY run_date, query_seq ORDER BY page_no, hit_pos) > 0 AS hidden
    FROM page_hits p SEMI JOIN first_pages USING (fetch_id)
    LEFT JOIN stored_sales s USING (item_id))
SELECT item_id, run_date, query_seq, count(*) OVER item AS sightings,
       {sql.number("h", "price")} AS price
FROM placed ANTI JOIN stored_sales USING (item_id) WHERE item_id IS NOT NULL
WINDOW item AS (PARTITION BY item_id)
QUALIFY bool_and(hidden) OVER item
    AND row_number() OVER (PARTITION BY item_id ORDER BY run_date, query_seq, page_no, hit_pos) = 1
"""
