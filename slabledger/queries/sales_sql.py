"""DuckDB reference SQL for the queries in `sales`."""

from slabledger.queries import terms_sql as sql

FULL_LOAD_ROWS = f"""
WITH {sql.FULL_LOAD}
SELECT item_id, query_seq, page_no, hit_pos, search_query, tier, url AS search_url,
       {sql.is_non_empty("h", "cardId")} AS verified, {sql.text_or_empty("h", "title")} AS title,
       {sql.number("h", "price")} AS price, {sql.day("h", "date")} AS date_normal
FROM loaded WHERE is_new
"""

SEARCH_COUNTERS = f"""
WITH {sql.FULL_LOAD}
SELECT query_seq, o.outcome, count(hit_pos) AS fetched, count(*) FILTER (is_new) AS inserted,
       count(item_id) FILTER (NOT is_new) AS duplicates,
       count(hit_pos) FILTER (item_id IS NULL) AS errors
FROM outcomes o LEFT JOIN loaded USING (query_seq) GROUP BY ALL
"""

BATCH_COUNTERS = f"""
SELECT ceil(query_seq / 50)::BIGINT AS batch_no, count(*) AS searches,
       count(*) FILTER (outcome = 'up_to_date') AS up_to_date,
       count(*) FILTER (fetched > 0) AS with_data,
       coalesce(sum(fetched), 0)::BIGINT AS fetched, coalesce(sum(inserted), 0)::BIGINT AS inserted,
       coalesce(sum(duplicates), 0)::BIGINT AS duplicates,
       coalesce(sum(errors), 0)::BIGINT AS errors
FROM ({SEARCH_COUNTERS}) WHERE outcome <> 'blank' GROUP BY ROLLUP (batch_no)
"""

# Step n of the recursive `history` CTE is a snapshot of the sales table after the first n runs.
_DAILY_RUNS = f"""
WITH RECURSIVE {sql.SEARCHES}, {sql.pages(sql.DAILY_PAGES)},
runs AS (
    SELECT run_date, row_number() OVER (ORDER BY run_date) AS step
    FROM (SELECT DISTINCT run_date FROM daily_pages)),
seen AS MATERIALIZED (
    SELECT step, item_id, run_date, query_seq, page_no, hit_pos, search_query, tier,
           {sql.number("h", "price")} AS price, total
    FROM page_hits JOIN searches USING (query_seq) JOIN runs USING (run_date)
    JOIN (SELECT run_date, query_seq, total FROM first_pages WHERE page_no = 0)
        USING (run_date, query_seq)
    WHERE fetch_id IN (SELECT fetch_id FROM read_pages)),
history AS (
    SELECT 0::BIGINT AS step, item_id, search_query FROM stored_sales
    UNION ALL SELECT 0, NULL, NULL
    UNION ALL (
        SELECT step + 1, item_id, search_query FROM history
        WHERE step < (SELECT count(*) FROM runs)
        UNION ALL
        SELECT step, item_id, arg_min(search_query, query_seq) FROM (
            SELECT s.* FROM seen s
            JOIN (SELECT DISTINCT step + 1 AS step FROM history) USING (step)
            LEFT JOIN (SELECT search_query, count(*) AS stored FROM history GROUP BY ALL)
                USING (search_query)
            LEFT JOIN history k ON k.item_id = s.item_id
            WHERE coalesce(stored, 0) < total
            QUALIFY count(k.item_id) OVER (PARTITION BY query_seq ORDER BY page_no, hit_pos) = 0)
        WHERE item_id IS NOT NULL GROUP BY ALL)),
states AS (
    SELECT r.*, s.query_seq, p.total <= coalesce(stored, 0) AS skipped
    FROM first_pages p JOIN runs r USING (run_date) JOIN searches s USING (query_seq)
    LEFT JOIN (SELECT step + 1 AS step, search_query, count(*) AS stored FROM history GROUP BY ALL)
        USING (step, search_query)
    WHERE page_no = 0),
taken AS (
    SELECT s.* FROM seen s JOIN states USING (step, query_seq)
    LEFT JOIN history k ON k.item_id = s.item_id AND k.step = s.step - 1
    WHERE NOT skipped
    QUALIFY count(k.item_id) OVER (PARTITION BY s.step, query_seq ORDER BY page_no, hit_pos) = 0)
"""

DAILY_ROWS = f"""{_DAILY_RUNS}
SELECT item_id, run_date, query_seq, page_no, hit_pos, search_query, tier, price
FROM taken WHERE item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY query_seq, page_no, hit_pos) = 1
"""

DAILY_COUNTERS = f"""{_DAILY_RUNS}
SELECT run_date,
       (SELECT count(*) FROM searches) - answered AS not_fetched, up_to_date, updated,
       answered - up_to_date - updated AS unchanged, fetched, inserted,
       fetched - inserted - errors AS duplicates, errors,
       (SELECT count(item_id) FROM history h WHERE h.step = r.step) AS table_rows
FROM runs r,
LATERAL (SELECT count(*) AS answered, count(*) FILTER (skipped) AS up_to_date
         FROM states WHERE step = r.step),
LATERAL (SELECT count(DISTINCT query_seq) AS updated, count(*) AS fetched,
                count(DISTINCT item_id) AS inserted, count(*) - count(item_id) AS errors
         FROM taken WHERE step = r.step)
"""

MERGED_SALES = f"""
WITH {sql.DELIVERIES}
SELECT item_id, NULL::BIGINT AS hit_id, search_query, tier, card_id, verified, price, date_normal
FROM stored_sales
UNION ALL
SELECT item_id, hit_id, {sql.search_key("query_text")}, coalesce(tier, ''),
       {sql.text_or_empty("h", "cardId")}, {sql.is_non_empty("h", "cardId")},
       {sql.number("h", "price")}, {sql.day("h", "date")}
FROM hits ANTI JOIN stored_sales USING (item_id) WHERE item_id IS NOT NULL
QUALIFY hit_id = min(hit_id) OVER (PARTITION BY item_id)
"""

LOOKUPS_PER_LOAD = f"""
WITH {sql.DELIVERIES},
offered AS (
    SELECT hit_id, item_id, fetched_at::DATE AS load_day,
           {sql.search_key("query_text")} AS search_query
    FROM hits),
new_items AS (
    FROM offered ANTI JOIN stored_sales USING (item_id) WHERE item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY load_day, hit_id) = 1),
per_load AS (
    SELECT o.load_day, o.search_query, count(DISTINCT o.item_id) AS items,
           count(DISTINCT o.item_id) FILTER (n.load_day IS DISTINCT FROM o.load_day) AS known,
           count(*) FILTER (n.hit_id = o.hit_id) AS added
    FROM offered o LEFT JOIN new_items n USING (item_id) GROUP BY ALL),
counted AS (
    SELECT *, (SELECT count(*) FROM stored_sales s WHERE s.search_query = p.search_query)
              + sum(added) OVER (PARTITION BY search_query ORDER BY load_day)::BIGINT AS count_after
    FROM per_load p)
SELECT *, count_after - added AS count_before FROM counted
"""

WITHDRAWN_SALES = f"""
WITH {sql.SEARCHES}, {sql.pages(f"{sql.FULL_PAGES} UNION ALL BY NAME {sql.DAILY_PAGES}")},
complete AS (
    SELECT query_seq, search_query, min(fetched_at) AS started_at
    FROM responses r JOIN searches USING (query_seq) WHERE crawl = 'full' AND readable
    GROUP BY r.query_seq, search_query
    HAVING max(total) BETWEEN 1 AND (
        SELECT count(DISTINCT item_id) FROM page_hits h
        WHERE h.crawl = 'full' AND h.query_seq = r.query_seq)),
withdrawn AS (
    SELECT item_id, min(query_seq) AS query_seq, search_query, price, date_normal
    FROM stored_sales JOIN complete USING (search_query) ANTI JOIN page_hits USING (item_id)
    WHERE created_at < started_at GROUP BY ALL)
SELECT *, (SELECT count(*) FROM stored_sales s WHERE s.search_query = w.search_query)
          - count(*) OVER (PARTITION BY search_query) AS stored_left
FROM withdrawn w
"""

CORRECTED_SALES = f"""
WITH {sql.DELIVERIES},
latest AS (
    SELECT item_id, arg_max({sql.number("h", "price")}, hit_id) AS price,
           arg_max(nullif({sql.text("h", "cardId")}, ''), hit_id) AS card_id
    FROM hits WHERE item_id IS NOT NULL GROUP BY ALL),
merged AS (
    SELECT item_id, coalesce(l.price, s.price) AS price,
           coalesce(l.card_id, if(s.item_id IS NULL, '', s.card_id)) AS card_id,
           l.card_id IS NOT NULL OR coalesce(s.verified, false) AS verified,
           s.item_id IS NULL AS is_new, (s.price, s.card_id, s.verified) AS stored
    FROM stored_sales s FULL JOIN latest l USING (item_id))
SELECT item_id, price, card_id, verified,
       CASE WHEN is_new THEN 'inserted'
            WHEN (price, card_id, verified) IS DISTINCT FROM stored THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM merged
"""

REBUILT_SALES = f"""
WITH {sql.SEARCHES}, {sql.pages(f"{sql.FULL_PAGES} UNION ALL BY NAME {sql.DAILY_PAGES}")}
SELECT item_id, crawl, fetch_id, hit_pos, search_query, tier,
       {sql.number("h", "price")} AS price, {sql.day("h", "date")} AS date_normal
FROM page_hits JOIN searches USING (query_seq) WHERE item_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY item_id ORDER BY crawl DESC, run_date, query_seq, page_no, fetch_id, hit_pos) = 1
"""

MONTH_TOTALS = """
SELECT coalesce(strftime(date_normal, '%Y-%m'), 'unknown') AS sale_month, count(*) AS row_count,
       count(*) FILTER (verified) AS verified_rows, coalesce(sum(price), 0) AS price_total,
       min(item_id) AS first_item_id, max(item_id) AS last_item_id
FROM stored_sales GROUP BY ALL
"""

FACET_COUNTS = """
SELECT facet, facet_value, count(*) AS sale_count
FROM (SELECT search_query, card_id, date_normal::VARCHAR AS date_normal,
             verified::VARCHAR AS verified, tier, condition_numeric::VARCHAR AS condition_numeric,
             platform, grading_company, created_at::DATE::VARCHAR AS created_at
      FROM stored_sales)
UNPIVOT INCLUDE NULLS (facet_value FOR facet IN (COLUMNS(*)))
GROUP BY ALL
"""

PAGED_SALES = """
SELECT item_id, search_query, sold_at, (row_number() OVER w - 1) // 50 AS page_no,
       ((row_number() OVER w - 1) % 50)::INT AS hit_pos
FROM stored_sales
WINDOW w AS (PARTITION BY search_query ORDER BY sold_at DESC NULLS LAST, item_id)
"""

STORE_SIZES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS store, count(*) AS row_count, min({ts_col}) AS first_written,
           max({ts_col}) AS last_written, count(DISTINCT {ts_col}::DATE) AS write_days
    FROM {table}"""
    for table, ts_col in [
        ("stored_sales", "created_at"),
        ("sale_documents", "stored_at"),
        ("stored_population", "created_at"),
    ]
)
