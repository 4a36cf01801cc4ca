"""DuckDB reference SQL for the queries in `population`."""

from slabledger.queries import terms_sql as sql

# Shared CTEs: `lookups`, their exploded `entries` and `grades`, and `marked`, which flags the
# grades from the latest responses that are kept after deduplicating on the table's unique key.
LOOKUPS = rf"""
lookups AS (
    SELECT *, coalesce({sql.kind("answer", "population_data")} = 'ARRAY', false) AS readable,
           readable AND response_id = max(response_id) FILTER (readable) OVER (
               PARTITION BY requested_id) AS is_latest
    FROM (SELECT DISTINCT ON (response_id) * EXCLUDE (body),
                 if(http_status = 200, {sql.json_object("body")}, NULL) AS answer
          FROM population_responses)),
entries AS (
    SELECT *, {sql.company(sql.text("e", "grader"))} AS grading_company,
           {sql.text_or_empty("answer", "gemrate_id")} AS gemrate_id
    FROM (SELECT *, unnest(answer -> '$.population_data[*]') AS e,
                 (generate_subscripts(answer -> '$.population_data[*]', 1) - 1)::INT AS entry_pos
          FROM lookups WHERE readable)),
grades AS (
    SELECT *, {sql.integer("json_object('count', written)", "count")} AS grade_count,
        CASE WHEN grade_key IN ('auth', 'gA') THEN 'auth'
             WHEN grade_key IN ('g10', 'g10b') THEN 'gem_mint'
             WHEN grade_key = 'g10p' THEN 'pristine'
             WHEN grade_key = 'perfect' THEN 'perfect'
             WHEN regexp_full_match(grade_key, 'g\d+(_\d+)?') THEN 'numeric'
             ELSE 'unknown' END AS grade_type,
        TRY_CAST(CASE WHEN grade_type = 'numeric' THEN replace(grade_key[2:], '_', '.')
             WHEN grade_type IN ('pristine', 'perfect') THEN '10'
             WHEN grade_key = 'g10' AND grading_company = 'PSA' THEN '10'
             WHEN grade_type = 'gem_mint' THEN '9.5' END AS DECIMAL(3,1)) AS grade_value
    FROM (SELECT * EXCLUDE (answer, e), unnest(json_keys(e, '$.grades')) AS grade_key,
                 unnest(e -> '$.grades.*') AS written,
                 generate_subscripts(json_keys(e, '$.grades'), 1) AS key_pos
          FROM entries WHERE {sql.kind("e", "grades")} = 'OBJECT')),
marked AS (
    SELECT *, grade_value IS NULL OR row_number() OVER (
        PARTITION BY requested_id, grading_company, grade_type, grade_value
        ORDER BY entry_pos, key_pos) = 1 AS kept
    FROM grades WHERE is_latest AND grade_count > 0)"""

_PAIRS = """
pairs AS (
    SELECT universal_gem_rate_id AS card, search_query, count(*) AS sale_count
    FROM stored_sales WHERE universal_gem_rate_id NOT IN ('', 'null') GROUP BY ALL)"""

REFRESHED_ROWS = f"""
WITH {LOOKUPS}, {_PAIRS}
SELECT requested_id, gemrate_id, search_query, grading_company, grade_type, grade_value,
       grade_count, entry_pos, grade_key
FROM marked JOIN (SELECT card, min(search_query) AS search_query FROM pairs GROUP BY ALL)
    ON card = requested_id
WHERE kept
"""

RESUMED_ROWS = f"""
FROM ({REFRESHED_ROWS}) WHERE requested_id NOT IN (SELECT gemrate_id FROM stored_population)
"""

CARDS_AFTER_LOAD = f"""
WITH {sql.FULL_LOAD}, {LOOKUPS},
enlarged AS (
    SELECT universal_gem_rate_id AS card, search_query, false AS is_new FROM stored_sales
    UNION ALL
    SELECT {sql.text("h", "universalGemRateId")}, search_query, true FROM loaded WHERE is_new)
SELECT card, min(search_query) AS search_query, count(*) AS sale_count,
       count(*) FILTER (is_new) AS new_sales, coalesce(min(grade_rows), 0) AS population_rows,
       coalesce(min(copies), 0)::BIGINT AS graded_total
FROM enlarged LEFT JOIN (
    SELECT requested_id AS card, count(*) AS grade_rows, sum(grade_count) AS copies
    FROM marked WHERE kept GROUP BY ALL) USING (card)
WHERE card NOT IN ('', 'null') GROUP BY ALL
"""

REFRESH_COUNTERS = f"""
WITH {LOOKUPS}, {_PAIRS}
SELECT count(*) AS total_found, count(DISTINCT card) AS unique_cards,
       count(*) FILTER (is_first OR NOT succeeds) AS processed,
       count(*) FILTER (succeeds AND is_first) AS successful,
       count(*) FILTER (succeeds AND NOT is_first) AS already_exists,
       count(*) FILTER (NOT succeeds) AS errors
FROM (SELECT card, card IN (SELECT requested_id FROM marked) AS succeeds,
             row_number() OVER (PARTITION BY card) = 1 AS is_first FROM pairs)
"""

NUMBERED_PAIRS = f"""
WITH {_PAIRS}
SELECT *, row_number() OVER (ORDER BY card, search_query NULLS FIRST) AS pair_no FROM pairs
"""

_LOOKUP_STATES = f"""{LOOKUPS}, {_PAIRS},
states AS (
    SELECT *, CASE WHEN card IN (SELECT gemrate_id FROM stored_population) THEN 'in_table'
                   WHEN card IN (SELECT requested_id FROM marked) THEN 'loadable'
                   WHEN card IN (SELECT requested_id FROM lookups) THEN 'failed'
                   ELSE 'never_requested' END AS state
    FROM pairs)"""

COVERAGE = f"""
WITH {_LOOKUP_STATES}
SELECT search_query, count(*) AS cards, count(*) FILTER (state = 'in_table') AS in_table,
       count(*) FILTER (state = 'loadable') AS loadable,
       count(*) FILTER (state = 'failed') AS failed,
       count(*) FILTER (state = 'never_requested') AS never_requested
FROM states GROUP BY ALL
"""

LOOKUP_REQUESTS = f"""
WITH {_LOOKUP_STATES}
SELECT card AS requested_id, min(search_query) AS search_query,
       sum(sale_count)::BIGINT AS sale_count, state,
       (SELECT count(*) FROM lookups l WHERE l.requested_id = card) AS attempts
FROM states WHERE state IN ('failed', 'never_requested') GROUP BY card, state
"""


def _integer_or_zero(field: str) -> str:
    return f"if({sql.kind('e', field)} IS NULL, 0, {sql.integer('e', field)})"


ENTRIES = f"""
WITH {LOOKUPS}
SELECT response_id, entry_pos, requested_id, gemrate_id, grading_company,
       {sql.text_or_empty("answer", "description")} AS card_description,
       {sql.text_or_empty("e", "name")} AS card_name,
       {sql.text_or_empty("e", "card_number")} AS card_number,
       {sql.text_or_empty("e", "year")} AS card_year,
       {sql.text_or_empty("e", "set_name")} AS set_name,
       {sql.text_or_empty("e", "parallel")} AS card_parallel,
       {sql.text_or_empty("e", "category")} AS category,
       coalesce({sql.number("e", "card_gem_rate", "DECIMAL(10,6)")}, 0) AS card_gem_rate,
       {_integer_or_zero("card_gems")} AS card_gems,
       {_integer_or_zero("card_total_grades")} AS card_total_grades,
       {sql.day("e", "last_population_change")} AS last_population_change
FROM entries
"""

GRADE_HISTORY = f"""
WITH {LOOKUPS}
SELECT response_id, entry_pos, grade_key, requested_id, fetched_at::DATE AS date_fetched,
       grading_company, grade_count
FROM grades WHERE grade_count > 0
"""

GRADE_KEYS = f"""
WITH {LOOKUPS}
SELECT grading_company, grade_key, grade_type, grade_value, count(*) AS occurrences,
       count(*) FILTER (grade_count > 0) AS positive
FROM grades GROUP BY ALL
"""

INSERT_STATS = f"""
WITH {LOOKUPS}
SELECT requested_id, count(*) FILTER (kept) AS inserted, count(*) FILTER (NOT kept) AS duplicates,
       coalesce(sum(grade_count) FILTER (kept), 0)::BIGINT AS kept_copies,
       coalesce(sum(grade_count) FILTER (NOT kept), 0)::BIGINT AS lost_copies
FROM lookups l LEFT JOIN marked USING (requested_id) WHERE l.is_latest GROUP BY ALL
"""

PROBLEMS = f"""
WITH {LOOKUPS}
SELECT response_id, entry_pos, grade_key, requested_id, 'bad_count' AS reason
FROM grades WHERE grade_count IS NULL OR grade_count < 0
UNION ALL
SELECT response_id, entry_pos, NULL, requested_id, 'no_grades'
FROM entries WHERE {sql.kind("e", "grades")} IS DISTINCT FROM 'OBJECT'
UNION ALL
SELECT response_id, NULL, NULL, requested_id,
       CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status <> 200 THEN 'http_error'
            WHEN answer IS NULL THEN 'bad_body' ELSE 'no_population_data' END
FROM lookups WHERE NOT readable
"""

TOTAL_MISMATCHES = f"""
WITH {LOOKUPS}
SELECT requested_id, entry_pos, grading_company,
       {_integer_or_zero("card_total_grades")}::BIGINT AS reported_total,
       coalesce(copies, 0)::BIGINT AS counted_total, reported_total - counted_total AS difference
FROM entries LEFT JOIN (
    SELECT response_id, entry_pos, sum(grade_count) AS copies
    FROM grades WHERE grade_count > 0 GROUP BY ALL) USING (response_id, entry_pos)
WHERE is_latest AND difference IS DISTINCT FROM 0
"""

COUNT_CHANGES = f"""
WITH {LOOKUPS}
SELECT card, grading_company, grade_type, grade_value, sum(was)::BIGINT AS old_count,
       sum(now_is)::BIGINT AS new_count, new_count - old_count AS difference
FROM (SELECT gemrate_id AS card, grading_company, grade_type, grade_value, grade_count AS was,
             0 AS now_is
      FROM stored_population
      UNION ALL
      SELECT requested_id, grading_company, grade_type, grade_value, 0, grade_count
      FROM marked WHERE kept)
WHERE card IN (SELECT gemrate_id FROM stored_population)
  AND card IN (SELECT requested_id FROM lookups WHERE readable)
GROUP BY 1, 2, 3, 4 HAVING old_count <> new_count
"""

REDIRECTS = f"""
WITH RECURSIVE {LOOKUPS},
pointers AS (
    SELECT requested_id AS node,
           nullif(nullif({sql.text("answer", "gemrate_id")}, ''), requested_id) AS target
    FROM lookups WHERE is_latest),
walks AS (
    SELECT node AS requested_id, [node] AS visited, target FROM pointers
    UNION ALL
    SELECT requested_id, list_append(visited, w.target), p.target
    FROM walks w LEFT JOIN pointers p ON p.node = w.target
    WHERE NOT list_contains(visited, w.target))
SELECT requested_id, max(visited[-1]) FILTER (target IS NULL) AS final_id,
       max(len(visited) - 1) FILTER (target IS NULL) AS hops, final_id IS NULL AS in_loop
FROM walks GROUP BY requested_id
"""

IDENTITY_CLUSTERS = """
WITH RECURSIVE named AS (
    SELECT item_id, kind || ':' || id AS identifier
    FROM (UNPIVOT stored_sales ON card_id, gem_rate_id, psa_spec_id, universal_gem_rate_id
          INTO NAME kind VALUE id)
    WHERE id NOT IN ('', 'null')),
links AS (
    SELECT DISTINCT a.identifier AS a, b.identifier AS b FROM named a JOIN named b USING (item_id)),
reach AS (FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b)
SELECT a AS identifier, min(b) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
"""
