"""DuckDB reference SQL for the queries in `market`."""

from slabledger.queries import terms_sql as sql

_SALES = f"""
sales AS (SELECT *, {sql.company("grading_company")} AS company FROM stored_sales),
catalogued AS (FROM sales WHERE price > 0 AND card_id <> ''),
graded AS (
    SELECT *, universal_gem_rate_id AS card,
           if(condition_numeric = 10 AND company <> 'PSA', 9.5, condition_numeric) AS grade_value
    FROM sales WHERE universal_gem_rate_id NOT IN ('', 'null') AND condition_numeric IS NOT NULL)"""

PRICE_GUIDE = f"""
WITH {_SALES}
SELECT card_id, company, condition_numeric, count(*) AS sale_count, min(price) AS min_price,
       max(price) AS max_price, avg(price) AS mean_price, median(price::DOUBLE) AS median_price,
       last(price ORDER BY sold_at NULLS FIRST, item_id) AS last_price, max(sold_at) AS last_sold_at
FROM catalogued GROUP BY ALL
"""

MONTHLY_TREND = f"""
WITH {_SALES}
SELECT *, lag(sale_month) OVER w AS previous_month,
       median_price / lag(median_price) OVER w AS price_ratio
FROM (SELECT card_id, company, condition_numeric,
             date_trunc('month', date_normal)::DATE AS sale_month, count(*) AS sale_count,
             median(price::DOUBLE) AS median_price
      FROM catalogued WHERE date_normal IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY card_id, company, condition_numeric ORDER BY sale_month)
"""

OUTLIERS = f"""
WITH {_SALES}
SELECT item_id, card_id, price, cents / 100 AS median_price, sale_count,
       CASE WHEN price * 100 > 5 * cents THEN 'high' WHEN price * 500 < cents THEN 'low' END
           AS direction
FROM (SELECT *, median((price * 100)::BIGINT) OVER w AS cents, count(*) OVER w AS sale_count
      FROM catalogued WINDOW w AS (PARTITION BY card_id, company, condition_numeric))
WHERE sale_count >= 5 AND direction IS NOT NULL
"""

TOP_SALES = """
SELECT search_query, row_number() OVER (
           PARTITION BY search_query ORDER BY price DESC, sold_at DESC NULLS LAST, item_id
       )::INT AS price_rank, item_id, price, sold_at, title
FROM stored_sales WHERE price > 0 QUALIFY price_rank <= 10
"""

PLATFORM_VOLUME = """
SELECT *, sum(turnover) OVER (
    PARTITION BY platform ORDER BY date_normal RANGE INTERVAL 6 DAYS PRECEDING) AS turnover_7d
FROM (SELECT coalesce(lower(platform), '') AS platform, date_normal, count(*) AS sale_count,
             count(*) FILTER (verified) AS verified_count,
             coalesce(sum(price) FILTER (price > 0), 0) AS turnover
      FROM stored_sales WHERE date_normal IS NOT NULL GROUP BY ALL)
"""

RESALES = f"""
WITH {_SALES}
SELECT item_id, company, slab_serial, lag(item_id) OVER w AS previous_item_id,
       (sold_at::DATE - lag(sold_at::DATE) OVER w)::INT AS days_held, price,
       price - lag(price) OVER w AS gain
FROM sales WHERE price > 0 AND sold_at IS NOT NULL AND slab_serial <> '' AND grading_company <> ''
WINDOW w AS (PARTITION BY company, slab_serial ORDER BY sold_at, item_id)
QUALIFY previous_item_id IS NOT NULL
"""

SALE_SCARCITY = f"""
WITH {_SALES}
SELECT item_id, card, company, s.grade_value,
       sum(grade_count * coalesce(p.grade_value = s.grade_value, false)::INT)::BIGINT AS same_grade,
       sum(grade_count * coalesce(p.grade_value > s.grade_value, false)::INT)::BIGINT
           AS higher_grade,
       sum(grade_count)::BIGINT AS total_copies
FROM graded s LEFT JOIN stored_population p ON gemrate_id = card AND p.grading_company = company
GROUP BY ALL
"""

MARKET_VALUES = f"""
WITH {_SALES}
SELECT gemrate_id AS card, sum(grade_count)::BIGINT AS total_copies,
       coalesce(sum(grade_count) FILTER (price IS NOT NULL), 0)::BIGINT AS priced_copies,
       coalesce(sum(grade_count * price::DECIMAL(28,2)), 0) AS market_value
FROM stored_population LEFT JOIN (
    SELECT card AS gemrate_id, company AS grading_company, grade_value,
           last(price ORDER BY sold_at NULLS FIRST, item_id) AS price
    FROM graded WHERE price > 0 GROUP BY ALL) USING (gemrate_id, grading_company, grade_value)
GROUP BY ALL
"""

SET_ROLLUP = """
SELECT (3 - bit_count(grouping(category, card_year, set_name)))::INT AS depth,
       category, card_year, set_name, count(DISTINCT gemrate_id) AS cards,
       sum(grade_count)::BIGINT AS total_copies,
       sum(if(grade_type IN ('gem_mint', 'pristine', 'perfect'), grade_count, 0))::BIGINT
           AS gem_copies,
       gem_copies / nullif(total_copies, 0) AS gem_share
FROM stored_population GROUP BY ROLLUP (category, card_year, set_name) HAVING count(*) > 0
"""

# Exact inputs for validating `approx_price_quantiles` and `approx_frequent_sellers`.
SORTED_PRICES = f"""
WITH {_SALES}
SELECT company, condition_numeric, list(price ORDER BY price) AS prices
FROM sales WHERE price > 0 GROUP BY ALL
"""

SELLER_COUNTS = """
SELECT lower(seller) AS seller, count(*) AS sale_count
FROM stored_sales WHERE seller <> '' GROUP BY 1
"""
