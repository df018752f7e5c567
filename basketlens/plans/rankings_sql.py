"""Reference SQL (DuckDB dialect) for the rankings over ``purchases``."""

CATEGORY_COUNTS_SQL = """
SELECT category, count(*) AS purchase_count FROM purchases GROUP BY category"""

CATEGORY_REVENUE_SQL = """
SELECT category, CAST(sum(price) AS DOUBLE) AS total_money_sum FROM purchases GROUP BY category"""

PRODUCT_COUNTS_SQL = """
SELECT category, product, count(*) AS purchase_count FROM purchases GROUP BY category, product"""

TOP_CATEGORIES_BY_COUNT_SQL = """
SELECT category, count(*) AS purchase_count FROM purchases GROUP BY category
ORDER BY count(*) DESC, category ASC NULLS LAST LIMIT 10"""

TOP_CATEGORIES_BY_REVENUE_SQL = """
SELECT category, CAST(sum(price) AS DOUBLE) AS total_money_sum FROM purchases GROUP BY category
ORDER BY sum(price) DESC NULLS LAST, category ASC NULLS LAST LIMIT 10"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
SELECT category, product, purchase_count FROM (
  SELECT category, product, count(*) AS purchase_count,
         row_number() OVER (PARTITION BY category
                            ORDER BY count(*) DESC, product ASC NULLS LAST) AS n
  FROM purchases GROUP BY category, product) t
WHERE n <= 10"""

TOP_PRODUCTS_RANKED_SQL = """
SELECT category, product, purchase_count, rank FROM (
  SELECT category, product, count(*) AS purchase_count,
         rank() OVER (PARTITION BY category ORDER BY count(*) DESC) AS rank
  FROM purchases GROUP BY category, product) t
WHERE rank <= 9"""

DAILY_CATEGORY_COUNTS_SQL = """
SELECT pd, category, count(*) AS purchase_count, CAST(sum(price) AS DOUBLE) AS total_money_sum
FROM purchases GROUP BY pd, category"""

TOP_CATEGORIES_FOR_DAYS_SQL = """
SELECT category, count(*) AS purchase_count FROM purchases
WHERE pd BETWEEN DATE '2018-01-02' AND DATE '2018-01-04'
GROUP BY category ORDER BY count(*) DESC, category ASC NULLS LAST LIMIT 10"""

TOP_CATEGORIES_PER_DAY_SQL = """
SELECT pd, category, purchase_count, position FROM (
  SELECT pd, category, count(*) AS purchase_count,
         row_number() OVER (PARTITION BY pd
                            ORDER BY count(*) DESC, category ASC NULLS LAST) AS position
  FROM purchases GROUP BY pd, category) t
WHERE position <= 10"""

TOP_BUYERS_BY_SPEND_SQL = """
SELECT ip, CAST(sum(price) AS DOUBLE) AS total_money_sum, count(*) AS purchase_count
FROM purchases WHERE ip IS NOT NULL GROUP BY ip
ORDER BY sum(price) DESC NULLS LAST, ip ASC LIMIT 10"""

PRICE_STATS_PER_CATEGORY_SQL = """
SELECT category, count(*) AS purchase_count, count(price) AS priced_count,
       min(price) AS min_price, max(price) AS max_price,
       CAST(sum(price) AS DOUBLE) / count(price) AS avg_price
FROM purchases GROUP BY category"""

PURCHASE_QUALITY_REPORT_SQL = """
WITH flags AS (
  SELECT product, price, purchase_ts, category, ip, pd,
         regexp_full_match(product, '\\s*') AS bad_product,
         price < 0 AS bad_price,
         purchase_ts < TIMESTAMPTZ '2018-01-01 02:10:15+00'
           OR purchase_ts > TIMESTAMPTZ '2018-01-07 02:10:20+00' AS bad_ts,
         regexp_full_match(category, '\\s*') AS bad_category,
         ip IS NOT NULL AND NOT (
           regexp_full_match(ip, '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}')
           AND TRY_CAST(split_part(ip, '.', 1) AS INT) <= 255
           AND TRY_CAST(split_part(ip, '.', 2) AS INT) <= 255
           AND TRY_CAST(split_part(ip, '.', 3) AS INT) <= 255
           AND TRY_CAST(split_part(ip, '.', 4) AS INT) <= 255) AS bad_ip,
         purchase_ts IS NOT NULL AND pd <> CAST(timezone('UTC', purchase_ts) AS DATE) AS bad_pd
  FROM purchases
)
SELECT 'product' AS column_name, count(*) FILTER (WHERE product IS NULL) AS null_count,
       count(*) FILTER (WHERE bad_product) AS invalid_count FROM flags
UNION ALL SELECT 'price', count(*) FILTER (WHERE price IS NULL),
       count(*) FILTER (WHERE bad_price) FROM flags
UNION ALL SELECT 'purchase_ts', count(*) FILTER (WHERE purchase_ts IS NULL),
       count(*) FILTER (WHERE bad_ts) FROM flags
UNION ALL SELECT 'category', count(*) FILTER (WHERE category IS NULL),
       count(*) FILTER (WHERE bad_category) FROM flags
UNION ALL SELECT 'ip', count(*) FILTER (WHERE ip IS NULL),
       count(*) FILTER (WHERE bad_ip) FROM flags
UNION ALL SELECT 'pd', count(*) FILTER (WHERE pd IS NULL),
       count(*) FILTER (WHERE bad_pd) FROM flags"""
