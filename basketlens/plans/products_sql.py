"""Reference SQL (DuckDB dialect) for the product queries."""

from .geo_sql import PURCHASE_ADDRESSES


def _tidied(column: str) -> str:
    return (f"trim(regexp_replace({column}, '[ \\t\\r\\n]+', ' ', 'g'), ' ')")


BUILD_PRODUCT_CATALOG_SQL = f"""
WITH tidy AS (
  SELECT product, {_tidied('product')} AS name, lower({_tidied('product')}) AS same_product,
         lower({_tidied('category')}) AS category
  FROM purchases WHERE product IS NOT NULL
), names AS (
  SELECT same_product, name, row_number() OVER (
    PARTITION BY same_product ORDER BY count(*) DESC, name) AS place
  FROM tidy GROUP BY same_product, name
), categories AS (
  SELECT same_product, category, row_number() OVER (
    PARTITION BY same_product ORDER BY count(*) DESC, category) AS place
  FROM tidy WHERE category IS NOT NULL GROUP BY same_product, category
)
SELECT t.product, any_value(n.name) AS catalog_name, any_value(c.category) AS main_category,
       count(*) AS purchase_count
FROM tidy t JOIN names n ON t.same_product = n.same_product AND n.place = 1
LEFT JOIN categories c ON t.same_product = c.same_product AND c.place = 1
GROUP BY t.product"""

PRICE_OUTLIERS_SQL = """
WITH placed AS (
  SELECT product, price, row_number() OVER (PARTITION BY product ORDER BY price) AS place,
         count(*) OVER (PARTITION BY product) AS n
  FROM purchases WHERE price IS NOT NULL
), quartiles AS (
  SELECT product, min(price) FILTER (4 * place >= n) AS q1, min(price) FILTER (4 * place >= 3 * n) AS q3
  FROM placed GROUP BY product
), usual AS (
  SELECT product, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM quartiles
)
SELECT p.product, p.price, p.purchase_ts, p.category, p.ip, p.pd,
       CAST(low AS DOUBLE) AS usual_low, CAST(high AS DOUBLE) AS usual_high
FROM purchases p JOIN usual u ON p.product IS NOT DISTINCT FROM u.product
WHERE p.price < low OR p.price > high"""

PRODUCTS_BOUGHT_TOGETHER_SQL = "WITH " + PURCHASE_ADDRESSES + """, baskets AS (
  SELECT DISTINCT address, product FROM purchase_addresses
  WHERE address IS NOT NULL AND product IS NOT NULL
), buyers AS (
  SELECT product, count(*) AS buyers FROM baskets GROUP BY product
), pairs AS (
  SELECT a.product, b.product AS companion, count(*) AS buyer_count
  FROM baskets a JOIN baskets b ON a.address = b.address AND a.product <> b.product
  GROUP BY a.product, b.product HAVING count(*) >= 2
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY product ORDER BY buyer_count DESC, companion) AS n FROM pairs
)
SELECT product, companion, buyer_count, buyer_count / buyers AS share
FROM numbered JOIN buyers USING (product) WHERE n <= 10"""

TRENDING_PRODUCTS_SQL = """
WITH counts AS (
  SELECT CAST(timezone('UTC', purchase_ts) AS DATE) AS day, product, count(*) AS n
  FROM purchases WHERE product IS NOT NULL AND purchase_ts IS NOT NULL GROUP BY ALL
), totals AS (
  SELECT day, sum(n) AS total FROM counts GROUP BY day
), compared AS (
  SELECT c.day, c.product, c.n, coalesce(p.n, 0) AS before, t.total, b.total AS total_before
  FROM counts c JOIN totals t ON t.day = c.day JOIN totals b ON b.day = c.day - 1
  LEFT JOIN counts p ON p.day = c.day - 1 AND p.product = c.product
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n * total_before - before * total DESC, product) AS position
  FROM compared WHERE n * total_before > before * total
)
SELECT day, position, product, n, before, n / total - before / total_before AS share_rise
FROM numbered WHERE position <= 10"""
