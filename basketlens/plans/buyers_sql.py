"""Reference SQL (DuckDB dialect) for the buyer queries."""

from .geo_sql import ADDRESS_OF_IP

_BUYS = f"""
buys AS (
  SELECT * FROM (SELECT *, {ADDRESS_OF_IP} AS address FROM purchases)
  WHERE address IS NOT NULL AND purchase_ts IS NOT NULL
)"""

BUYER_SESSIONS_SQL = f"""
WITH {_BUYS}, marked AS (
  SELECT *, coalesce(purchase_ts - lag(purchase_ts) OVER w > INTERVAL 30 MINUTES, true) AS opens
  FROM buys WINDOW w AS (PARTITION BY address ORDER BY purchase_ts)
), numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY address ORDER BY purchase_ts) AS session FROM marked
)
SELECT address, min(purchase_ts) AS session_start, max(purchase_ts) AS session_end,
       count(*) AS purchase_count, count(DISTINCT product) AS product_count,
       CAST(sum(price) AS DOUBLE) AS total_money_sum
FROM numbered GROUP BY address, session"""

SEGMENT_BUYERS_SQL = f"""
WITH {_BUYS}, buyers AS (
  SELECT address, max(purchase_ts) AS last_purchase_ts, count(*) AS purchase_count,
         coalesce(sum(price), 0) AS money
  FROM buys GROUP BY address
)
SELECT address, last_purchase_ts, purchase_count, CAST(money AS DOUBLE) AS total_money_sum,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase_ts) - 1) // count(*) OVER () AS INT)
         AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchase_count) - 1) // count(*) OVER () AS INT)
         AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY money) - 1) // count(*) OVER () AS INT) AS money_score
FROM buyers"""
