"""Reference SQL (DuckDB dialect) for the saved result tables: what each reads back."""

from .geo_sql import ENRICH_PURCHASES_SQL, TOP_COUNTRIES_ALL_BLOCKS_SQL
from .network_reports_sql import GEO_LOOKUP_LEFT_SQL
from .rankings_sql import (TOP_CATEGORIES_BY_COUNT_SQL, TOP_PRODUCTS_PER_CATEGORY_SQL,
                           TOP_PRODUCTS_RANKED_SQL)

WRITE_PURCHASES_CSV_SQL = """
SELECT product, price, date_trunc('second', purchase_ts) AS purchase_ts, category, ip, pd
FROM purchases"""

SAVE_QUERY_AS_TABLE_SQL = TOP_PRODUCTS_PER_CATEGORY_SQL
WAREHOUSE_TOP_CATEGORIES_TABLE_SQL = TOP_CATEGORIES_BY_COUNT_SQL
WAREHOUSE_TOP_PRODUCTS_TABLE_SQL = TOP_PRODUCTS_RANKED_SQL
WAREHOUSE_TOP_COUNTRIES_TABLE_SQL = TOP_COUNTRIES_ALL_BLOCKS_SQL
BUILD_GEO_LOOKUP_TABLE_SQL = GEO_LOOKUP_LEFT_SQL
ENRICH_PURCHASES_WITH_COUNTRY_SQL = ENRICH_PURCHASES_SQL
