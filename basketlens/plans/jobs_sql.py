"""Reference SQL (DuckDB dialect) for the database exports: what each reads back."""

from .geo_sql import TOP_COUNTRIES_ALL_BLOCKS_SQL
from .rankings_sql import (TOP_CATEGORIES_BY_COUNT_SQL, TOP_PRODUCTS_PER_CATEGORY_SQL,
                           TOP_PRODUCTS_RANKED_SQL)

EXPORT_RESULT_TABLES_SQL = f"""
SELECT 'top_categories' AS table_name, count(*) AS row_count
FROM ({TOP_CATEGORIES_BY_COUNT_SQL}) a
UNION ALL SELECT 'top_products', count(*) FROM ({TOP_PRODUCTS_RANKED_SQL}) b
UNION ALL SELECT 'top_countries', count(*) FROM ({TOP_COUNTRIES_ALL_BLOCKS_SQL}) c"""

EXPORT_ROWS_BY_POSITION_SQL = TOP_PRODUCTS_PER_CATEGORY_SQL
