"""Declared schemas of every input and result table."""

from pyspark.sql import types as T

PURCHASES = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("price", T.DecimalType(18, 2)),
    T.StructField("purchase_ts", T.TimestampType()),
    T.StructField("category", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("pd", T.DateType()),
])

#: The five fields of one event line, in the producer's order.
PURCHASE_FIELDS = ["product", "price", "purchase_ts", "category", "ip"]

EVENT_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

LANDED_LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

GEO_BLOCKS = T.StructType([
    T.StructField("network", T.StringType()),
    T.StructField("geoname_id", T.LongType()),
    T.StructField("registered_country_geoname_id", T.LongType()),
    T.StructField("represented_country_geoname_id", T.LongType()),
    T.StructField("is_anonymous_proxy", T.IntegerType()),
    T.StructField("is_satellite_provider", T.IntegerType()),
])

GEO_LOCATIONS = T.StructType([
    T.StructField("geoname_id", T.LongType()),
    T.StructField("locale_code", T.StringType()),
    T.StructField("continent_code", T.StringType()),
    T.StructField("continent_name", T.StringType()),
    T.StructField("country_iso_code", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("is_in_european_union", T.IntegerType()),
])

TABLES = {
    "purchases": PURCHASES,
    "event_lines": EVENT_LINES,
    "landed_lines": LANDED_LINES,
    "geo_blocks": GEO_BLOCKS,
    "geo_locations": GEO_LOCATIONS,
}

#: Column types of the result tables in an external database.
RESULT_COLUMN_TYPES = {
    "top_categories": "category VARCHAR(32672), purchase_count BIGINT",
    "top_categories_by_revenue": "category VARCHAR(32672), total_money_sum DOUBLE",
    "top_products": "category VARCHAR(32672), product VARCHAR(32672), purchase_count BIGINT",
    "top_countries": "country VARCHAR(32672), total_money_sum DOUBLE",
}
