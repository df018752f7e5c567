"""Reference SQL (DuckDB dialect) for the geo queries.

Each constant states what a query returns as a plain SQL query over the
tables ``purchases``, ``geo_blocks`` and ``geo_locations``; the test suite
runs them in DuckDB and compares the rows with the Spark plans. The CTEs are
composed from the fragments below so every query uses one definition of a
valid address and network.
"""

_OCTET = "TRY_CAST(split_part({t}, '.', {i}) AS BIGINT)"


def _address(text: str) -> str:
    o = [_OCTET.format(t=text, i=i) for i in range(1, 5)]
    shape = "[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}"
    return (f"CASE WHEN regexp_full_match({text}, '{shape}') "
            f"AND {o[0]} <= 255 AND {o[1]} <= 255 AND {o[2]} <= 255 AND {o[3]} <= 255 "
            f"THEN {o[0]} * 16777216 + {o[1]} * 65536 + {o[2]} * 256 + {o[3]} END")


ADDRESS_OF_IP = _address("ip")

#: Valid blocks: network, geoname_id, prefix_length, first_address, last_address.
VALID_BLOCKS = f"""
valid_blocks AS (
  SELECT network, geoname_id, prefix_length,
         base - (base % (CAST(1 AS BIGINT) << (32 - prefix_length))) AS first_address,
         base - (base % (CAST(1 AS BIGINT) << (32 - prefix_length)))
           + (CAST(1 AS BIGINT) << (32 - prefix_length)) - 1 AS last_address
  FROM (SELECT network, geoname_id,
               {_address("split_part(network, '/', 1)")} AS base,
               TRY_CAST(split_part(network, '/', 2) AS INTEGER) AS prefix_length
        FROM geo_blocks
        WHERE regexp_full_match(network,
              '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}/[0-9]{{1,2}}')) s
  WHERE base IS NOT NULL AND prefix_length <= 32
)"""

PURCHASE_ADDRESSES = f"""
purchase_addresses AS (
  SELECT *, {ADDRESS_OF_IP} AS address FROM purchases
)"""

LOCATIONS = """
locs AS (
  SELECT geoname_id, CASE WHEN country_name <> '' THEN country_name END AS country,
         country_iso_code, continent_name, is_in_european_union
  FROM geo_locations
)"""

#: Blocks whose location exists.
LOCATED_BLOCKS = """
located_blocks AS (
  SELECT b.*, l.country, l.country_iso_code, l.continent_name, l.is_in_european_union
  FROM valid_blocks b JOIN locs l ON b.geoname_id = l.geoname_id
)"""

#: Blocks with a non-empty network and id whose location has a non-empty name.
NAMED_BLOCKS = """
named_blocks AS (
  SELECT b.*, l.country, l.country_iso_code
  FROM valid_blocks b JOIN locs l ON b.geoname_id = l.geoname_id
  WHERE b.network <> '' AND l.country IS NOT NULL
)"""

#: Every valid block, with its location when it has one.
ALL_BLOCKS = """
all_blocks AS (
  SELECT b.*, l.country, l.country_iso_code
  FROM valid_blocks b LEFT JOIN locs l ON b.geoname_id = l.geoname_id
)"""


def matches_cte(blocks: str) -> str:
    return f"""
matches AS (
  SELECT p.*, b.network, b.prefix_length, b.country
         {', b.continent_name, b.is_in_european_union' if blocks == 'located_blocks' else ''}
  FROM purchase_addresses p JOIN {blocks} b
    ON p.address > b.first_address AND p.address < b.last_address
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_LOCATED = with_ctes(VALID_BLOCKS, PURCHASE_ADDRESSES, LOCATIONS, LOCATED_BLOCKS,
                 matches_cte("located_blocks"))
_NAMED = with_ctes(VALID_BLOCKS, PURCHASE_ADDRESSES, LOCATIONS, NAMED_BLOCKS,
               matches_cte("named_blocks"))
_ALL = with_ctes(VALID_BLOCKS, PURCHASE_ADDRESSES, LOCATIONS, ALL_BLOCKS, matches_cte("all_blocks"))

TOP_COUNTRIES_SQL = _LOCATED + """
SELECT country, CAST(sum(price) AS DOUBLE) AS total_money_sum FROM matches
GROUP BY country ORDER BY sum(price) DESC NULLS LAST, country ASC NULLS LAST LIMIT 10"""

TOP_COUNTRIES_NAMED_SQL = _NAMED + """
SELECT country, CAST(sum(price) AS DOUBLE) AS total_money_sum FROM matches
GROUP BY country ORDER BY sum(price) DESC NULLS LAST, country ASC NULLS LAST LIMIT 10"""

TOP_COUNTRIES_ALL_BLOCKS_SQL = _ALL + """
SELECT country, CAST(sum(price) AS DOUBLE) AS total_money_sum FROM matches
GROUP BY country ORDER BY sum(price) DESC NULLS LAST, country ASC NULLS LAST LIMIT 10"""

COUNTRY_REVENUE_SQL = _LOCATED + """
SELECT country, count(*) AS purchase_count, CAST(sum(price) AS DOUBLE) AS total_money_sum
FROM matches GROUP BY country"""

COUNTRY_REVENUE_BY_DAY_SQL = _LOCATED + """
SELECT pd, country, count(*) AS purchase_count, CAST(sum(price) AS DOUBLE) AS total_money_sum
FROM matches GROUP BY pd, country"""

CONTINENT_REVENUE_SQL = _LOCATED + """
SELECT continent_name, count(*) AS purchase_count,
       CAST(sum(price) AS DOUBLE) AS total_money_sum
FROM matches GROUP BY continent_name"""

EU_REVENUE_SHARE_SQL = _LOCATED + """
SELECT is_in_european_union, CAST(sum(price) AS DOUBLE) AS total_money_sum,
       CAST(sum(price) AS DOUBLE) / CAST(sum(sum(price)) OVER () AS DOUBLE) AS share
FROM matches GROUP BY is_in_european_union"""

DISTINCT_BUYERS_PER_COUNTRY_SQL = _LOCATED + """
SELECT country, count(DISTINCT address) AS buyer_count FROM matches GROUP BY country"""

TOP_PRODUCTS_PER_COUNTRY_SQL = _NAMED + """
SELECT country, product, purchase_count FROM (
  SELECT country, product, count(*) AS purchase_count,
         row_number() OVER (PARTITION BY country
                            ORDER BY count(*) DESC, product ASC NULLS LAST) AS n
  FROM matches GROUP BY country, product) t
WHERE n <= 10"""

TOP_CATEGORIES_PER_COUNTRY_SQL = _NAMED + """
SELECT country, category, CAST(total AS DOUBLE) AS total_money_sum FROM (
  SELECT country, category, sum(price) AS total,
         row_number() OVER (PARTITION BY country
                            ORDER BY sum(price) DESC NULLS LAST, category ASC NULLS LAST) AS n
  FROM matches GROUP BY country, category) t
WHERE n <= 10"""

COUNTRY_REVENUE_LONGEST_PREFIX_SQL = with_ctes(
    VALID_BLOCKS, LOCATIONS, ALL_BLOCKS, PURCHASE_ADDRESSES,
    """
numbered AS (SELECT *, row_number() OVER () AS purchase_id FROM purchase_addresses)""",
    """
ranked AS (
  SELECT p.purchase_id, p.price, b.country,
         row_number() OVER (PARTITION BY p.purchase_id
                            ORDER BY b.prefix_length DESC, b.network ASC) AS n
  FROM numbered p JOIN all_blocks b
    ON p.address > b.first_address AND p.address < b.last_address
)""") + """
SELECT country, count(*) AS purchase_count, CAST(sum(price) AS DOUBLE) AS total_money_sum
FROM ranked WHERE n = 1 GROUP BY country"""

UNMATCHED_PURCHASES_SQL = with_ctes(VALID_BLOCKS, PURCHASE_ADDRESSES) + """
SELECT product, price, purchase_ts, category, ip, pd FROM purchase_addresses p
WHERE address IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM valid_blocks b
  WHERE p.address > b.first_address AND p.address < b.last_address)"""

CIDR_JOIN_SQL = with_ctes(VALID_BLOCKS, PURCHASE_ADDRESSES) + """
SELECT p.product, p.price, p.category, p.ip, b.network
FROM purchase_addresses p JOIN valid_blocks b
  ON p.address > b.first_address AND p.address < b.last_address"""

ENRICH_PURCHASES_SQL = _ALL + """
SELECT product, price, category, ip, country AS country_name, country_iso_code FROM (
  SELECT p.product, p.price, p.category, p.ip, b.country, b.country_iso_code
  FROM purchase_addresses p JOIN all_blocks b
    ON p.address > b.first_address AND p.address < b.last_address) t"""

PURCHASES_IN_NETWORK_SQL = with_ctes(PURCHASE_ADDRESSES) + """
SELECT product, price, purchase_ts, category, ip, pd FROM purchase_addresses
WHERE address > 1342177280 AND address < 1610612735"""

BLOCK_PURCHASE_COUNTS_SQL = with_ctes(VALID_BLOCKS, PURCHASE_ADDRESSES) + """
SELECT b.network, count(*) AS purchase_count, CAST(sum(p.price) AS DOUBLE) AS total_money_sum
FROM purchase_addresses p JOIN valid_blocks b
  ON p.address > b.first_address AND p.address < b.last_address
GROUP BY b.network"""

COUNTRY_REVENUE_INCLUSIVE_SQL = with_ctes(VALID_BLOCKS, PURCHASE_ADDRESSES, LOCATIONS,
                                          LOCATED_BLOCKS) + """
SELECT b.country, count(*) AS purchase_count, CAST(sum(p.price) AS DOUBLE) AS total_money_sum
FROM purchase_addresses p JOIN located_blocks b
  ON p.address >= b.first_address AND p.address <= b.last_address
GROUP BY b.country"""

PURCHASES_BY_NETWORK_FLAGS_SQL = with_ctes(VALID_BLOCKS, PURCHASE_ADDRESSES) + """
SELECT g.is_anonymous_proxy, g.is_satellite_provider, count(*) AS purchase_count,
       CAST(sum(p.price) AS DOUBLE) AS total_money_sum
FROM purchase_addresses p
JOIN valid_blocks b ON p.address > b.first_address AND p.address < b.last_address
JOIN geo_blocks g ON g.network = b.network
GROUP BY g.is_anonymous_proxy, g.is_satellite_provider"""
