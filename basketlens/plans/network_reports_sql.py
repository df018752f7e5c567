"""Reference SQL (DuckDB dialect) for the block, location and address reports."""

from .geo_sql import ADDRESS_OF_IP, LOCATIONS, NAMED_BLOCKS, VALID_BLOCKS, with_ctes

CIDR_BLOCK_BOUNDS_SQL = with_ctes(VALID_BLOCKS) + """
SELECT g.network, v.prefix_length, v.first_address, v.last_address,
       CASE WHEN v.first_address IS NOT NULL
            THEN greatest(v.last_address - v.first_address - 1, 0) END AS usable_hosts
FROM geo_blocks g LEFT JOIN valid_blocks v ON g.network = v.network"""

IP_ADDRESS_PARSE_SQL = f"""
SELECT ip, {ADDRESS_OF_IP} AS address, count(*) AS row_count
FROM purchases WHERE ip IS NOT NULL GROUP BY ip"""

INVALID_IP_REPORT_SQL = f"""
SELECT ip, count(*) AS row_count FROM purchases
WHERE ({ADDRESS_OF_IP}) IS NULL GROUP BY ip"""

DANGLING_BLOCK_LOCATIONS_SQL = """
SELECT network, geoname_id FROM geo_blocks b
WHERE geoname_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM geo_locations l WHERE l.geoname_id = b.geoname_id)"""

GEO_LOOKUP_INNER_SQL = with_ctes(LOCATIONS) + """
SELECT b.network, l.country AS country_name, l.country_iso_code
FROM geo_blocks b JOIN locs l ON b.geoname_id = l.geoname_id"""

GEO_LOOKUP_LEFT_SQL = with_ctes(LOCATIONS) + """
SELECT b.network, l.country AS country_name, l.country_iso_code
FROM geo_blocks b LEFT JOIN locs l ON b.geoname_id = l.geoname_id"""

GEO_LOOKUP_NAMED_SQL = """
SELECT b.network, l.country_name, l.country_iso_code
FROM geo_blocks b JOIN geo_locations l ON b.geoname_id = l.geoname_id
WHERE b.network <> '' AND l.country_name IS NOT NULL AND l.country_name <> ''"""

OVERLAPPING_BLOCKS_SQL = with_ctes(VALID_BLOCKS) + """
SELECT a.network AS outer_network, b.network AS inner_network,
       a.geoname_id AS outer_geoname_id, b.geoname_id AS inner_geoname_id
FROM valid_blocks a JOIN valid_blocks b
  ON a.first_address <= b.first_address AND b.last_address <= a.last_address
WHERE a.network <> b.network
  AND (a.last_address - a.first_address > b.last_address - b.first_address
       OR a.network < b.network)"""

COUNTRY_ADDRESS_COVERAGE_SQL = with_ctes(VALID_BLOCKS, LOCATIONS, NAMED_BLOCKS) + """
SELECT country, count(*) AS block_count,
       CAST(sum(last_address - first_address + 1) AS BIGINT) AS address_count
FROM named_blocks GROUP BY country"""

COALESCE_COUNTRY_RANGES_SQL = with_ctes(VALID_BLOCKS, LOCATIONS, NAMED_BLOCKS) + """,
points AS (
  SELECT first_address AS pos FROM named_blocks
  UNION SELECT last_address + 1 FROM named_blocks
),
segments AS (
  SELECT pos AS lo, lead(pos) OVER (ORDER BY pos) - 1 AS hi FROM points
),
covered AS (
  SELECT s.lo, s.hi, count(DISTINCT n.country) AS names, min(n.country) AS country
  FROM segments s JOIN named_blocks n ON n.first_address <= s.lo AND s.hi <= n.last_address
  WHERE s.hi IS NOT NULL GROUP BY s.lo, s.hi
),
single AS (SELECT lo, hi, country FROM covered WHERE names = 1),
flagged AS (
  SELECT *, CASE WHEN lag(hi) OVER (ORDER BY lo) + 1 = lo
                  AND lag(country) OVER (ORDER BY lo) = country THEN 0 ELSE 1 END AS new_run
  FROM single
),
runs AS (SELECT *, sum(new_run) OVER (ORDER BY lo) AS run FROM flagged)
SELECT min(lo) AS range_start, max(hi) AS range_end, any_value(country) AS country
FROM runs GROUP BY run"""

