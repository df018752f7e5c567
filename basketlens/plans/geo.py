"""Country, continent and block totals: purchases matched to CIDR blocks.

A *match* is a (purchase row, block with a valid network) pair whose address
lies strictly inside the block. Overlapping blocks each match; repeated
purchase rows match each time; purchases with a null or invalid address, or in
no block, drop out.

Blocks are tied to countries under one of three rules:

* ``LOCATED`` -- only blocks whose ``geoname_id`` has a location row count; an
  empty country name reads as null, and null is a country group.
* ``NAMED``   -- blocks with a non-empty network and an id, whose location
  has a non-empty name; there is no null country.
* ``ALL``     -- every valid block; the country is null when the block has no
  location, the location no name, or the name is empty.

Plan shape. The block side (a bounded dimension) is parsed once, joined to
its location, exploded into address buckets and, once its row count is
bounded from the prefix lengths, broadcast. The purchases are then scanned
once: each row's address is parsed once, probed against the broadcast blocks
and the matches are aggregated with a partial aggregate, so the only shuffle
carries one row per output group and map task. When the blocks are too large
to broadcast, purchases are first aggregated per address text (the partial
aggregate collapses a hot address before any shuffle) and the much smaller
per-address table is shuffle-joined, spread over several tasks per address
bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.network import ipv4_to_long, is_in_range, register_is_in_range
from ..operators.broadcast import DEFAULT_BROADCAST_ROWS
from ..operators.range_join import BlockIndex, index_blocks, join_addresses, once, parse_blocks
from ..operators.specific_ranges import index_ranges, most_specific_ranges
from ..operators.topk import global_top_k, top_k_per_group
from ..session import stored, unique_name
from ..sources import tables
from .rankings import as_double

LOCATED = "located"
NAMED = "named"
ALL = "all"

LOCATION_COLUMNS = ["country", "country_iso_code", "continent_name", "is_in_european_union"]


def locations_by_id(locations: DataFrame) -> DataFrame:
    """Location attributes per id, an empty country name read as null."""
    return locations.select(
        "geoname_id",
        F.when(F.col("country_name") != "", F.col("country_name")).alias("country"),
        "country_iso_code", "continent_name", "is_in_european_union")


def block_countries(blocks: DataFrame, locations: DataFrame, rule: str = LOCATED) -> DataFrame:
    """Valid, parsed blocks with their location attributes under ``rule``.

    Columns: network, geoname_id, prefix_length, first_address, last_address,
    country, country_iso_code, continent_name, is_in_european_union. Spark
    broadcasts the locations if their size allows it.
    """
    parsed = parse_blocks(blocks.select("network", "geoname_id"))
    locs = locations_by_id(locations)
    if rule == NAMED:
        parsed = parsed.where((F.col("network") != "") & F.col("geoname_id").isNotNull())
        locs = locs.where(F.col("geoname_id").isNotNull() & F.col("country").isNotNull())
        how = "inner"
    elif rule == LOCATED:
        how = "inner"
    elif rule == ALL:
        how = "left"
    else:
        raise ValueError(f"unknown block rule {rule!r}")
    return parsed.join(locs, "geoname_id", how).select(
        "network", "geoname_id", "prefix_length", "first_address", "last_address",
        *LOCATION_COLUMNS)


def block_index(blocks: DataFrame, locations: DataFrame | None = None, rule: str = ALL,
                inclusive: bool = False, bucket_bits: int = 16,
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> BlockIndex:
    """Blocks (optionally with countries) indexed by address bucket."""
    if locations is None:
        parsed = parse_blocks(blocks.select("network", "geoname_id"))
    else:
        parsed = block_countries(blocks, locations, rule)
    return index_blocks(parsed, bucket_bits, inclusive, max_broadcast_rows, raw_blocks=blocks)


def purchase_matches(purchases: DataFrame, index: BlockIndex,
                     group_cols: Sequence[str] = ()) -> DataFrame:
    """Matches of purchases to indexed blocks, ready to be summed.

    Returns ``group_cols``, ``address``, the block columns, ``n`` (purchase
    rows behind the row) and ``money`` (their exact price sum, null if none
    priced). Summing ``n`` and ``money`` over any grouping of the block and
    ``group_cols`` columns gives the per-match counts and totals.
    """
    group_cols = list(group_cols)
    if index.broadcast:
        facts = purchases.select(*group_cols, F.lit(1).cast("long").alias("n"),
                                 F.col("price").alias("money"),
                                 once(ipv4_to_long("ip"), "address"))
    else:
        per_text = (purchases.groupBy("ip", *group_cols)
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("money")))
        facts = per_text.select(*group_cols, "n", "money", once(ipv4_to_long("ip"), "address"))
    return join_addresses(facts, "address", index)


def matches_for(blocks: DataFrame, locations: DataFrame, purchases: DataFrame,
                rule: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Purchase matches to blocks tied to countries under ``rule``."""
    return purchase_matches(purchases, block_index(blocks, locations, rule), group_cols)


def _totals(matches: DataFrame, keys: Sequence[str]) -> DataFrame:
    return matches.groupBy(*keys).agg(F.sum("n").alias("purchase_count"),
                                      F.sum("money").alias("total_money_sum"))


# ---------------------------------------------------------------- queries

def top_countries(purchases: DataFrame, blocks: DataFrame, locations: DataFrame,
                  rule: str = LOCATED, k: int = 10) -> DataFrame:
    """Top k countries by money spent under a block rule."""
    totals = _totals(matches_for(blocks, locations, purchases, rule), ["country"])
    return (global_top_k(totals, ["total_money_sum"], ["country"], k)
            .select("country", as_double("total_money_sum")))


def top_countries_named(purchases: DataFrame, blocks: DataFrame, locations: DataFrame,
                        k: int = 10) -> DataFrame:
    """Top k named countries by money spent."""
    return top_countries(purchases, blocks, locations, NAMED, k)


def country_revenue(purchases: DataFrame, blocks: DataFrame, locations: DataFrame,
                    rule: str = LOCATED) -> DataFrame:
    """Matches and money per country, every country with a match."""
    return (_totals(matches_for(blocks, locations, purchases, rule), ["country"])
            .select("country", "purchase_count", as_double("total_money_sum")))


def country_revenue_inclusive(purchases: DataFrame, blocks: DataFrame,
                              locations: DataFrame) -> DataFrame:
    """Matches and money per country when a block's first and last address count as inside.

    The usual rule leaves the network and broadcast addresses (and all of a
    /31 or /32) outside; real geolocation data assigns them too. Comparing the
    two shows how much money the strict rule leaves unassigned.
    """
    index = block_index(blocks, locations, LOCATED, inclusive=True)
    return (_totals(purchase_matches(purchases, index), ["country"])
            .select("country", "purchase_count", as_double("total_money_sum")))


def country_revenue_by_day(purchases: DataFrame, blocks: DataFrame,
                           locations: DataFrame) -> DataFrame:
    """Matches and money per stored day partition and country."""
    return (_totals(matches_for(blocks, locations, purchases, LOCATED, ["pd"]), ["pd", "country"])
            .select("pd", "country", "purchase_count", as_double("total_money_sum")))


def continent_revenue(purchases: DataFrame, blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Matches and money per continent."""
    return (_totals(matches_for(blocks, locations, purchases, LOCATED), ["continent_name"])
            .select("continent_name", "purchase_count", as_double("total_money_sum")))


def eu_revenue_share(purchases: DataFrame, blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Money inside and outside the European Union, with each group's share.

    The share's denominator is a window over the (at most two) flag groups.
    """
    totals = (matches_for(blocks, locations, purchases, LOCATED)
              .groupBy("is_in_european_union").agg(F.sum("money").alias("total")))
    everything = F.sum("total").over(Window.partitionBy())
    return totals.select(
        "is_in_european_union",
        F.col("total").cast("double").alias("total_money_sum"),
        (F.col("total").cast("double") / everything.cast("double")).alias("share"))


def distinct_buyers_per_country(purchases: DataFrame, blocks: DataFrame,
                                locations: DataFrame) -> DataFrame:
    """Distinct buyer addresses (as numbers) per country."""
    matches = matches_for(blocks, locations, purchases, LOCATED)
    return matches.groupBy("country").agg(F.count_distinct("address").alias("buyer_count"))


def approx_distinct_buyers_per_country(purchases: DataFrame, blocks: DataFrame,
                                       locations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyer addresses per country.

    ``rsd`` is the relative standard deviation of the estimate; at the default
    1% an error above 5% is a five-sigma event. The sketch is mergeable, so the
    aggregate is partial on the map side and ships only fixed-size registers.
    """
    matches = matches_for(blocks, locations, purchases, LOCATED)
    return matches.groupBy("country").agg(
        F.approx_count_distinct("address", rsd).cast("double").alias("approx_buyers"))


def top_products_per_country(purchases: DataFrame, blocks: DataFrame, locations: DataFrame,
                             k: int = 10) -> DataFrame:
    """For each named country, at most k products by matched purchases."""
    counts = (matches_for(blocks, locations, purchases, NAMED, ["product"])
              .groupBy("country", "product").agg(F.sum("n").alias("purchase_count")))
    return top_k_per_group(counts, ["country"], ["purchase_count"], ["product"], k) \
        .select("country", "product", "purchase_count")


def top_categories_per_country(purchases: DataFrame, blocks: DataFrame, locations: DataFrame,
                               k: int = 10) -> DataFrame:
    """For each named country, at most k categories by money spent."""
    totals = (matches_for(blocks, locations, purchases, NAMED, ["category"])
              .groupBy("country", "category").agg(F.sum("money").alias("total_money_sum")))
    return top_k_per_group(totals, ["country"], ["total_money_sum"], ["category"], k) \
        .select("country", "category", as_double("total_money_sum"))


def specific_countries(blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Disjoint address ranges with the ``network`` and ``country`` of their most specific block.

    The blocks are stored once parsed, as cutting them reads them several times.
    """
    located = block_countries(blocks, locations, ALL).select(
        "network", "country", "prefix_length", "first_address", "last_address")
    return most_specific_ranges(stored(located, "located-blocks"))


def country_revenue_longest_prefix(purchases: DataFrame, blocks: DataFrame,
                                   locations: DataFrame) -> DataFrame:
    """Money per country when each purchase takes only its most specific block.

    The blocks are first cut into disjoint ranges, so each purchase matches at
    most one and nothing is compared or shuffled per address.
    """
    index = index_ranges(specific_countries(blocks, locations), blocks.count())
    return (_totals(purchase_matches(purchases, index), ["country"])
            .select("country", "purchase_count", as_double("total_money_sum")))


def purchases_by_network_flags(purchases: DataFrame, blocks: DataFrame) -> DataFrame:
    """Matches and money by the blocks' anonymous-proxy and satellite-provider flags.

    Shows how much of the shop's money arrives through anonymizing proxies or
    satellite links, where an address says little about the buyer's country.
    Every valid block counts, whatever its location.
    """
    parsed = parse_blocks(blocks.select("network", "is_anonymous_proxy",
                                        "is_satellite_provider"))
    index = index_blocks(parsed, raw_blocks=blocks)
    return (_totals(purchase_matches(purchases, index),
                    ["is_anonymous_proxy", "is_satellite_provider"])
            .select("is_anonymous_proxy", "is_satellite_provider", "purchase_count",
                    as_double("total_money_sum")))


def unmatched_purchases(purchases: DataFrame, blocks: DataFrame) -> DataFrame:
    """Purchases with a valid address that lies in no valid block."""
    index = block_index(blocks)
    facts = purchases.select("*", once(ipv4_to_long("ip"), "address"))
    return join_addresses(facts, "address", index, how="left_anti").select(*purchases.columns)


def cidr_join(purchases: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every (purchase, block containing its address) pair."""
    index = block_index(blocks)
    facts = purchases.select("product", "price", "category", "ip",
                             once(ipv4_to_long("ip"), "address"))
    return join_addresses(facts, "address", index).select(
        "product", "price", "category", "ip", "network")


def enrich_purchases(purchases: DataFrame, blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Each purchase tagged with the country of every block containing its address."""
    index = block_index(blocks, locations, ALL)
    facts = purchases.select("product", "price", "category", "ip",
                             once(ipv4_to_long("ip"), "address"))
    return join_addresses(facts, "address", index).select(
        "product", "price", "category", "ip", F.col("country").alias("country_name"),
        "country_iso_code")


def purchases_in_network(purchases: DataFrame, network: str) -> DataFrame:
    """Purchases whose address lies in one given network (constant-folded bounds)."""
    return purchases.where(is_in_range(F.col("ip"), F.lit(network)))


def block_purchase_counts(spark: SparkSession, purchases: DataFrame,
                          blocks: DataFrame) -> DataFrame:
    """Purchases and money per block, querying through the SQL ``is_in_range`` function.

    The SQL joins each purchase to the blocks of its address bucket and keeps
    the pairs the SQL function accepts. A numeric bounds test runs first in the
    join condition, so the function's text parsing runs only on candidate
    pairs. Only one row per block and task is shuffled.
    """
    register_is_in_range(spark)
    index = block_index(blocks)
    addressed = (purchases.select("ip", "price", once(ipv4_to_long("ip"), "address"))
                 .where(F.col("address").isNotNull())
                 .withColumn("bucket", F.shiftright("address", 32 - index.bucket_bits)))
    addresses, buckets = unique_name("addresses"), unique_name("block_buckets")
    addressed.createOrReplaceTempView(addresses)
    index.frame.createOrReplaceTempView(buckets)
    hint = "/*+ BROADCAST(b) */ " if index.broadcast else ""
    counts = spark.sql(f"""
        SELECT {hint}b.network, count(*) AS purchase_count,
               CAST(sum(p.price) AS DOUBLE) AS total_money_sum
        FROM {addresses} p JOIN {buckets} b
          ON p.bucket = b._bucket
         AND b.first_address < p.address AND p.address < b.last_address
         AND is_in_range(p.ip, b.network)
        GROUP BY b.network""")
    for view in (addresses, buckets):  # the plan keeps what it needs
        spark.catalog.dropTempView(view)
    return counts


# ---------------------------------------------------------------- entry points

def _geo(spark: SparkSession, folder: str):
    return (tables.purchases(spark, folder), tables.geo_blocks(spark, folder),
            tables.geo_locations(spark, folder))


def top_countries_at(spark: SparkSession, folder: str) -> DataFrame:
    return top_countries(*_geo(spark, folder))


def top_countries_named_at(spark: SparkSession, folder: str) -> DataFrame:
    return top_countries_named(*_geo(spark, folder))


def top_countries_all_blocks_at(spark: SparkSession, folder: str) -> DataFrame:
    return top_countries(*_geo(spark, folder), rule=ALL)


def country_revenue_at(spark: SparkSession, folder: str) -> DataFrame:
    return country_revenue(*_geo(spark, folder))


def country_revenue_inclusive_at(spark: SparkSession, folder: str) -> DataFrame:
    return country_revenue_inclusive(*_geo(spark, folder))


def country_revenue_by_day_at(spark: SparkSession, folder: str) -> DataFrame:
    return country_revenue_by_day(*_geo(spark, folder))


def continent_revenue_at(spark: SparkSession, folder: str) -> DataFrame:
    return continent_revenue(*_geo(spark, folder))


def eu_revenue_share_at(spark: SparkSession, folder: str) -> DataFrame:
    return eu_revenue_share(*_geo(spark, folder))


def distinct_buyers_per_country_at(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_buyers_per_country(*_geo(spark, folder))


def approx_distinct_buyers_per_country_at(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_buyers_per_country(*_geo(spark, folder))


def top_products_per_country_at(spark: SparkSession, folder: str) -> DataFrame:
    return top_products_per_country(*_geo(spark, folder))


def top_categories_per_country_at(spark: SparkSession, folder: str) -> DataFrame:
    return top_categories_per_country(*_geo(spark, folder))


def country_revenue_longest_prefix_at(spark: SparkSession, folder: str) -> DataFrame:
    return country_revenue_longest_prefix(*_geo(spark, folder))


def purchases_by_network_flags_at(spark: SparkSession, folder: str) -> DataFrame:
    return purchases_by_network_flags(tables.purchases(spark, folder),
                                      tables.geo_blocks(spark, folder))


def unmatched_purchases_at(spark: SparkSession, folder: str) -> DataFrame:
    return unmatched_purchases(tables.purchases(spark, folder), tables.geo_blocks(spark, folder))


def cidr_join_at(spark: SparkSession, folder: str) -> DataFrame:
    return cidr_join(tables.purchases(spark, folder), tables.geo_blocks(spark, folder))


def enrich_purchases_at(spark: SparkSession, folder: str) -> DataFrame:
    return enrich_purchases(*_geo(spark, folder))


def purchases_in_network_at(spark: SparkSession, folder: str) -> DataFrame:
    return purchases_in_network(tables.purchases(spark, folder), "80.0.0.0/4")


def block_purchase_counts_at(spark: SparkSession, folder: str) -> DataFrame:
    return block_purchase_counts(spark, tables.purchases(spark, folder),
                                 tables.geo_blocks(spark, folder))
