"""Reports over network blocks, locations and buyer addresses.

Blocks and locations are bounded dimensions; address texts come from the
purchases fact table and are aggregated with a partial aggregate before any
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.network import cidr_bounds, ipv4_to_long
from ..operators.broadcast import sized_side
from ..operators.intervals import single_label_ranges
from ..operators.range_join import once, parse_blocks
from ..sources import tables
from .geo import NAMED, block_countries, locations_by_id


def cidr_block_bounds(blocks: DataFrame) -> DataFrame:
    """Every block with prefix length, first and last address and usable hosts.

    Invalid networks keep their row with null bounds.
    """
    parsed = blocks.select("network", once(cidr_bounds("network"), "b"))
    return parsed.select(
        "network",
        F.col("b.prefix_length").alias("prefix_length"),
        F.col("b.first_address").alias("first_address"),
        F.col("b.last_address").alias("last_address"),
        F.when(F.col("b.first_address").isNotNull(), F.greatest(
            F.col("b.last_address") - F.col("b.first_address") - 1, F.lit(0))).alias("usable_hosts"))


def ip_address_parse(purchases: DataFrame) -> DataFrame:
    """Each distinct non-null address text with its number (or null) and row count.

    The parse runs once per distinct text, after the aggregate.
    """
    counts = (purchases.where(F.col("ip").isNotNull()).groupBy("ip")
              .agg(F.count(F.lit(1)).alias("row_count")))
    return counts.select("ip", ipv4_to_long("ip").alias("address"), "row_count")


def invalid_ip_report(purchases: DataFrame) -> DataFrame:
    """Distinct address texts that are not valid IPv4 (null included) with row counts."""
    counts = purchases.groupBy("ip").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(ipv4_to_long("ip").isNull()).select("ip", "row_count")


def dangling_block_locations(blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Blocks whose non-null location id has no location row."""
    ids = sized_side(locations.select("geoname_id").where(F.col("geoname_id").isNotNull()))
    return (blocks.where(F.col("geoname_id").isNotNull())
            .join(ids.frame, "geoname_id", "left_anti")
            .select("network", "geoname_id"))


def geo_lookup(blocks: DataFrame, locations: DataFrame, how: str = "inner") -> DataFrame:
    """Blocks joined to their location's country (network text not validated).

    ``how='inner'`` keeps blocks whose id has a location; ``how='left'`` keeps
    every block, with null country fields when there is no location.
    """
    locs = sized_side(locations_by_id(locations).select(
        "geoname_id", F.col("country").alias("country_name"), "country_iso_code"))
    return blocks.select("network", "geoname_id").join(locs.frame, "geoname_id", how) \
        .select("network", "country_name", "country_iso_code")


def geo_lookup_named(blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Blocks with a network and id joined to locations with an id and a name."""
    b = blocks.where((F.col("network") != "") & F.col("geoname_id").isNotNull())
    locs = locations.where(F.col("geoname_id").isNotNull() & F.col("country_name").isNotNull()
                           & (F.col("country_name") != ""))
    small = sized_side(locs.select("geoname_id", "country_name", "country_iso_code"))
    return b.select("network", "geoname_id").join(small.frame, "geoname_id") \
        .select("network", "country_name", "country_iso_code")


def overlapping_blocks(blocks: DataFrame) -> DataFrame:
    """Pairs of valid blocks whose ranges overlap (one then contains the other).

    Block A contains block B exactly when A's prefix is no longer than B's and
    B's first address with A's host bits cleared is A's first address. So B is
    given one key per prefix length present among the blocks, (p, B.first >>
    (32 - p)), and joined on equality with A's own key (A.p, A.first >> (32 -
    A.p)). Every joined pair is a true containment: no candidate pairs are
    generated and filtered.
    """
    parsed = parse_blocks(blocks.select("network", "geoname_id"))
    outer = parsed.select(
        F.col("network").alias("outer_network"), F.col("geoname_id").alias("outer_geoname_id"),
        F.col("prefix_length").alias("outer_prefix"),
        F.col("first_address").alias("outer_first"),
        F.expr("shiftright(first_address, 32 - prefix_length)").alias("outer_key"))
    lengths = sized_side(parsed.select(F.col("prefix_length").alias("p")).distinct(),
                         max_rows=33)
    inner = (parsed.withColumn("p", F.explode(F.sequence(F.lit(0), F.col("prefix_length"))))
             .join(lengths.frame, "p", "left_semi")
             .select(F.col("network").alias("inner_network"),
                     F.col("geoname_id").alias("inner_geoname_id"),
                     F.col("prefix_length").alias("inner_prefix"),
                     F.col("first_address").alias("inner_first"), "p",
                     F.expr("shiftright(first_address, 32 - p)").alias("inner_key")))
    side = sized_side(outer)
    pairs = inner.join(side.frame, (F.col("p") == F.col("outer_prefix"))
                       & (F.col("inner_key") == F.col("outer_key")))
    same_range = ((F.col("outer_prefix") == F.col("inner_prefix"))
                  & (F.col("outer_first") == F.col("inner_first")))
    keep = (F.col("outer_network") != F.col("inner_network")) & (
        ~same_range | (F.col("outer_network") < F.col("inner_network")))
    return pairs.where(keep).select("outer_network", "inner_network",
                                    "outer_geoname_id", "inner_geoname_id")


def country_address_coverage(blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Blocks and addresses per named country (nested blocks counted in full)."""
    named = block_countries(blocks, locations, NAMED)
    return named.groupBy(F.col("country")).agg(
        F.count(F.lit(1)).alias("block_count"),
        F.sum(F.col("last_address") - F.col("first_address") + 1).cast("long")
        .alias("address_count"))


def coalesce_country_ranges(blocks: DataFrame, locations: DataFrame,
                            range_bits: int = 8) -> DataFrame:
    """Maximal address ranges whose covering blocks all name one country.

    Blocks as in the named lookup (valid networks only); each covers its first
    to last address inclusive. See ``operators.intervals`` for the sweep.
    """
    named = block_countries(blocks, locations, NAMED).select(
        F.col("first_address").alias("lo"), F.col("last_address").alias("hi"),
        F.col("country").alias("label"))
    return single_label_ranges(named, range_bits).select(
        F.col("lo").alias("range_start"), F.col("hi").alias("range_end"),
        F.col("label").alias("country"))


# ---------------------------------------------------------------- entry points

def cidr_block_bounds_at(spark: SparkSession, folder: str) -> DataFrame:
    return cidr_block_bounds(tables.geo_blocks(spark, folder))


def ip_address_parse_at(spark: SparkSession, folder: str) -> DataFrame:
    return ip_address_parse(tables.purchases(spark, folder))


def invalid_ip_report_at(spark: SparkSession, folder: str) -> DataFrame:
    return invalid_ip_report(tables.purchases(spark, folder))


def dangling_block_locations_at(spark: SparkSession, folder: str) -> DataFrame:
    return dangling_block_locations(tables.geo_blocks(spark, folder),
                                    tables.geo_locations(spark, folder))


def geo_lookup_inner_at(spark: SparkSession, folder: str) -> DataFrame:
    return geo_lookup(tables.geo_blocks(spark, folder), tables.geo_locations(spark, folder))


def geo_lookup_left_at(spark: SparkSession, folder: str) -> DataFrame:
    return geo_lookup(tables.geo_blocks(spark, folder), tables.geo_locations(spark, folder),
                      "left")


def geo_lookup_named_at(spark: SparkSession, folder: str) -> DataFrame:
    return geo_lookup_named(tables.geo_blocks(spark, folder), tables.geo_locations(spark, folder))


def overlapping_blocks_at(spark: SparkSession, folder: str) -> DataFrame:
    return overlapping_blocks(tables.geo_blocks(spark, folder))


def country_address_coverage_at(spark: SparkSession, folder: str) -> DataFrame:
    return country_address_coverage(tables.geo_blocks(spark, folder),
                                    tables.geo_locations(spark, folder))


def coalesce_country_ranges_at(spark: SparkSession, folder: str) -> DataFrame:
    return coalesce_country_ranges(tables.geo_blocks(spark, folder),
                                   tables.geo_locations(spark, folder))
