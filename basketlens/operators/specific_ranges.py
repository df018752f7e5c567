"""Disjoint address ranges that each carry their most specific block.

Blocks nest: a small network inside a large one usually has a location of its
own. An address then belongs to the smallest block around it. Deciding that
once per range instead of once per purchase leaves every address with at most
one match, so a join with the ranges neither repeats a purchase nor has to
compare its matches afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .broadcast import DEFAULT_BROADCAST_ROWS, sized_side
from .range_join import BUCKET, BlockIndex

#: The address space is cut into 2**REGION_BITS regions that are ordered separately.
REGION_BITS = 8


def most_specific_ranges(blocks: DataFrame, inclusive: bool = False) -> DataFrame:
    """Cut parsed blocks (see ``parse_blocks``) into ranges of one block each.

    Returns the columns of ``blocks`` with ``first_address`` and
    ``last_address`` (both inside) replaced by the bounds of the range. The
    block of a range has the longest prefix of all that contain it; of equal
    blocks, the one whose ``network`` text is smaller. Unless ``inclusive``,
    the first and last address of a block lie outside it, so those of a nested
    block fall to the block around it.

    The block that contains an address and has prefix length p can only start
    at one place, so the candidates of an address are found by equality.
    """
    edge = 0 if inclusive else 1
    known = blocks.withColumnsRenamed({"first_address": "block_first", "last_address": "block_last",
                                       "prefix_length": "block_prefix"})
    inside = known.where(F.col("block_first") + edge <= F.col("block_last") - edge)
    region = F.shiftright("first_address", 32 - REGION_BITS)
    starts = (inside.select(F.explode(F.array(F.col("block_first") + edge,
                                              F.col("block_last") - edge + 1)).alias("first_address"))
              .where(F.col("first_address") < 1 << 32)
              .unionByName(blocks.sparkSession.range(1 << REGION_BITS).select(
                  F.shiftleft("id", 32 - REGION_BITS).alias("first_address"))))
    candidates = (starts.select("first_address", F.explode(F.sequence(F.lit(0), F.lit(32))).alias("prefix_length"))
                  .withColumn("start", F.expr("first_address - first_address % shiftleft(1L, 32 - prefix_length)")))
    around = ((F.col("start") == F.col("block_first")) & (F.col("prefix_length") == F.col("block_prefix"))
              & F.col("first_address").between(F.col("block_first") + edge, F.col("block_last") - edge))
    others = [c for c in blocks.columns if c not in ("first_address", "last_address")]
    block = F.struct(*[F.col("block_prefix" if c == "prefix_length" else c).alias(c) for c in others])
    found = candidates.join(sized_side(inside).frame, around).select(
        "first_address", block.alias("block"), F.struct(-F.col("block_prefix"), "network").alias("order"))
    nowhere = starts.select("first_address", *[F.lit(None).cast(found.schema[c].dataType).alias(c)
                                               for c in ("block", "order")])
    owned = found.unionByName(nowhere).groupBy("first_address").agg(F.min_by("block", "order").alias("block"))
    following = F.lead("first_address").over(Window.partitionBy(region).orderBy("first_address"))
    region_end = F.shiftleft(region + 1, 32 - REGION_BITS)
    return (owned.withColumn("last_address", F.coalesce(following, region_end) - 1)
            .where("block IS NOT NULL").select("block.*", "first_address", "last_address"))


def index_ranges(ranges: DataFrame, blocks: int, bucket_bits: int = 16,
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> BlockIndex:
    """Index the ranges made from ``blocks`` blocks for ``join_addresses``.

    Each block starts at most two ranges and each region one. A range takes a
    row in every bucket it touches, so there are at most as many rows as
    ranges and buckets together.
    """
    shift = 32 - bucket_bits
    rows = ranges.withColumn(BUCKET, F.explode(F.sequence(
        F.shiftright("first_address", shift), F.shiftright("last_address", shift))))
    bound = 2 * blocks + (1 << REGION_BITS) + (1 << bucket_bits)
    side = sized_side(rows, max_broadcast_rows, bound)
    return BlockIndex(side.frame, bucket_bits, True, side.broadcast, side.rows)
