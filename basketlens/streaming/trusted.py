"""A purchases table to trust: every purchase once, with one country.

The event stream repeats lines when its sender retries, and network blocks
overlap, so counting lines or joining blocks counts purchases twice. Here

* lines equal in all five fields are one purchase, kept under its smallest
  ``seq``. The stream's state holds one row per purchase and has no time
  limit, so a copy is recognised however late it arrives;
* an address takes the most specific block around it, looked up in disjoint
  ranges, and no purchase is lost for want of a block.

Each micro-batch is one part of the table (see ``sources.parts``), so stopping
and restarting neither loses nor repeats a purchase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..functions.lines import malformed, parse_lines, well_formed
from ..functions.network import ipv4_to_long
from ..operators.range_join import BlockIndex, join_addresses, once
from ..operators.specific_ranges import index_ranges
from ..plans.geo import specific_countries
from ..session import stored
from ..sources import parts

TRUSTED = T.StructType([
    T.StructField("seq", T.LongType()),
    *[schemas.PURCHASES[name] for name in schemas.PURCHASE_FIELDS],
    T.StructField("network", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("replaces", T.BooleanType()),
])


def country_ranges(blocks: DataFrame, locations: DataFrame) -> BlockIndex:
    """The most specific block of every address, stored once for all micro-batches."""
    return index_ranges(stored(specific_countries(blocks, locations), "country-ranges"), blocks.count())


def first_arrivals(lines: DataFrame) -> DataFrame:
    """Per purchase its smallest ``seq``, given out by the micro-batch that brought it.

    The state remembers when the smallest ``seq`` and the first copy arrived;
    Spark gives all rows of a micro-batch the same current time, also when the
    batch is repeated. ``replaces`` marks a copy with a smaller ``seq`` than
    one given out before, which happens only if lines arrive out of order.
    """
    purchases = well_formed(parse_lines(lines)).withColumn("arrived", F.current_timestamp())
    return (purchases.groupBy(*schemas.PURCHASE_FIELDS)
            .agg(F.min(F.struct("seq", "arrived")).alias("best"), F.min("arrived").alias("first_arrived"))
            .where(F.col("best.arrived") == F.current_timestamp())
            .select("best.seq", *schemas.PURCHASE_FIELDS,
                    (F.col("first_arrived") < F.col("best.arrived")).alias("replaces")))


def append_trusted_purchases(lines: DataFrame, ranges: BlockIndex, table: str, quarantine: str,
                             checkpoint: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Add the purchases of a line stream to ``table`` and malformed lines to ``quarantine``.

    Restart it with the same folders to go on where it stopped. Each of the
    two outputs has its own checkpoint.
    """
    def write(batch: DataFrame, number: int) -> None:
        located = join_addresses(batch.select("*", once(ipv4_to_long("ip"), "address")), "address", ranges, "left")
        parts.write_part(located.select(*TRUSTED.fieldNames()), table, number, again=True)

    when = trigger or {"availableNow": True}
    purchases = (first_arrivals(lines).writeStream.outputMode("update").foreachBatch(write)
                 .option("checkpointLocation", f"{checkpoint}/purchases").trigger(**when).start())
    rejected = (malformed(parse_lines(lines)).select("seq", "value", "reason").writeStream.format("parquet")
                .option("path", quarantine).option("checkpointLocation", f"{checkpoint}/quarantine")
                .trigger(**when).start())
    return [purchases, rejected]


def read_trusted_purchases(spark: SparkSession, table: str) -> DataFrame:
    """Every purchase once, with its most specific network and that block's country.

    Both are null for an address that is invalid or in no block, and the
    country also where the block has no named location.
    """
    rows = parts.read_parts(spark, table, TRUSTED)
    newest = rows.where("replaces").groupBy(*schemas.PURCHASE_FIELDS).agg(F.min("seq").alias("best_seq"))
    outdated = [rows[name] == newest[name] for name in schemas.PURCHASE_FIELDS] + [rows["seq"] > newest["best_seq"]]
    return rows.join(newest, outdated, "left_anti").drop("replaces")
