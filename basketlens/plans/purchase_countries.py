"""A stored table of purchases with their countries that follows new releases of the geo tables.

The vendor reassigns network blocks with each release, so stored countries go
stale. A refresh compares every stored country with the new release and writes
only the days in which a purchase changed country. Each refresh is a part of
the table (see ``sources.parts``): readers see all of it or nothing, and one
that broke off is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.network import ipv4_to_long
from ..operators.range_join import BlockIndex, join_addresses, once
from ..operators.specific_ranges import index_ranges
from ..session import stored
from ..sources import parts
from .geo import specific_countries

STORED = T.StructType([*schemas.PURCHASES, T.StructField("country", T.StringType())])
#: Name of the folder for rows whose day is null.
NO_DAY = "pd=__HIVE_DEFAULT_PARTITION__"


def release_countries(blocks: DataFrame, locations: DataFrame) -> BlockIndex:
    """The country of every address in one release of the geo tables."""
    ranges = specific_countries(blocks, locations).select("country", "first_address", "last_address")
    return index_ranges(stored(ranges, "release-countries"), blocks.count())


def _with_country(purchases: DataFrame, release: BlockIndex) -> DataFrame:
    """Add ``country``: null for an address that is missing, invalid or in no located block."""
    located = join_addresses(purchases.select("*", once(ipv4_to_long("ip"), "address")), "address", release, "left")
    return located.select(*purchases.columns, "country")


def _write(rows: DataFrame, table: str, number: int) -> None:
    parts.write_part(rows.select(*STORED.fieldNames()).hint("rebalance", "pd"), table, number, ["pd"])


def store_purchase_countries(purchases: DataFrame, release: BlockIndex, table: str) -> None:
    """Start the table at ``table``; one that was started already stays as it is."""
    _write(_with_country(purchases, release), table, 0)


def read_purchase_countries(spark: SparkSession, table: str) -> DataFrame:
    """Every stored purchase with its current country."""
    return parts.read_folders(spark, table, list(parts.newest_partitions(spark, table).values()), STORED)


def refresh_purchase_countries(spark: SparkSession, table: str, release: BlockIndex) -> DataFrame:
    """Bring the table up to ``release`` and return the purchases whose country changed.

    The result has the purchase columns, ``old_country`` and ``new_country``.
    From null to a name and back is a change; another location of the same name
    is none. Repeated rows are all kept.
    """
    def compared(rows: DataFrame) -> DataFrame:
        return _with_country(rows.withColumnRenamed("country", "old_country"), release)

    changed = stored(compared(read_purchase_countries(spark, table)).where("NOT old_country <=> country")
                     .withColumnRenamed("country", "new_country"), "changed-countries")
    days = [NO_DAY if row.pd is None else f"pd={row.pd}" for row in changed.select("pd").distinct().collect()]
    if days:
        newest = parts.newest_partitions(spark, table)
        stale = parts.read_folders(spark, table, [newest[day] for day in days], STORED)
        _write(compared(stale), table, max(parts.finished_parts(spark, table)) + 1)
    return changed
