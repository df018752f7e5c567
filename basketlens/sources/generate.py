"""Generate synthetic purchases of any size as a distributed Spark job.

Every column is a pure function of the row id and a seed (``xxhash64``), so
the output is the same whatever the partitioning or the number of executors,
and rows can be produced in parallel without any driver-side state:

* time: uniform whole seconds in [start, end] (UTC);
* price: uniform whole number in [price_min, price_max], inclusive;
* address: uniform over all 2**32 IPv4 addresses, as dotted text;
* product and category: picked independently and uniformly from lists, or
  from the texts of an existing purchases table.

``pd`` is the UTC date of the time, as the day partition of the warehouse.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.network import long_to_ipv4
from ..functions.timeutil import utc_date
from ..operators.broadcast import sized_side
from ..session import stored
from . import tables

UTC = dt.timezone.utc
START = dt.datetime(2018, 1, 1, 2, 10, 15, tzinfo=UTC)
END = dt.datetime(2018, 1, 7, 2, 10, 20, tzinfo=UTC)
#: Groups in which distinct texts are numbered side by side.
TEXT_GROUPS = 1024


def _uniform(seed: int, salt: int, size: int | Column) -> Column:
    """A uniform integer in [0, size) from the row id, the seed and a per-column salt."""
    return F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(salt)), F.lit(size).cast("long")
                  if isinstance(size, int) else size)


def _time(seed: int, start: dt.datetime, end: dt.datetime) -> Column:
    first = int(start.timestamp())
    return F.timestamp_seconds(F.lit(first) + _uniform(seed, 1, int(end.timestamp()) - first + 1)).alias("purchase_ts")


def _price(seed: int, low: int, high: int) -> Column:
    return (F.lit(low) + _uniform(seed, 3, high - low + 1)).cast("decimal(18,2)").alias("price")


def _address(seed: int) -> Column:
    return long_to_ipv4(_uniform(seed, 5, 1 << 32)).alias("ip")


def generate_purchases(spark: SparkSession, rows: int, products: Sequence[str],
                       categories: Sequence[str], seed: int = 0,
                       start: dt.datetime = START, end: dt.datetime = END,
                       price_min: int = 0, price_max: int = 5000,
                       partitions: int | None = None) -> DataFrame:
    """Exactly ``rows`` synthetic purchases with the warehouse purchases schema."""
    if rows < 0 or not products or not categories or price_max < price_min or end < start:
        raise ValueError("need rows >= 0, non-empty lists and ordered ranges")
    ids = spark.range(0, rows, 1, partitions) if partitions else spark.range(rows)
    product_list = F.array(*[F.lit(p) for p in products])
    category_list = F.array(*[F.lit(c) for c in categories])
    out = ids.select(
        F.element_at(product_list, (_uniform(seed, 2, len(products)) + 1).cast("int"))
        .alias("product"),
        _price(seed, price_min, price_max), _time(seed, start, end),
        F.element_at(category_list, (_uniform(seed, 4, len(categories)) + 1).cast("int"))
        .alias("category"),
        _address(seed))
    return out.withColumn("pd", utc_date("purchase_ts"))


def _numbered_texts(rows: DataFrame, column: str) -> DataFrame:
    """The distinct texts of a column with numbers from 0, the same for any partitioning.

    Texts are numbered within groups by their hash, each group after the texts
    of those before it, so no task has to order all of them.
    """
    texts = stored(rows.where(F.col(column).isNotNull()).select(column).distinct().withColumn(
        "part", F.pmod(F.xxhash64(column), F.lit(TEXT_GROUPS))), f"{column}-texts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = texts.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(column))
    return texts.withColumn("within", within).join(F.broadcast(starts), "part").select(
        column, (F.col("start") + F.col("within") - 1).alias(f"{column}_number"))


def generate_like(purchases: DataFrame, seed: int = 42) -> DataFrame:
    """As many synthetic purchases as ``purchases`` has rows, with ids from 1.

    Products and categories are drawn from the texts of the table, each text
    as likely as any other; they are null if it has none. The same seed and
    rows give the same result, however they are ordered or partitioned.
    """
    drawn = purchases.sparkSession.range(1, purchases.count() + 1)
    for salt, column in ((2, "product"), (4, "category")):
        texts = sized_side(_numbered_texts(purchases, column))
        drawn = drawn.withColumn(f"{column}_number", _uniform(seed, salt, max(texts.rows, 1))).join(
            texts.frame, f"{column}_number", "left")
    return drawn.select("id", "product", _price(seed, 0, 5000), _time(seed, START, END), "category",
                        _address(seed)).withColumn("pd", utc_date("purchase_ts"))


def generate_like_at(spark: SparkSession, folder: str) -> DataFrame:
    """Synthetic purchases, as many as the table holds and with its products and categories."""
    return generate_like(tables.purchases(spark, folder))
