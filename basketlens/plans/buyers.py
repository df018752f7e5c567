"""What buyers do: shopping sessions and scores for campaigns.

A buyer is an IPv4 address as a number, so different spellings of one address
are one buyer. Rows without a valid address or a time are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.network import ipv4_to_long
from ..operators.range_join import once
from ..session import work_path
from ..sources import tables
from .rankings import as_double

#: Ranges into which distinct values are dealt before they are put in order.
VALUE_RANGES = 200
#: Purchases that a task splits into sessions, at some 300 MB of memory.
PURCHASES_PER_TASK = 500_000
SCORES = 5


def purchases_of_buyers(purchases: DataFrame) -> DataFrame:
    """Purchases with a time and a valid address, which is added as ``address``."""
    return (purchases.where("purchase_ts IS NOT NULL")
            .select("purchase_ts", "product", "price", once(ipv4_to_long("ip"), "address"))
            .where("address IS NOT NULL"))


# ---------------------------------------------------------------- sessions

def buyer_sessions(purchases: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Each buyer's purchases, split wherever more than ``idle_minutes`` pass without one.

    Purchases are first put in order within each hour of a buyer, so that a
    very busy address is spread over many tasks. The few pieces this leaves
    per hour are then joined into sessions across hours. Each step is dealt to
    as many tasks as the number of purchases needs.
    """
    tasks = 1 + purchases.count() // PURCHASES_PER_TASK
    idle = F.expr(f"INTERVAL {int(idle_minutes)} MINUTES")
    moments = (purchases_of_buyers(purchases)
               .withColumn("hour", F.date_trunc("hour", "purchase_ts")).repartition(tasks, "address", "hour")
               .groupBy("address", "hour", "purchase_ts", "product")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("money")))

    in_hour = Window.partitionBy("address", "hour").orderBy("purchase_ts")
    earlier = F.lag("purchase_ts").over(in_hour)
    pieces_of = (moments.withColumn("starts", (F.col("purchase_ts") > earlier + idle).cast("int"))
                 .withColumn("piece", F.coalesce(F.sum("starts").over(
                     in_hour.rangeBetween(Window.unboundedPreceding, 0)), F.lit(0)))
                 .groupBy("address", "hour", "piece", "product")
                 .agg(F.min("purchase_ts").alias("first_ts"), F.max("purchase_ts").alias("last_ts"),
                      F.sum("n").alias("n"), F.sum("money").alias("money")))

    pieces = pieces_of.groupBy("address", "hour", "piece").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")).repartition(tasks, "address")
    by_buyer = Window.partitionBy("address").orderBy("first_ts")
    before = F.lag("last_ts").over(by_buyer)
    sessions = (pieces.withColumn("opens", F.when(
                    before.isNull() | (F.col("first_ts") > before + idle), F.col("first_ts")))
                .select("address", "hour", "piece",
                        F.last("opens", ignorenulls=True).over(by_buyer).alias("session_start")))

    piece = ["address", "hour", "piece"]
    return (pieces_of.repartition(tasks, *piece).join(sessions.repartition(tasks, *piece), piece)
            .repartition(tasks, "address", "session_start")
            .groupBy("address", "session_start", "product")
            .agg(F.max("last_ts").alias("last_ts"), F.sum("n").alias("n"), F.sum("money").alias("money"))
            .groupBy("address", "session_start")
            .agg(F.max("last_ts").alias("session_end"), F.sum("n").alias("purchase_count"),
                 F.count("product").alias("product_count"), F.sum("money").alias("total_money_sum"))
            .select("address", "session_start", "session_end", "purchase_count", "product_count",
                    as_double("total_money_sum")))


# ---------------------------------------------------------------- scores

def _score_limits(buyers: DataFrame, value: str) -> DataFrame:
    """One row: the smallest value of each score above 1 (null if no buyer reaches it).

    Buyers are counted per distinct value, and the values are put in order
    within ranges, so neither a common value nor a long list meets in one task.
    """
    place = F.col("value").cast("double")
    counts = buyers.groupBy(F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    steps = F.array(*[F.lit(i / VALUE_RANGES) for i in range(1, VALUE_RANGES)])
    edges = counts.agg(F.percentile_approx(place, steps).alias("edges"))
    ranged = counts.join(F.broadcast(edges)).select(  # a single row
        "value", "n", F.size(F.filter("edges", lambda edge: edge < place)).alias("range"))

    in_order = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everyone = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = ranged.groupBy("range").agg(F.sum("n").alias("in_range")).select(
        "range", (F.sum("in_range").over(in_order) - F.col("in_range")).alias("lower_ranges"),
        F.sum("in_range").over(everyone).alias("buyers"))  # at most VALUE_RANGES rows
    within = Window.partitionBy("range").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    lower = F.col("lower_ranges") + F.sum("n").over(within) - F.col("n")
    return (ranged.join(F.broadcast(totals), "range").select("value", "buyers", lower.alias("lower"))
            .agg(F.array(*[F.min(F.when(F.col("lower") * SCORES >= F.col("buyers") * k, F.col("value")))
                           for k in range(1, SCORES)]).alias(f"{value}_limits")))


def _score(value: str) -> Column:
    reached = F.filter(f"{value}_limits", lambda limit: F.col(value) >= limit)
    return (F.size(reached) + 1).cast("int")


def segment_buyers(purchases: DataFrame) -> DataFrame:
    """Score buyers from 1 to 5 by last purchase, number of purchases and money spent.

    The score is the fifth of all buyers that the buyer's value falls into,
    counted by the buyers with a strictly lower value; equal values share it.
    The buyers are written to the shared folder first, as each score reads them.
    """
    spark, path = purchases.sparkSession, work_path(purchases.sparkSession, "buyers")
    buyers = purchases_of_buyers(purchases).groupBy("address").agg(
        F.max("purchase_ts").alias("last_purchase_ts"), F.count(F.lit(1)).alias("purchase_count"),
        F.coalesce(F.sum("price"), F.lit(0)).alias("total_money_sum"))
    buyers.write.parquet(path)
    scored = buyers = spark.read.schema(buyers.schema).parquet(path)
    for value in ("last_purchase_ts", "purchase_count", "total_money_sum"):
        scored = scored.join(F.broadcast(_score_limits(buyers, value)))  # a single row
    return scored.select("address", "last_purchase_ts", "purchase_count", as_double("total_money_sum"),
                         _score("last_purchase_ts").alias("recency_score"),
                         _score("purchase_count").alias("frequency_score"),
                         _score("total_money_sum").alias("money_score"))


def buyer_sessions_at(spark: SparkSession, folder: str) -> DataFrame:
    """Shopping sessions of every buyer, with purchases, products and money."""
    return buyer_sessions(tables.purchases(spark, folder))


def segment_buyers_at(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and money scores of every buyer."""
    return segment_buyers(tables.purchases(spark, folder))
