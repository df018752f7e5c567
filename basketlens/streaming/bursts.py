"""Alerts while the stream runs: addresses that buy unusually often within an hour.

Every micro-batch adds its new purchases to a table of counts per address and
second, then looks again only at the hours they touch, whatever their age. So
a late line raises the alerts it belongs to, and the order of arrival does not
matter. ``store`` is the folder of the job:

* ``checkpoint`` -- progress of the stream, and the purchases seen so far;
* ``counts``     -- purchases per address, second and micro-batch, by day;
* ``alerts``     -- what each micro-batch reported.

A micro-batch that broke off is repeated with the same rows. Readers take a
row that was written twice only once, so nothing has to be undone.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..functions.lines import parse_lines, well_formed
from ..functions.network import ipv4_to_long
from ..functions.timeutil import utc_date
from ..operators.range_join import once
from ..sources import parts

COUNTS = "address long, purchase_ts timestamp, batch long, purchases long, pd date"
ALERTS = "address long, alert_ts timestamp, purchase_count long"
#: Length of the time in which purchases are counted; at most a day.
SPAN = timedelta(hours=1)


def _spans(at: Column, micros: int) -> Column:
    """The start of the span that holds a time, and of the next one, which looks back on it."""
    start = at - F.pmod(at, F.lit(micros))
    return F.array(start, start + micros)


def find_bursts(counts: DataFrame, batch: int, least: int, span: timedelta = SPAN) -> DataFrame:
    """Alerts that are new or higher because of the purchases of micro-batch ``batch``.

    ``counts`` has the columns of COUNTS. Purchases are counted over the
    ``span`` that ends with each purchase. Time is cut into pieces of that
    length, and each is counted by itself together with the one before it: a
    busy address spreads over many tasks, with a bounded number of rows in each.
    """
    micros = span // timedelta(microseconds=1)
    at = F.unix_micros("purchase_ts")
    touched = counts.where(F.col("batch") == batch).select(
        "address", F.explode(_spans(at, micros)).alias("piece")).distinct()
    once_each = (counts.repartition("address", "purchase_ts")
                 .groupBy("address", "purchase_ts", "batch").agg(F.max("purchases").alias("purchases"))
                 .groupBy("address", "purchase_ts")
                 .agg(F.sum("purchases").alias("purchases"),
                      F.sum(F.when(F.col("batch") == batch, F.col("purchases")).otherwise(0)).alias("new")))
    pieces = once_each.select("*", at.alias("at"), F.explode(_spans(at, micros)).alias("piece")).join(
        touched, ["address", "piece"], "left_semi")
    recent = Window.partitionBy("address", "piece").orderBy("at").rangeBetween(1 - micros, 0)
    return (pieces.select("address", F.col("purchase_ts").alias("alert_ts"), "at", "piece",
                          F.sum("purchases").over(recent).alias("purchase_count"), F.sum("new").over(recent).alias("new"))
            .where((F.col("at") >= F.col("piece")) & (F.col("new") > 0) & (F.col("purchase_count") >= least))
            .select("address", "alert_ts", "purchase_count"))


def _add_counts(purchases: DataFrame, store: str, number: int) -> set[str]:
    """Store the purchases of a micro-batch; return the partitions whose alerts may depend on them."""
    counts = (purchases.groupBy("address", "purchase_ts").agg(F.count(F.lit(1)).alias("purchases"))
              .select("address", "purchase_ts", F.lit(number).cast("long").alias("batch"), "purchases",
                      utc_date("purchase_ts").alias("pd")).persist(StorageLevel.DISK_ONLY))
    try:
        counts.hint("rebalance", "pd").write.mode("append").partitionBy("pd").parquet(f"{store}/counts")
        near = counts.select(F.explode(F.array(F.date_sub("pd", 1), "pd", F.date_add("pd", 1))).alias("pd"))
        return {f"pd={row.pd}" for row in near.distinct().collect()}  # a few calendar days
    finally:
        counts.unpersist()


def report_bursts(lines: DataFrame, store: str, least: int = 3, span: timedelta = SPAN,
                  trigger: dict | None = None) -> StreamingQuery:
    """Report each time an address reaches ``least`` purchases within ``span``.

    ``lines`` is a stream of event lines; malformed ones and invalid addresses
    are ignored. Lines equal in all five fields are one purchase, however late
    a copy arrives, so the state holds every purchase. Restart with the same
    ``store`` to go on where the stream stopped.
    """
    purchases = (well_formed(parse_lines(lines)).select(*schemas.PURCHASE_FIELDS).dropDuplicates()
                 .select("purchase_ts", once(ipv4_to_long("ip"), "address")).where("address IS NOT NULL"))

    def report(batch: DataFrame, number: int) -> None:
        days = _add_counts(batch, store, number)
        spark, table = batch.sparkSession, f"{store}/counts"
        near = [path for name, path in parts.partitions(spark, table).items() if name in days]
        if near:
            counts = spark.read.schema(COUNTS).option("basePath", table).parquet(*near)
            find_bursts(counts, number, least, span).write.mode("append").parquet(f"{store}/alerts")

    return (purchases.writeStream.foreachBatch(report).option("checkpointLocation", f"{store}/checkpoint")
            .trigger(**(trigger or {"availableNow": True})).start())


def read_alerts(spark: SparkSession, store: str) -> DataFrame:
    """Per address and time of a purchase, the purchases in the span that ends there."""
    if not parts.exists(spark, f"{store}/alerts"):
        return spark.createDataFrame([], ALERTS)
    return (spark.read.schema(ALERTS).parquet(f"{store}/alerts").groupBy("address", "alert_ts")
            .agg(F.max("purchase_count").alias("purchase_count")))
