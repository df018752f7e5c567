"""Land the lines that were received but lost on the way to the day directories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.lines import drop_trailing_cr, event_time
from ..functions.timeutil import utc_date
from ..session import stored
from ..sources import parts

#: Copies of one line that a single row is multiplied into at once.
COPIES_AT_ONCE = 10_000


def _line(value: str) -> Column:
    return F.coalesce(drop_trailing_cr(value), F.lit("")).alias("value")


def _repeated(lost: DataFrame) -> DataFrame:
    """Each lost line as often as it is missing; very many copies are made by several tasks."""
    chunks = lost.select("value", "pd", "recovered_count", F.explode(F.expr(
        f"sequence(0, (recovered_count - 1) div {COPIES_AT_ONCE})")).alias("chunk"))
    spread = chunks.hint("rebalance")
    left = F.col("recovered_count") - F.col("chunk") * COPIES_AT_ONCE
    return spread.select("value", "pd", F.explode(F.sequence(F.lit(1).cast("long"), F.least(left, F.lit(COPIES_AT_ONCE)))))


def recover_lost_lines(received: DataFrame, landed: Sequence[str], target: str) -> DataFrame:
    """Land what is missing of the ``received`` lines (column ``value``) and report it.

    ``landed`` are the folders that hold landed text, partitioned by ``pd``;
    they need not exist. Landed text carries no number, so lines are matched by
    text, without one trailing CR, and counted: a text that was received more
    often than it landed gets the difference in further copies, in the
    partition of its event day. Nothing that landed is changed.

    The copies go to ``target``, which is always read as landed too. A run that
    broke off therefore continues with what is still missing, and another run
    after that lands nothing. A streaming sink's own folder cannot be the
    target, as its readers see only what the stream wrote: name a folder beside it.

    Returns one row per text with missing copies: ``value``, ``pd``,
    ``received_count`` and ``recovered_count``.
    """
    spark = received.sparkSession
    if parts.exists(spark, f"{target}/_spark_metadata"):
        raise ValueError(f"{target} belongs to a stream; recover into a folder beside it")
    lines = received.select(_line("value"), F.lit(1).alias("received"), F.lit(0).alias("landed"))
    for folder in dict.fromkeys([*landed, target]):
        if parts.exists(spark, folder):
            there = spark.read.option("lineSep", "\n").text(folder)
            lines = lines.union(there.select(_line("value"), F.lit(0), F.lit(1)))
    counts = lines.groupBy("value").agg(F.sum("received").alias("received_count"), F.sum("landed").alias("landed_count"))
    lost = stored(counts.where("received_count > landed_count").select(
        "value", utc_date(event_time("value")).alias("pd"), "received_count",
        (F.col("received_count") - F.col("landed_count")).alias("recovered_count")), "lost-lines")
    # A line that still ends with a CR gets another one, which readers drop.
    text = F.when(F.col("value").endswith("\r"), F.concat("value", F.lit("\r"))).otherwise(F.col("value"))
    (_repeated(lost).select(text.alias("value"), "pd").hint("rebalance", "pd")
     .write.mode("append").option("lineSep", "\n").partitionBy("pd").text(target))
    return lost
