"""Running aggregates over the raw event stream.

Each aggregate is a stateful streaming ``groupBy`` whose state (one row per
group: category, country or (day, category)) lives in the checkpoint. The
complete result is emitted every micro-batch and written by ``foreachBatch``
into ``<result>/batch_id=<n>``; a replayed batch overwrites its own folder, so
the output is idempotent, and readers take the newest finished batch.

Late lines are never dropped: no watermark is set, as the queries count
every line in its own day however late it arrives. The state is bounded by
the number of groups (categories, countries, days x categories), not by the
number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.lines import parse_lines, well_formed
from ..functions.network import ipv4_to_long
from ..functions.timeutil import utc_date
from ..operators.range_join import BlockIndex, join_addresses, once
from ..plans.events import late_lines_by_day


def stream_purchases(lines: DataFrame) -> DataFrame:
    """Well-formed purchases of a line stream."""
    return well_formed(parse_lines(lines))


def category_counts(lines: DataFrame) -> DataFrame:
    return (stream_purchases(lines).groupBy("category")
            .agg(F.count(F.lit(1)).alias("purchase_count")))


def daily_category_revenue(lines: DataFrame) -> DataFrame:
    """Per UTC day of the parsed time field and category: purchases and money."""
    return (stream_purchases(lines).withColumn("pd", utc_date("purchase_ts"))
            .groupBy("pd", "category")
            .agg(F.count(F.lit(1)).alias("purchase_count"),
                 F.sum("price").alias("total_money_sum")))


def late_lines(lines: DataFrame) -> DataFrame:
    """Per (event day, arrival day): lines that arrived on a later UTC day than their event.

    The same transform as the batch report, kept running: a monitor of how late
    the stream delivers. Lines without an event time are left out.
    """
    return late_lines_by_day(lines)


def country_revenue(lines: DataFrame, index: BlockIndex) -> DataFrame:
    """Per country: matches and money, joining the stream to static indexed blocks.

    With a broadcast index (the usual case) the join is map-side; with a larger
    one, a hot address is spread over several tasks.
    """
    facts = stream_purchases(lines).select("price", once(ipv4_to_long("ip"), "address"))
    matches = join_addresses(facts, "address", index)
    return (matches.groupBy("country")
            .agg(F.count(F.lit(1)).alias("purchase_count"),
                 F.sum("price").alias("total_money_sum")))


def run_complete(aggregate: DataFrame, result_path: str, checkpoint_path: str,
                 trigger: dict | None = None, keep: int = 2) -> StreamingQuery:
    """Maintain ``aggregate`` and write its complete result per micro-batch.

    Only the newest ``keep`` result folders written by this run are kept;
    older ones this run wrote are removed once a newer one is complete.
    """
    written: list[str] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        folder = f"{result_path}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        if folder not in written:
            written.append(folder)
        spark = batch.sparkSession
        while len(written) > keep:
            old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(written.pop(0))
            old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)

    return (aggregate.writeStream.outputMode("complete").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**(trigger or {"availableNow": True})).start())


def latest_result(spark: SparkSession, result_path: str) -> DataFrame:
    """The newest finished batch result under ``result_path``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(result_path)
    fs = root.getFileSystem(conf)
    done = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(int(name.split("=", 1)[1]))
    if not done:
        raise RuntimeError(f"no finished batch under {result_path}")
    return spark.read.parquet(f"{result_path}/batch_id={max(done)}")
